"""Reference SQL (DuckDB dialect) stating what comparisons of dated deliveries return."""

from observa.plans.labor import LEDGER_COLUMNS, MOVEMENT_DATA_COLUMNS

_PAIRS = ", ".join(f"{{'coluna': '{c}', 'a': CAST(a.{c} AS VARCHAR), 'b': CAST(b.{c} AS VARCHAR)}}" for c in MOVEMENT_DATA_COLUMNS)

LEDGER_SNAPSHOT_DIFF_SQL = f"""
WITH dates AS (
    SELECT d.data_carga, max(e.data_carga) AS data_anterior
    FROM (SELECT DISTINCT data_carga FROM movement_snapshots) d JOIN movement_snapshots e ON e.data_carga < d.data_carga
    GROUP BY d.data_carga
), lines AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(MOV|FOR|EXC)', 1) <> 'EXC' THEN saldomovimentacao
             WHEN saldomovimentacao IN (1, -1) THEN -saldomovimentacao END AS saldomovimentacao)
    FROM movement_snapshots WHERE regexp_matches(regexp_extract(source_file, '([^/]*)$', 1), '^[^~].*(MOV|FOR|EXC)|^(MOV|FOR|EXC)')
), changes AS (
    SELECT data_carga, data_anterior, source_file, line_no, unnest([{_PAIRS}]) AS c
    FROM (SELECT dates.* FROM dates) JOIN lines b USING (data_carga) JOIN lines a USING (source_file, line_no)
    WHERE a.data_carga = data_anterior
)
SELECT data_carga, data_anterior, source_file, line_no, c.coluna, c.a AS valor_anterior, c.b AS valor_atual
FROM changes WHERE c.a IS DISTINCT FROM c.b
"""

_VALUES = ", ".join(c for c in LEDGER_COLUMNS if c not in ("source_file", "line_no"))

LEDGER_HISTORY_SQL = f"""
WITH dates AS (
    SELECT data_carga, row_number() OVER (ORDER BY data_carga) AS turn FROM (SELECT DISTINCT data_carga FROM movement_snapshots)
), lines AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN tipo <> 'EXC' THEN saldomovimentacao WHEN saldomovimentacao IN (1, -1) THEN -saldomovimentacao END AS saldomovimentacao)
    FROM (SELECT *, regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(MOV|FOR|EXC)', 1) AS tipo FROM movement_snapshots
          WHERE NOT starts_with(regexp_extract(source_file, '([^/]*)$', 1), '~'))
    WHERE tipo <> ''
), runs AS (
    -- Neighbouring deliveries of an unchanged line share the difference of the two counts.
    SELECT lines.*, turn, turn - row_number() OVER (PARTITION BY source_file, line_no, {_VALUES} ORDER BY turn) AS run
    FROM lines JOIN dates USING (data_carga)
), versions AS (
    SELECT source_file, line_no, min(data_carga) AS valido_de, max(turn) AS last, {_VALUES}
    FROM runs GROUP BY source_file, line_no, run, {_VALUES}
)
SELECT source_file, line_no, valido_de, data_carga AS valido_ate, {_VALUES}
FROM versions LEFT JOIN dates ON turn = last + 1
"""

PROVIDER_REGISTRY_CHANGES_SQL = """
WITH dates AS (
    SELECT data_carga, lag(data_carga) OVER (ORDER BY data_carga) AS data_anterior
    FROM (SELECT DISTINCT data_carga FROM provider_snapshots)
), named AS (
    SELECT DISTINCT data_carga, registro, situacao_cadastral AS situacao,
           CASE municipio WHEN 'Bom Jesus' THEN 'Bom Jesus de Goiás'
                          WHEN 'São João D''Aliança' THEN 'São João d''Aliança'
                          WHEN 'Anhangüera' THEN 'Anhanguera'
                          WHEN 'São Luiz do Norte' THEN 'São Luíz do Norte'
                          ELSE municipio END AS municipio
    FROM provider_snapshots WHERE NOT starts_with(regexp_extract(source_file, '([^/]*)$', 1), '~')
), listed AS (
    SELECT * FROM named WHERE municipio IN (SELECT nome_mun FROM municipalities WHERE uf = 52)
), now AS (
    SELECT l.*, d.data_anterior FROM listed l JOIN dates d USING (data_carga) WHERE d.data_anterior IS NOT NULL
), before AS (
    SELECT d.data_carga, d.data_anterior, l.registro, l.situacao, l.municipio FROM listed l JOIN dates d ON d.data_anterior = l.data_carga
)
SELECT coalesce(n.data_carga, b.data_carga) AS data_carga, coalesce(n.data_anterior, b.data_anterior) AS data_anterior,
       coalesce(n.registro, b.registro) AS registro,
       CASE WHEN b.registro IS NULL THEN 'incluido' WHEN n.registro IS NULL THEN 'removido' ELSE 'situacao' END AS mudanca,
       b.situacao AS situacao_anterior, n.situacao AS situacao_atual, coalesce(n.municipio, b.municipio) AS municipio
FROM now n FULL JOIN before b ON n.data_carga = b.data_carga AND n.registro = b.registro
WHERE n.registro IS NULL OR b.registro IS NULL OR n.situacao IS DISTINCT FROM b.situacao
"""
