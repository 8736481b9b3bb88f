"""Reference SQL (DuckDB dialect) stating what the job indicators in ``tourism`` return."""

from observa.plans.labor_sql import BALANCE_SELECT, LABOR_FACT_BANDS_SQL, LEDGER_CTE, TOURISM_JOBS_BY_REGION_MONTH_SQL, TOURISM_LEDGER_CTE

_FILTERS = ["regiao_turistica", "atividade", "sexo", "faixa_idade", "graudeinstrucao"]


def _choice(n: int) -> str:
    chosen = [f for k, f in enumerate(_FILTERS) if n >> k & 1]
    columns = ", ".join(f if f in chosen else f"NULL AS {f}" for f in _FILTERS)
    source = "in_regions" if "regiao_turistica" in chosen else "in_any"
    return f"SELECT competenciamov, '{','.join(chosen)}' AS filtros, {columns}, {BALANCE_SELECT} FROM {source} l GROUP BY {', '.join(['competenciamov', *chosen])}"


TOURISM_JOBS_CUBE_SQL = TOURISM_LEDGER_CTE + f"""
, pairs AS (
    SELECT DISTINCT cdibge6d, regiao_turistica FROM municipalities WHERE cdibge6d IS NOT NULL AND regiao_turistica IS NOT NULL
), touristic AS (
    SELECT l.*, b.faixa_idade FROM tledger l JOIN ({LABOR_FACT_BANDS_SQL}) b USING (source_file, line_no) WHERE atividade IS NOT NULL
), in_regions AS (
    SELECT l.*, p.regiao_turistica FROM touristic l JOIN pairs p ON p.cdibge6d = l.municipio
), in_any AS (
    SELECT * FROM touristic WHERE municipio IN (SELECT cdibge6d FROM pairs)
)
""" + " UNION ALL ".join(_choice(n) for n in range(32))


SEASONALLY_ADJUSTED_SQL = f"""
WITH monthly AS (
    SELECT regiao_turistica, competenciamov // 100 * 12 + competenciamov % 100 - 1 AS n, sum(saldo) AS saldo
    FROM ({TOURISM_JOBS_BY_REGION_MONTH_SQL}) GROUP BY ALL
), grid AS (
    SELECT r.regiao_turistica, g.n, coalesce(m.saldo, 0) AS saldo
    FROM (SELECT DISTINCT regiao_turistica FROM monthly) r
    CROSS JOIN (SELECT unnest(range((SELECT min(n) FROM monthly), (SELECT max(n) FROM monthly) + 1)) AS n) g
    LEFT JOIN monthly m ON m.regiao_turistica = r.regiao_turistica AND m.n = g.n
), trend AS (
    SELECT a.regiao_turistica, a.n, a.saldo,
           (SELECT CASE WHEN count(*) = 13 THEN sum(b.saldo * CASE WHEN abs(b.n - a.n) = 6 THEN 0.5 ELSE 1 END) / 12.0 END
            FROM grid b WHERE b.regiao_turistica = a.regiao_turistica AND abs(b.n - a.n) <= 6) AS tendencia
    FROM grid a
), means AS (
    SELECT regiao_turistica, n % 12 AS month, avg(saldo - tendencia) AS mean FROM trend GROUP BY ALL
), season AS (
    SELECT m.regiao_turistica, m.month, CASE WHEN y.twelve = 12 THEN m.mean - y.mean END AS sazonal
    FROM means m JOIN (SELECT regiao_turistica, avg(mean) AS mean, count(mean) AS twelve FROM means GROUP BY ALL) y USING (regiao_turistica)
)
SELECT t.regiao_turistica, CAST(n // 12 * 100 + n % 12 + 1 AS INTEGER) AS competenciamov, CAST(saldo AS BIGINT) AS saldo, CAST(tendencia AS DOUBLE) AS tendencia,
       sazonal, saldo - sazonal AS ajustado
FROM trend t JOIN season s ON s.regiao_turistica = t.regiao_turistica AND s.month = n % 12
"""

FINAL_BALANCE_ESTIMATE_SQL = LEDGER_CTE + """
, filed AS (
    SELECT uf, competenciamov, classe_mov, w, competenciamov // 100 * 12 + competenciamov % 100 AS m,
           TRY_CAST(NULLIF(regexp_extract(fname, '^.*?(?:MOV|FOR|EXC)([0-9]{6})', 1), '') AS INTEGER) AS f
    FROM ledger
), delayed AS (
    SELECT *, least(greatest(f // 100 * 12 + f % 100 - m, 0), 12) AS delay,
           (SELECT max(f // 100 * 12 + f % 100) FROM filed) - m AS age
    FROM filed WHERE f IS NOT NULL
), growth AS (
    SELECT k, classe_mov, coalesce(sum(CASE WHEN delay <= k THEN w END) / nullif(sum(CASE WHEN delay < k THEN w ELSE 0 END), 0), 1) AS g
    FROM delayed, (SELECT unnest(range(1, 13)) AS k) WHERE age >= k AND classe_mov IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT uf, competenciamov, least(greatest(age, 0), 12) AS meses,
           coalesce(sum(CASE WHEN classe_mov = 'Admissões' THEN w END), 0) AS a, coalesce(sum(CASE WHEN classe_mov = 'Desligamentos' THEN w END), 0) AS d
    FROM delayed GROUP BY ALL
), final AS (
    SELECT *, a * coalesce((SELECT product(g) FROM growth WHERE k > meses AND classe_mov = 'Admissões'), 1) AS af,
           d * coalesce((SELECT product(g) FROM growth WHERE k > meses AND classe_mov = 'Desligamentos'), 1) AS df
    FROM counted
)
SELECT uf, competenciamov, CAST(meses AS INTEGER) AS meses, CAST(a AS BIGINT) AS admissoes, CAST(d AS BIGINT) AS desligamentos,
       af AS admissoes_final, df AS desligamentos_final, af - df AS saldo_final
FROM final
"""
