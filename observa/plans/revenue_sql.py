"""Reference SQL (DuckDB dialect) stating what the tax revenue jobs return."""

from observa.plans.labor_sql import HIERARCHY_CTE, LEDGER_CTE, TAXONOMY_CTE

# CNAE sheet rows with their period: a marker row (valid yyyyMM alone in the row) opens a period.
ACTIVITY_REPORT_CTE = r"""
WITH cnae AS (
    SELECT source, row_no, cells[1] AS c1, cells[2] AS c2, cells[3] AS c3, cells[4] AS c4,
           COALESCE(regexp_full_match(cells[1], '[0-9]{6}')
                    AND TRY_CAST(substr(cells[1], 5, 2) AS INTEGER) BETWEEN 1 AND 12
                    AND COALESCE(list_bool_and(list_transform(cells[2:], lambda x: x IS NULL OR x = '')), TRUE),
                    FALSE) AS is_marker
    FROM workbook_rows WHERE sheet = 'CNAE'
), banded AS (
    SELECT *, last_value(CASE WHEN is_marker THEN c1 END IGNORE NULLS)
                  OVER (PARTITION BY source ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS data
    FROM cnae
)
""" + HIERARCHY_CTE + """
, by_activity AS (
    SELECT b.source, b.row_no, b.c1 AS cod_subclasse, b.c2 AS subclasse,
           TRY_CAST(b.c3 AS DECIMAL(18, 2)) AS valor_total, TRY_CAST(b.c4 AS BIGINT) AS qtd_contribuintes,
           b.data, h.secao_nome AS atividade
    FROM banded b
    LEFT JOIN hierarchy h ON h.codigo = CASE WHEN length(b.c1) < 7 THEN lpad(b.c1, 7, '0') ELSE b.c1 END
    WHERE NOT b.is_marker AND b.data IS NOT NULL AND b.c2 IS NOT NULL AND b.c2 <> 'Soma:'
      AND b.c1 IS DISTINCT FROM 'Subclasse Atual - Código'
)
"""

REVENUE_BY_ACTIVITY_SQL = ACTIVITY_REPORT_CTE + "SELECT * FROM by_activity"

# Long form of a crosstab sheet: one row per data row and header position.
def crosstab_cte(sheet: str, name: str) -> str:
    return f"""
{name}_header AS (
    SELECT source, cells AS header FROM workbook_rows WHERE sheet = '{sheet}' AND row_no = 1
), {name}_long AS (
    SELECT r.source, r.row_no, r.cells[1] AS name, p.pos, h.header[p.pos] AS label, r.cells[p.pos] AS value
    FROM workbook_rows r
    JOIN {name}_header h ON h.source = r.source
    CROSS JOIN LATERAL (SELECT unnest(range(2, len(h.header) + 1)) AS pos) p
    WHERE r.sheet = '{sheet}' AND r.row_no > 1
), {name}_labels AS (
    SELECT source, pos, header[pos] AS label
    FROM {name}_header, LATERAL (SELECT unnest(range(2, len(header) + 1)) AS pos)
)
"""


MUNICIPALITY_CTE = "WITH " + crosstab_cte("Município", "mun") + """
, dim AS (
    SELECT translate(upper(nome_mun), 'ÁÂÃÀÉÊÍÓÔÕÚÜÇ', 'AAAAEEIOOOUUC') AS k, codibge, cdibge6d, nome_mun, regiao_turistica
    FROM municipalities WHERE uf = 52
), kept AS (
    SELECT source, row_no, CASE WHEN name = 'BOM JESUS' THEN 'BOM JESUS DE GOIAS' ELSE name END AS municipio,
           label AS ano_mes, TRY_CAST(value AS DECIMAL(18, 2)) AS valor
    FROM mun_long
    WHERE label IS DISTINCT FROM 'Soma:'
      AND (name IS NULL OR NOT (name IN ('Soma:', 'DISTRITO FEDERAL') OR starts_with(name, 'ESTADO ')))
), by_municipality AS (
    SELECT k.source, k.row_no, k.municipio, k.ano_mes, k.valor, d.codibge, d.cdibge6d, d.nome_mun, d.regiao_turistica
    FROM kept k LEFT JOIN dim d ON d.k = k.municipio
)
"""

REVENUE_BY_MUNICIPALITY_SQL = MUNICIPALITY_CTE + "SELECT * FROM by_municipality"

TAX_CTE = "WITH " + crosstab_cte("Receita", "tax") + """
, tax_cells AS (
    SELECT source, pos, label AS periodo, name AS imposto, TRY_CAST(value AS DECIMAL(18, 2)) AS valor
    FROM tax_long WHERE label IS DISTINCT FROM 'Soma:' AND name IS DISTINCT FROM 'Soma:'
)
"""

REVENUE_BY_TAX_SQL = TAX_CTE + """
SELECT l.source, l.label AS periodo,
       max(c.valor) FILTER (WHERE c.imposto = 'ICMS') AS icms,
       max(c.valor) FILTER (WHERE c.imposto = 'IPVA') AS ipva,
       max(c.valor) FILTER (WHERE c.imposto = 'ITCD') AS itcd,
       max(c.valor) FILTER (WHERE c.imposto = 'TAXAS') AS taxas,
       max(c.valor) FILTER (WHERE c.imposto = 'OUTRAS RECEITAS') AS outras_receitas
FROM tax_labels l LEFT JOIN tax_cells c ON c.source = l.source AND c.pos = l.pos
WHERE l.label IS DISTINCT FROM 'Soma:'
GROUP BY l.source, l.pos, l.label
"""

TAX_SHARE_BY_MONTH_SQL = TAX_CTE + """
, per_tax AS (
    SELECT periodo, imposto, CAST(SUM(valor) AS DECIMAL(28, 2)) AS valor
    FROM tax_cells WHERE valor IS NOT NULL GROUP BY periodo, imposto
)
SELECT periodo, imposto, valor,
       CASE WHEN SUM(valor) OVER (PARTITION BY periodo) <> 0
            THEN CAST(valor AS DOUBLE) / CAST(SUM(valor) OVER (PARTITION BY periodo) AS DOUBLE) END AS participacao
FROM per_tax
"""

REVENUE_REPORT_TOTALS_CHECK_SQL = ACTIVITY_REPORT_CTE + ", " + crosstab_cte("Município", "mun") + ", " + crosstab_cte("Receita", "tax") + """
, cnae_sum AS (
    SELECT source, data, SUM(valor_total) AS soma_detalhe, COUNT(valor_total) AS n
    FROM by_activity GROUP BY source, data
), cnae_printed AS (
    SELECT source, data, first(TRY_CAST(c3 AS DECIMAL(18, 2)) ORDER BY row_no) AS soma_impressa
    FROM banded WHERE data IS NOT NULL AND c2 = 'Soma:' GROUP BY source, data
), cross_long AS (
    SELECT 'Município' AS sheet, * FROM mun_long UNION ALL SELECT 'Receita' AS sheet, * FROM tax_long
), cross_labels AS (
    SELECT 'Município' AS sheet, * FROM mun_labels UNION ALL SELECT 'Receita' AS sheet, * FROM tax_labels
), cross_sum AS (
    SELECT sheet, source, pos,
           SUM(TRY_CAST(value AS DECIMAL(18, 2))) FILTER (WHERE name IS DISTINCT FROM 'Soma:') AS soma_detalhe,
           COUNT(TRY_CAST(value AS DECIMAL(18, 2))) FILTER (WHERE name IS DISTINCT FROM 'Soma:') AS n,
           first(TRY_CAST(value AS DECIMAL(18, 2)) ORDER BY row_no) FILTER (WHERE name = 'Soma:' AND TRY_CAST(value AS DECIMAL(18, 2)) IS NOT NULL) AS soma_impressa
    FROM cross_long GROUP BY sheet, source, pos
), checks AS (
    SELECT s.source, 'CNAE' AS sheet, s.data AS periodo, s.soma_detalhe, p.soma_impressa, s.n
    FROM cnae_sum s LEFT JOIN cnae_printed p ON p.source = s.source AND p.data = s.data
    UNION ALL
    SELECT l.source, l.sheet, l.label, c.soma_detalhe, c.soma_impressa, COALESCE(c.n, 0)
    FROM cross_labels l LEFT JOIN cross_sum c ON c.sheet = l.sheet AND c.source = l.source AND c.pos = l.pos
    WHERE l.label IS DISTINCT FROM 'Soma:'
)
SELECT source, sheet, periodo, CAST(soma_detalhe AS DECIMAL(28, 2)) AS soma_detalhe,
       CAST(soma_impressa AS DECIMAL(28, 2)) AS soma_impressa,
       COALESCE(abs(soma_detalhe - soma_impressa) <= n * 0.05 + 0.01, FALSE) AS confere
FROM checks
"""

REVENUE_BY_REGION_MONTH_SQL = MUNICIPALITY_CTE + """
SELECT regiao_turistica, ano_mes, CAST(SUM(valor) AS DECIMAL(28, 2)) AS valor,
       COUNT(DISTINCT municipio) FILTER (WHERE valor IS NOT NULL) AS municipios
FROM by_municipality GROUP BY regiao_turistica, ano_mes
"""

TOURISM_REVENUE_CTE = ACTIVITY_REPORT_CTE + TAXONOMY_CTE + """
, tourism_revenue AS (
    SELECT COALESCE(t7.atividade, t5.atividade) AS atividade, a.data,
           CAST(SUM(a.valor_total) AS DECIMAL(28, 2)) AS valor_total,
           CAST(SUM(a.qtd_contribuintes) AS BIGINT) AS contribuintes, COUNT(DISTINCT a.source) AS fontes
    FROM by_activity a
    LEFT JOIN tax t7 ON t7.codigo_cnae = CASE WHEN length(a.cod_subclasse) < 7 THEN lpad(a.cod_subclasse, 7, '0') ELSE a.cod_subclasse END
    LEFT JOIN tax t5 ON t5.codigo_cnae = substr(CASE WHEN length(a.cod_subclasse) < 7 THEN lpad(a.cod_subclasse, 7, '0') ELSE a.cod_subclasse END, 1, 5)
    WHERE COALESCE(t7.atividade, t5.atividade) IS NOT NULL
    GROUP BY 1, 2
)
"""

TOURISM_REVENUE_BY_ACTIVITY_MONTH_SQL = TOURISM_REVENUE_CTE + "SELECT * FROM tourism_revenue"

TOP_MUNICIPALITIES_BY_REVENUE_SQL = MUNICIPALITY_CTE + """
, yearly AS (
    SELECT source, substr(ano_mes, 1, 4) AS ano, municipio, CAST(SUM(valor) AS DECIMAL(28, 2)) AS total
    FROM by_municipality WHERE municipio IS NOT NULL GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source, ano ORDER BY total DESC NULLS LAST, municipio) AS posicao
    FROM yearly
)
SELECT source, ano, CAST(posicao AS INTEGER) AS posicao, municipio, total FROM ranked WHERE posicao <= 10
"""

REVENUE_YEAR_OVER_YEAR_SQL = MUNICIPALITY_CTE + """
, monthly AS (
    SELECT municipio, ano_mes, CAST(SUM(valor) AS DECIMAL(28, 2)) AS valor
    FROM by_municipality WHERE municipio IS NOT NULL AND regexp_full_match(ano_mes, '[0-9]{6}')
    GROUP BY municipio, ano_mes
)
SELECT a.municipio, a.ano_mes, a.valor, p.valor AS anterior,
       CASE WHEN p.valor <> 0 THEN CAST(a.valor AS DOUBLE) / CAST(p.valor AS DOUBLE) - 1 END AS variacao
FROM monthly a
LEFT JOIN monthly p ON p.municipio = a.municipio AND CAST(p.ano_mes AS INTEGER) = CAST(a.ano_mes AS INTEGER) - 100
"""

REVENUE_UNMATCHED_MUNICIPALITIES_SQL = MUNICIPALITY_CTE + """
SELECT municipio, COUNT(DISTINCT source) AS fontes, COUNT(*) AS celulas
FROM by_municipality WHERE nome_mun IS NULL GROUP BY municipio
"""

TOURISM_REVENUE_AND_JOBS_SQL = (
    LEDGER_CTE
    + TOURISM_REVENUE_CTE.replace("WITH cnae AS", ", cnae AS", 1)
    + """
, jobs AS (
    SELECT COALESCE(t7.atividade, t5.atividade) AS atividade, l.competenciamov AS mes,
           CAST(COALESCE(SUM(l.saldomovimentacao), 0) AS BIGINT) AS saldo
    FROM ledger l
    LEFT JOIN tax t7 ON t7.codigo_cnae = l.codigo7
    LEFT JOIN tax t5 ON t5.codigo_cnae = substr(l.codigo7, 1, 5)
    WHERE COALESCE(t7.atividade, t5.atividade) IS NOT NULL
    GROUP BY 1, 2
)
SELECT COALESCE(r.atividade, j.atividade) AS atividade, COALESCE(TRY_CAST(r.data AS INTEGER), j.mes) AS mes,
       r.valor_total, r.contribuintes, j.saldo
FROM tourism_revenue r FULL JOIN jobs j ON j.atividade = r.atividade AND j.mes = TRY_CAST(r.data AS INTEGER)
"""
)
