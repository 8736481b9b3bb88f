"""Reference SQL (DuckDB dialect) for the well-being and services-survey jobs."""

WELLBEING_BY_REGION_SQL = """
SELECT i.nome_mun, i.variavel, i.valor, i.ano, i.codibge, i.categoria, m.regiao_turistica
FROM indicators i LEFT JOIN municipalities m ON m.codibge = i.codibge
"""

WELLBEING_REGION_SUMMARY_SQL = """
WITH r AS (
    SELECT i.*, m.regiao_turistica, TRY_CAST(replace(i.valor, ',', '.') AS DOUBLE) AS n
    FROM indicators i LEFT JOIN municipalities m ON m.codibge = i.codibge
)
SELECT regiao_turistica, variavel, ano, COUNT(DISTINCT codibge) FILTER (WHERE n IS NOT NULL) AS municipios,
       AVG(n) AS media, MIN(n) AS minimo, MAX(n) AS maximo
FROM r GROUP BY regiao_turistica, variavel, ano
"""

WELLBEING_CHANGE_SQL = """
WITH yearly AS (
    SELECT codibge, variavel, ano, AVG(TRY_CAST(replace(valor, ',', '.') AS DOUBLE)) AS v
    FROM indicators
    WHERE codibge IS NOT NULL AND TRY_CAST(replace(valor, ',', '.') AS DOUBLE) IS NOT NULL
    GROUP BY codibge, variavel, ano
), spans AS (
    SELECT codibge, variavel, MIN(ano) AS ano_inicial, MAX(ano) AS ano_final, COUNT(*) AS years
    FROM yearly GROUP BY codibge, variavel
)
SELECT s.codibge, s.variavel, s.ano_inicial, s.ano_final, f.v AS valor_inicial, l.v AS valor_final,
       l.v - f.v AS variacao
FROM spans s
JOIN yearly f ON f.codibge = s.codibge AND f.variavel = s.variavel AND f.ano = s.ano_inicial
JOIN yearly l ON l.codibge = s.codibge AND l.variavel = s.variavel AND l.ano = s.ano_final
WHERE s.years >= 2
"""

SERIES_CTE = """
WITH series AS (
    SELECT response, row_no, nc AS nivel_codigo, nn AS nivel, mc AS unidade_codigo, mn AS unidade,
           v AS valor, TRY_CAST(v AS DOUBLE) AS valor_num, d1c AS local_codigo, d1n AS local,
           d2c AS mes_codigo, d2n AS mes, d3c AS variavel_codigo,
           replace(replace(replace(replace(replace(d3n, 'mês/mês', 'mês a mês'), 'mês/mesmo', 'mês a mesmo'),
                   ' (M/M-12)', ''), ' (M/M-1)', ''), 'PMS - ', '') AS variavel,
           d4c AS indice_codigo, d4n AS indice
    FROM series_responses WHERE row_no <> 0
)
"""

SERVICES_SERIES_SQL = SERIES_CTE + "SELECT * FROM series"

SERVICES_INDEX_YOY_SQL = SERIES_CTE + """
, level AS (
    SELECT local_codigo, indice_codigo, mes_codigo, AVG(valor_num) AS valor FROM series
    WHERE variavel_codigo = '11623' AND valor_num IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.local_codigo, a.indice_codigo, a.mes_codigo, a.valor, p.valor AS anterior,
       CASE WHEN p.valor <> 0 THEN a.valor / p.valor - 1 END AS crescimento
FROM level a LEFT JOIN level p ON p.local_codigo IS NOT DISTINCT FROM a.local_codigo
     AND p.indice_codigo IS NOT DISTINCT FROM a.indice_codigo
     AND TRY_CAST(p.mes_codigo AS INTEGER) = TRY_CAST(a.mes_codigo AS INTEGER) - 100
"""

SERVICES_STATE_RANKING_SQL = SERIES_CTE + """
, yoy AS (SELECT * FROM series WHERE variavel_codigo = '11625' AND valor_num IS NOT NULL),
nation AS (
    SELECT mes_codigo, indice_codigo, MAX(valor_num) AS nacional FROM yoy WHERE nivel_codigo = '1' GROUP BY 1, 2
)
SELECT s.mes_codigo, s.indice_codigo, s.local_codigo,
       CAST(rank() OVER (PARTITION BY s.mes_codigo, s.indice_codigo ORDER BY s.valor_num DESC) AS INTEGER) AS posicao,
       s.valor_num AS valor, n.nacional
FROM yoy s LEFT JOIN nation n ON n.mes_codigo = s.mes_codigo AND n.indice_codigo = s.indice_codigo
WHERE s.nivel_codigo = '3'
"""

SERVICES_SERIES_GAPS_SQL = SERIES_CTE + """
SELECT local_codigo, variavel_codigo, substr(mes_codigo, 1, 4) AS ano, COUNT(*) AS valores,
       COUNT(*) FILTER (WHERE valor_num IS NULL) AS ausentes,
       COALESCE(list_sort(list_distinct(list(valor) FILTER (WHERE valor_num IS NULL AND valor IS NOT NULL))), []) AS marcas
FROM series GROUP BY 1, 2, 3
"""
