"""Reference SQL (DuckDB dialect) stating what the labour jobs return.

Each constant reads the input tables as views named after them and is compared with the Spark
job in the tests. The SQL is written for clarity, not speed.
"""

# The signed ledger: tagged lines, each (source_file, line_no) once, exclusion signs reversed.
LEDGER_CTE = r"""
WITH named AS (
    SELECT *, regexp_extract(source_file, '([^/\\]*)$', 1) AS fname FROM movements
), tagged AS (
    SELECT * EXCLUDE (fname),
           CASE WHEN starts_with(fname, '~') THEN NULL
                ELSE NULLIF(regexp_extract(fname, '(MOV|FOR|EXC)', 1), '') END AS tipo,
           fname
    FROM named
), lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn
        FROM tagged WHERE tipo IS NOT NULL
    ) WHERE rn = 1
), ledger AS (
    SELECT source_file, line_no, tipo, competenciamov, uf, municipio, subclasse,
           CASE WHEN tipo <> 'EXC' THEN saldomovimentacao
                WHEN saldomovimentacao = 1 THEN -1
                WHEN saldomovimentacao = -1 THEN 1 END AS saldomovimentacao,
           categoria, cbo2002ocupacao, graudeinstrucao, idade, horascontratuais, racacor, sexo,
           tipoestabelecimento, tipomovimentacao, tipodedeficiencia, indtrabintermitente,
           indtrabparcial, salario, indicadoraprendiz, tamestabjan, origemdainformacao,
           indicadordeforadoprazo,
           CASE WHEN tipo = 'EXC' THEN -1 ELSE 1 END AS w,
           CASE WHEN tipomovimentacao IN (10, 20, 25, 35, 70, 97) THEN 'Admissões'
                WHEN tipomovimentacao IN (31, 32, 33, 40, 43, 45, 50, 60, 80, 90, 98, 99)
                     THEN 'Desligamentos' END AS classe_mov,
           CAST(substr(CAST(competenciamov AS VARCHAR), 1, 4) AS INTEGER) AS ano,
           TRY_CAST(replace(salario, ',', '.') AS DECIMAL(18, 2)) AS pay,
           CASE WHEN length(subclasse) < 7 THEN lpad(subclasse, 7, '0') ELSE subclasse END AS codigo7,
           fname
    FROM lines
)
"""

# Tourism taxonomy: code -> smallest activity.
TAXONOMY_CTE = r"""
, tax AS (
    SELECT codigo_cnae, min(atividade) AS atividade FROM tourism_activities
    WHERE codigo_cnae IS NOT NULL GROUP BY codigo_cnae
)
"""

# Flattened activity outline, first row per normalised subclass code.
HIERARCHY_CTE = r"""
, outline_filled AS (
    SELECT row_no, subclasse, denominacao,
           last_value(CASE WHEN secao IS NOT NULL THEN {'c': secao, 'n': denominacao} END IGNORE NULLS)
               OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
           last_value(CASE WHEN divisao IS NOT NULL THEN {'c': divisao, 'n': denominacao} END IGNORE NULLS)
               OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d,
           last_value(CASE WHEN grupo IS NOT NULL THEN {'c': grupo, 'n': denominacao} END IGNORE NULLS)
               OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g,
           last_value(CASE WHEN classe IS NOT NULL THEN {'c': classe, 'n': denominacao} END IGNORE NULLS)
               OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
    FROM activity_outline
), hierarchy AS (
    SELECT codigo,
           upper(substr(denominacao, 1, 1)) || lower(substr(denominacao, 2)) AS denominacao,
           s.c AS secao, upper(substr(s.n, 1, 1)) || lower(substr(s.n, 2)) AS secao_nome,
           d.c AS divisao, upper(substr(d.n, 1, 1)) || lower(substr(d.n, 2)) AS divisao_nome,
           g.c AS grupo, upper(substr(g.n, 1, 1)) || lower(substr(g.n, 2)) AS grupo_nome,
           k.c AS classe, upper(substr(k.n, 1, 1)) || lower(substr(k.n, 2)) AS classe_nome
    FROM (
        SELECT *, replace(replace(subclasse, '-', ''), '/', '') AS codigo,
               row_number() OVER (PARTITION BY replace(replace(subclasse, '-', ''), '/', '') ORDER BY row_no) AS rn
        FROM outline_filled WHERE subclasse IS NOT NULL
    ) WHERE rn = 1
)
"""

ACTIVITY_HIERARCHY_SQL = "WITH dummy AS (SELECT 1)" + HIERARCHY_CTE + "SELECT * FROM hierarchy"

LABOR_LEDGER_SQL = LEDGER_CTE + """
SELECT source_file, line_no, tipo, competenciamov, uf, municipio, subclasse, saldomovimentacao,
       categoria, cbo2002ocupacao, graudeinstrucao, idade, horascontratuais, racacor, sexo,
       tipoestabelecimento, tipomovimentacao, tipodedeficiencia, indtrabintermitente, indtrabparcial,
       salario, indicadoraprendiz, tamestabjan, origemdainformacao, indicadordeforadoprazo
FROM ledger
"""

HOME_STATE_LEDGER_SQL = LEDGER_CTE + """
SELECT source_file, line_no, tipo, 'GO' AS sigla, competenciamov, municipio, saldomovimentacao
FROM ledger WHERE uf = 52
"""

LABOR_FACT_BANDS_SQL = LEDGER_CTE + """
, parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(idade), '[+-]?[0-9]+') THEN TRY_CAST(trim(idade) AS INTEGER) END AS age,
           TRY_CAST(replace(horascontratuais, ',', '.') AS DOUBLE) AS hours
    FROM ledger
)
SELECT source_file, line_no, tipo, saldomovimentacao, classe_mov AS movimentacao,
       CASE WHEN age > 0 AND age <= 17 THEN '1-Até 17 anos'
            WHEN age > 17 AND age <= 24 THEN '2-De 18 a 24 anos'
            WHEN age > 24 AND age <= 29 THEN '3-De 25 a 29 anos'
            WHEN age > 29 AND age <= 39 THEN '4-De 30 a 39 anos'
            WHEN age > 39 AND age <= 49 THEN '5-De 40 a 49 anos'
            WHEN age > 49 AND age <= 64 THEN '6-De 50 a 64 anos'
            WHEN age > 64 AND age <= 1000 THEN '7-De 65 anos ou mais' END AS faixa_idade,
       CASE WHEN hours > -1 AND hours <= 14 THEN '1-Até 14 horas'
            WHEN hours > 14 AND hours <= 39 THEN '2-De 15 a 39 horas'
            WHEN hours > 39 AND hours <= 44 THEN '3-De 40 a 44 horas'
            WHEN hours > 44 AND hours <= 48 THEN '4-De 45 a 48 horas'
            WHEN hours > 48 AND hours <= 1000 THEN '5-De 49 ou mais horas' END AS faixa_horas,
       hours AS horas, pay AS salario, competenciamov AS competencia,
       CAST(competenciamov AS VARCHAR) || '01' AS data, 1 AS vinculos
FROM parsed
"""

LABOR_FACT_FLAGS_SQL = LEDGER_CTE + """
SELECT source_file, line_no,
       CASE sexo WHEN 1 THEN 'Masculino' WHEN 3 THEN 'Feminino' WHEN 9 THEN 'Não Identificado' END AS sexo_rotulo,
       CASE indtrabintermitente WHEN 0 THEN 'Não' WHEN 1 THEN 'Sim' WHEN 9 THEN 'Não Identificado' END AS intermitente,
       CASE indtrabparcial WHEN 0 THEN 'Não' WHEN 1 THEN 'Sim' WHEN 9 THEN 'Não Identificado' END AS parcial,
       CASE indicadoraprendiz WHEN 0 THEN 'Não' WHEN 1 THEN 'Sim' WHEN 9 THEN 'Não Identificado' END AS aprendiz,
       CASE indicadordeforadoprazo WHEN 0 THEN 'Não' WHEN 1 THEN 'Sim' END AS fora_do_prazo,
       CASE origemdainformacao WHEN 1 THEN '1-eSocial' WHEN 2 THEN '2-CAGED' WHEN 3 THEN '3-EmpregadoWEB' END AS origem
FROM ledger
"""

LABOR_FACT_LOOKUPS_SQL = LEDGER_CTE + HIERARCHY_CTE + """
, listings AS (
    SELECT replace(replace(o.subclasse, '-', ''), '/', '') AS code, h.secao, h.secao_nome
    FROM activity_outline o
    LEFT JOIN hierarchy h ON h.codigo = replace(replace(o.subclasse, '-', ''), '/', '')
    WHERE o.subclasse IS NOT NULL
)
SELECT l.source_file, l.line_no, t.descricao AS tipo_descricao, oc.titulo AS cbo,
       m.nome_mun AS nome_municipio, l.subclasse, s.secao, s.secao_nome
FROM ledger l
LEFT JOIN movement_types t ON t.codigo = l.tipomovimentacao
LEFT JOIN occupations oc ON oc.codigo = l.cbo2002ocupacao
LEFT JOIN municipalities m ON m.cdibge6d = l.municipio
LEFT JOIN listings s ON s.code = l.codigo7
"""

BALANCE_SELECT = """
       CAST(SUM(CASE WHEN tipomovimentacao IN (10, 20, 25, 35, 70, 97) THEN w ELSE 0 END) AS BIGINT) AS admissoes,
       CAST(SUM(CASE WHEN tipomovimentacao IN (31, 32, 33, 40, 43, 45, 50, 60, 80, 90, 98, 99) THEN w ELSE 0 END) AS BIGINT) AS desligamentos,
       CAST(COALESCE(SUM(saldomovimentacao), 0) AS BIGINT) AS saldo
"""

MONTHLY_BALANCE_CTE = LEDGER_CTE + """
, names AS (
    SELECT cdibge6d, min(nome_mun) AS nome_municipio FROM municipalities
    WHERE cdibge6d IS NOT NULL GROUP BY cdibge6d
), monthly AS (
    SELECT b.*, n.nome_municipio FROM (
        SELECT competenciamov, municipio, """ + BALANCE_SELECT + """, COUNT(*) AS linhas
        FROM ledger GROUP BY competenciamov, municipio
    ) b LEFT JOIN names n ON n.cdibge6d = b.municipio
)
"""

NET_BALANCE_BY_MONTH_MUNICIPALITY_SQL = MONTHLY_BALANCE_CTE + """
SELECT competenciamov, municipio, nome_municipio, admissoes, desligamentos, saldo, linhas FROM monthly
"""

NET_BALANCE_BY_REGION_MONTH_SQL = LEDGER_CTE + """
, pairs AS (
    SELECT DISTINCT cdibge6d, regiao_turistica FROM municipalities
    WHERE cdibge6d IS NOT NULL AND regiao_turistica IS NOT NULL
)
SELECT p.regiao_turistica, l.competenciamov, """ + BALANCE_SELECT + """
FROM ledger l JOIN pairs p ON p.cdibge6d = l.municipio
GROUP BY p.regiao_turistica, l.competenciamov
"""

TAG_ACTIVITY_SQL = r"""
WITH codes AS (
    SELECT subclasse, COUNT(*) AS linhas,
           CASE WHEN length(subclasse) < 7 THEN lpad(subclasse, 7, '0') ELSE subclasse END AS codigo7
    FROM movements WHERE subclasse IS NOT NULL GROUP BY subclasse
)""" + TAXONOMY_CTE + """
SELECT c.subclasse, c.codigo7, COALESCE(t7.atividade, t5.atividade) AS atividade,
       COALESCE(t7.atividade, t5.atividade) IS NOT NULL AS turismo, c.linhas
FROM codes c
LEFT JOIN tax t7 ON t7.codigo_cnae = c.codigo7
LEFT JOIN tax t5 ON t5.codigo_cnae = substr(c.codigo7, 1, 5)
"""

TOURISM_LEDGER_CTE = LEDGER_CTE + TAXONOMY_CTE + """
, tledger AS (
    SELECT l.*, COALESCE(t7.atividade, t5.atividade) AS atividade
    FROM ledger l
    LEFT JOIN tax t7 ON t7.codigo_cnae = l.codigo7
    LEFT JOIN tax t5 ON t5.codigo_cnae = substr(l.codigo7, 1, 5)
)
"""

TOURISM_JOBS_BY_ACTIVITY_MONTH_SQL = TOURISM_LEDGER_CTE + """
SELECT atividade, competenciamov, """ + BALANCE_SELECT + """
FROM tledger WHERE atividade IS NOT NULL GROUP BY atividade, competenciamov
"""

TOURISM_JOBS_BY_REGION_MONTH_SQL = TOURISM_LEDGER_CTE + """
, pairs AS (
    SELECT DISTINCT cdibge6d, regiao_turistica FROM municipalities
    WHERE cdibge6d IS NOT NULL AND regiao_turistica IS NOT NULL
)
SELECT p.regiao_turistica, l.atividade, l.competenciamov, """ + BALANCE_SELECT + """
FROM tledger l JOIN pairs p ON p.cdibge6d = l.municipio
WHERE l.atividade IS NOT NULL
GROUP BY p.regiao_turistica, l.atividade, l.competenciamov
"""

BALANCE_BY_SECTION_MONTH_SQL = LEDGER_CTE + HIERARCHY_CTE + """
SELECT h.secao, max(h.secao_nome) AS secao_nome, l.competenciamov,
       CAST(SUM(l.w) AS BIGINT) AS vinculos, CAST(COALESCE(SUM(l.saldomovimentacao), 0) AS BIGINT) AS saldo
FROM ledger l LEFT JOIN hierarchy h ON h.codigo = l.codigo7
GROUP BY h.secao, l.competenciamov
"""

RUNNING_EMPLOYMENT_BALANCE_SQL = MONTHLY_BALANCE_CTE + """
SELECT municipio, competenciamov, saldo,
       CAST(SUM(saldo) OVER (PARTITION BY municipio ORDER BY competenciamov
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS acumulado
FROM monthly
"""

BALANCE_MONTH_OVER_MONTH_SQL = MONTHLY_BALANCE_CTE + """
, indexed AS (
    SELECT municipio, competenciamov, saldo,
           (competenciamov // 100) * 12 + competenciamov % 100 AS idx
    FROM monthly
)
SELECT a.municipio, a.competenciamov, a.saldo, p.saldo AS anterior, a.saldo - p.saldo AS variacao,
       y.saldo AS ano_anterior
FROM indexed a
LEFT JOIN indexed p ON p.municipio IS NOT DISTINCT FROM a.municipio AND p.idx = a.idx - 1
LEFT JOIN indexed y ON y.municipio IS NOT DISTINCT FROM a.municipio AND y.idx = a.idx - 12
"""

TOP_MUNICIPALITIES_BY_BALANCE_SQL = MONTHLY_BALANCE_CTE + """
, ranked AS (
    SELECT competenciamov, municipio, nome_municipio, saldo,
           row_number() OVER (PARTITION BY competenciamov ORDER BY saldo DESC, municipio) AS top_pos,
           row_number() OVER (PARTITION BY competenciamov ORDER BY saldo ASC, municipio) AS bottom_pos
    FROM monthly WHERE municipio IS NOT NULL
)
SELECT competenciamov, 'maior' AS lado, CAST(top_pos AS INTEGER) AS posicao, municipio, nome_municipio, saldo
FROM ranked WHERE top_pos <= 20
UNION ALL
SELECT competenciamov, 'menor' AS lado, CAST(bottom_pos AS INTEGER) AS posicao, municipio, nome_municipio, saldo
FROM ranked WHERE bottom_pos <= 20
"""

LATE_DECLARATIONS_BY_MONTH_SQL = LEDGER_CTE + """
, gaps AS (
    SELECT *, TRY_CAST(regexp_extract(fname, '(MOV|FOR|EXC)([0-9]{6})', 2) AS INTEGER) AS fmonth
    FROM ledger
)
SELECT competenciamov,
       COUNT(*) FILTER (WHERE tipo = 'MOV') AS no_prazo,
       COUNT(*) FILTER (WHERE tipo = 'FOR') AS fora_do_prazo,
       COUNT(*) FILTER (WHERE tipo = 'EXC') AS exclusoes,
       AVG(((fmonth // 100) * 12 + fmonth % 100) - ((competenciamov // 100) * 12 + competenciamov % 100))
           FILTER (WHERE tipo = 'FOR') AS atraso_medio,
       CAST(MAX(((fmonth // 100) * 12 + fmonth % 100) - ((competenciamov // 100) * 12 + competenciamov % 100))
           FILTER (WHERE tipo = 'FOR') AS INTEGER) AS atraso_maximo
FROM gaps GROUP BY competenciamov
"""

EXCLUDED_MOVEMENT_MATCHES_SQL = LEDGER_CTE + """
SELECT e.source_file, e.line_no, e.competenciamov,
       COUNT(o.line_no) AS originais, COUNT(o.line_no) >= 1 AS casada
FROM lines e
LEFT JOIN lines o ON o.tipo IN ('MOV', 'FOR')
    AND o.competenciamov IS NOT DISTINCT FROM e.competenciamov AND o.uf IS NOT DISTINCT FROM e.uf
    AND o.municipio IS NOT DISTINCT FROM e.municipio AND o.subclasse IS NOT DISTINCT FROM e.subclasse
    AND o.saldomovimentacao IS NOT DISTINCT FROM e.saldomovimentacao
    AND o.categoria IS NOT DISTINCT FROM e.categoria AND o.cbo2002ocupacao IS NOT DISTINCT FROM e.cbo2002ocupacao
    AND o.graudeinstrucao IS NOT DISTINCT FROM e.graudeinstrucao AND o.idade IS NOT DISTINCT FROM e.idade
    AND o.horascontratuais IS NOT DISTINCT FROM e.horascontratuais AND o.racacor IS NOT DISTINCT FROM e.racacor
    AND o.sexo IS NOT DISTINCT FROM e.sexo AND o.tipoestabelecimento IS NOT DISTINCT FROM e.tipoestabelecimento
    AND o.tipomovimentacao IS NOT DISTINCT FROM e.tipomovimentacao
    AND o.tipodedeficiencia IS NOT DISTINCT FROM e.tipodedeficiencia
    AND o.indtrabintermitente IS NOT DISTINCT FROM e.indtrabintermitente
    AND o.indtrabparcial IS NOT DISTINCT FROM e.indtrabparcial AND o.salario IS NOT DISTINCT FROM e.salario
    AND o.indicadoraprendiz IS NOT DISTINCT FROM e.indicadoraprendiz
    AND o.tamestabjan IS NOT DISTINCT FROM e.tamestabjan
    AND o.origemdainformacao IS NOT DISTINCT FROM e.origemdainformacao
    AND o.indicadordeforadoprazo IS NOT DISTINCT FROM e.indicadordeforadoprazo
WHERE e.tipo = 'EXC'
GROUP BY e.source_file, e.line_no, e.competenciamov
"""

REPEATED_LINES_SQL = """
SELECT source_file, line_no, COUNT(*) AS copias,
       COUNT(DISTINCT (competenciamov, uf, municipio, subclasse, saldomovimentacao, categoria,
             cbo2002ocupacao, graudeinstrucao, idade, horascontratuais, racacor, sexo,
             tipoestabelecimento, tipomovimentacao, tipodedeficiencia, indtrabintermitente,
             indtrabparcial, salario, indicadoraprendiz, tamestabjan, origemdainformacao,
             indicadordeforadoprazo)) = 1 AS identicas
FROM movements GROUP BY source_file, line_no HAVING COUNT(*) >= 2
"""

ADMISSIONS_BY_AGE_SEX_SQL = LEDGER_CTE + """
, aged AS (
    SELECT *, CASE WHEN regexp_full_match(trim(idade), '[+-]?[0-9]+') THEN TRY_CAST(trim(idade) AS INTEGER) END AS age
    FROM ledger
)
SELECT competenciamov,
       CASE WHEN age > 0 AND age <= 17 THEN '1-Até 17 anos'
            WHEN age > 17 AND age <= 24 THEN '2-De 18 a 24 anos'
            WHEN age > 24 AND age <= 29 THEN '3-De 25 a 29 anos'
            WHEN age > 29 AND age <= 39 THEN '4-De 30 a 39 anos'
            WHEN age > 39 AND age <= 49 THEN '5-De 40 a 49 anos'
            WHEN age > 49 AND age <= 64 THEN '6-De 50 a 64 anos'
            WHEN age > 64 AND age <= 1000 THEN '7-De 65 anos ou mais' END AS faixa_idade,
       sexo, """ + BALANCE_SELECT + """
FROM aged GROUP BY ALL
"""

DISMISSAL_REASON_SHARE_SQL = LEDGER_CTE + """
, counts AS (
    SELECT competenciamov, uf, tipomovimentacao, COUNT(*) AS linhas FROM ledger
    WHERE tipo IN ('MOV', 'FOR') AND tipomovimentacao IN (31, 32, 33, 40, 43, 45, 50, 60, 80, 90, 98, 99)
    GROUP BY competenciamov, uf, tipomovimentacao
), descr AS (
    SELECT codigo, min(descricao) AS descricao FROM movement_types WHERE codigo IS NOT NULL GROUP BY codigo
)
SELECT c.competenciamov, c.uf, c.tipomovimentacao, d.descricao, c.linhas,
       c.linhas / SUM(c.linhas) OVER (PARTITION BY c.competenciamov, c.uf) AS participacao
FROM counts c LEFT JOIN descr d ON d.codigo = c.tipomovimentacao
"""

EXCLUSION_RATE_BY_MUNICIPALITY_SQL = LEDGER_CTE + """
SELECT municipio, ano,
       COUNT(*) FILTER (WHERE tipo <> 'EXC') AS declaradas,
       COUNT(*) FILTER (WHERE tipo = 'EXC') AS excluidas,
       CASE WHEN COUNT(*) FILTER (WHERE tipo <> 'EXC') > 0
            THEN COUNT(*) FILTER (WHERE tipo = 'EXC') / COUNT(*) FILTER (WHERE tipo <> 'EXC') END AS taxa
FROM ledger GROUP BY municipio, ano
"""

BALANCE_BY_ESTABLISHMENT_SIZE_SQL = LEDGER_CTE + """
SELECT tamestabjan, classe_mov AS movimentacao, ano, CAST(SUM(w) AS BIGINT) AS vinculos,
       CAST(COALESCE(SUM(saldomovimentacao), 0) AS BIGINT) AS saldo
FROM ledger GROUP BY tamestabjan, classe_mov, ano
"""

TOURISM_SHARE_OF_HIRING_SQL = TOURISM_LEDGER_CTE + """
SELECT municipio, ano, CAST(SUM(w) AS BIGINT) AS admissoes,
       CAST(COALESCE(SUM(w) FILTER (WHERE atividade IS NOT NULL), 0) AS BIGINT) AS turismo,
       CASE WHEN SUM(w) <> 0 THEN COALESCE(SUM(w) FILTER (WHERE atividade IS NOT NULL), 0) / SUM(w) END AS participacao
FROM tledger WHERE classe_mov = 'Admissões' GROUP BY municipio, ano
"""

TOP_ACTIVITIES_BY_HIRING_MONTH_SQL = LEDGER_CTE + HIERARCHY_CTE + """
, per_code AS (
    SELECT competenciamov, codigo7, CAST(SUM(w) AS BIGINT) AS admissoes FROM ledger
    WHERE classe_mov = 'Admissões' GROUP BY competenciamov, codigo7
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY competenciamov ORDER BY admissoes DESC, codigo7 NULLS LAST) AS posicao
    FROM per_code
)
SELECT r.competenciamov, CAST(r.posicao AS INTEGER) AS posicao, r.codigo7, h.denominacao, r.admissoes
FROM ranked r LEFT JOIN hierarchy h ON h.codigo = r.codigo7 WHERE r.posicao <= 20
"""

TOP_HIRING_OCCUPATIONS_BY_MUNICIPALITY_SQL = LEDGER_CTE + """
, per_occ AS (
    SELECT municipio, ano, cbo2002ocupacao, CAST(SUM(w) AS BIGINT) AS admissoes FROM ledger
    WHERE classe_mov = 'Admissões' AND municipio IS NOT NULL AND cbo2002ocupacao IS NOT NULL
    GROUP BY municipio, ano, cbo2002ocupacao
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY municipio, ano ORDER BY admissoes DESC, cbo2002ocupacao) AS posicao
    FROM per_occ
), titles AS (
    SELECT codigo, min(titulo) AS titulo FROM occupations GROUP BY codigo
)
SELECT r.municipio, r.ano, CAST(r.posicao AS INTEGER) AS posicao, r.cbo2002ocupacao, t.titulo, r.admissoes
FROM ranked r LEFT JOIN titles t ON t.codigo = r.cbo2002ocupacao WHERE r.posicao <= 10
"""

PAY_MEDIAN_BY_OCCUPATION_SQL = LEDGER_CTE + """
SELECT cbo2002ocupacao, ano, COUNT(*) AS linhas, median(CAST(pay AS DOUBLE)) AS mediana,
       AVG(CAST(pay AS DOUBLE)) AS media
FROM ledger WHERE tipo IN ('MOV', 'FOR') AND classe_mov = 'Admissões' AND pay > 0
GROUP BY cbo2002ocupacao, ano
"""

PAY_BY_TOURISM_ACTIVITY_SQL = TOURISM_LEDGER_CTE + """
SELECT atividade, ano, COUNT(*) AS linhas, AVG(CAST(pay AS DOUBLE)) AS media,
       median(CAST(pay AS DOUBLE)) AS mediana
FROM tledger
WHERE tipo IN ('MOV', 'FOR') AND classe_mov = 'Admissões' AND pay > 0 AND atividade IS NOT NULL
GROUP BY atividade, ano
"""

AVERAGE_PAY_BY_SCHOOLING_SQL = LEDGER_CTE + """
SELECT graudeinstrucao, sexo, ano, COUNT(*) AS linhas, AVG(CAST(pay AS DOUBLE)) AS media,
       CAST(SUM(pay) AS DECIMAL(28, 2)) AS total
FROM ledger WHERE tipo IN ('MOV', 'FOR') AND classe_mov = 'Admissões' AND pay IS NOT NULL
GROUP BY graudeinstrucao, sexo, ano
"""

LEDGER_QUARANTINE_SQL = LEDGER_CTE + """
, checked AS (
    SELECT l.source_file, l.line_no, l.tipo,
           list_filter([
               CASE WHEN d.saldomovimentacao IS NULL OR d.saldomovimentacao NOT IN (1, -1) THEN 'sinal' END,
               CASE WHEN l.classe_mov IS NULL THEN 'tipo' END,
               CASE WHEN l.municipio IS NULL OR l.municipio NOT IN (SELECT cdibge6d FROM municipalities WHERE cdibge6d IS NOT NULL) THEN 'municipio' END,
               CASE WHEN NOT COALESCE(regexp_full_match(trim(l.idade), '[+-]?[0-9]+')
                                      AND TRY_CAST(trim(l.idade) AS INTEGER) BETWEEN 10 AND 100, FALSE) THEN 'idade' END,
               CASE WHEN NOT COALESCE(TRY_CAST(replace(l.horascontratuais, ',', '.') AS DOUBLE) BETWEEN 0 AND 80, FALSE) THEN 'horas' END,
               CASE WHEN TRY_CAST(replace(l.salario, ',', '.') AS DOUBLE) IS NULL
                         OR isnan(TRY_CAST(replace(l.salario, ',', '.') AS DOUBLE)) THEN 'salario' END
           ], lambda x: x IS NOT NULL) AS motivos
    FROM ledger l JOIN lines d ON d.source_file = l.source_file AND d.line_no = l.line_no
)
SELECT source_file, line_no, tipo, motivos FROM checked WHERE len(motivos) > 0
"""

DIMENSION_KEY_CHECK_SQL = """
WITH keys AS (
    SELECT 'municipalities.cdibge6d' AS chave, cdibge6d AS valor FROM municipalities
    UNION ALL SELECT 'municipalities.codibge', codibge FROM municipalities
    UNION ALL SELECT 'municipalities.nome_mun', nome_mun FROM municipalities WHERE uf = 52
    UNION ALL SELECT 'occupations.codigo', codigo FROM occupations
    UNION ALL SELECT 'movement_types.codigo', CAST(codigo AS VARCHAR) FROM movement_types
    UNION ALL SELECT 'tourism_activities.codigo_cnae', codigo_cnae FROM tourism_activities
    UNION ALL SELECT 'activity_outline.subclasse', replace(replace(subclasse, '-', ''), '/', '')
              FROM activity_outline WHERE subclasse IS NOT NULL
)
SELECT chave, valor, CASE WHEN valor IS NULL THEN 'nulo' ELSE 'repetido' END AS problema, COUNT(*) AS linhas
FROM keys GROUP BY chave, valor HAVING valor IS NULL OR COUNT(*) >= 2
"""

MOVEMENT_BALANCE_STREAM_SQL = MONTHLY_BALANCE_CTE + """
SELECT competenciamov, municipio, admissoes, desligamentos, saldo, linhas FROM monthly
"""

LEDGER_COMPACT_SQL = LEDGER_CTE + """
SELECT source_file, line_no, tipo, competenciamov, municipio, saldomovimentacao, tipomovimentacao FROM ledger
"""

MOVEMENT_COLUMN_PROFILE_SQL = """
WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR FROM movements
), cells AS (
    SELECT coluna, valor FROM texts UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
), pairs AS (
    SELECT coluna, valor, COUNT(*) AS n FROM cells GROUP BY coluna, valor
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY coluna ORDER BY n DESC, valor) AS r FROM pairs WHERE valor IS NOT NULL
)
SELECT p.coluna, CAST(SUM(p.n) AS BIGINT) AS linhas,
       CAST(COALESCE(SUM(p.n) FILTER (WHERE p.valor IS NULL), 0) AS BIGINT) AS nulos,
       COUNT(p.valor) AS distintos,
       max(r.valor) AS mais_frequente, CAST(COALESCE(max(r.n), 0) AS BIGINT) AS frequencia
FROM pairs p LEFT JOIN ranked r ON r.coluna = p.coluna AND r.r = 1
GROUP BY p.coluna
"""

BALANCE_BY_OCCUPATION_FAMILY_MONTH_SQL = LEDGER_CTE + """
SELECT substr(l.cbo2002ocupacao, 1, 4) AS familia, l.competenciamov,
""" + BALANCE_SELECT + """,
       COUNT(DISTINCT o.codigo) AS ocupacoes_listadas
FROM ledger l
LEFT JOIN (SELECT DISTINCT codigo FROM occupations WHERE codigo IS NOT NULL) o ON o.codigo = l.cbo2002ocupacao
GROUP BY 1, 2
"""
