"""Reference SQL (DuckDB dialect) stating what the provider registry jobs return."""

from observa.plans.labor_sql import LEDGER_CTE, TAXONOMY_CTE

# Unicode white space, as a character class.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _title(expr: str, words: dict[str, str] | None = None) -> str:
    cased = "upper(r[1]) || lower(r[2:])"
    if words:
        cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in words.items())
        cased = f"CASE {cased} {cases} ELSE {cased} END"
    return f"array_to_string(list_transform(regexp_extract_all({expr}, '(\\p{{L}}+|[^\\p{{L}}]+)', 1), lambda r: {cased}), '')"


def _words(expr: str, words: dict[str, str]) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in words.items())
    return (
        f"array_to_string(list_transform(regexp_extract_all({expr}, '([\\p{{L}}\\p{{N}}_]+|[^\\p{{L}}\\p{{N}}_]+)', 1), "
        f"lambda r: CASE r {cases} ELSE r END), '')"
    )


_STEM = r"regexp_replace(regexp_extract(source_file, '([^/\\]*)$', 1), '(?i)\.csv$', '')"
_TRADE = _words(
    f"regexp_replace({_title('nome_fantasia')}, '{_WS}\\p{{Nd}}+', '', 'g')",
    {"E": "e", "Na": "na", "De": "de", "Dos": "dos", "Em": "em", "Da": "da", "Do": "do"},
)
_CATEGORY = _title(_STEM, {"De": "de", "Ao": "ao", "E": "e", "À": "a", "Ou": "ou", "Em": "em", "Mei": "MEI"})

CLEAN_CTE = f"""
WITH rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, row_no) AS rn FROM providers
        WHERE NOT starts_with(regexp_extract(source_file, '([^/\\\\]*)$', 1), '~')
    ) WHERE rn = 1
), clean AS (
    SELECT source_file, row_no,
           CASE WHEN {_STEM} = 'GUIA DE TURISMO - PESSOA FÍSICA' THEN '' ELSE {_TRADE} END AS nome_fantasia,
           situacao_cadastral,
           CASE municipio WHEN 'Bom Jesus' THEN 'Bom Jesus de Goiás'
                          WHEN 'São João D''Aliança' THEN 'São João d''Aliança'
                          WHEN 'Anhangüera' THEN 'Anhanguera'
                          WHEN 'São Luiz do Norte' THEN 'São Luíz do Norte'
                          ELSE municipio END AS municipio,
           CASE WHEN {_STEM} = 'GUIA DE TURISMO - PESSOA FÍSICA' THEN '' ELSE {_title('endereco_completo_comercial')} END AS endereco,
           CASE WHEN {_STEM} = 'GUIA DE TURISMO - PESSOA FÍSICA' THEN '' ELSE telefone_comercial END AS telefone,
           CASE WHEN {_STEM} = 'GUIA DE TURISMO - PESSOA FÍSICA' THEN '' ELSE lower(email_comercial) END AS email,
           CASE WHEN {_STEM} = 'GUIA DE TURISMO - PESSOA FÍSICA' THEN '' ELSE website END AS website,
           {_CATEGORY} AS nome,
           strftime(current_date, '%Y/%m/%d') AS data_atualizacao, 1 AS valor
    FROM rows
), registry AS (
    SELECT c.*, m.regiao_turistica FROM clean c JOIN municipalities m ON m.uf = 52 AND m.nome_mun = c.municipio
)
"""

PROVIDER_REGISTRY_SQL = CLEAN_CTE + "SELECT * FROM registry"

PROVIDER_UNMATCHED_SQL = CLEAN_CTE + """
SELECT source_file, row_no, municipio,
       CASE WHEN municipio IS NULL THEN 'sem_municipio'
            WHEN municipio IN (SELECT nome_mun FROM municipalities WHERE uf <> 52) THEN 'fora_do_estado'
            ELSE 'desconhecido' END AS motivo
FROM clean
WHERE municipio IS NULL OR municipio NOT IN (SELECT nome_mun FROM municipalities WHERE uf = 52)
"""

PROVIDER_COUNTS_BY_REGION_CATEGORY_SQL = CLEAN_CTE + """
SELECT regiao_turistica, nome, situacao_cadastral, CAST(SUM(valor) AS BIGINT) AS prestadores,
       COUNT(DISTINCT municipio) AS municipios
FROM registry GROUP BY regiao_turistica, nome, situacao_cadastral
"""

PROVIDER_DUPLICATE_LISTINGS_SQL = CLEAN_CTE + f"""
, keyed AS (
    SELECT *, regexp_replace(regexp_replace(lower(nome_fantasia), '{_WS}+', ' ', 'g'), '^ | $', '', 'g') AS chave_nome
    FROM registry WHERE nome_fantasia IS NOT NULL AND nome_fantasia <> ''
)
SELECT chave_nome, municipio, COUNT(DISTINCT (source_file, row_no)) AS listagens,
       list_sort(list_distinct(list(nome))) AS categorias
FROM keyed GROUP BY chave_nome, municipio HAVING COUNT(DISTINCT (source_file, row_no)) >= 2
"""

PROVIDER_STATUS_BY_CATEGORY_SQL = CLEAN_CTE + f"""
, counted AS (
    SELECT {_STEM} AS categoria, situacao_cadastral, COUNT(*) AS prestadores FROM rows GROUP BY 1, 2
)
SELECT categoria, situacao_cadastral, prestadores,
       prestadores / SUM(prestadores) OVER (PARTITION BY categoria) AS participacao
FROM counted
"""

PROVIDERS_AND_JOBS_BY_MUNICIPALITY_SQL = (
    LEDGER_CTE
    + TAXONOMY_CTE
    + CLEAN_CTE.replace("WITH rows AS", ", rows AS", 1)
    + """
, codes AS (
    SELECT cdibge6d, min(nome_mun) AS nome_mun FROM municipalities
    WHERE uf = 52 AND cdibge6d IS NOT NULL GROUP BY cdibge6d
), provs AS (
    SELECT m.cdibge6d, COUNT(DISTINCT (r.source_file, r.row_no)) AS prestadores
    FROM registry r JOIN municipalities m ON m.uf = 52 AND m.cdibge6d IS NOT NULL AND m.nome_mun = r.municipio
    GROUP BY m.cdibge6d
), jobs AS (
    SELECT l.municipio, SUM(l.saldomovimentacao) AS saldo
    FROM ledger l
    LEFT JOIN tax t7 ON t7.codigo_cnae = l.codigo7
    LEFT JOIN tax t5 ON t5.codigo_cnae = substr(l.codigo7, 1, 5)
    WHERE COALESCE(t7.atividade, t5.atividade) IS NOT NULL
    GROUP BY l.municipio
)
SELECT c.cdibge6d, c.nome_mun, CAST(COALESCE(p.prestadores, 0) AS BIGINT) AS prestadores,
       CAST(COALESCE(j.saldo, 0) AS BIGINT) AS saldo_turismo
FROM codes c LEFT JOIN provs p ON p.cdibge6d = c.cdibge6d LEFT JOIN jobs j ON j.municipio = c.cdibge6d
"""
)
