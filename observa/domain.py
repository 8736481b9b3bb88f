"""Domain data: code sets, display dictionaries, bin edges and name aliases.

These values are part of the published dashboard layout, so they are kept here as plain data and
read by the column functions in ``observa.functions``.
"""

from __future__ import annotations

# Movement type codes that count as a hiring and as a dismissal.
ADMISSION_CODES = (10, 20, 25, 35, 70, 97)
DISMISSAL_CODES = (31, 32, 33, 40, 43, 45, 50, 60, 80, 90, 98, 99)
ADMISSION_LABEL = "Admissões"
DISMISSAL_LABEL = "Desligamentos"

# Tokens in a movement file name: on time, late, and exclusion (a retraction of an earlier line).
TAG_ON_TIME = "MOV"
TAG_LATE = "FOR"
TAG_EXCLUSION = "EXC"
MOVEMENT_TAGS = (TAG_ON_TIME, TAG_LATE, TAG_EXCLUSION)

# Age bands: right-closed intervals (lower, upper] with their display labels.
AGE_BANDS = (
    (0, 17, "1-Até 17 anos"),
    (17, 24, "2-De 18 a 24 anos"),
    (24, 29, "3-De 25 a 29 anos"),
    (29, 39, "4-De 30 a 39 anos"),
    (39, 49, "5-De 40 a 49 anos"),
    (49, 64, "6-De 50 a 64 anos"),
    (64, 1000, "7-De 65 anos ou mais"),
)

# Weekly contracted hours bands: right-closed intervals (lower, upper] with their display labels.
HOURS_BANDS = (
    (-1, 14, "1-Até 14 horas"),
    (14, 39, "2-De 15 a 39 horas"),
    (39, 44, "3-De 40 a 44 horas"),
    (44, 48, "4-De 45 a 48 horas"),
    (48, 1000, "5-De 49 ou mais horas"),
)

# Display dictionaries of the coded movement attributes (code -> label).
SEX_LABELS = {1: "Masculino", 3: "Feminino", 9: "Não Identificado"}
RACE_LABELS = {
    1: "1-Branca", 2: "2-Preta", 3: "3-Parda", 4: "4-Amarela", 5: "5-Indígena",
    6: "6-Não informada", 9: "7-Não Identificado",
}
SCHOOLING_LABELS = {
    1: "1-Analfabeto",
    2: "2-Até 5ª Incompleto",
    3: "3-5ª Completo Fundamental",
    4: "4-6ª a 9ª Fundamental",
    5: "5-Fundamental Completo",
    6: "6-Médio Incompleto",
    7: "7-Médio Completo",
    8: "8-Superior Incompleto",
    9: "10-Superior Completo",
    10: "11-Mestrado",
    11: "12-Doutorado",
    80: "13-Pós-Graduação completa",
    99: "14-Não Identificado",
}
CATEGORY_LABELS = {
    101: "1-Empregado - Geral, inclusive o empregado público da administração direta ou indireta contratado pela CLT",
    102: "2-Empregado - Trabalhador rural por pequeno prazo da Lei 11.718/2008",
    103: "3-Empregado - Aprendiz",
    104: "4-Empregado - Doméstico",
    105: "5-Empregado - Contrato a termo firmado nos termos da Lei 9.601/1998",
    106: "6-Trabalhador temporário - Contrato nos termos da Lei 6.019/1974",
    107: "7-Empregado - Contrato de trabalho Verde e Amarelo - sem acordo para antecipação mensal da multa rescisória do FGTS",
    108: "8-Empregado - Contrato de trabalho Verde e Amarelo - com acordo para antecipação mensal da multa rescisória do FGTS",
    111: "9-Empregado - Contrato de trabalho intermitente",
    999: "10-Não Identificado",
}
ESTABLISHMENT_TYPE_LABELS = {
    1: "1-CNPJ",
    3: "2-CAEPF(Cadastro de Atividade Econômica de Pessoa Física)",
    4: "3-CNO(Cadastro Nacional de Obra)",
    5: "4-CEI(CAGED)",
    9: "5-Não Identificado",
}
DISABILITY_LABELS = {
    0: "1-Não Deficiente",
    1: "2-Física",
    2: "3-Auditiva",
    3: "4-Visual",
    4: "5-Intelectual (Mental)",
    5: "6-Múltipla",
    6: "7-Reabilitado",
    9: "8-Não Identificado",
}
SIZE_BAND_LABELS = {
    1: "1-Zero",
    2: "2-De 1 a 4",
    3: "3-De 5 a 9",
    4: "4-De 10 a 19",
    5: "5-De 20 a 49",
    6: "6-De 50 a 99",
    7: "7-De 100 a 249",
    8: "8-De 250 a 499",
    9: "9-De 500 a 999",
    10: "10-1000 ou Mais",
    99: "11-Ignorado",
    98: "12-Inválido",
    97: "13-Não se Aplica",
    90: "14-Não Identificado",
}
YES_NO_UNKNOWN_LABELS = {0: "Não", 1: "Sim", 9: "Não Identificado"}
YES_NO_LABELS = {0: "Não", 1: "Sim"}
ORIGIN_LABELS = {1: "1-eSocial", 2: "2-CAGED", 3: "3-EmpregadoWEB"}

# Home state of the dashboard: IBGE state code and letter code.
HOME_STATE_CODE = 52
HOME_STATE_LETTERS = "GO"

# Registry municipality spellings repaired before matching (whole value).
REGISTRY_MUNICIPALITY_ALIASES = {
    "Bom Jesus": "Bom Jesus de Goiás",
    "São João D'Aliança": "São João d'Aliança",
    "Anhangüera": "Anhanguera",
    "São Luiz do Norte": "São Luíz do Norte",
}
# Tax-sheet municipality spelling repaired before matching (whole value).
REVENUE_MUNICIPALITY_ALIASES = {"BOM JESUS": "BOM JESUS DE GOIAS"}

# Portuguese particles lower-cased in trade names, in the order they are applied.
TRADE_NAME_PARTICLES = ("E", "Na", "De", "Dos", "Em", "Da", "Do")
# Rules applied to provider category names, in order: (whole word, replacement).
CATEGORY_NAME_RULES = (
    ("De", "de"), ("Ao", "ao"), ("E", "e"), ("À", "a"), ("Ou", "ou"), ("Em", "em"), ("Mei", "MEI"),
)
# Provider category whose rows carry no business contact data.
TOUR_GUIDE_CATEGORY = "GUIA DE TURISMO - PESSOA FÍSICA"

# Accented capitals folded to ASCII when matching upper-case municipality names.
ACCENTED_CAPITALS = "ÁÂÃÀÉÊÍÓÔÕÚÜÇ"
ASCII_CAPITALS = "AAAAEEIOOOUUC"

# Labels of report noise: total rows and columns, and the repeated header of the activity report.
TOTAL_LABEL = "Soma:"
ACTIVITY_REPORT_HEADER = "Subclasse Atual - Código"

# Services survey: literal label repairs applied in order, then substrings removed in order.
SERVICES_LABEL_REPLACEMENTS = (("mês/mês", "mês a mês"), ("mês/mesmo", "mês a mesmo"))
SERVICES_LABEL_REMOVALS = (" (M/M-12)", " (M/M-1)", "PMS - ")
# Services survey value texts that mean "unavailable".
SERVICES_MISSING_MARKS = ("...", "-", "X")
# Short column names of a saved services response and their aligned names.
SERVICES_COLUMNS = {
    "nc": "nivel_codigo", "nn": "nivel", "mc": "unidade_codigo", "mn": "unidade", "v": "valor",
    "d1c": "local_codigo", "d1n": "local", "d2c": "mes_codigo", "d2n": "mes",
    "d3c": "variavel_codigo", "d3n": "variavel", "d4c": "indice_codigo", "d4n": "indice",
}
# Services variables: index level and year-over-year variation; territorial levels.
SERVICES_INDEX_VARIABLE = "11623"
SERVICES_YOY_VARIABLE = "11625"
SERVICES_STATE_LEVEL = "3"
SERVICES_NATION_LEVEL = "1"

# Taxes of the revenue sheet, in display order.
REVENUE_TAXES = ("ICMS", "IPVA", "ITCD", "TAXAS", "OUTRAS RECEITAS")
