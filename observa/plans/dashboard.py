"""The dashboard's files: which job fills each, and the headers that the dashboard expects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_code(**names: str) -> dict[str, str]:
    """Headers of columns that follow their code column."""
    return {column: header for name, text in names.items() for column, header in ((f"{name}_codigo", f"{text} (Código)"), (name, text))}


#: File name -> headers by column, in order. Columns that are not listed are left out.
FILES: dict[str, dict[str, str]] = {
    "cadastur.csv": {
        "nome_fantasia": "Nome Fantasia", "situacao_cadastral": "Situação Cadastral", "municipio": "Município",
        "endereco": "Endereço Completo Comercial", "telefone": "Telefone Comercial", "email": "E-mail Comercial",
        "website": "Website", "nome": "Nome", "data_atualizacao": "Data da atualização", "valor": "Valor",
        "regiao_turistica": "Regiao_Turistica",
    },
    "cnae.csv": {
        "cod_subclasse": "Cód Subclasse Atual", "subclasse": "Subclasse Atual", "valor_total": "Valor Total",
        "qtd_contribuintes": "Qtd Contribuintes", "data": "Data", "atividade": "Atividade",
    },
    "icms.csv": {
        "municipio": "Município", "ano_mes": "Ano-Mês", "valor": "Valor", "codibge": "CODIBGE", "cdibge6d": "CDIBGE6D",
        "nome_mun": "Nome_Mun", "regiao_turistica": "Regiao_Turistica",
    },
    "imposto.csv": {
        "periodo": "", "icms": "ICMS", "ipva": "IPVA", "itcd": "ITCD", "taxas": "TAXAS", "outras_receitas": "OUTRAS RECEITAS",
    },
    "ibeu_go.csv": {
        "nome_mun": "Nome_Mun", "variavel": "Variável", "valor": "Valor", "ano": "Ano", "codibge": "CODIBGE",
        "categoria": "Categoria", "regiao_turistica": "Regiao_Turistica",
    },
    "pms.csv": {
        **_with_code(nivel="Nível Territorial", unidade="Unidade de Medida"), "valor": "Valor",
        **_with_code(local="Brasil e Unidade da Federação", mes="Mês", variavel="Variável", indice="Tipos de índice"),
    },
}


def column_fill(rows: DataFrame, file: str) -> DataFrame:
    """``arquivo, posicao, coluna, linhas, preenchidas``: per column, rows and rows with a value."""
    headers = FILES[file]
    filled = [F.count(F.when(F.col(c).cast("string") != "", 1)).alias(c) for c in headers]
    columns = F.array(*[
        F.struct(F.lit(k).alias("posicao"), F.lit(text).alias("coluna"), "linhas", F.col(c).alias("preenchidas"))
        for k, (c, text) in enumerate(headers.items(), 1)
    ])
    # "linhas" is no column of any file.
    return rows.agg(F.count("*").alias("linhas"), *filled).select(F.lit(file).alias("arquivo"), F.inline(columns))
