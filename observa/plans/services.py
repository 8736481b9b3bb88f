"""Monthly services survey: saved responses of a statistical-series service, aligned and
cleaned into one long table, and the indicators computed from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from observa import domain
from observa.functions import replace_ordered

SERIES_COLUMNS = (
    "response", "row_no", "nivel_codigo", "nivel", "unidade_codigo", "unidade", "valor", "valor_num",
    "local_codigo", "local", "mes_codigo", "mes", "variavel_codigo", "variavel", "indice_codigo", "indice",
)


def services_series(responses: DataFrame) -> DataFrame:
    """State and national responses in one table: the label row of every response dropped,
    short names aligned, values parsed (unavailable marks become null) and labels cleaned."""
    label = replace_ordered(
        "variavel", [*domain.SERVICES_LABEL_REPLACEMENTS, *[(s, "") for s in domain.SERVICES_LABEL_REMOVALS]]
    )
    renamed = responses.filter(F.col("row_no") != 0).withColumnsRenamed(domain.SERVICES_COLUMNS)
    return renamed.withColumns(
        {"valor_num": F.col("valor").try_cast("double"), "variavel": label}
    ).select(*SERIES_COLUMNS)


def services_index_yoy(series: DataFrame) -> DataFrame:
    """Year-over-year growth of the index level per place, index type and month."""
    level = (
        series.filter((F.col("variavel_codigo") == domain.SERVICES_INDEX_VARIABLE) & F.col("valor_num").isNotNull())
        .groupBy("local_codigo", "indice_codigo", "mes_codigo")
        .agg(F.avg("valor_num").alias("valor"))
        .withColumn("_m", F.col("mes_codigo").try_cast("int"))
    )
    w = Window.partitionBy("local_codigo", "indice_codigo").orderBy("_m").rangeBetween(-100, -100)
    prev = F.when(F.col("_m").isNotNull(), F.max("valor").over(w))
    return level.select(
        "local_codigo",
        "indice_codigo",
        "mes_codigo",
        "valor",
        prev.alias("anterior"),
        F.when(prev != 0, F.col("valor") / prev - 1).alias("crescimento"),
    )


def services_state_ranking(series: DataFrame) -> DataFrame:
    """States ranked by the year-over-year variation per month and index, with the nation."""
    yoy = series.filter((F.col("variavel_codigo") == domain.SERVICES_YOY_VARIABLE) & F.col("valor_num").isNotNull())
    states = yoy.filter(F.col("nivel_codigo") == domain.SERVICES_STATE_LEVEL)
    nation = (
        yoy.filter(F.col("nivel_codigo") == domain.SERVICES_NATION_LEVEL)
        .groupBy(F.col("mes_codigo").alias("_mes"), F.col("indice_codigo").alias("_idx"))
        .agg(F.max("valor_num").alias("nacional"))
    )
    w = Window.partitionBy("mes_codigo", "indice_codigo").orderBy(F.col("valor_num").desc())
    ranked = states.withColumn("posicao", F.rank().over(w))
    return ranked.join(
        nation, (ranked.mes_codigo == nation._mes) & (ranked.indice_codigo == nation._idx), "left"
    ).select("mes_codigo", "indice_codigo", "local_codigo", "posicao", F.col("valor_num").alias("valor"), "nacional")


def services_series_gaps(series: DataFrame) -> DataFrame:
    """Values and unavailable values per place, variable and year, with the marks used."""
    return series.groupBy("local_codigo", "variavel_codigo", F.substring("mes_codigo", 1, 4).alias("ano")).agg(
        F.count(F.lit(1)).alias("valores"),
        F.count(F.when(F.col("valor_num").isNull(), 1)).alias("ausentes"),
        F.array_sort(F.collect_set(F.when(F.col("valor_num").isNull(), F.col("valor")))).alias("marcas"),
    )
