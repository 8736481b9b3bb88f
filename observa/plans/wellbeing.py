"""Urban well-being indicators per municipality, with tourist regions and changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from observa.functions import decimal_comma
from observa.operators.relational import bounded_broadcast

INDICATOR_COLUMNS = ("nome_mun", "variavel", "valor", "ano", "codibge", "categoria")


def wellbeing_by_region(indicators: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Indicators with the tourist region of their municipality code (left join, so an
    indicator without a match keeps one row; a municipality in two regions gives two)."""
    dim = bounded_broadcast(
        municipalities.filter(F.col("codibge").isNotNull()).select(F.col("codibge").alias("_code"), "regiao_turistica")
    )
    return indicators.join(dim, indicators.codibge == dim._code, "left").select(*INDICATOR_COLUMNS, "regiao_turistica")


def _number() -> F.Column:
    return decimal_comma("valor", "double")


def wellbeing_region_summary(by_region: DataFrame) -> DataFrame:
    """Mean, minimum and maximum of each indicator per tourist region and year."""
    n = _number()
    return by_region.groupBy("regiao_turistica", "variavel", "ano").agg(
        F.count_distinct(F.when(n.isNotNull(), F.col("codibge"))).alias("municipios"),
        F.avg(n).alias("media"),
        F.min(n).alias("minimo"),
        F.max(n).alias("maximo"),
    )


def wellbeing_change(indicators: DataFrame) -> DataFrame:
    """Change of each municipality's indicator between its first and last surveyed year.

    Values are averaged per year first; the first and last years are then picked with min and
    max over (year, value) pairs, which are partial aggregates.
    """
    yearly = (
        indicators.withColumn("_n", _number())
        .filter(F.col("codibge").isNotNull() & F.col("_n").isNotNull())
        .groupBy("codibge", "variavel", "ano")
        .agg(F.avg("_n").alias("_v"))
    )
    spans = yearly.groupBy("codibge", "variavel").agg(
        F.count(F.lit(1)).alias("_years"),
        F.min(F.struct("ano", "_v")).alias("_first"),
        F.max(F.struct("ano", "_v")).alias("_last"),
    )
    return spans.filter(F.col("_years") >= 2).select(
        "codibge",
        "variavel",
        F.col("_first.ano").alias("ano_inicial"),
        F.col("_last.ano").alias("ano_final"),
        F.col("_first._v").alias("valor_inicial"),
        F.col("_last._v").alias("valor_final"),
        (F.col("_last._v") - F.col("_first._v")).alias("variacao"),
    )
