"""Job indicators for the dashboard that look past one month: all filter combinations, the usual season,
and months whose late declarations are still to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from observa import domain
from observa.functions import band, file_month, whole_number
from observa.operators.relational import bounded_broadcast
from observa.plans.classification import with_tourism_activity
from observa.plans.labor import balance_measures, region_pairs

#: The dashboard's filters, in the order in which ``filtros`` names them.
FILTERS = ("regiao_turistica", "atividade", "sexo", "faixa_idade", "graudeinstrucao")
_COUNTS = ("admissoes", "desligamentos", "saldo")


def _months(month: Column) -> Column:
    """Months since year 0 of a ``yyyyMM`` number."""
    return (F.floor(month / 100) * 12 + month % 100 - 1).cast("int")


def tourism_jobs_cube(ledger: DataFrame, municipalities: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Tourism job balance per month for every choice of filters, ``filtros``, and their values.

    A filter that is not chosen is null and covers all lines; in a chosen one, null is a value. Lines are
    counted per combination of codes before any lookup. A municipality in several regions counts in each
    where the region is chosen and once where it is not, so these two halves are summed apart.
    """
    keys = ["competenciamov", "municipio", "subclasse", "sexo", "faixa_idade", "graudeinstrucao"]
    counted = ledger.withColumn("faixa_idade", band(whole_number("idade"), domain.AGE_BANDS)).groupBy(*keys).agg(*balance_measures())
    tagged = with_tourism_activity(counted, "subclasse", taxonomy).where("atividade is not null")
    pairs = region_pairs(municipalities).withColumnRenamed("cdibge6d", "municipio")
    listed = tagged.join(bounded_broadcast(pairs.select("municipio").distinct()), "municipio", "left_semi")

    def sums(lines: DataFrame, always: list[str]) -> DataFrame:
        others = [f for f in FILTERS if f != "regiao_turistica"]
        chosen = F.filter(F.array(*[F.when(F.grouping(f) == 0, F.lit(f)) for f in others]), lambda f: f.isNotNull())
        fixed = ["competenciamov", *always]
        sets = [[*fixed, *(f for k, f in enumerate(others) if n >> k & 1)] for n in range(1 << len(others))]
        names = F.concat_ws(",", *[F.lit(a) for a in always], chosen).alias("filtros")
        return lines.groupingSets(sets, *fixed, *others).agg(names, *[F.sum(c).cast("long").alias(c) for c in _COUNTS])

    by_region = sums(tagged.join(bounded_broadcast(pairs), "municipio"), ["regiao_turistica"])
    overall = sums(listed, []).withColumn("regiao_turistica", F.lit(None).cast("string"))
    return by_region.unionByName(overall).select("competenciamov", "filtros", *FILTERS, *_COUNTS)


def seasonally_adjusted(by_region: DataFrame) -> DataFrame:
    """Monthly balance per tourist region with its trend, its usual season and what is left without it.

    The trend is the average over twelve months around a month, the two outermost at half weight. The
    season is a calendar month's average distance from the trend, less that of the whole year.
    """
    monthly = by_region.groupBy("regiao_turistica", _months(F.col("competenciamov")).alias("n")).agg(F.sum("saldo").alias("saldo"))
    # A few hundred months of a few dozen regions from here on.
    every = Window.partitionBy()
    span = monthly.select("regiao_turistica", F.min("n").over(every).alias("first"), F.max("n").over(every).alias("last")).distinct()
    grid = span.select("regiao_turistica", F.explode(F.sequence("first", "last")).alias("n"))
    order = Window.partitionBy("regiao_turistica").orderBy("n")
    inner, outer = F.sum("saldo").over(order.rowsBetween(-5, 5)), F.sum("saldo").over(order.rowsBetween(-6, 6))
    trend = F.when(F.count("*").over(order.rowsBetween(-6, 6)) == 13, (inner + outer) / 2 / 12)
    filled = (
        grid.join(monthly, ["regiao_turistica", "n"], "left").withColumn("saldo", F.coalesce("saldo", F.lit(0)).cast("long"))
        .withColumn("tendencia", trend).withColumn("month", F.col("n") % 12)
    )
    region = Window.partitionBy("regiao_turistica")
    means = filled.groupBy("regiao_turistica", "month").agg(F.avg(F.col("saldo") - F.col("tendencia")).alias("mean"))
    season = means.select("regiao_turistica", "month", F.when(F.count("mean").over(region) == 12, F.col("mean") - F.avg("mean").over(region)).alias("sazonal"))
    return filled.join(season, ["regiao_turistica", "month"]).select(
        "regiao_turistica", (F.floor(F.col("n") / 12) * 100 + F.col("month") + 1).cast("int").alias("competenciamov"), "saldo", "tendencia", "sazonal",
        (F.col("saldo") - F.col("sazonal")).alias("ajustado"),
    )


def final_balance_estimate(ledger: DataFrame) -> DataFrame:
    """Hirings and dismissals per state and month as they will stand once late lines have arrived.

    From months that are old enough, ``growth`` tells how much counts still grow in the k-th month after
    the movement. A younger month grows by all steps that it has not seen yet, up to twelve.
    """
    month = _months(F.col("competenciamov"))
    delay = F.least(F.greatest(_months(F.col("arquivo")) - month, F.lit(0)), F.lit(12))
    counted = (
        ledger.withColumn("arquivo", file_month("source_file")).where("arquivo is not null")
        .groupBy("uf", "competenciamov", delay.alias("delay")).agg(*balance_measures(), F.max("arquivo").alias("latest"))
    )
    # One row per state, month and delay from here on.
    aged = counted.withColumn("age", _months(F.max("latest").over(Window.partitionBy())) - month)
    steps = aged.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(12)))).where("age >= k")

    def grown(count: str) -> Column:
        before, after = (F.sum(F.when(part, F.col(count)).otherwise(0)) for part in (F.col("delay") < F.col("k"), F.col("delay") <= F.col("k")))
        return F.when(before != 0, after / before).otherwise(1.0).alias(count)

    growth = steps.groupBy("k").agg(grown("admissoes"), grown("desligamentos"))
    ahead = growth.withColumn("meses", F.explode(F.sequence(F.lit(0), F.col("k") - 1))).groupBy("meses").agg(
        F.product("admissoes").alias("a"), F.product("desligamentos").alias("d")
    )
    so_far = aged.groupBy("uf", "competenciamov", F.least(F.greatest("age", F.lit(0)), F.lit(12)).alias("meses")).agg(
        F.sum("admissoes").alias("admissoes"), F.sum("desligamentos").alias("desligamentos")
    )
    final = so_far.join(ahead, "meses", "left").withColumns({
        "admissoes_final": F.col("admissoes") * F.coalesce("a", F.lit(1.0)), "desligamentos_final": F.col("desligamentos") * F.coalesce("d", F.lit(1.0)),
    })
    return final.select(
        "uf", "competenciamov", "meses", "admissoes", "desligamentos", "admissoes_final", "desligamentos_final",
        (F.col("admissoes_final") - F.col("desligamentos_final")).alias("saldo_final"),
    )
