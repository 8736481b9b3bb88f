"""Relational operators: checked broadcast lookups, task counts by size, first row per key, exact medians, top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000

# Rows that one task may sort: a few hundred MB of wide rows.
ROWS_PER_TASK = 250_000


def tasks_for(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks to deal ``rows`` to, so that each one's share stays the same as the rows grow.

    Left to itself, adaptive execution joins partitions by their compressed size, which says little about
    the memory that sorting them takes. Counting costs little where rows come straight from Parquet.
    """
    return max(-(-rows.count() // rows_per_task), rows.sparkSession.sparkContext.defaultParallelism)


_SMALL_SIDES: dict[tuple[str, int, int], bool] = {}


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a lookup side for broadcast only when its row count is proven to be small.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned as it is, so the
    join falls back to a shuffle join (which adaptive execution may still convert at run time).
    The verdict is remembered per application and logical plan, so jobs sharing a dimension
    check it once.
    """
    key = (dim.sparkSession.sparkContext.applicationId, dim.semanticHash(), max_rows)
    small = _SMALL_SIDES.get(key)
    if small is None:
        small = dim.limit(max_rows + 1).count() <= max_rows
        _SMALL_SIDES[key] = small
    return F.broadcast(dim) if small else dim


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key in the given order (unlike ``dropDuplicates``, which keeps
    an arbitrary one)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def smallest_per_key(dim: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """One row per non-null key with the smallest value, so a lookup never fans out."""
    return (
        dim.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(value).alias(alias or value))
    )


def exact_median(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    bucket_width: float = 1.0,
    out: str = "mediana",
) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count).

    No group is ever gathered in one task: values are first counted per (group, value) with
    map-side combining, then per (group, coarse bucket). The cumulative counts of the buckets
    locate the one or two buckets that hold the middle ranks, and only those buckets' distinct
    values are ranked. A hot group with a third of all rows is thus reduced to its histogram.
    Null values are ignored. Returns ``groups + [out]``.
    """
    g = list(groups)
    v = F.col(value)
    hist = (
        df.filter(v.isNotNull())
        .groupBy(*g, value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_bucket", F.floor(v / F.lit(bucket_width)))
    )
    buckets = hist.groupBy(*g, "_bucket").agg(F.sum("_n").alias("_bn"))
    wg = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    buckets = (
        buckets.withColumn("_cum", F.sum("_bn").over(wg))
        .withColumn("_total", F.sum("_bn").over(Window.partitionBy(*g)))
        .withColumn("_start", F.col("_cum") - F.col("_bn"))
    )
    # 1-based middle ranks: both are (n + 1) / 2 for an odd n.
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.ceil((F.col("_total") + 1) / 2)
    wanted = buckets.filter(
        ((lo > F.col("_start")) & (lo <= F.col("_cum"))) | ((hi > F.col("_start")) & (hi <= F.col("_cum")))
    ).select(*g, "_bucket", "_start", lo.alias("_lo"), hi.alias("_hi"))
    inside = join_null_safe(hist, wanted, [*g, "_bucket"], "inner")
    wb = Window.partitionBy(*g, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_rcum", F.col("_start") + F.sum("_n").over(wb)).withColumn(
        "_rfirst", F.col("_rcum") - F.col("_n") + 1
    )
    def at(rank: str) -> Column:
        return (F.col(rank) >= F.col("_rfirst")) & (F.col(rank) <= F.col("_rcum"))

    return inside.groupBy(*g).agg(
        (
            (F.max(F.when(at("_lo"), v.cast("double"))) + F.max(F.when(at("_hi"), v.cast("double"))))
            / 2
        ).alias(out)
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on keys where null equals null, so groups with a null key find each other.
    Spark plans ``<=>`` keys as an ordinary hash or sort-merge join."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def top_n(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "posicao",
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (ties broken by the order columns).

    Meant for already aggregated rows, whose groups are small.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
