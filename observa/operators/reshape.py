"""Order-aware and reshaping operators for sheet rows: forward fill, banded reports, crosstabs.

Sheet rows carry ``(source, sheet, row_no)``. Every window here is partitioned by source (and
sheet), so one task handles one sheet at a time and workbooks spread across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from observa.operators.relational import bounded_broadcast


def forward_fill(df: DataFrame, cols: Sequence[str], partition: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Carry the last non-null value of each column down the rows; leading nulls stay null."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in cols})


def forward_fill_ranges(df: DataFrame, cols: Sequence[str], order: str, rows_per_range: int = 1_000_000) -> DataFrame:
    """The same over one huge table without partitions, numbered by the whole-number column ``order``.

    The table is filled within ranges of that number, so no task holds it all; then each range takes over
    the last values before it, from a table with one row per range.
    """
    ranged = df.withColumn("_range", F.expr(f"`{order}` div {rows_per_range}"))
    inside = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy("_range").agg(*[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols])
    carried = ends.select("_range", *[F.last(c, ignorenulls=True).over(before).alias(f"_carried_{k}") for k, c in enumerate(cols)])
    filled = ranged.withColumns({c: F.last(c, ignorenulls=True).over(inside) for c in cols}).join(carried, "_range")
    return filled.withColumns({c: F.coalesce(c, f"_carried_{k}") for k, c in enumerate(cols)}).select(df.columns)


def unband(df: DataFrame, marker: Column, value: Column, out: str, partition: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Banded report: a marker row opens a band whose value applies to the rows below it, up to
    the next marker. Adds ``out`` (null before the first marker) and drops the marker rows."""
    marked = df.withColumn("_is_marker", F.coalesce(marker, F.lit(False))).withColumn(
        out, F.when(F.col("_is_marker"), value)
    )
    filled = forward_fill(marked, [out], partition, order)
    return filled.filter(~F.col("_is_marker")).drop("_is_marker")


def cell(i: int) -> Column:
    """The i-th cell (1-based) of a sheet row's ``cells``; null when the row is shorter."""
    return F.try_element_at(F.col("cells"), F.lit(i))


def crosstab_cells(rows: DataFrame, header_row: int = 1, first_value_col: int = 2) -> DataFrame:
    """Long form of a crosstab sheet: one row per data row and header label position.

    The header row of each source gives the labels (cells ``first_value_col`` onward). Each
    later row becomes ``(source, row_no, name, pos, label, value)``, where ``name`` is its first
    cell and ``value`` the cell under the label (null when empty or missing). The headers, one
    short array per workbook, are broadcast behind a size check.
    """
    headers = rows.filter(F.col("row_no") == header_row).select(
        "source", F.col("cells").alias("_header")
    )
    data = rows.filter(F.col("row_no") > header_row)
    joined = data.join(bounded_broadcast(headers), "source", "inner")
    exploded = joined.select(
        "source",
        "row_no",
        cell(1).alias("name"),
        "cells",
        F.posexplode(F.col("_header")).alias("_p", "label"),
    ).filter(F.col("_p") >= first_value_col - 1)
    return exploded.select(
        "source",
        "row_no",
        "name",
        (F.col("_p") + 1).alias("pos"),
        "label",
        F.try_element_at(F.col("cells"), (F.col("_p") + 1).cast("int")).alias("value"),
    )


def header_labels(rows: DataFrame, header_row: int = 1, first_value_col: int = 2) -> DataFrame:
    """(source, pos, label) of the header row's label cells."""
    return (
        rows.filter(F.col("row_no") == header_row)
        .select("source", F.posexplode("cells").alias("_p", "label"))
        .filter(F.col("_p") >= first_value_col - 1)
        .select("source", (F.col("_p") + 1).alias("pos"), "label")
    )
