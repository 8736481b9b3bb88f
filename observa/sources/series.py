"""Saved responses of the statistical-series service, read as rows.

A response is a JSON array of flat objects, the first holding the column labels; keys are short
codes (``NC``, ``NN``, ``MC``, ``MN``, ``V``, ``D1C`` ... ``D4N``). Files are read as pieces between
closing braces, so no file has to fit in one cell; braces inside texts do not end an object.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from observa import domain
from observa.functions import file_stem
from observa.sources.text_records import escaped_quotes, scan_records

SHORT_COLUMNS = tuple(domain.SERVICES_COLUMNS)


def scan_series(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """``(response, row_no, nc, nn, mc, mn, v, d1c, ..., d4n)`` for every saved response below ``root``.

    ``response`` is the file name without ``.json``, accents and spaces as written; ``row_no`` is the
    object's place in its array, from 0. Keys are matched case-insensitively and a missing key gives null.
    """
    begins = F.instr("value", "{")
    pieces = scan_records(spark, root, separator="}", quotes=escaped_quotes, glob=glob).where(begins > 0)
    item = F.from_json(F.concat(F.substring("value", begins, F.length("value")), F.lit("}")), "map<string,string>")
    lowered = F.map_from_entries(F.transform(F.map_entries("item"), lambda e: F.struct(F.lower(e["key"]).alias("k"), e["value"].alias("v"))))
    return pieces.select(file_stem("source_file", ".json").alias("response"), (F.col("record") - 1).cast("long").alias("row_no"), item.alias("item")).select(
        "response", "row_no", *[F.try_element_at(lowered, F.lit(c)).alias(c) for c in SHORT_COLUMNS]
    )


def series_slice(
    series: DataFrame,
    variables: Sequence[str] | None = None,
    indices: Sequence[str] | None = None,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """A slice of aligned series rows (``observa.plans.services.services_series``): variable
    codes, index-type codes and a month range (``yyyyMM`` codes, inclusive)."""
    out = series
    if variables is not None:
        out = out.filter(F.col("variavel_codigo").isin(list(variables)))
    if indices is not None:
        out = out.filter(F.col("indice_codigo").isin(list(indices)))
    if first_month is not None:
        out = out.filter(F.col("mes_codigo") >= first_month)
    if last_month is not None:
        out = out.filter(F.col("mes_codigo") <= last_month)
    return out
