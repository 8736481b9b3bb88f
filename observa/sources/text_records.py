"""Numbered records of text files whose quoted fields may hold the separator, in several encodings.

Files are read as pieces between separators, so a large file is split across tasks. A separator inside
quotes does not end a record. Whether a piece begins inside quotes follows from the number of quotes
before it: within its file block by a running count, and from block to block by the blocks' sums. The
same sums number the records, so it does not matter where a file is cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from observa.functions import fold_accents, is_lock_file
from observa.session import ensure_checkpoint_dir
from observa.sources.movement_text import path_below

_BYTE_ORDER_MARK = "﻿"


def doubled_quotes(piece: Column) -> Column:
    """Quotes in a piece of delimited text. A quote inside a field is doubled, which keeps the count even."""
    return F.octet_length(piece) - F.octet_length(F.replace(piece, F.lit('"'), F.lit("")))


def escaped_quotes(piece: Column) -> Column:
    """Quotes in a piece of JSON, without those behind a backslash."""
    return doubled_quotes(F.replace(F.replace(piece, F.lit("\\\\"), F.lit("")), F.lit('\\"'), F.lit("")))


def scan_records(spark: SparkSession, root: str, separator: str = "\n", quotes: Callable[[Column], Column] = doubled_quotes,
                 glob: str = "*") -> DataFrame:
    """``source_file, record, value`` of all records in the files below ``root``, numbered from 1 per file.

    A file is UTF-8, with or without a byte order mark, if all its bytes are valid UTF-8, and Latin-1
    otherwise. ``source_file`` is the path below ``root`` with its accents and spaces. Lock files (``~``)
    are skipped. A file that ends inside quotes stops the load with its name.
    """
    ensure_checkpoint_dir(spark)
    pieces = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("lineSep", separator).text(root)
    block = Window.partitionBy("source_file", "block").orderBy("at")
    before, so_far = block.rowsBetween(Window.unboundedPreceding, -1), block.rowsBetween(Window.unboundedPreceding, 0)
    counted = (
        pieces.select(path_below(root).alias("source_file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"), "value", quotes(F.col("value")).alias("quotes"))
        .where(~is_lock_file("source_file"))
        .withColumn("odd", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
        # The pieces up to here that begin a record: by whether the block itself begins outside or inside quotes.
        .withColumn("begun", F.array(F.sum(1 - F.col("odd")).over(so_far), F.sum("odd").over(so_far)))
        # Stored once: the numbers hold only for one way of splitting the files.
        .checkpoint()
    )
    blocks = counted.groupBy("source_file", "block").agg(
        (F.sum("quotes") % 2).alias("turns"), F.max(F.col("begun")[0]).alias("outside"), F.max(F.col("begun")[1]).alias("inside"), F.bool_and(F.is_valid_utf8("value")).alias("utf8")
    )
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("source_file")
    placed = (
        blocks.withColumn("starts", F.coalesce(F.sum("turns").over(earlier), F.lit(0)) % 2)
        .withColumn("records", F.coalesce(F.sum(F.when(F.col("starts") == 0, F.col("outside")).otherwise(F.col("inside"))).over(earlier), F.lit(0)))
        .select("source_file", "block", "starts", "records", F.bool_and("utf8").over(every).alias("utf8"), (F.sum("turns").over(every) % 2 == 1).alias("open"))
        .checkpoint()
    )
    broken = placed.where("open").first()
    if broken:
        raise ValueError(f"{broken.source_file} ends inside quotes")
    text = F.when(F.col("utf8"), F.col("value")).otherwise(F.decode(F.col("value").cast("binary"), "ISO-8859-1"))
    numbered = counted.join(placed, ["source_file", "block"]).select(
        "source_file", (F.col("records") + F.get("begun", F.col("starts").cast("int"))).alias("record"), "block", "at", text.alias("value"),
        ((F.col("odd") == F.col("starts")) & (F.col("quotes") % 2 == 0)).alias("whole"),
    )
    # Only records that hold a separator are put together; the others are whole as they are.
    parts = numbered.where("not whole").groupBy("source_file", "record").agg(F.array_sort(F.collect_list(F.struct("block", "at", "value"))).alias("parts"))
    joined = parts.select("source_file", "record", F.array_join(F.col("parts.value"), separator).alias("value"))
    records = numbered.where("whole").select("source_file", "record", "value").union(joined)
    mark = (F.col("record") == 1) & F.col("value").startswith(_BYTE_ORDER_MARK)
    return records.withColumn("value", F.when(mark, F.substring("value", 2, 1 << 30)).otherwise(F.col("value")))


def _name(text: Column) -> Column:
    return fold_accents(F.lower(F.trim(text)), "áàâãéêíóôõúüç", "aaaaeeiooouuc")


def with_fields(records: DataFrame) -> DataFrame:
    """Records of ``;``-separated text with their ``fields``: texts as written, without their quotes."""
    separators = F.octet_length("value") - F.octet_length(F.replace("value", F.lit(";"), F.lit("")))
    widest = records.agg(F.max(separators)).first()[0] or 0
    names = [f"f{k}" for k in range(widest + 1)]
    parsed = F.from_csv(F.regexp_replace("value", r"\r\z", ""), ", ".join(f"{n} string" for n in names), {"sep": ";", "quote": '"', "escape": '"', "multiLine": "true"})
    return records.withColumn("row", parsed).withColumn("fields", F.array(*[f"row.{n}" for n in names])).drop("row")


def scan_parts(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """``linha, cells`` of one long ``;``-separated text that comes in numbered part files.

    Parts are in the order of the last number in their names. Records are numbered from 1 across all parts,
    blank ones included; blank records give no row. An empty field is null.
    """
    records = scan_records(spark, root, glob=glob)
    number = F.element_at(F.regexp_extract_all("source_file", F.lit(r"(\d+)")), -1).cast("long")
    # One row per part, so a single running sum is small.
    parts = records.groupBy("source_file").agg(F.max("record").alias("n")).select(
        "source_file", F.coalesce(F.sum("n").over(Window.orderBy(number, "source_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )
    filled = with_fields(records.where("value not in ('', '\\r')")).join(parts, "source_file")
    return filled.select((F.col("before") + F.col("record")).cast("long").alias("linha"), F.transform("fields", lambda f: F.nullif(f, F.lit(""))).alias("cells"))


def scan_delimited(spark: SparkSession, root: str, columns: Mapping[str, str], glob: str = "*", null_tokens: Iterable[str] = ()) -> DataFrame:
    """``source_file, row_no`` and ``columns`` of every data row in the ``;``-separated files below ``root``.

    ``columns`` gives the header text of each column. Columns are bound by it, ignoring case and
    accents, whatever their order; one that a file lacks is null, and others are left out. The header is
    row 1. Fields are text as written; an empty one is null, and so are ``null_tokens``. Blank rows count but
    are left out.
    """
    records = scan_records(spark, root, glob=glob)
    rows = with_fields(records.where("value not in ('', '\\r')"))
    names = F.transform("fields", _name)
    headers = rows.where("record = 1").select("source_file", F.array(*[F.coalesce(F.array_position(names, _name(F.lit(text))), F.lit(0)).cast("int") for text in columns.values()]).alias("places"))
    bound = rows.where("record > 1").join(headers, "source_file")

    def field(k: int) -> Column:
        text = F.when(F.col("places")[k] > 0, F.get("fields", F.col("places")[k] - 1))
        return F.when(~text.isin("", *null_tokens), text)

    return bound.select("source_file", F.col("record").cast("long").alias("row_no"), *[field(k).alias(name) for k, name in enumerate(columns)])
