"""A stored history of the ledger from which any delivered ledger can be restored.

Each dated delivery repeats all lines so far, with corrections. Only what differs from the delivery
before is written: new and changed lines with their values, and lines that are gone without them. A line's
version lasts until the next of its entries, so nothing written is ever changed.

Layout under the store folder:
  ``changes/<id>/``  what one delivery changed;
  ``log/``           one row per delivery with its date and folder, written last: the commit record.
A stop in between leaves only a folder that no log row names, and the delivery is added again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from observa.plans.labor import LEDGER_COLUMNS, labor_ledger

KEY = ("source_file", "line_no")
VALUES = tuple(c for c in LEDGER_COLUMNS if c not in KEY)


def added_deliveries(spark: SparkSession, store: str) -> dict[dt.date, str]:
    """Folder of changes per delivery date; only a missing log means an empty store."""
    try:
        return {r.data_carga: r.folder for r in spark.read.schema("data_carga date, folder string").parquet(f"{store}/log").collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def _versions(spark: SparkSession, folders: list[str]) -> DataFrame:
    entries = spark.read.parquet(*folders)
    until = F.lead("data_carga").over(Window.partitionBy(*KEY).orderBy("data_carga"))
    return entries.withColumn("valido_ate", until).where("line is not null").withColumnRenamed("data_carga", "valido_de")


def add_delivery(spark: SparkSession, store: str, date: dt.date, movements: DataFrame) -> bool:
    """Add the movements delivered on ``date``; False, and no change, if that date was added before.

    Deliveries are added in the order of their dates; an older one than the last raises ``ValueError``.
    """
    added = added_deliveries(spark, store)
    if date in added:
        return False
    if added and date < max(added):
        raise ValueError(f"the delivery of {date} is older than the last one added, {max(added)}")
    changes = labor_ledger(movements).select(*KEY, F.struct(*VALUES).alias("line"))
    if added:
        before = _versions(spark, list(added.values())).where("valido_ate is null").select(*KEY, F.col("line").alias("before"))
        changes = changes.join(before, list(KEY), "full").where(~F.col("line").eqNullSafe(F.col("before"))).drop("before")
    folder = f"{store}/changes/{uuid.uuid4().hex}"
    changes.withColumn("data_carga", F.lit(date)).write.parquet(folder)
    spark.createDataFrame([(date, folder)], "data_carga date, folder string").coalesce(1).write.mode("append").parquet(f"{store}/log")
    return True


def stored_history(spark: SparkSession, store: str) -> DataFrame:
    """Every version of every line: ``valido_de`` is its first delivery, ``valido_ate`` the first one without
    it, null while it stands."""
    return _versions(spark, list(added_deliveries(spark, store).values())).select(*KEY, "valido_de", "valido_ate", "line.*")


def restored_ledger(spark: SparkSession, store: str, date: dt.date) -> DataFrame:
    """The ledger as delivered on ``date``."""
    versions = stored_history(spark, store)
    standing = (F.col("valido_de") <= F.lit(date)) & (F.col("valido_ate").isNull() | (F.col("valido_ate") > F.lit(date)))
    return versions.where(standing).select(*LEDGER_COLUMNS)
