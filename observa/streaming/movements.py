"""Movement lines as a stream: a live monthly balance and an exactly-once ledger ingest.

Lines arrive as Parquet files in a folder, in any order and split. Both jobs drop lines already
seen with streaming deduplication on (source_file, line_no); its state holds one key per line
ever seen, so on a cluster the RocksDB state store should hold it
(``spark.sql.streaming.stateStore.providerClass``, see ``observa.session``). There is no
watermark: a late line still updates its month, which is what the balances need.

Both jobs keep their progress in a checkpoint folder: after a stop they resume from the last
committed micro-batch, and every sink write is keyed by the batch id, so a replayed batch
overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from observa import domain
from observa.functions import is_movement_file, movement_tag, reverse_sign
from observa.plans import labor


def movement_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str = "*.parquet",
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the movement files in ``folder`` matching ``file_pattern``.

    Without an explicit schema it is taken from the files present now (footers only).
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", file_pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _new_lines(stream: DataFrame) -> DataFrame:
    """Tagged lines, each (source_file, line_no) once over the whole stream."""
    tagged = stream.filter(is_movement_file("source_file")).withColumn("tipo", movement_tag("source_file"))
    return tagged.dropDuplicates(["source_file", "line_no"])


def _signed(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "saldomovimentacao", reverse_sign("saldomovimentacao", F.col("tipo") == domain.TAG_EXCLUSION)
    )


BALANCE_COLUMNS = ("competenciamov", "municipio", "admissoes", "desligamentos", "saldo", "linhas")


def start_balance_stream(
    stream: DataFrame, result_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Running admissions, dismissals, balance and lines per month and municipality.

    The aggregation state has one row per month and municipality, so the complete result is
    small however many lines arrive; each micro-batch rewrites it at ``result_dir``.
    """
    agg = (
        _signed(_new_lines(stream))
        .groupBy("competenciamov", "municipio")
        .agg(*labor.balance_measures(), F.count(F.lit(1)).alias("linhas"))
        .select(*BALANCE_COLUMNS)
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_ledger_ingest(
    stream: DataFrame,
    municipalities: DataFrame,
    ledger_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each new line once to the ledger table, and lines failing validation to the
    quarantine table with their reasons. Each micro-batch writes the folders
    ``batch_id=N`` of both tables, so a replay after a failure replaces its own output."""
    lines = _new_lines(stream).withColumn("_declared_sign", F.col("saldomovimentacao"))
    ledger = _signed(lines)

    def publish(batch: DataFrame, batch_id: int) -> None:
        checked = labor.with_quarantine_reasons(batch, municipalities).persist()
        try:
            checked.select(*labor.LEDGER_COLUMNS).write.mode("overwrite").parquet(f"{ledger_dir}/batch_id={batch_id}")
            checked.filter(F.size("motivos") > 0).select("source_file", "line_no", "tipo", "motivos").write.mode(
                "overwrite"
            ).parquet(f"{quarantine_dir}/batch_id={batch_id}")
        finally:
            checked.unpersist()

    writer = ledger.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of a table written one folder per micro-batch."""
    return spark.read.parquet(folder).drop("batch_id")


def movement_balance_stream(spark: SparkSession, folder: str, work_dir: str, file_pattern: str = "*.parquet",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the balance stream over the files present now and return the final balance."""
    stream = movement_stream(spark, folder, file_pattern, max_files_per_trigger=max_files_per_trigger)
    q = start_balance_stream(stream, f"{work_dir}/balance", f"{work_dir}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work_dir}/balance")


def ledger_stream_ingest(spark: SparkSession, folder: str, municipalities: DataFrame, work_dir: str,
                         file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the files present now into the ledger and quarantine tables; return the ledger."""
    stream = movement_stream(spark, folder, file_pattern, max_files_per_trigger=max_files_per_trigger)
    q = start_ledger_ingest(
        stream, municipalities, f"{work_dir}/ledger", f"{work_dir}/quarantine", f"{work_dir}/checkpoint"
    )
    q.awaitTermination()
    return read_batches(spark, f"{work_dir}/ledger")
