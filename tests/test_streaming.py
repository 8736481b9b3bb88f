"""Streaming jobs: restart from the checkpoint with more files, no line counted twice."""

import os

from pyspark.sql import functions as F

from observa.plans import labor
from observa.streaming import movements as streams
from tests.movement_rows import MOVEMENT_SCHEMA, sample_rows


def _write_files(spark, rows, folder, start):
    """One Parquet file per row, as separate deliveries arriving in the folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = spark.createDataFrame([], MOVEMENT_SCHEMA).schema
    arrow_schema = to_arrow_schema(schema)
    os.makedirs(folder, exist_ok=True)
    for i, row in enumerate(rows):
        table = pa.Table.from_pylist([dict(zip(schema.names, row))], schema=arrow_schema)
        pq.write_table(table, os.path.join(folder, f"part{start + i:03d}.parquet"))


def _balance_rows(df):
    return sorted((tuple(r) for r in df.select(*streams.BALANCE_COLUMNS).collect()), key=repr)


def test_balance_stream_resumes_without_double_counting(spark, tmp_path):
    rows = sample_rows()
    source = str(tmp_path / "in")
    work = str(tmp_path / "work")
    # First deliveries, then a restart with the rest (a line delivered twice falls on both sides).
    _write_files(spark, rows[:4], source, 0)
    schema = spark.createDataFrame([], MOVEMENT_SCHEMA).schema
    stream = streams.movement_stream(spark, source, "*.parquet", schema=schema, max_files_per_trigger=1)
    streams.start_balance_stream(stream, f"{work}/balance", f"{work}/checkpoint").awaitTermination()
    _write_files(spark, rows[4:], source, 4)
    stream = streams.movement_stream(spark, source, "*.parquet", schema=schema, max_files_per_trigger=2)
    streams.start_balance_stream(stream, f"{work}/balance", f"{work}/checkpoint").awaitTermination()
    got = _balance_rows(spark.read.parquet(f"{work}/balance"))
    batch = labor.net_balance_by_month_municipality(
        labor.labor_ledger(spark.createDataFrame(rows, MOVEMENT_SCHEMA)), spark.createDataFrame([], "cdibge6d string, nome_mun string")
    )
    assert got == _balance_rows(batch)


def test_ledger_ingest_is_exactly_once(spark, tmp_path):
    rows = sample_rows()
    source = str(tmp_path / "in")
    work = str(tmp_path / "work")
    towns = spark.createDataFrame([("520010",), ("520020",)], "cdibge6d string")
    schema = spark.createDataFrame([], MOVEMENT_SCHEMA).schema
    _write_files(spark, rows[:5], source, 0)
    for _ in range(2):
        stream = streams.movement_stream(spark, source, schema=schema, max_files_per_trigger=2)
        streams.start_ledger_ingest(stream, towns, f"{work}/ledger", f"{work}/quarantine", f"{work}/cp").awaitTermination()
    _write_files(spark, rows[5:], source, 5)
    stream = streams.movement_stream(spark, source, schema=schema, max_files_per_trigger=2)
    streams.start_ledger_ingest(stream, towns, f"{work}/ledger", f"{work}/quarantine", f"{work}/cp").awaitTermination()

    movements = spark.createDataFrame(rows, MOVEMENT_SCHEMA)
    ledger = streams.read_batches(spark, f"{work}/ledger")
    expected = labor.labor_ledger(movements)
    assert sorted(map(tuple, ledger.select(*labor.LEDGER_COLUMNS).collect()), key=repr) == sorted(
        map(tuple, expected.collect()), key=repr
    )
    quarantine = streams.read_batches(spark, f"{work}/quarantine")
    expected_q = labor.ledger_quarantine(movements, towns)
    assert sorted(map(repr, quarantine.collect())) == sorted(map(repr, expected_q.collect()))
    assert ledger.groupBy("source_file", "line_no").count().filter(F.col("count") > 1).count() == 0
