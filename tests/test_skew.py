"""Hot keys: one municipality with a third of the lines and one line delivered many times."""

from pyspark.sql import functions as F

from observa.operators import relational
from observa.plans import labor
from tests.movement_rows import COLUMNS, DEFAULTS, MOVEMENT_SCHEMA, movement


def _skewed_movements(spark, n=60_000, copies=20_000):
    i = F.col("id")
    base = spark.range(n).select(
        F.concat(F.lit("caged/CAGEDMOV"), (202001 + i % 12).cast("string"), F.lit(".txt")).alias("source_file"),
        i.alias("line_no"),
        (202001 + i % 12).cast("int").alias("competenciamov"),
        F.when(i % 3 == 0, F.lit("520010")).otherwise(F.format_string("52%04d", i % 400)).alias("municipio"),
        F.when(i % 2 == 0, F.lit(1)).otherwise(F.lit(-1)).cast("int").alias("saldomovimentacao"),
        F.when(i % 2 == 0, F.lit(20)).otherwise(F.lit(31)).cast("int").alias("tipomovimentacao"),
    )
    hot_line = spark.range(copies).select(
        F.lit("caged/CAGEDEXC202003.txt").alias("source_file"),
        F.lit(7).cast("long").alias("line_no"),
        F.lit(202001).alias("competenciamov"),
        F.lit("520010").alias("municipio"),
        F.lit(1).alias("saldomovimentacao"),
        F.lit(20).alias("tipomovimentacao"),
    )
    df = base.unionByName(hot_line)
    schema = spark.createDataFrame([], MOVEMENT_SCHEMA).schema
    fill = {c: F.lit(DEFAULTS[c]).cast(schema[c].dataType) for c in COLUMNS if c not in df.columns}
    return df.withColumns(fill).select(*COLUMNS)


def test_balances_with_hot_municipality_and_hot_copies(spark):
    movements = _skewed_movements(spark)
    got = {
        (r.competenciamov, r.municipio): (r.admissoes, r.desligamentos, r.saldo, r.linhas)
        for r in labor.net_balance_by_month_municipality(
            labor.labor_ledger(movements), spark.createDataFrame([], "cdibge6d string, nome_mun string")
        ).collect()
    }
    pdf = movements.toPandas().drop_duplicates(["source_file", "line_no"])
    exc = pdf.source_file.str.contains("EXC")
    pdf["w"] = (~exc).astype(int) * 2 - 1
    pdf["sign"] = pdf.saldomovimentacao.where(~exc, -pdf.saldomovimentacao)
    pdf["adm"] = pdf.w.where(pdf.tipomovimentacao == 20, 0)
    pdf["dis"] = pdf.w.where(pdf.tipomovimentacao == 31, 0)
    exp = pdf.groupby(["competenciamov", "municipio"]).agg(
        adm=("adm", "sum"), dis=("dis", "sum"), s=("sign", "sum"), n=("w", "size")
    )
    expected = {k: (int(r.adm), int(r.dis), int(r.s), int(r.n)) for k, r in exp.iterrows()}
    assert got == expected
    assert got[(202001, "520010")][3] == 5000 + 1


def test_repeated_line_counts_every_copy(spark):
    got = labor.repeated_lines(_skewed_movements(spark)).collect()
    assert [(r.line_no, r.copias, r.identicas) for r in got] == [(7, 20_000, True)]


def test_deduplication_combines_copies_before_the_shuffle(spark):
    """The copies of a line meet in one task, and only there are lines sorted."""
    plan = labor.labor_ledger(_skewed_movements(spark))._jdf.queryExecution().executedPlan().toString()
    above_exchange, below_exchange = plan.split("Exchange hashpartitioning(source_file", 1)
    # A sort below the exchange would hold a whole input split in one task.
    assert "partial_first" in above_exchange and "Sort [" in above_exchange
    assert "partial_first" not in below_exchange and "Sort" not in below_exchange and "Exchange" not in below_exchange


def test_more_lines_are_dealt_to_more_tasks(spark, monkeypatch):
    """A task's share of the lines to sort does not grow with the ledger."""
    monkeypatch.setattr(relational.tasks_for, "__defaults__", (1000,))
    movements = _skewed_movements(spark)
    assert labor.labor_ledger(movements).rdd.getNumPartitions() >= movements.count() / 1000


def test_rows_stored_by_month_are_dealt_evenly(spark, monkeypatch, tmp_path):
    """Few files per month, none of them large, although one line number repeats and months differ in size."""
    monkeypatch.setattr(relational.tasks_for, "__defaults__", (4000,))
    ledger = labor.dealt_by_month(_skewed_movements(spark, copies=1))
    ledger.write.partitionBy("competenciamov").parquet(str(tmp_path / "fact"))
    files = spark.read.parquet(str(tmp_path / "fact")).groupBy(F.input_file_name()).count().collect()
    assert len(files) <= 15 + 12 and max(r["count"] for r in files) < 2 * 4000


def _shuffles_of(rows, column: str) -> int:
    """How many exchanges carry a column."""
    plan = rows.sparkSession._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "formatted")
    return sum(part.split("\n", 2)[1].count(f"{column}#") for part in plan.split(") Exchange")[1:] if part.startswith("\nInput"))


def test_net_movements_shuffle_whole_lines_once(spark):
    assert _shuffles_of(labor.net_movements(_skewed_movements(spark)), "salario") == 1


def test_exclusions_are_matched_without_shuffling_the_data_columns(spark):
    assert _shuffles_of(labor.excluded_movement_matches(_skewed_movements(spark)), "salario") == 0


def test_matching_tells_apart_nulls_in_different_columns(spark):
    """Made-up lines with the same values in neighbouring columns, one of them null."""
    rows = [
        movement("a/CAGEDMOV202001.txt", 1, racacor=1, sexo=None),
        movement("a/CAGEDMOV202001.txt", 2, racacor=None, sexo=1),
        movement("a/CAGEDEXC202002.txt", 3, racacor=None, sexo=1),
    ]
    movements = spark.createDataFrame(rows, MOVEMENT_SCHEMA)
    assert [r.originais for r in labor.excluded_movement_matches(movements).collect()] == [1]
    assert [r.line_no for r in labor.net_movements(movements).collect()] == [1]
