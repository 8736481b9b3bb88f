"""Comparisons of dated deliveries, and jobs that deliver files. All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from observa import jobs
from observa.plans.labor import ledger_snapshot_diff
from observa.plans.registry import provider_registry_changes
from tests.movement_rows import MOVEMENT_SCHEMA, movement

FIRST, SECOND, THIRD = dt.date(2024, 3, 1), dt.date(2024, 6, 1), dt.date(2024, 9, 1)


def test_ledger_differences_between_neighbouring_deliveries(spark):
    mov, exc = "c/CAGEDMOV202001.txt", "c/CAGEDEXC202001.txt"
    deliveries = {
        FIRST: [movement(mov, 1), movement(mov, 2, salario=""), movement(exc, 1), movement(mov, 3, idade="30")],
        SECOND: [movement(mov, 1), movement(mov, 1), movement(mov, 2, salario=None), movement(exc, 1, saldomovimentacao=-1), movement("c/~MOV.txt", 1)],
        THIRD: [movement(mov, 1, uf=9, idade=" 30"), movement(mov, 2, salario=None), movement(mov, 3, idade="31")],
    }
    rows = [(date, *row) for date, lines in deliveries.items() for row in lines]
    found = ledger_snapshot_diff(spark.createDataFrame(rows, "data_carga date, " + MOVEMENT_SCHEMA)).collect()
    # Line 3 is missing from the second delivery, so its change is seen by no pair of neighbours.
    assert sorted(map(tuple, found)) == [
        (SECOND, FIRST, exc, 1, "saldomovimentacao", "-1", "1"),
        (SECOND, FIRST, mov, 2, "salario", "", None),
        (THIRD, SECOND, mov, 1, "idade", "30", " 30"),
        (THIRD, SECOND, mov, 1, "uf", "52", "9"),
    ]


def test_providers_that_leave_and_return(spark):
    rows = [
        (FIRST, 1, "a.csv", "Goiás", "Ativa"), (THIRD, 1, "b.csv", "Goiás", None),
        (FIRST, 2, "a.csv", "Anhangüera", None), (SECOND, 2, "a.csv", "Anhanguera", "Ativa"), (SECOND, 2, "a.csv", "Anhanguera", "Ativa"), (THIRD, 2, "a.csv", "Anhanguera", "Ativa"),
        (FIRST, 3, "a.csv", "Recife", "Ativa"), (SECOND, 3, "a.csv", "Goiás", "Ativa"), (THIRD, 3, "~a.csv", "Goiás", "Ativa"),
    ]
    providers = spark.createDataFrame(rows, "data_carga date, registro long, source_file string, municipio string, situacao_cadastral string")
    towns = spark.createDataFrame([("Goiás", 52, "x"), ("Goiás", 52, "y"), ("Anhanguera", 52, "x"), ("Recife", 26, None)], "nome_mun string, uf int, regiao_turistica string")
    found = sorted(map(tuple, provider_registry_changes(providers, towns).collect()))
    assert found == [
        (SECOND, FIRST, 1, "removido", "Ativa", None, "Goiás"),
        (SECOND, FIRST, 2, "situacao", None, "Ativa", "Anhanguera"),
        (SECOND, FIRST, 3, "incluido", None, "Ativa", "Goiás"),
        (THIRD, SECOND, 1, "incluido", None, None, "Goiás"),
        (THIRD, SECOND, 3, "removido", "Ativa", None, "Goiás"),
    ]


@pytest.mark.parametrize("job", [jobs.provider_registry, jobs.revenue_by_activity, jobs.revenue_by_municipality, jobs.wellbeing_by_region, jobs.services_series])
def test_a_second_run_replaces_the_delivered_file(spark, data_root, tmp_path, job):
    tables, out = os.path.join(data_root, "sf0.001"), str(tmp_path)
    for _ in range(2):
        rows = job(spark, tables, out_dir=out)
    (file,) = [f for f in os.listdir(out) if f.endswith(".csv")]
    written = spark.read.options(sep=";", header="true", escape='"', multiLine="true").csv(f"{out}/{file}")
    assert written.columns == rows.columns and written.count() == rows.count()


def test_a_second_run_replaces_the_ledger_of_its_date(spark, data_root, tmp_path):
    tables, out = os.path.join(data_root, "sf0.001"), str(tmp_path)
    counts = {jobs.labor_ledger(spark, tables, date, out).count() for date in ("20240101", "20240102", "20240101")}
    assert len(counts) == 1
    assert sorted(f for f in os.listdir(out) if f.startswith("run_date")) == ["run_date=20240101", "run_date=20240102"]
    assert {r["count"] for r in spark.read.parquet(out).groupBy(F.col("run_date")).count().collect()} == counts


def test_listings_of_one_subclass_keep_their_own_section(spark):
    from observa.plans.labor import outline_sections

    rows = [(1, "A", None, "AGRICULTURA"), (2, None, "5510-8/01", "Hotéis"), (3, "I", None, "ALOJAMENTO"), (4, None, "5510-8/01", "Hotéis")]
    outline = spark.createDataFrame(rows, "row_no long, secao string, subclasse string, denominacao string")
    outline = outline.withColumns({c: F.lit(None).cast("string") for c in ("divisao", "grupo", "classe")})
    assert sorted(map(tuple, outline_sections(outline).collect())) == [("5510801", "A", "Agricultura"), ("5510801", "I", "Alojamento")]
