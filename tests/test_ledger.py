"""Ledger laws and balances on small rows built here."""

from pyspark.sql import functions as F

from observa.plans import labor
from tests.movement_rows import MOVEMENT_SCHEMA, movement, sample_rows


def test_exclusion_nets_out_the_movement_it_repeats(spark):
    rows = [
        movement("a/CAGEDMOV202001.txt", 1, saldomovimentacao=1),
        movement("a/CAGEDEXC202002.txt", 7, saldomovimentacao=1),
        movement("a/CAGEDMOV202001.txt", 2, saldomovimentacao=-1, tipomovimentacao=31),
        movement("a/CAGEDEXC202002.txt", 8, saldomovimentacao=-1, tipomovimentacao=31),
    ]
    ledger = labor.labor_ledger(spark.createDataFrame(rows, MOVEMENT_SCHEMA))
    assert ledger.agg(F.sum("saldomovimentacao")).first()[0] == 0
    bal = labor.net_balance_by_month_municipality(ledger, spark.createDataFrame([], "cdibge6d string, nome_mun string")).first()
    assert (bal.admissoes, bal.desligamentos, bal.saldo, bal.linhas) == (0, 0, 0, 4)


def test_ledger_keeps_each_line_once_and_skips_lock_files(spark):
    ledger = labor.labor_ledger(spark.createDataFrame(sample_rows(), MOVEMENT_SCHEMA))
    keys = [(r.source_file, r.line_no) for r in ledger.collect()]
    assert len(keys) == len(set(keys)) == 8
    assert not any("~" in k[0] for k in keys)
    signs = {(r.source_file.rsplit("/", 1)[-1], r.line_no): r.saldomovimentacao for r in ledger.collect()}
    assert signs[("CAGEDEXC202002.txt", 1)] == -1
    assert signs[("CAGEDEXC202002.txt", 2)] is None
    assert signs[("CAGEDMOV202001.txt", 4)] == 0


def test_quarantine_reasons_in_rule_order(spark):
    movements = spark.createDataFrame(sample_rows(), MOVEMENT_SCHEMA)
    towns = spark.createDataFrame([("520010",), ("520020",)], "cdibge6d string")
    bad = {(r.source_file.rsplit("/", 1)[-1], r.line_no): r.motivos for r in labor.ledger_quarantine(movements, towns).collect()}
    assert bad[("CAGEDMOV202001.txt", 3)] == ["municipio", "idade", "salario"]
    assert bad[("CAGEDMOV202001.txt", 4)] == ["sinal", "tipo", "horas", "salario"]
    assert bad[("CAGEDEXC202002.txt", 2)] == ["sinal"]
    assert ("CAGEDMOV202001.txt", 1) not in bad


def test_late_declarations_measure_months_late(spark):
    ledger = labor.labor_ledger(spark.createDataFrame(sample_rows(), MOVEMENT_SCHEMA))
    got = {r.competenciamov: r for r in labor.late_declarations_by_month(ledger).collect()}
    assert got[202001].fora_do_prazo == 1 and got[202001].atraso_maximo == 1
    assert got[202002].atraso_medio is None


def test_excluded_matches_use_the_declared_sign(spark):
    movements = spark.createDataFrame(sample_rows(), MOVEMENT_SCHEMA)
    got = {r.line_no: (r.originais, r.casada) for r in labor.excluded_movement_matches(movements).collect()}
    assert got == {1: (1, True), 2: (0, False)}


def test_repeated_lookup_keys_stop_a_load_unless_fan_out_is_allowed(spark, data_root):
    import os

    import pytest

    from observa import jobs
    from observa.plans.classification import RepeatedKeyError, require_unique_keys

    report = jobs.dimension_key_check(spark, os.path.join(data_root, "odd"))
    repeated = [r.chave for r in report.filter("problema = 'repetido'").select("chave").distinct().collect()]
    assert repeated
    with pytest.raises(RepeatedKeyError):
        require_unique_keys(report, repeated)
    require_unique_keys(report, repeated, allow_fan_out=True)
    require_unique_keys(report, ["no.such_key"])
