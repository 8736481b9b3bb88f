import pytest

from observa.jobs import labor_ledger_from_text
from observa.plans.labor import LEDGER_COLUMNS, MOVEMENT_DATA_COLUMNS, balance_revisions, labor_ledger, net_movements


def test_a_rerun_replaces_the_snapshot_of_its_date(spark, tmp_path):
    files, out = tmp_path / "files", str(tmp_path / "out")
    files.mkdir()
    values = {"competenciamov": "202001", "saldomovimentacao": "1", "municipio": "052001"}
    lines = [";".join(MOVEMENT_DATA_COLUMNS), ";".join(values.get(c, "") for c in MOVEMENT_DATA_COLUMNS)]
    (files / "CAGEDEXC202002.txt").write_text("\n".join(lines), encoding="utf-8")
    for _ in range(2):
        (row,) = labor_ledger_from_text(spark, str(files), "20240131", out).collect()
    assert (row.line_no, row.tipo, row.saldomovimentacao, row.municipio) == (1, "EXC", -1, "052001")
    assert [p.name for p in (tmp_path / "out").glob("run_date=*")] == ["run_date=20240131"]


def _movements(spark, rows):
    given = ["source_file", "line_no", "competenciamov", "uf", "saldomovimentacao"]
    columns = [c for c in LEDGER_COLUMNS if c != "tipo"]
    types = {"line_no": "long", "competenciamov": "int", "uf": "int", "saldomovimentacao": "int"}
    return spark.createDataFrame([tuple(dict(zip(given, r)).get(c) for c in columns) for r in rows], ", ".join(f"{c} {types.get(c, 'string')}" for c in columns))


def test_each_exclusion_cancels_one_equal_line(spark):
    rows = [("aMOV202001", 1, 202001, 52, 1), ("aMOV202001", 2, 202001, 52, 1), ("aFOR202003", 1, 202001, 52, 1), ("aMOV202001", 3, 202001, None, 1),
            ("aEXC202002", 1, 202001, 52, 1), ("aEXC202002", 1, 202001, 52, 1), ("aEXC202002", 2, 202001, 52, 1), ("aEXC202002", 3, 202001, 53, 1)]
    left = net_movements(_movements(spark, rows)).collect()
    assert {(r.source_file, r.line_no) for r in left} == {("aMOV202001", 2), ("aMOV202001", 3)}


def test_revisions_add_up_deliveries(spark):
    rows = [("aMOV202001", 1, 202001, 52, 1), ("aMOV202001", 2, 202001, 52, 1), ("aEXC202002", 1, 202001, 52, 1), ("aFOR202003", 1, 202001, 52, None), ("aMOV", 1, 202001, 52, 1)]
    got = balance_revisions(labor_ledger(_movements(spark, rows))).orderBy("arquivo").collect()
    assert [tuple(r) for r in got] == [(52, 202001, 202001, 2, 2, 2, 0), (52, 202001, 202002, 1, -1, 1, -1), (52, 202001, 202003, 1, 0, 1, -1)]
