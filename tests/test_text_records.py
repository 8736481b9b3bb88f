"""Records of quoted text against Python's csv module. All rows are made up for the tests."""

import csv
import io
import random

import pytest

from observa.sources.text_records import escaped_quotes, scan_delimited, scan_records

COLUMNS = {"nome": "Nome Fantasia", "cidade": "Município", "site": "Website"}
FIELDS = ["", "a", " b ", "São João", "x;y", 'diz "oi"', "duas\nlinhas", '"\n;"', "\n\n", "fim\r\nnovo", "'", "\\", "Ü"]


def written(rows, header):
    out = io.StringIO()
    csv.writer(out, delimiter=";", lineterminator="\n").writerows([header, *rows])
    return out.getvalue()


@pytest.mark.parametrize("block", ["64", "1000", "134217728"])
def test_quoted_fields_hold_wherever_a_file_is_cut(spark, tmp_path, block):
    pick, expected = random.Random(int(block)), set()
    for name, encoding in (("ação e lazer.csv", "utf-8"), ("com + sinal.csv", "utf-8-sig"), ("sub/antigo 100%.csv", "latin-1")):
        rows = [[pick.choice(FIELDS) for _ in range(3)] for _ in range(150)]
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(written([[s, c, n] for n, c, s in rows], ["WEBSITE", "municipio", "Nome Fantasia"]).encode(encoding))
        expected |= {(name, k, *(f or None for f in row)) for k, row in enumerate(rows, 2)}
    (tmp_path / "sub" / "~$antigo.csv").write_text('"lock', encoding="utf-8")
    (tmp_path / "só cidade.csv").write_text("Município;Outra\nGoiás;1\n\n;2\n", encoding="utf-8")
    expected |= {("só cidade.csv", 2, None, "Goiás", None), ("só cidade.csv", 4, None, None, None)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        found = scan_delimited(spark, str(tmp_path), COLUMNS).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_json_objects_are_numbered_past_braces_in_texts(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"V": "}{"},\n {"V": "\\"}\\\\"}, {"V": null}]\n', encoding="utf-8")
    found = scan_records(spark, str(tmp_path), separator="}", quotes=escaped_quotes).where("value like '%{%'")
    assert [(r.record, r.value.strip("[,\n ")) for r in found.orderBy("record").collect()] == [(1, '{"V": "}{"'), (2, '{"V": "\\"}\\\\"'), (3, '{"V": null')]


def test_open_quotes_stop_the_load(spark, tmp_path):
    (tmp_path / "aberto.csv").write_text('nome\n"a\nb\n', encoding="utf-8")
    with pytest.raises(ValueError, match="aberto.csv ends inside quotes"):
        scan_records(spark, str(tmp_path))
