"""Readers and writers: delimited text, snapshots, workbooks and zip archives."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from observa.sources.archives import scan_archives
from observa.sources.text_records import scan_delimited
from observa.sources.workbooks import decode_workbook, rows_as_records, scan_workbooks


def test_delimited_files_bind_columns_by_name(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_text("nome;cidade\nHotel A;Goiás\n", encoding="utf-8")
    (folder / "b.csv").write_text("cidade;nome;extra\nAnápolis;Hotel B;x\n", encoding="utf-8")
    (folder / "c.csv").write_text("﻿nome;cidade\nHotel C;NA\n", encoding="utf-8")
    df = scan_delimited(spark, str(folder), {c: c for c in ("nome", "cidade", "extra")}, null_tokens=["NA"])
    got = sorted((r.nome, r.cidade, r.extra) for r in df.collect())
    assert got == [("Hotel A", "Goiás", None), ("Hotel B", "Anápolis", "x"), ("Hotel C", None, None)]
    assert all(r.source_file.endswith(".csv") for r in df.collect())


def test_latin1_files(spark, tmp_path):
    (tmp_path / "l.csv").write_bytes("nome;cidade\nPousada;São João\n".encode("latin-1"))
    assert scan_delimited(spark, str(tmp_path), {"cidade": "cidade"}).first().cidade == "São João"


def test_refreshed_files_are_counted_by_many_tasks(spark, tmp_path, monkeypatch):
    from observa import jobs

    rows = spark.range(0, 9000, 1, 1).select("id", F.lit("Rua 1\nCasa 2").alias("endereço"))
    monkeypatch.setattr(jobs, "DASHBOARD_OUTPUTS", {"cadastur": lambda *_: rows})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.sparkContext.setJobGroup("refresh", "refresh")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert [r.linhas for r in jobs.dashboard_refresh(spark, "", str(tmp_path)).collect()] == [9000]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("refresh") for s in tracker.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages if s) > 15


def _workbook_bytes() -> bytes:
    """A workbook with shared strings, a number, a boolean, an inline string and a skipped cell."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
            '<sheet name="Dados" sheetId="1" r:id="rId1"/><sheet name="Outra" sheetId="2" r:id="rId2"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml"/>'
            "</Relationships>",
        )
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>nome</t></si><si><r><t>Ho</t></r><r><t>tel</t></r></si></sst>')
        zf.writestr(
            "xl/worksheets/sheet1.xml",
            f'<worksheet xmlns="{main}"><sheetData>'
            '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>valor</t></is></c></row>'
            '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="C3"><v>12.5</v></c><c r="D3" t="b"><v>1</v></c></row>'
            "</sheetData></worksheet>",
        )
        zf.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1"/></row></sheetData></worksheet>')
    return buf.getvalue()


def test_decode_workbook_values(spark):
    rows = list(decode_workbook(_workbook_bytes()))
    assert rows == [
        ("Dados", 1, ["nome", "valor"]),
        ("Dados", 3, ["Hotel", None, "12.5", "TRUE"]),
        ("Outra", 1, [None]),
    ]
    assert list(decode_workbook(_workbook_bytes(), ["Outra"])) == [("Outra", 1, [None])]


def test_scan_workbooks_and_archives(spark, tmp_path):
    folder = tmp_path / "wb"
    folder.mkdir()
    (folder / "a.xlsx").write_bytes(_workbook_bytes())
    (folder / "~$a.xlsx").write_bytes(b"lock")
    rows = scan_workbooks(spark, str(folder), sheets=["Dados"])
    assert sorted(r.row_no for r in rows.collect()) == [1, 3]
    records = rows_as_records(rows).collect()
    assert [(r.record["nome"], r.record["valor"]) for r in records] == [("Hotel", None)]

    zpath = tmp_path / "z" / "lote.zip"
    zpath.parent.mkdir()
    with zipfile.ZipFile(zpath, "w") as zf:
        zf.writestr("dir/", "")
        zf.writestr("dir/a.xlsx", _workbook_bytes())
        zf.writestr("dir/~$a.xlsx", b"lock")
        zf.writestr("notes.txt", "x")
    members = scan_archives(spark, str(zpath.parent), member_glob="*.xlsx")
    got = members.select("member", "size").collect()
    assert [(r.member, r.size) for r in got] == [("dir/a.xlsx", len(_workbook_bytes()))]
    from observa.sources.workbooks import decode_workbooks

    decoded = decode_workbooks(members.select(F.col("member").alias("path"), "content"))
    assert decoded.count() == 3


def test_saved_series_responses(spark, tmp_path):
    import json

    from observa.plans.services import services_series
    from observa.sources.series import scan_series, series_slice

    # Made-up responses in the service's layout: a label row, then one object per value.
    labels = {"NC": "Nível Territorial (Código)", "V": "Valor", "D1C": "Brasil (Código)", "D2C": "Mês (Código)",
              "D3C": "Variável (Código)", "D3N": "Variável", "D4C": "Tipos de índice (Código)"}
    rows = [
        {"NC": "1", "V": "101.5", "D1C": "1", "D2C": "202301", "D3C": "11623", "D3N": "PMS - Número-índice", "D4C": "56727"},
        {"NC": "1", "V": "...", "D1C": "1", "D2C": "202302", "D3C": "11625", "D3N": "Variação mês/mês (M/M-1)", "D4C": "56727"},
    ]
    (tmp_path / "br_202301_202302.json").write_text(json.dumps([labels, *rows]), encoding="utf-8")
    raw = scan_series(spark, str(tmp_path))
    assert sorted((r.response, r.row_no, r.v) for r in raw.collect()) == [
        ("br_202301_202302", 0, "Valor"), ("br_202301_202302", 1, "101.5"), ("br_202301_202302", 2, "..."),
    ]
    series = services_series(raw)
    got = {r.row_no: (r.valor_num, r.variavel) for r in series.collect()}
    assert got == {1: (101.5, "Número-índice"), 2: (None, "Variação mês a mês")}
    assert [r.row_no for r in series_slice(series, variables=["11623"], first_month="202301").collect()] == [1]


def test_refresh_jobs_write_one_headed_file_per_output(spark, data_root, tmp_path):
    from observa import jobs

    tables = os.path.join(data_root, "sf0.001")
    for refresh in (jobs.dashboard_refresh, jobs.labor_refresh):
        out = str(tmp_path / refresh.__name__)
        summary = {r.saida: (r.caminho, r.linhas) for r in refresh(spark, tables, out).collect()}
        for name, (path, rows) in summary.items():
            if name == "fato":
                assert spark.read.parquet(path).count() == rows
                continue
            files = [f for f in os.listdir(path) if f.endswith(".csv")]
            assert len(files) == 1, name
            with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
                header = fh.readline().rstrip("\n").split(";")
            assert header[0] in ("source_file", "source", "nome_mun", "response", "competenciamov", "regiao_turistica", "atividade"), header
    expected = jobs.provider_registry(spark, tables).count()
    assert summary_of(jobs.dashboard_refresh(spark, tables, str(tmp_path / "again")))["cadastur"] == expected


def summary_of(df):
    return {r.saida: r.linhas for r in df.collect()}
