"""Operators against brute-force versions on small rows built here."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F

from observa.operators.graph import connected_components
from observa.operators.relational import bounded_broadcast, exact_median, first_per_key, top_n
from observa.operators.reshape import crosstab_cells, forward_fill, unband


def test_exact_median_matches_numpy_with_hot_and_null_groups(spark):
    rng = random.Random(7)
    rows = []
    # One hot group holding most rows, some small groups, a null group and null values.
    for _ in range(3000):
        rows.append(("hot", round(rng.uniform(0, 5000), 2)))
    for g in ("a", "b", "c", None):
        for _ in range(rng.randint(1, 9)):
            rows.append((g, round(rng.uniform(0, 50), 2)))
    rows.append(("a", None))
    rows.append(("solo", 12.5))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.mediana for r in exact_median(df, ["g"], "v", bucket_width=10.0).collect()}
    by = defaultdict(list)
    for g, v in rows:
        if v is not None:
            by[g].append(v)
    assert set(got) == set(by)
    for g, values in by.items():
        assert abs(got[g] - float(np.median(values))) < 1e-9, g


def test_exact_median_even_count_takes_mean_of_middles(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("x", 10.0), ("x", 20.0)], "g string, v double")
    assert exact_median(df, ["g"], "v").first().mediana == 6.0


def test_first_per_key_follows_order(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), ("j", 5, "z")], "k string, o int, v string")
    got = {r.k: r.v for r in first_per_key(df, ["k"], ["o"]).collect()}
    assert got == {"k": "a", "j": "z"}


def test_top_n_breaks_ties_by_order_columns(spark):
    df = spark.createDataFrame([("m", "b", 5), ("m", "a", 5), ("m", "c", 7), ("n", "z", 1)], "g string, c string, n int")
    got = top_n(df, ["g"], [F.col("n").desc(), F.col("c")], 2).orderBy("g", "posicao").collect()
    assert [(r.g, r.posicao, r.c) for r in got] == [("m", 1, "c"), ("m", 2, "a"), ("n", 1, "z")]


def test_bounded_broadcast_falls_back_for_large_sides(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    joined = big.join(bounded_broadcast(small, max_rows=100), "k")
    assert "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()
    assert bounded_broadcast(big, max_rows=100) is big


def test_forward_fill_does_not_depend_on_partitioning(spark):
    rows = [Row(src=s, n=i, v=(str(i) if i % 4 == 0 else None)) for s in ("a", "b") for i in range(1, 40)]
    df = spark.createDataFrame(rows)
    one = sorted(forward_fill(df.coalesce(1), ["v"], ["src"], ["n"]).collect())
    many = sorted(forward_fill(df.repartition(7), ["v"], ["src"], ["n"]).collect())
    assert one == many
    filled = {(r.src, r.n): r.v for r in one}
    assert filled[("a", 1)] is None and filled[("a", 5)] == "4" and filled[("b", 39)] == "36"


def test_unband_drops_markers_and_tags_rows(spark):
    df = spark.createDataFrame(
        [("s", 1, "M1"), ("s", 2, "x"), ("s", 3, "M2"), ("s", 4, "y"), ("s", 5, "z"), ("t", 1, "w")],
        "src string, n int, v string",
    )
    got = unband(df, F.col("v").startswith("M"), F.col("v"), "band", ["src"], ["n"])
    assert sorted((r.src, r.n, r.band or "") for r in got.collect()) == [
        ("s", 2, "M1"), ("s", 4, "M2"), ("s", 5, "M2"), ("t", 1, ""),
    ]


def test_crosstab_cells_binds_values_to_each_workbook_header(spark):
    rows = spark.createDataFrame(
        [
            ("w1", 1, [None, "202001", "202002", "Soma:"]),
            ("w1", 2, ["A", "1", None, "1"]),
            ("w2", 1, [None, "202101"]),
            ("w2", 2, ["B", "5", "extra"]),
            ("w2", 3, ["C"]),
        ],
        "source string, row_no long, cells array<string>",
    )
    got = sorted((r.source, r.name, r.label, r.value or "") for r in crosstab_cells(rows).collect())
    assert got == [
        ("w1", "A", "202001", "1"), ("w1", "A", "202002", ""), ("w1", "A", "Soma:", "1"),
        ("w2", "B", "202101", "5"), ("w2", "C", "202101", ""),
    ]


def _union_find(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for n, k in edges:
        parent.setdefault(n, n)
        by_key[k].append(n)
    for nodes in by_key.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for n in parent:
        comps[find(n)].append(n)
    return {n: min(ns) for ns in comps.values() for n in ns}


def test_connected_components_match_union_find(spark):
    edges = []
    # A long chain (the worst case for label propagation), a star on one hot key, isolated pairs.
    for i in range(60):
        edges.append((i, f"c{i}"))
        edges.append((i + 1, f"c{i}"))
    for i in range(100, 400):
        edges.append((i, "hot"))
    edges += [(500, "p"), (501, "p"), (502, "q")]
    df = spark.createDataFrame(edges, "node long, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_blank_rows_and_repeated_headers(spark):
    from observa.operators.reshape import crosstab_cells
    from observa.sources.workbooks import rows_as_records

    rows = [("f", "s", 1, ["Nome", "Valor", "Valor"]), ("f", "s", 2, []), ("f", "s", 3, ["a", "1", "2"])]
    sheet = spark.createDataFrame(rows, "source string, sheet string, row_no long, cells array<string>")
    assert {r.row_no: r.record["Valor"] for r in rows_as_records(sheet).collect()} == {2: None, 3: "1"}
    assert {r.name for r in crosstab_cells(sheet).collect()} == {None, "a"}


def test_fill_in_ranges_equals_the_plain_window(spark):
    from observa.operators.reshape import forward_fill, forward_fill_ranges

    pick = random.Random(6)
    rows = [(k, pick.choice([None] * 9 + ["a", "b"]), pick.choice([None] * 30 + [1, 2])) for k in range(5, 400)]
    table = spark.createDataFrame(rows, "n long, x string, y int").withColumn("one", F.lit(1))
    plain = {tuple(r) for r in forward_fill(table, ["x", "y"], ["one"], ["n"]).collect()}
    for size in (1, 7, 1000):
        assert {tuple(r) for r in forward_fill_ranges(table, ["x", "y"], "n", size).collect()} == plain


def test_businesses_are_linked_by_row_numbers(spark, monkeypatch):
    """Made-up contacts: the rounds of linking pass on whole numbers, and the result names the first row."""
    from observa.operators import graph
    from observa.plans.registry import provider_contact_components

    linked, plain = [], graph.connected_components
    monkeypatch.setattr(graph, "connected_components", lambda rows, *names: linked.append(rows.dtypes) or plain(rows, *names))
    rows = [("b.csv", 1, "62 3333-0001", "x@a.example"), ("a.csv", 9, None, "X@a.example "), ("a.csv", 2, "6233330001", None), ("c.csv", 1, "62 3333-0002", "")]
    providers = spark.createDataFrame(rows, "source_file string, row_no long, telefone_comercial string, email_comercial string")
    found = provider_contact_components(providers).collect()
    assert sorted(map(tuple, found)) == [("a.csv", 2, "a.csv", 2, 3), ("a.csv", 9, "a.csv", 2, 3), ("b.csv", 1, "a.csv", 2, 3)]
    assert {kind for _, kind in linked[0]} == {"bigint"}
