"""Ranked search against scores worked out for every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from observa.llm import ranked_search
from observa.llm.ranked_search import Shard, best_documents, build_index, make_shard, search
from observa.session import new_run_folder


def brute_force(docs, text, k=10):
    def terms(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    bags = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total, found_in = sum(sum(b.values()) for _, b in bags), Counter(t for _, b in bags for t in b)
    scored = []
    for i, bag in bags:
        m = 25 + (75 * sum(bag.values()) * len(bags)) // total
        score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * found_in[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms(text) if t in bag)
        if score > 0:
            scored.append((-score, -1 if i is None else i))
    return [(r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]


def made_up_docs(pick, size):
    vocabulary = [f"{c}{n}" for n in range(60) for c in "abÉ漢"]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    return [(k, "; ".join(pick.choices(vocabulary, weights, k=pick.choice([3, 20, 200])))) for k in pick.sample(range(size * 3), size)]


@pytest.mark.parametrize("chars", [2_000, 10_000_000])
def test_search_equals_brute_force(spark, monkeypatch, chars):
    monkeypatch.setattr(ranked_search, "PASS_CHARS", 500)
    pick = random.Random(chars)
    docs = made_up_docs(pick, 500)
    docs += [(2000, None), (2001, ""), (2002, " .,"), (2003, docs[0][1]), (2004, docs[0][1]), (None, docs[0][1]), (2005, "B1 " * 100_000), (2006, "only here")]
    queries = [(k, pick.choice(docs)[1][:200] if k % 3 else " ".join(pick.choices(["a0", "b0", "A1", "É3", "b9"], k=4))) for k in range(40)]
    queries += [(100, None), (101, "nowhere"), (102, "here"), (103, docs[0][1]), (103, docs[0][1])]
    folder = new_run_folder(spark, "search")
    build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), folder, shard_chars=chars)
    found = {}
    for r in search(spark, folder, spark.createDataFrame(queries, "item_id long, text string")).collect():
        found.setdefault(r.item_id, []).append((r.rank, -1 if r.doc_id is None else r.doc_id, r.score))
    for item_id, text in queries:
        assert sorted(found.get(item_id, [])) == brute_force(docs, text), text


def test_blocks_that_cannot_matter_stay_packed(monkeypatch):
    rare, common = [(k, "rare " * 3) for k in range(20)], [(k, "common word here") for k in range(20, 5000)]
    docs = rare + common
    shard = Shard(make_shard(*map(list, zip(*docs))), {b"rare", b"common"}, len(docs), 15_000)
    read, real = [], Shard.read
    monkeypatch.setattr(Shard, "read", lambda self, term, blocks: read.append((term, len(blocks))) or real(self, term, blocks))
    none = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    assert best_documents(shard, [(b"rare", 5000), (b"common", 2)], 10, none)[1].tolist() == list(range(10))
    assert read == [(b"rare", 1)]


def test_empty_tables(spark):
    folder = new_run_folder(spark, "search")
    build_index(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert search(spark, folder, spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
    assert search(spark, folder, spark.createDataFrame([], "item_id long, text string")).count() == 0
