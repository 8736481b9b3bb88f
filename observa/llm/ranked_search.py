"""Ranked search in texts: the best documents for each query, by exact integer scores.

``build_index`` cuts the documents into shards, each with inverted lists of its own. A list is a row of
blocks of compressed postings, and each block carries bounds for what it can add to a score.

``search`` runs every query over every shard by Block-Max MaxScore. Lists are taken from the highest
bound down. Once the remaining lists together cannot lift a new document into the best ones, only
documents found so far go on: each is first checked against the bound of the block it would lie in, and
only blocks that can still matter are decompressed. A task carries its best documents from shard to
shard; Spark merges those of all tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from observa.session import new_run_folder
from observa.sources.tables import read_table

SHARD_CHARS = 8_000_000
BLOCK_POSTINGS = 64
#: Queries of one pass are held by the driver and every task; more text than this is searched in several.
PASS_CHARS = 20_000_000
#: Weight of a document's length in its score, in percent.
LENGTH_WEIGHT = 75
_NO_ID = -(1 << 63)
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z is lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERMS).split()


def _varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in groups of seven bits, lowest first, and where each one begins."""
    sizes = np.ones(len(values), dtype=np.int64)
    for bits in range(7, 35, 7):
        sizes += values >= 1 << bits
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(sizes.sum(), dtype=np.uint8)
    for k in range(sizes.max(initial=0)):
        has = sizes > k
        out[starts[has] + k] = (values[has] >> 7 * k & 127) | np.where(sizes[has] > k + 1, 128, 0)
    return out, starts


def _numbers(raw: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(np.concatenate([[True], raw[:-1] < 128]))
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(starts, append=len(raw)))
    return np.add.reduceat((raw & 127).astype(np.int64) << 7 * place, starts)


SHARD = pa.schema([
    ("n_docs", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.binary()), ("found_in", pa.binary()),
    ("doc_ids", pa.binary()), ("sizes", pa.binary()), ("blocks", pa.binary()), ("postings", pa.binary()),
])


def make_shard(ids: list[int | None], texts: list[str | None]) -> dict:
    """The inverted lists of some documents as a row of ``SHARD``; documents without terms are left out."""
    found = [terms_of(t) for t in texts]
    sizes = np.array([len(f) for f in found], dtype=np.int64)
    codes, terms = pd.factorize(np.array([t for f in found for t in f], dtype=object))
    ids = np.array([_NO_ID if i is None else i for i in ids], dtype=np.int64)[sizes > 0]
    sizes = sizes[sizes > 0]
    keys, times = np.unique(codes * len(ids) + np.repeat(np.arange(len(ids)), sizes), return_counts=True)
    term, doc = np.divmod(keys, max(len(ids), 1))
    found_in = np.bincount(term, minlength=len(terms))
    in_list = np.arange(len(keys)) - np.repeat(np.cumsum(found_in) - found_in, found_in)
    opens = in_list % BLOCK_POSTINGS == 0
    gaps = np.where(opens, doc, np.diff(doc, prepend=0))
    packed, at = _varints(np.stack([gaps, times], axis=1).ravel())
    first = np.flatnonzero(opens)
    blocks = np.stack([at[::2][first], doc[first], np.maximum.reduceat(times, first), np.minimum.reduceat(sizes[doc], first)]) if len(first) else np.zeros((4, 0))
    return {
        "n_docs": len(ids), "n_terms": int(sizes.sum()), "terms": b" ".join(terms), "found_in": found_in.astype("<u4").tobytes(),
        "doc_ids": ids.tobytes(), "sizes": sizes.tobytes(), "blocks": blocks.astype("<u4").tobytes(), "postings": packed.tobytes(),
    }


def build_index(docs: DataFrame, folder: str, shard_chars: int = SHARD_CHARS) -> None:
    """Write the inverted lists of all whole texts of ``docs`` (``doc_id``, ``text``) as a Parquet table.

    Null and empty texts have no terms and are never found. A shard is closed once its texts have
    ``shard_chars`` characters. ``folder`` must not exist yet.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        texts: list[str | None] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= shard_chars:
                    yield pa.RecordBatch.from_pylist([make_shard(ids, texts)], schema=SHARD)
                    ids, texts, size = [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([make_shard(ids, texts)], schema=SHARD)

    columns = "n_docs long, n_terms long, " + ", ".join(f"{name} binary" for name in SHARD.names[2:])
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(shards, columns).write.parquet(folder)


class Shard:
    """The inverted lists of one shard, with the lengths' part of the scores worked out."""

    def __init__(self, row: dict, wanted: set[bytes], n_docs: int, n_terms: int):
        found_in = np.frombuffer(row["found_in"], "<u4")
        per_list = -(-found_in.astype(np.int64) // BLOCK_POSTINGS)
        last = np.cumsum(per_list)
        #: First and last block of each wanted term, and its number of postings.
        self.lists = {t: (int(last[i] - per_list[i]), int(last[i]), int(found_in[i])) for i, t in enumerate(row["terms"].split(b" ")) if t in wanted}
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.length = length_part(np.frombuffer(row["sizes"], np.int64), n_docs, n_terms)
        self.offsets, self.first_doc, most, least = np.frombuffer(row["blocks"], "<u4").astype(np.int64).reshape(4, -1)
        self.bounds = term_part(most, length_part(least, n_docs, n_terms))
        self.postings = np.frombuffer(row["postings"], np.uint8)
        self.offsets = np.append(self.offsets, len(self.postings))

    def read(self, term: bytes, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in some blocks of a term's list, in order, and what the term is worth in each."""
        low, high, found_in = self.lists[term]
        postings = np.where(blocks == high - 1, found_in - BLOCK_POSTINGS * (high - 1 - low), BLOCK_POSTINGS)
        numbers = _numbers(np.concatenate([self.postings[self.offsets[b] : self.offsets[b + 1]] for b in blocks]))
        docs, times = np.cumsum(numbers[::2]), numbers[1::2]
        # Every block begins with a document's number instead of a gap.
        docs -= np.repeat(docs[np.cumsum(postings) - postings] - self.first_doc[blocks], postings)
        return docs, term_part(times, self.length[docs])


def length_part(sizes: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    return 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * sizes * n_docs // max(n_terms, 1)


def term_part(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * times // (1000 * times + 8 * length)


def best_documents(shard: Shard, query: list[tuple[bytes, int]], k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best scores above 0 and their documents, from a shard and the ``best`` so far.

    ``query`` has the weight of each term. Documents of equal score are in ascending order of their id.
    """
    lists = sorted(((weight * int(shard.bounds[slice(*shard.lists[term][:2])].max()), weight, term) for term, weight in query if term in shard.lists), reverse=True)
    scores = np.zeros(len(shard.doc_ids), dtype=np.int64)
    needed = int(best[0][-1]) if len(best[0]) == k else 1
    rest = sum(bound for bound, *_ in lists)
    found: np.ndarray | None = None
    for bound, weight, term in lists:
        low, high, _ = shard.lists[term]
        if found is None and rest < needed:
            found = np.flatnonzero(scores)
        rest -= bound
        if found is None:
            docs, worth = shard.read(term, np.arange(low, high))
            scores[docs] += weight * worth
        else:
            found = found[scores[found] + bound + rest >= needed]
            blocks = low + np.searchsorted(shard.first_doc[low:high], found, "right") - 1
            inside = blocks >= low
            can = scores[found] + rest + np.where(inside, weight * shard.bounds[blocks], 0) >= needed
            found, blocks = found[can], blocks[can & inside]
            if len(blocks):
                docs, worth = shard.read(term, np.unique(blocks))
                at = np.minimum(np.searchsorted(found, docs), len(found) - 1)
                hit = found[at] == docs
                scores[docs[hit]] += weight * worth[hit]
        seen = scores if found is None else scores[found]
        if len(seen) >= k:
            needed = max(needed, int(np.partition(seen, len(seen) - k)[-k]))
    found = np.flatnonzero(scores >= needed) if found is None else found[scores[found] >= needed]
    scores, ids = np.concatenate([best[0], scores[found]]), np.concatenate([best[1], shard.doc_ids[found]])
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search(spark: SparkSession, folder: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of an index for each query.

    Score: per term of the query, repeats included, ``w * (10**9 * tf div (1000 * tf + 8 * m))``, where
    ``tf`` counts the term in the document, ``w`` is ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` for the
    ``df`` of ``N`` documents that hold it, and ``m`` grows with the document's share of all terms. Only
    scores above 0 count; equal ones are in ascending order of ``doc_id``, a null id first. Equal rows of
    ``queries`` (``item_id``, ``text``) are one query. Many queries are searched in several passes.
    """
    queries = queries.select("item_id", "text").distinct()
    chars = queries.agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 50)).first()[0] or 0
    passes = -(-chars // PASS_CHARS)
    index = spark.read.parquet(folder)
    totals = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    none = spark.createDataFrame([], queries.schema).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    found = [_search_pass(index, queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n), *totals, k) for n in range(passes)]
    out = found[0] if found else none
    for more in found[1:]:
        out = out.union(more)
    return out


def _search_pass(index: DataFrame, queries: DataFrame, n_docs: int, n_terms: int, k: int) -> DataFrame:
    spark = index.sparkSession
    rows = [(row.item_id, Counter(terms_of(row.text))) for row in queries.collect()]
    wanted = spark.sparkContext.broadcast({term for _, terms in rows for term in terms})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, found_in in zip(*batch.columns):
                pairs = [(t, int(n)) for t, n in zip(terms.as_py().split(b" "), np.frombuffer(found_in.as_py(), "<u4")) if t in wanted.value]
                yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], kind) for k, kind in enumerate((pa.binary(), pa.int64()))], ["term", "n"])

    counted = index.select("terms", "found_in").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    weights = {bytes(r.term): math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r.n + 1))) for r in counted.collect()}
    weighted = spark.sparkContext.broadcast([[(t, weights[t] * times) for t, times in terms.items() if t in weights] for _, terms in rows])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(weighted.value)
        for batch in batches:
            for at in range(batch.num_rows):
                shard = Shard(batch.slice(at, 1).to_pylist()[0], wanted.value, n_docs, n_terms)
                tops = [best_documents(shard, query, k, top) for query, top in zip(weighted.value, tops)]
        numbers = np.repeat(np.arange(len(tops)), [len(scores) for scores, _ in tops])
        scores, ids = (np.concatenate([top[c] for top in tops] + [np.zeros(0, np.int64)]) for c in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], ["query", "doc_id", "score"])

    first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = index.mapInArrow(best, "query long, doc_id long, score long").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    items = spark.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(rows)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return ranked.join(items, "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    folder = new_run_folder(spark, "search")
    build_index(read_table(spark, tables_dir, "documents"), folder)
    return search(spark, folder, read_table(spark, tables_dir, "benchmark"))
