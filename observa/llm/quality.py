"""Quality rules: plain text statistics, likeness to trusted documents, and words of toxic ones.

The likeness is the log-likelihood ratio between two multinomials over hashed word n-grams,
one counted over trusted documents, one over the whole corpus, divided by the number of n-grams.
Toxicity is the log ratio of how many toxic documents hold a word to how many would if toxic documents
were like all others; the word with the highest ratio decides, so that long texts do not thin it. A
document is kept when its likeness reaches one fixed threshold and its toxicity stays below another;
nothing is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from observa.llm.words import ngram_hashes, word_hashes
from observa.sources.tables import read_table

BUCKETS = 1 << 18  # so many that frequent words rarely share one
LIKENESS_BUCKETS = 1 << 12  # a divisor of BUCKETS; coarse, so that unseen words of good documents count too
ORDERS = (1,)  # word n-grams; single words tell unseen good documents from bad ones best
THRESHOLD = -0.12
TOXIC_THRESHOLD = 0.8
TOXIC_PRIOR = 5  # documents added to both counts of a word, so that rare words prove nothing
LABELLED_DOCUMENTS = 20_000  # at most so many trusted and so many toxic ones are learnt from; corpus counts cover all texts
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"


def _buckets(hashes: np.ndarray) -> np.ndarray:
    grams = np.concatenate([ngram_hashes(hashes, n) for n in ORDERS])
    return (grams >> np.uint64(40)).astype(np.int64) % BUCKETS


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``bucket, trusted, total, toxic_docs, docs`` over all texts.

    ``docs`` has ``text`` and boolean ``trusted`` and ``toxic``. The first two counts are of n-grams,
    the others of documents. Each task adds up its own texts first, so at most ``BUCKETS`` rows per
    task are shuffled.
    """
    names = ["trusted", "total", "toxic_docs", "docs"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((4, BUCKETS), dtype=np.int64)
        for rows in batches:
            for text, trusted, toxic in zip(rows.text, rows.trusted, rows.toxic):
                found, times = np.unique(_buckets(word_hashes(text)), return_counts=True)
                sums[1, found] += times
                sums[3, found] += 1
                if trusted:
                    sums[0, found] += times
                if toxic:
                    sums[2, found] += 1
        seen = np.flatnonzero(sums[1])
        yield pd.DataFrame({"bucket": seen} | {name: sums[k][seen] for k, name in enumerate(names)})

    counted = docs.select("text", "trusted", "toxic").mapInPandas(count, "bucket long, trusted long, total long, toxic_docs long, docs long")
    return counted.groupBy("bucket").agg(*[F.sum(name).alias(name) for name in names])


def log_ratios(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log ratios per bucket for likeness and for toxicity: as many numbers at any corpus size.

    Without trusted documents all likeness ratios are 0, and without toxic ones all toxicity ratios,
    so that only the other rules decide.
    """
    rows = count_ngrams(docs).toArrow()  # at most BUCKETS rows
    counts = np.zeros((4, BUCKETS))
    counts[:, rows["bucket"].to_numpy()] = [rows[name].to_numpy() for name in ("trusted", "total", "toxic_docs", "docs")]
    sums = counts[:2].reshape(2, -1, LIKENESS_BUCKETS).sum(axis=1)
    likeness = np.zeros(LIKENESS_BUCKETS)
    if sums[0].any():
        smooth = sums + sums[1] / max(sums[1].sum(), 1) * 1000 + 0.01  # the corpus is the prior of both
        likeness = np.log(smooth[0] / smooth[0].sum()) - np.log(smooth[1] / smooth[1].sum())
    expected = counts[3] * counts[2].sum() / max(counts[3].sum(), 1)
    return likeness, np.log((counts[2] + TOXIC_PRIOR) / (expected + TOXIC_PRIOR))


def text_statistics(text: str | None, likeness: np.ndarray, toxicity: np.ndarray) -> tuple:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, likeness, toxicity`` of one text."""
    text = text or ""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    hashes = word_hashes(text, lower=False)
    repeated = np.zeros(len(hashes), dtype=bool)
    if len(hashes) >= 3:
        _, where, counts = np.unique(ngram_hashes(hashes, 3), return_inverse=True, return_counts=True)
        again = counts[where] > 1
        for k in range(3):
            repeated[k : k + len(again)] |= again
    grams = _buckets(word_hashes(text))
    return (
        len(hashes),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        int(repeated.sum()),
        float(likeness[grams % LIKENESS_BUCKETS].mean()) if len(grams) else 0.0,
        float(toxicity[grams].max()) if len(grams) else 0.0,
    )


def _marked(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` with a boolean column ``name``: whether the document is among ``ids``."""
    # A bounded choice by hash, so that the ids can be sent to the texts and no text is shuffled.
    chosen = ids.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS)
    joined = docs.join(F.broadcast(chosen.withColumn(name, F.lit(True))), "doc_id", "left")
    return joined.withColumn(name, F.coalesce(name, F.lit(False)))


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, toxic: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``quality``: a struct of the statistics, ``base_failed`` and ``kept``.

    ``trusted`` holds the ``doc_id`` of documents known to be good, ``toxic`` of those known to be
    toxic; null and repeated ids there are harmless, and ``LABELLED_DOCUMENTS`` of each at most are
    used. Null texts have no words and fail. All columns of ``docs`` stay.
    """
    marked = _marked(docs.select("doc_id", "text"), trusted, "trusted")
    marked = marked.withColumn("toxic", F.lit(False)) if toxic is None else _marked(marked, toxic, "toxic")
    shared = docs.sparkSession.sparkContext.broadcast(log_ratios(marked))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "likeness", "toxicity"]

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, likeness double, toxicity double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t, *shared.value) for t in texts], columns=names)

    stats = F.col("quality")
    failed = (stats.n_words < MIN_WORDS) | (100 * stats.n_repeat_words > MAX_REPEATED_PERCENT * stats.n_words)
    passed = (stats.likeness >= threshold) & (stats.toxicity < TOXIC_THRESHOLD)
    measured = docs.withColumn("quality", measure("text"))
    return measured.withColumn("quality", stats.withField("base_failed", failed).withField("kept", ~failed & passed))


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return read_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of documents labelled as toxic."""
    return read_table(spark, tables_dir, "labels").where("toxic = 1").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    trusted, toxic = trusted_documents(spark, tables_dir), toxic_documents(spark, tables_dir)
    return apply_quality_rules(docs, trusted, toxic=toxic).select("doc_id", "quality.*")
