"""Perplexity from a Brown class-based bigram model.

Word counts cover all training texts, and every training word has a class. The most frequent words are
assigned by exchange: each word in turn moves to the class that raises the likelihood of the corpus most.
All other words then move to the class that best fits the classes found around them, many words at a time.
A token's probability is that of its class after the class before, times that of the word within its class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from observa.llm.words import word_hashes
from observa.session import ensure_checkpoint_dir
from observa.sources.tables import read_table

CLASSES = 64
CLUSTERED_WORDS = 1000  # assigned one after the other; the others are assigned side by side
FREQUENT_SHARE = 1e-5  # at most 1 / FREQUENT_SHARE words can be this frequent
END = np.uint64(0)
FLUSH_WORDS = 2_000_000
FIT_UNITS = 1 << 20  # fits are whole numbers of this fraction, so their sums don't depend on the order


def _tokens(text: str | None) -> np.ndarray:
    return np.append(word_hashes(text), END)


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` of all tokens in column ``text``; added up within tasks before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def summed() -> pd.DataFrame:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pd.DataFrame({"word": words.view(np.int64), "n": n})

        for rows in batches:
            for text in rows.text:
                held.append(_tokens(text))
            if sum(map(len, held)) > FLUSH_WORDS:
                yield summed()
        if held:
            yield summed()

    return texts.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of ``words`` (sorted) follows another; all other words count as the last one."""
    size = len(words) + 1
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(size * size, dtype=np.int64)
        for rows in batches:
            for text in rows.text:
                at = _places(shared.value, _tokens(text))
                np.add.at(sums, np.append(_places(shared.value, np.array([END])), at[:-1]) * size + at, 1)
        seen = np.flatnonzero(sums)
        yield pd.DataFrame({"cell": seen, "n": sums[seen]})

    out = np.zeros(size * size, dtype=np.int64)
    for row in texts.select("text").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        out[row.cell] = row.n  # at most size * size rows
    return out.reshape(size, size)


def _places(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
    return np.where(words[at] == tokens, at, len(words))


def exchange_classes(pairs: np.ndarray, fixed: list[int], classes: int = CLASSES, passes: int = 8) -> np.ndarray:
    """Class of each word from the pair counts. Words in ``fixed`` keep a class of their own."""

    def xlogx(x):
        return x * np.log(np.maximum(x, 1))

    size = len(pairs)
    free = [w for w in np.argsort(-pairs.sum(axis=0), kind="stable").tolist() if w not in fixed]
    of = np.zeros(size, dtype=np.int64)
    of[free] = np.arange(len(free)) % classes
    of[fixed] = classes + np.arange(len(fixed))
    total = classes + len(fixed)
    member = np.eye(total, dtype=np.int64)[of]
    table = member.T @ pairs @ member
    for _ in range(passes):
        moved = 0
        for w in free:
            old, own = of[w], pairs[w, w]
            after = np.bincount(of, pairs[w], total).astype(np.int64)
            before = np.bincount(of, pairs[:, w], total).astype(np.int64)
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            rows, columns, corner = table[:classes], table[:, :classes].T, np.arange(classes)
            gain = xlogx(rows + after) - xlogx(rows) + xlogx(columns + before) - xlogx(columns)
            gain[corner, corner] = xlogx(table[corner, corner] + after[:classes] + before[:classes] + own) - xlogx(table[corner, corner])
            for sums, more in ((rows.sum(axis=1), after.sum() + own), (columns.sum(axis=1), before.sum() + own)):
                gain[:, 0] -= xlogx(sums + more) - xlogx(sums)
            new = int(gain.sum(axis=1).argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            of[w] = new
            moved += new != old
        if not moved:
            break
    return of


def class_words(texts: DataFrame, words: np.ndarray, of: np.ndarray, table: np.ndarray) -> DataFrame:
    """``word, n, class`` of all words of ``texts`` that are not in ``words``.

    ``of`` gives the classes of ``words`` and, last, the class that stands for all others; ``table`` how often a class
    follows another. A word's class is the one that makes its neighbours' classes most likely, over all its occurrences.
    """
    total = len(table)
    logs, sizes = np.log(table + 0.5), np.log(table.sum(axis=0) + 0.5 * total)
    fit = logs[:, None, :CLASSES] + logs.T[None, :, :CLASSES] - 2 * sizes[:CLASSES]
    fit = np.rint(fit.reshape(total * total, CLASSES) * FIT_UNITS).astype(np.int64)
    shared = texts.sparkSession.sparkContext.broadcast((words, of, fit))

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, of, _ = shared.value
        end = _places(words, np.array([END]))
        for rows in batches:
            out = [(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64))]
            for text in rows.text:
                tokens = _tokens(text)
                at = _places(words, tokens)
                chain = of[np.concatenate([end, at])]
                other = np.flatnonzero(at == len(words))  # never the last token, which is an end
                out.append((tokens[other], chain[other] * total + chain[other + 2]))
            tokens, around = map(np.concatenate, zip(*out))
            yield pd.DataFrame({"word": tokens.view(np.int64), "around": around.astype(np.int32)})

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fit = shared.value[2]
        word, n, fits = None, 0, None  # the last word so far, which may go on in the next batch
        for rows in batches:
            if not len(rows):
                continue
            values = rows.word.to_numpy()
            starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
            found, times, sums = values[starts], np.diff(np.append(starts, len(values))), np.add.reduceat(fit[rows.around.to_numpy()], starts)
            if word == found[0]:
                times[0] += n
                sums[0] += fits
            elif word is not None:
                yield pd.DataFrame({"word": [word], "n": [n], "class": [fits.argmax()]})
            yield pd.DataFrame({"word": found[:-1], "n": times[:-1], "class": sums[:-1].argmax(axis=1)})
            word, n, fits = found[-1], times[-1], sums[-1]
        if word is not None:
            yield pd.DataFrame({"word": [word], "n": [n], "class": [fits.argmax()]})

    found = texts.select("text").mapInPandas(neighbours, "word long, around int")
    return found.repartition("word").sortWithinPartitions("word").mapInPandas(choose, "word long, n long, class int")


def count_moves(chains: DataFrame, total: int, end: int) -> np.ndarray:
    """How often each of ``total`` classes follows another in column ``chain``, one byte per token."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(total * total, dtype=np.int64)
        for rows in batches:
            for chain in rows.chain:
                of = np.frombuffer(chain, np.uint8).astype(np.int64)
                sums += np.bincount(np.append(end, of[:-1]) * total + of, minlength=total * total)
        seen = np.flatnonzero(sums)
        yield pd.DataFrame({"cell": seen, "n": sums[seen]})

    out = np.zeros(total * total, dtype=np.int64)
    for row in chains.select("chain").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        out[row.cell] = row.n  # at most total * total rows
    return out.reshape(total, total)


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores for ``docs`` (``doc_id``, ``text``, boolean ``held_out``), learnt from rows not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``: log10
    probabilities under single-word counts and under the class model. Null texts are empty: one end
    token. Frequent words are looked up in place; the others are joined with their counts and classes, so
    that no join key is hot and no table of all words is sent around.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    train = docs.where(~F.col("held_out"))
    top = count_words(train).where("word != 0").orderBy(F.desc("n"), F.desc("word")).limit(CLUSTERED_WORDS).toPandas()
    words = np.sort(np.append(top.word.to_numpy(dtype=np.int64).view(np.uint64), END))
    pairs = count_pairs(train, words)
    end_at, rest_at = int(_places(words, np.array([END]))[0]), len(words)
    of = exchange_classes(pairs, [end_at, rest_at])
    end, unseen, total = int(of[end_at]), int(of[rest_at]), int(of.max()) + 1
    member = np.eye(total, dtype=np.int64)[of]
    classed = class_words(train, words, of, member.T @ pairs @ member).checkpoint()
    n = int(pairs.sum())
    kinds = np.bincount(of[:-1], pairs.sum(axis=0)[:-1] > 0, total).astype(np.int64)  # distinct words by class
    for row in classed.groupBy("class").agg(F.count("*").alias("n")).collect():
        kinds[row["class"]] += row.n

    # All frequent words with their counts and classes, at most 1 / FREQUENT_SHARE, and the end.
    others = classed.where(F.col("n") >= n * FREQUENT_SHARE).toPandas()
    known = np.concatenate([words, others.word.to_numpy(dtype=np.int64).view(np.uint64)])
    order = np.argsort(known)
    amounts = np.concatenate([pairs.sum(axis=0)[:-1], others.n.to_numpy(dtype=np.int64)])[order]
    classes = np.concatenate([of[:-1], others["class"].to_numpy(dtype=np.int64)])[order].astype(np.uint8)
    lookup = docs.sparkSession.sparkContext.broadcast((known[order], amounts, classes))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, amounts, classes = lookup.value
        logs, classes = np.log10(amounts + 0.5), np.append(classes, np.uint8(unseen))
        for rows in batches:
            out = []
            for text in rows.text:
                tokens = _tokens(text)
                at = _places(known, tokens)
                seen = at < len(known)
                out.append((len(tokens), int((amounts[at[seen]] > 0).sum()), logs[at[seen]].sum(), classes[at].tobytes(), tokens[~seen].view(np.int64)))
            yield pd.concat([rows[["doc_id", "held_out"]].reset_index(drop=True), pd.DataFrame(out, columns=["n_tokens", "seen", "logs", "chain", "rare"])], axis=1).astype({"doc_id": "Int64"})

    schema = "doc_id long, held_out boolean, n_tokens long, seen long, logs double, chain binary, rare array<long>"
    # The row number is stored with the rows, so it stays the same if a task is run again.
    looked_up = docs.select("doc_id", "held_out", "text").mapInPandas(look_up, schema).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = looked_up.select("row", F.posexplode("rare").alias("place", "word"))
    # A place among the text's rare words and the class there in one number: the class is the last byte.
    placed = F.when(F.col("n") > 0, F.col("place").cast("long") * 256 + F.col("class"))
    joined = rare.join(classed, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"), F.collect_list(placed).alias("placed")
    )

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            chains = []
            for chain, placed in zip(rows.chain, rows.placed):
                if placed is not None and len(placed):
                    of = np.frombuffer(chain, np.uint8).copy()
                    of[np.flatnonzero(of == unseen)[placed >> 8]] = placed & 255
                    chain = of.tobytes()
                chains.append(chain)
            yield rows.drop(columns="placed").assign(chain=chains).astype({"doc_id": "Int64"})

    filled = looked_up.join(joined, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("seen") + F.coalesce(F.size("placed"), F.lit(0))).alias("n_known"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))).alias("logs"), "chain", "placed",
    )
    chained = filled.mapInPandas(fill, "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, chain binary").checkpoint()

    moves = count_moves(chained.where(~F.col("held_out")), total, end)
    # All unseen words count as one word with a class of its own.
    steps = np.log10((moves + 0.5) / (moves + 0.5).sum(axis=1, keepdims=True)) - np.log10(moves.sum(axis=0) + 0.5 * np.maximum(kinds, 1))
    model = docs.sparkSession.sparkContext.broadcast(steps)

    @F.pandas_udf("double")
    def along(chains: pd.Series) -> pd.Series:
        def total_of(chain: bytes) -> float:
            of = np.frombuffer(chain, np.uint8)
            return float(model.value[np.append(np.uint8(end), of[:-1]), of].sum())

        return chains.map(total_of).astype("float64")

    return chained.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(n + 0.5 * (kinds.sum() + 1)))).alias("base_score"),
        (F.col("logs") + along("chain")).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, chosen by a checksum of the id, is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return score_texts(docs.withColumn("held_out", held_out))
