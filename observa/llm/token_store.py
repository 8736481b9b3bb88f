"""Token ids of a corpus in files that give direct access to every token.

The ids are cut into levels of chunks. The first level holds the lowest bits of every id and a bitmap
that says which ids go on; the next level holds the next bits of those only, and so on. A directory of
counts turns a place in one level into the place in the next, so one token is read from a few bytes
without decoding its neighbours. The widths of the levels are chosen to make each segment smallest.

A store is a folder with two Parquet tables, so any file system that Spark reaches can hold it:
``segments`` has the codes of whole documents in document order, ``shards`` the place in the corpus
where each writing task's tokens begin.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from observa.llm.word_encoder import WordEncoder
from observa.session import new_run_folder
from observa.sources.tables import read_table

SEGMENT_TOKENS = 1 << 18
_RANK_BITS = 512
_JOINED_WORDS = 20_000
#: How byte-level vocabularies write a space.
_SPACE = "\u0120"


def level_widths(ids: np.ndarray) -> list[int]:
    """Bits per level that make the codes smallest, lowest bits first."""
    lengths = np.bincount(np.frexp(ids.astype(np.float64))[1], minlength=2)
    longer = len(ids) - np.cumsum(lengths)
    most = len(lengths) - 1
    # best[a]: bits needed beyond the lowest a, and the width of the level that starts there.
    best: dict[int, tuple[float, int]] = {most: (0, 0)}
    for a in range(most - 1, -1, -1):
        here = len(ids) if a == 0 else int(longer[a])
        best[a] = min((here * (b - a + (b < most) * (1 + 32 / _RANK_BITS)) + best[b][0], b - a) for b in range(a + 1, most + 1))
    widths, at = [], 0
    while at < most:
        widths.append(best[at][1])
        at += widths[-1]
    return widths


def pack(ids: np.ndarray) -> bytes:
    """The codes of unsigned 32-bit ids."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    widths = level_widths(ids) if len(ids) else []
    parts = [np.array([len(ids), len(widths), *widths], dtype="<u4").tobytes()]
    for k, width in enumerate(widths):
        bits = np.unpackbits(ids.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
        parts.append(np.packbits(bits, bitorder="little").tobytes())
        if k + 1 < len(widths):
            ids = ids >> np.uint32(width)
            goes_on = ids > 0
            before = np.cumsum(np.add.reduceat(goes_on, np.arange(0, len(ids), _RANK_BITS), dtype=np.uint32))
            parts += [np.packbits(goes_on, bitorder="little").tobytes(), np.array([0, *before], dtype="<u4").tobytes()]
            ids = ids[goes_on]
    return b"".join(parts)


class Codes:
    """Packed ids: ``codes[i]`` reads one id, ``codes.all()`` decodes every one."""

    def __init__(self, packed: bytes):
        self.packed = packed
        self.size, levels = np.frombuffer(packed, "<u4", 2).tolist()
        at, count = 8 + 4 * levels, self.size
        #: Per level: width, number of chunks, and where its chunks, bitmap and directory begin.
        self.levels = []
        for k, width in enumerate(np.frombuffer(packed, "<u4", levels, 8).tolist()):
            bitmap = at + (count * width + 7) // 8
            ranks = bitmap + (count + 7) // 8
            self.levels.append((width, count, at, bitmap, ranks))
            if k + 1 < levels:
                at = ranks + 4 * (-(-count // _RANK_BITS) + 1)
                count = int.from_bytes(packed[at - 4 : at], "little")

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = shift = 0
        for k, (width, _, chunks, bitmap, ranks) in enumerate(self.levels):
            value |= (self._bits(chunks, i * width, width)) << shift
            if k + 1 == len(self.levels) or not self._bits(bitmap, i, 1):
                break
            block, inside = divmod(i, _RANK_BITS)
            before = int.from_bytes(self.packed[ranks + 4 * block : ranks + 4 * block + 4], "little")
            i = before + self._bits(bitmap, block * _RANK_BITS, inside).bit_count()
            shift += width
        return value

    def _bits(self, start: int, at: int, count: int) -> int:
        first, skip = divmod(at, 8)
        raw = self.packed[start + first : start + (at + count + 7) // 8]
        return int.from_bytes(raw, "little") >> skip & ((1 << count) - 1)

    def all(self) -> np.ndarray:
        out, shift, rows = np.zeros(self.size, dtype="<u4"), 0, None
        for k, (width, count, chunks, bitmap, _) in enumerate(self.levels):
            raw = np.frombuffer(self.packed, np.uint8, (count * width + 7) // 8, chunks)
            bits = np.zeros((count, 32), dtype=np.uint8)
            bits[:, :width] = np.unpackbits(raw, count=count * width, bitorder="little").reshape(count, width)
            values = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel() << np.uint32(shift)
            if rows is None:
                out, rows = values, np.arange(count)
            else:
                out[rows] |= values
            if k + 1 < len(self.levels):
                goes_on = np.unpackbits(np.frombuffer(self.packed, np.uint8, (count + 7) // 8, bitmap), count=count, bitorder="little")
                rows = rows[goes_on.view(bool)]
            shift += width
        return out


class LibraryEncoder(WordEncoder):
    """The ``tokenizers`` library, given each distinct word once."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True

    def encode_alone(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words without white space are encoded as one text; in that, each begins at an id that starts with a space."""
        odd = np.array([not w or " " in w or w[-1].isspace() for w in words], dtype=bool)
        plain = [w for w, o in zip(words, odd) if not o]
        joined = self.encode_alone([" " + " ".join(plain[k : k + _JOINED_WORDS]) for k in range(0, len(plain), _JOINED_WORDS)])
        together = np.concatenate([*joined, np.zeros(0, "<u4")])
        rest, at_rest, sizes_rest = super().encode_words([w for w, o in zip(words, odd) if o])
        at, sizes = np.zeros((2, len(words)), dtype=np.int64)
        at[~odd] = np.flatnonzero(self.opens_word[together])
        sizes[~odd] = np.diff(at[~odd], append=len(together))
        at[odd], sizes[odd] = len(together) + at_rest, sizes_rest
        return np.concatenate([together, rest]), at, sizes


def write_tokens(docs: DataFrame, folder: str, end_id: int, tokenizer: str | None = None) -> None:
    """Write the ids of every whole text of ``docs`` (``doc_id``, ``text``), each followed by ``end_id``.

    Documents lie in ascending order of their id, those without an id first; rows that share an id are
    ordered by text. A null text is empty. ``tokenizer`` is the path of a ``tokenizer.json``, by default
    ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. ``folder`` must not exist yet.
    """
    spark = docs.sparkSession
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    end = np.uint32(end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        coder, shard = LibraryEncoder(shared.value), TaskContext.get().partitionId()
        ids: list[int | None] = []
        held: list[np.ndarray] = []
        begin = size = 0

        def segment() -> pa.RecordBatch:
            ends = np.cumsum([len(h) for h in held])
            row = {"shard": shard, "first": begin, "n_tokens": size, "doc_ids": ids, "ends": ends.tolist(), "codes": pack(np.concatenate(held))}
            return pa.RecordBatch.from_pylist([row], schema=segments)

        for batch in batches:
            for doc_id, tokens in zip(batch.column(0).to_pylist(), coder.encode(batch.column(1).to_pylist())):
                held.append(np.append(tokens, end))
                ids.append(doc_id)
                size += len(held[-1])
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    begin, size, ids, held = begin + size, 0, [], []
        if held:
            yield segment()

    segments = pa.schema([
        ("shard", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("codes", pa.binary()),
    ])
    # The text's hash only spreads rows that share an id over several tasks.
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    ordered = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie", "text").select("doc_id", "text")
    ordered.mapInArrow(encode, "shard int, first long, n_tokens long, doc_ids array<long>, ends array<long>, codes binary").write.parquet(f"{folder}/segments")
    sizes = spark.read.parquet(f"{folder}/segments").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    # One row per writing task, so a single running sum is small.
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes.select("shard", before.alias("shard_start")).write.parquet(f"{folder}/shards")


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    stored = spark.read.parquet(f"{folder}/segments").join(spark.read.parquet(f"{folder}/shards"), "shard")
    return stored.withColumn("start", F.col("shard_start") + F.col("first"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, tokens`` of every stored document, its end id included.

    ``start`` is the number of tokens before it in the corpus; ``tokens`` holds the ids as
    little-endian 32-bit numbers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, ids, ends, packed = (batch.column(c)[row] for c in range(4))
                tokens, ends = Codes(packed.as_py()).all().tobytes(), ends.values.to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                offsets = pa.array(np.concatenate([starts, ends[-1:]]) * 4, pa.int64())
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(tokens)])
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(starts + start.as_py()), texts.cast(pa.binary())], ["doc_id", "start", "tokens"])

    return _segments(spark, folder).select("start", "doc_ids", "ends", "codes").mapInArrow(decode, "doc_id long, start long, tokens binary")


def read_range(spark: SparkSession, folder: str, first: int, last: int) -> DataFrame:
    """``place, token`` of the corpus's tokens numbered ``first`` to ``last - 1``, from 0.

    Only the segments that hold them are read, and in these only the bytes of the tokens asked for.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                codes = Codes(packed.as_py())
                places = range(max(first, start), min(last, start + len(codes)))
                yield pa.RecordBatch.from_pydict({"place": pa.array(places, pa.int64()), "token": pa.array([codes[p - start] for p in places], pa.int64())})

    held = _segments(spark, folder).where((F.col("start") < last) & (F.col("start") + F.col("n_tokens") > first))
    return held.select("start", "codes").mapInArrow(look_up, "place long, token long")


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the token ids of all documents, read them back and return each one's place and checksum."""
    folder = new_run_folder(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), folder, end_id=2)
    return read_documents(spark, folder).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )
