"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

The text is cut into pre-tokens by the tokenizer's split pattern. Within a pre-token, an automaton
that follows suffix links reports every vocabulary entry ending at each byte. For each prefix there
is one entry that can stand last: it must be compatible with the last entry of the prefix before it,
that is, merging the two entries' bytes by the tokenizer's rules gives back these two. Its length is
the back-pointer; following them from the end emits the ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from observa.llm.word_encoder import WordEncoder
from observa.sources.tables import read_table

SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_CACHE_PIECES = 100_000
_SLICE_BYTES = 4_000_000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder for the contents of a byte-level ``tokenizer.json``."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        to_byte = {c: b for b, c in enumerate(byte_alphabet())}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.ids = {bytes(map(to_byte.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
        self.bytes_of = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in special.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {tuple(bytes(map(to_byte.__getitem__, side)) for side in pair): rank for rank, pair in enumerate(pairs)}
        self.special = special
        names = sorted(special, key=len, reverse=True)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self.automaton.make_automaton()
        #: How each entry arises: the rank of its last merge and the two sides of it.
        self.made = {left + right: (rank, left, right) for (left, right), rank in self.ranks.items()}
        if len(self.made) < len(self.ranks):
            raise ValueError("the vocabulary has two merges for one entry")
        self.compatible = lru_cache(1 << 16)(self._compatible)
        self.reachable = lru_cache(1 << 15)(self._reachable)
        #: Words that differ only in punctuation share a piece.
        self.pieces: dict[str, list[int]] = {}
        self.encoders = {special: _CodecWords(self, special) for special in (True, False)}

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both entries by rank yields just these two entries.

        Walks back in time over the pieces that touch at the border. A pair of touching pieces
        would have merged if its rank comes before the merges that use either piece up.
        """
        a, b = self.bytes_of[left], self.bytes_of[right]
        a_used = b_used = never = 1 << 60
        while True:
            rank = self.ranks.get((a, b), never)
            if rank < never and rank < a_used and rank <= b_used:
                return False
            a_made, b_made = self.made.get(a, (-1,)), self.made.get(b, (-1,))
            if a_made[0] < 0 and b_made[0] < 0:
                return True
            if a_made[0] > b_made[0]:
                a_used, _, a = a_made
            else:
                b_used, b, _ = b_made

    def _encode_piece(self, piece: str) -> list[int]:
        raw = piece.encode("utf-8", "surrogatepass")
        whole = self.ids.get(raw)
        if whole is not None and self.reachable(whole):
            return [whole]
        last, size = [-1] * (len(raw) + 1), [0] * (len(raw) + 1)
        for end, (token, length) in self.automaton.iter(raw.decode("latin-1")):
            start = end + 1 - length
            if last[end + 1] < 0 and (start == 0 or (last[start] >= 0 and self.compatible(last[start], token))):
                if start == 0 and not self.reachable(token):
                    continue
                last[end + 1], size[end + 1] = token, length
        out, at = [], len(raw)
        while at:
            out.append(last[at])
            at -= size[at]
        return out[::-1]

    def _reachable(self, token: int) -> bool:
        """Whether merging the entry's own bytes yields the entry (some entries can't be reached)."""
        raw = self.bytes_of[token]
        parts = [bytes([x]) for x in raw]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 60), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return True

    def encode(self, text: str | None, special: bool = True) -> np.ndarray:
        """Ids of one whole text; strings of special tokens become their ids if ``special``."""
        return self.encode_all([text], special)[0]

    def encode_all(self, texts: list[str | None], special: bool = True) -> list[np.ndarray]:
        """Ids of each whole text, as ``encode`` gives them."""
        return self.encoders[special].encode(texts)

    def encode_part(self, text: str, special: bool) -> list[int]:
        """Ids of a text, worked out anew."""
        out: list[int] = []
        for part in self.special_split.split(text) if special and self.special_split else [text]:
            if special and part in self.special:
                out.append(self.special[part])
            else:
                for piece in SPLIT.findall(part):
                    ids = self.pieces.get(piece)
                    if ids is None:
                        ids = self._encode_piece(piece)
                        if len(piece) <= 20:
                            if len(self.pieces) >= _CACHE_PIECES:
                                self.pieces.clear()
                            self.pieces[piece] = ids
                    out += ids
        return out

    def decode(self, ids) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.asarray(ids).tolist())).decode("utf-8", "replace")


class _CodecWords(WordEncoder):
    """A codec that works out each distinct word once."""

    def __init__(self, codec_: BytePairCodec, special: bool):
        super().__init__()
        self.codec, self.special = codec_, special

    def encode_alone(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.codec.encode_part(text, self.special), dtype="<u4") for text in texts]


@lru_cache(2)
def codec(definition: str) -> BytePairCodec:
    """One codec per Python worker and vocabulary."""
    return BytePairCodec(definition)


def read_definition(path: str | None = None) -> str:
    """Contents of a ``tokenizer.json``, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer: str | None = None, decoded: bool = False) -> DataFrame:
    """``docs`` with the ids (``array<int>``) of each whole ``text``; a null or empty text has none.

    With ``decoded``, another column holds the text that the ids stand for; both ways take one Python
    stage, so that a core holds one codec. Columns of ``docs`` called ``ids`` or ``decoded`` are replaced.
    The vocabulary file (a few MB, whatever the corpus) is read once and broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    added = {"ids": pa.list_(pa.int32()), **({"decoded": pa.string()} if decoded else {})}
    docs = docs.drop(*added)
    at = docs.columns.index("text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for batch in batches:
            for rows in slices(batch):
                found = coder.encode_all(rows.column(at).to_pylist())
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                new = [pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int32))]
                if decoded:
                    new.append(pa.array(map(coder.decode, found), pa.string()))
                yield pa.RecordBatch.from_arrays([*rows.columns, *new], [*rows.schema.names, *added])

    fields = StructType(docs.schema.fields + [StructField(name, from_arrow_type(kind)) for name, kind in added.items()])
    return docs.mapInArrow(encode, fields)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of bounded size, so that what is made of them is small as well."""
    count = max(1, min(batch.num_rows, batch.num_rows * _SLICE_BYTES // max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, count):
        yield batch.slice(start, count)


def decode_ids(spark: SparkSession, ids: Column, tokenizer: str | None = None) -> Column:
    """The text of each array of ids; null and empty arrays give the empty text."""
    shared = spark.sparkContext.broadcast(read_definition(tokenizer))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = codec(shared.value)
        for arrays in batches:
            yield pd.Series([coder.decode(a) if a is not None else "" for a in arrays], dtype=object)

    return decode(ids)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every whole document; returns token counts and digests of both results."""
    return encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
