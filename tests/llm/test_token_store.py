"""The token store against the tokenizers library and plain arrays. All texts are made up for the tests."""

import random

import numpy as np
from tokenizers import Tokenizer

from observa.llm import word_encoder
from observa.llm.bpe import read_definition
from observa.llm.token_store import Codes, LibraryEncoder, pack, read_documents, read_range, write_tokens
from observa.session import new_run_folder

PIECES = ["a", "b ", " the", "  ", "\n", "<|endoftext|>", "don't", "é", "漢字", "😀", " 12", ".", "\t x", "\x1c", " ", " |>", "Antidisestablishment"]


def test_codes_give_back_every_id_alone_and_together():
    pick = np.random.default_rng(3)
    cases = [[], [0], [0, 0, 0], [2**32 - 1, 0, 7], range(2000), pick.integers(0, 50257, 3001), np.minimum(pick.geometric(0.002, 5000), 50256)]
    for ids in cases:
        codes = Codes(pack(np.array(ids, dtype="<u4")))
        assert codes.all().tolist() == [codes[i] for i in range(len(codes))] == list(ids)


def test_frequent_small_ids_take_less_room():
    assert len(pack(np.minimum(np.random.default_rng(1).geometric(0.02, 100_000), 50256).astype("<u4"))) < 130_000


def test_words_encoded_once_change_no_ids(monkeypatch):
    monkeypatch.setattr(word_encoder, "_PART_CHARS", 30)
    library, coder, pick = Tokenizer.from_str(read_definition()), LibraryEncoder(read_definition()), random.Random(2)
    texts = ["".join(pick.choice(PIECES) for _ in range(pick.randrange(40))) for _ in range(2000)] + ["", None, " ", "a ", "  a"]
    for text, ids in zip(texts, coder.encode(texts)):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_store_round_trip(spark):
    pick = random.Random(4)
    rows = [(k * 7 % 101, "".join(pick.choice(PIECES) for _ in range(pick.randrange(60))), "other") for k in range(101)]
    rows += [(200, None, "x"), (201, "", "x"), (202, "word " * 300_000, "x"), (50, "again", "x"), (None, "no id", "x")]
    folder = new_run_folder(spark, "tokens")
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5), folder, end_id=2)
    library = Tokenizer.from_str(read_definition())
    expected = sorted((-1 if d is None else d, library.encode(t or "", add_special_tokens=False).ids + [2]) for d, t, _ in rows)
    found = sorted(read_documents(spark, folder).collect(), key=lambda r: r.start)
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.tokens, "<u4").tolist()) for r in found) == expected
    assert [-1 if r.doc_id is None else r.doc_id for r in found] == [d for d, _ in expected]
    assert [r.start for r in found] == np.cumsum([0, *(len(r.tokens) // 4 for r in found)])[:-1].tolist()
    every = np.concatenate([np.frombuffer(r.tokens, "<u4") for r in found])
    part = {r.place: r.token for r in read_range(spark, folder, 40, 90).collect()}
    assert part == dict(enumerate(every[40:90].tolist(), 40))


def test_empty_table(spark):
    folder = new_run_folder(spark, "tokens")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), folder, end_id=2)
    assert read_documents(spark, folder).count() == read_range(spark, folder, 0, 9).count() == 0
