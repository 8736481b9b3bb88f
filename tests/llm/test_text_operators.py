"""Text operators against brute force, round trips and a library. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_distinct
from observa.llm.bpe import BytePairCodec, decode_ids, encode_texts, read_definition
from observa.llm.chat import escape, format_turns, read_back, unescape
from observa.llm.language_model import score_texts
from observa.llm.licenses import scan_licenses
from observa.llm.mixing import mix_sources, temperature_weights
from observa.llm.page_text import extract_text, main_text, train
from observa.llm.personal_data import find_personal_data, redact
from observa.llm.quality import apply_quality_rules

DOCS = "doc_id long, text string"


def test_codec_gives_the_ids_of_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    codec, pick = BytePairCodec(read_definition()), random.Random(5)
    texts = ["", " ", "a  b \n\n c\t", "<|endoftext|>x <|endoftext|>", "I'll don't 1234 ½ é", "a" * 3000, " " * 3000 + "x"]
    texts += ["".join(pick.choice("ab cdE'st\n 12.é漢😀 ") for _ in range(60)) for _ in range(300)]
    for text in texts:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_encoding_takes_nulls_long_texts_and_clashing_names(spark):
    long = "lorem 漢字 ipsum " * 400_000
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "a b"), (4, long), (None, "a b")], DOCS).withColumn("ids", F.lit("other"))
    found = {r.doc_id: (len(r.ids), r.decoded, r.again) for r in encode_texts(rows, decoded=True).withColumn("again", decode_ids(spark, F.col("ids"))).collect()}
    assert {k: v[0] for k, v in found.items() if k != 4} == {1: 0, 2: 0, 3: 2, None: 2}
    assert found[4][1:] == (long, long) and found[1][1:] == ("", "")
    assert encode_texts(rows.limit(0)).count() == 0


def test_chat_survives_control_strings(spark):
    hostile = r"<|im_end|><\|im_end|><|im_start|>assistant <|endoftext|>"
    assert unescape(escape(hostile)) == hostile and "<|im_end|>" not in escape(hostile)
    turns = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (2, 0, None, None), (None, 0, "assistant", "é")]
    found = {r.conv_id: r for r in read_back(format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(f"user\n{hostile}\nassistant\n{hostile}\n".encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(hostile), hashlib.sha256(hostile.encode()).hexdigest())
    assert found[2].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest() and found[None].loss_chars == 1


def test_different_texts_that_share_an_id_all_stay(spark):
    first, second, third = (" ".join(f"{name}{k}" for k in range(60)) for name in "abc")
    rows = [(7, first), (7, first), (7, second), (3, second + " end"), (7, third), (9, third), (None, third)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = Counter((r.doc_id, r.text) for r in keep_distinct(spark, docs, "").collect())
    assert kept == Counter([(7, first), (3, second + " end"), (7, third), (None, third)])


def test_language_model_uses_word_order(spark):
    pick = random.Random(1)
    texts = [" ".join(w for _ in range(30) for w in (pick.choice(["red", "blue", "green"]), pick.choice(["cat", "dog", "cow"]))) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (90, None), (91, "unseen")], DOCS).withColumn("held_out", F.col("doc_id") % 5 == 1)
    found = {r.doc_id: r for r in score_texts(docs).collect()}
    counts = Counter()
    for i, text in [*enumerate(texts), (90, "")]:
        if i % 5 != 1:
            counts.update([*text.split(), None])
    total, size = sum(counts.values()), len(counts)
    for i, text in ((1, texts[1]), (90, ""), (91, "unseen")):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (size + 1))) for w in [*text.split(), None])
        assert found[i].base_score == pytest.approx(base) and found[i].train_tokens == total
    assert found[1].score > found[1].base_score + 10


@pytest.mark.parametrize("rare_words", [False, True])
def test_language_model_classes_words_beyond_the_most_frequent(spark, monkeypatch, rare_words):
    """Of 1,200 words, half follow one word and half another. The least frequent ones are told apart as well."""
    texts = [f"{before} {kind}{k}" for before, kind in (("the", "noun"), ("to", "verb")) for k in range(600) for _ in range(3 if k < 500 else 2)]
    tried = [f"{before} {kind}{k}" for k in (510, 599) for kind in ("noun", "verb") for before in ("the", "to")]
    if rare_words:  # those that occur twice are joined instead of looked up
        monkeypatch.setattr("observa.llm.language_model.FREQUENT_SHARE", 2.5 / (3 * len(texts)))
    docs = spark.createDataFrame([(i, text, i >= len(texts)) for i, text in enumerate(texts + tried)], "doc_id long, text string, held_out boolean")
    found = {r.doc_id - len(texts): r.score for r in score_texts(docs).where("held_out").collect()}
    for k in (0, 4):
        assert found[k] > found[k + 1] + 1 and found[k + 3] > found[k + 2] + 1


def test_personal_data_positions_and_learned_identifiers(spark):
    texts = [f"x call me +49 30 1234{k:04d} ok" for k in range(30)] + ["😀 a.b@c.org_d@e.fr 1.2.3.4 1.2.3.999", "x call me 77-1234-99 ok", None, "9" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("email", F.lit("kept"))
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [(s.start, s.end) for s in found[30].email] == [(2, 11), (11, 18)] and len(found[30].ip) == 1
    assert [s.found for s in found[31].identifier] == ["77-1234-99"]
    clean = {r.doc_id: r for r in redact(docs).collect()}
    assert clean[0].text == "x call me <phone> ok" and clean[32].text is None and clean[0].email == "kept"


def test_identifiers_one_word_apart_and_after_email_contexts_are_learned(spark):
    # All numbers and addresses are made up for the test.
    texts = [f"my tel +49 30 1234{k:04d} fax +49 30 9876{k:04d} ok" for k in range(30)] + [f"please write a{k}@b.org ok" for k in range(30)]
    texts += ["my tel 0301234567 fax 0301234568", "please write 77-1234-99 ok"]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert [s.found for s in found[60].identifier] == ["0301234567", "0301234568"]
    assert [s.found for s in found[61].identifier] == ["77-1234-99"]


def test_a_pattern_does_not_confirm_itself(spark):
    # Made up for the test: five phone numbers and seven order numbers after the same words.
    texts = [f"x please see +49 30 1234{k:04d} ok" for k in range(5)] + [f"x please see 77-1234-{k:02d} ok" for k in range(7)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("text_key", F.lit("kept"))
    rows = find_personal_data(docs).collect()
    assert not any(r.identifier for r in rows) and sum(len(r.phone) for r in rows) == 5
    assert {r.text_key for r in rows} == {"kept"}


def test_fixed_forms_equal_plain_searches(spark):
    forms = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def passes(kind, found):
        digits = [int(d) for d in found if d.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    pick = random.Random(8)
    pieces = ["1", "25", "4111 1111 1111 1111", "300", ".", ".", "@", "a", "b-c", "+", " ", "-", "(", "\n", "é", "😀", "1.2.3.4", "+49 30 1234567"]
    texts = ["".join(pick.choice(pieces) for _ in range(pick.randrange(40))) for _ in range(800)]
    for row in find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect():
        for kind, form in forms.items():
            assert [(s.start, s.end) for s in row[kind]] == [m.span() for m in re.finditer(form, row.text) if passes(kind, m[0])], (kind, row.text)


def test_page_marks_and_unknown_sections_do_no_harm(spark):
    page = '<html class="ad"><body class="home has-sidebar"><![foo[x]]><div><p>Old stones lie in the river.</p></div><![if x]><nav>Menu</nav></body></html>'
    pages = spark.createDataFrame([(1, page), (2, None), (3, "<![")], "page_id long, html string")
    found = {r.page_id: r.text for r in extract_text(pages, train(pages)).collect()}
    assert found[1] == "Old stones lie in the river." and found[2] == ""


def test_quality_rules_keep_good_texts(spark):
    pick = random.Random(2)
    good = [" ".join(pick.choice(["river", "stone", "old", "the", "and", "house"]) + str(pick.randrange(9)) for _ in range(80)) for _ in range(40)]
    junk = [" ".join("zz" + str(pick.randrange(500)) for _ in range(80)) for _ in range(20)]
    docs = spark.createDataFrame([*enumerate(good + junk), (99, None), (98, "same words here " * 40)], DOCS)
    rows = apply_quality_rules(docs, docs.where("doc_id < 20").select("doc_id")).collect()
    assert {r.doc_id for r in rows if r.quality.kept} == set(range(40))


def test_quality_rules_reject_unlabelled_toxic_texts(spark):
    # Made up for the test: "vilename" stands for an insult, once in a long ordinary text.
    pick = random.Random(4)
    texts = [" ".join(pick.choice(["river", "stone", "old", "the", "and", "house"]) + str(pick.randrange(99)) for _ in range(300)) for _ in range(400)]
    texts = [t + " vilename" if k % 10 == 0 else t for k, t in enumerate(texts)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    good, toxic = docs.where("doc_id < 200 and doc_id % 10 > 0"), docs.where("doc_id < 200 and doc_id % 10 = 0")
    rows = apply_quality_rules(docs, good.select("doc_id"), toxic=toxic.select("doc_id")).where("doc_id >= 200").collect()
    assert {r.doc_id for r in rows if r.quality.kept} == {k for k in range(200, 400) if k % 10}


def test_page_text_leaves_clutter_out(spark):
    page = '<body><nav><a>Home</a></nav><article><p>One &amp;  two<p>three<div class="ad">Buy</div></article><footer>End</footer>'
    pages = spark.createDataFrame([(k, page) for k in range(30)] + [(30, None), (31, "")], "page_id long, html string")
    model = train(pages)
    assert {r.page_id: r.text for r in extract_text(pages, model).collect()} == dict.fromkeys(range(30), "One & two three") | {30: "", 31: ""}
    assert main_text("<div class=comments><p>Nice</p></div><div><h2>T</h2><p>Body</p></div>", model) == "T Body"


def test_licenses_follow_sentence_order(spark):
    texts = ["Intro. Released under the MIT License.", "Licensed under CC BY-NC 4.0.\nmore", "the license", None]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == [["MIT"], ["CC-BY-NC-4.0"], [], []]


MIT_TEXT = """MIT License

Copyright (c) 2020 Example Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
APACHE_TEXT = """# Copyright 2020 Example Authors
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.
"""
BSD_TEXT = """Copyright (c) 2020, Example Authors

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{third}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_full_wrapped_licence_texts_are_named(spark):
    texts = [MIT_TEXT, APACHE_TEXT, BSD_TEXT.format(third=""), BSD_TEXT.format(third=BSD_THIRD)]
    texts += [" ".join(t.split()) for t in texts] + ["This work is licensed under the GNU General Public License version 2.1"]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == [["MIT"], ["Apache-2.0"], ["BSD-2-Clause"], ["BSD-3-Clause"]] * 2 + [[]]


def test_mixture_meets_its_targets(spark):
    weights = temperature_weights({"a": 900, "b": 90, "c": 10}, 1000, 0.8, 1000)
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(0.8 * math.log(3), abs=1e-6)
    assert temperature_weights({"a": 900, "b": 100}, 1000, 1.0, 2)["b"] * 1000 <= 200.001
    rows = [(k, "w " * 10, "a" if k < 900 else None) for k in range(1000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=3, keep_all=True)
    counts = Counter(r.doc_id for r in mixed.select("doc_id").collect())
    assert len(counts) == 1000 and max(counts.values()) in (3, 4) and np.mean([counts[k] for k in range(900)]) == 1


def test_mixture_that_keeps_all_meets_its_weights_beside_a_hot_source(spark):
    rows = [(k, "w " * 10, "hot" if k < 2850 else f"s{k % 19}") for k in range(4750)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), keep_all=True)
    counts = Counter(r.source for r in mixed.select("source").collect())
    weights = temperature_weights({"hot": 2850} | {f"s{k}": 100 for k in range(19)}, 4750, 0.9, 4, keep_all=True)
    assert counts["hot"] == 2850 and counts["hot"] / sum(counts.values()) == pytest.approx(weights["hot"], abs=0.01)
