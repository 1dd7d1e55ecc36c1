"""Text operators against brute-force versions, on texts made up for the tests."""

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetdoc.llm import decontaminate, grading, language_model, licenses, repeats, shingle_join, suffixes, tokenizer

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
ODD = [None, "", "  \n", "a", "A a A", "É x y", "日本語 🙂 text", "word " * 3000]
SCHEMA = "doc_id long, text string, row string, words long"


def table(spark, texts):
    """Texts as documents, with extra columns whose names operators might use."""
    return spark.createDataFrame([(i, x, "r", 1) for i, x in enumerate(texts)], SCHEMA)


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def test_passages(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(400)}" for _ in range(300)]
    items = [(i, " ".join(words[i * 20:i * 20 + 15])) for i in range(10)] + [(10, "Short Item"), (11, None)]
    texts = ODD + [" ".join(words[a:a + 40]).upper().replace(" ", ", ") for a in range(0, 260, 7)] + ["a short item b"]
    found = decontaminate.find_passages(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    letters = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for row in found.collect():
        own, hit, names = letters.findall((texts[row.doc_id] or "").translate(LOWER)), set(), set()
        for name, text in items:
            item = letters.findall((text or "").translate(LOWER))
            size = min(10, len(item))
            windows = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    names.add(str(name))
        assert (row.n_words, sum(s["words"] for s in row.spans), row["items"]) == (len(own), len(hit), sorted(names))
    clean = decontaminate.remove_passages(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: r.text for r in clean.collect()}[0] is None
    assert clean.columns == ["doc_id", "text", "row", "words"]


def test_passages_of_several_blocks_are_cut_at_once(spark, monkeypatch):
    words = [f"w{i}" for i in range(40)]
    # The second passage overlaps the first one and leaves fewer words than a window.
    items = [(0, " ".join(words[5:20])), (1, " ".join(words[12:25]))]
    docs, bench = table(spark, [" ".join(words)]), spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    monkeypatch.setattr(decontaminate, "INDEX_TEXT_BYTES", 1)
    left = decontaminate.remove_passages(docs, bench).first().text
    assert left.split() == words[:5] + words[25:]


def test_similar_documents(spark):
    rng = random.Random(2)
    texts = list(ODD)
    for size in range(1, 45):
        base = [str(rng.randrange(10**6)) for _ in range(size + 4)]
        texts += [" ".join(base), " ".join(base + ["x"]), " ".join(base[:len(base) - size // 5]), " ".join(["y"] + base + ["z"])]
    sets = []
    for text in texts:
        words = spaced(text)
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    least = list(range(len(texts)))
    for _ in range(6):
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(table(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), least[i]) for i in range(len(texts))}


def test_suffix_array():
    rng = random.Random(3)
    for size in range(60):
        text = bytes(rng.choice(b"ab" if size % 2 else b"abcd") for _ in range(size))
        assert suffixes.suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(size), key=lambda i: text[i:])


def test_repeats(spark):
    rng = random.Random(4)
    base = "".join(rng.choice("abé ") for _ in range(700))
    texts = ODD + [base[a:a + 300] + "x" * (a % 3) + base[:rng.randrange(200)] for a in range(0, 400, 9)] + ["z" * 101]
    seen = set()
    got = {r.doc_id: r for r in repeats.remove_repeats(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        assert got[i].kept == bytes(c for c, g in zip(data, gone, strict=True) if not g)
    cut = repeats.cut_repeats(table(spark, texts))
    assert cut.columns == ["doc_id", "text", "row", "words"] and cut.count() == len(texts)


def test_repeats_of_a_passage_in_many_documents(spark, monkeypatch):
    def bounded(data, build=suffixes.suffix_array, limit=repeats.ARRAY_BYTES):
        assert len(data) <= limit
        return build(data)

    monkeypatch.setattr(repeats, "suffix_array", bounded)
    rng = random.Random(7)
    passage, *own = ("".join(rng.choice("abcdefgh ") for _ in range(150)) for _ in range(801))
    texts = [x + passage + x[::-1] for x in own]
    got = {r.doc_id: r.kept for r in repeats.remove_repeats(table(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        gone = set()
        for k in range(len(text) - 99):
            if text[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(text[k:k + 100])
        assert got[i].decode() == "".join(c for k, c in enumerate(text) if k not in gone)


def test_repeats_of_a_passage_with_more_borders_than_an_array_covers(spark):
    rng = random.Random(8)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(110))
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(60)) + passage for _ in range(12_000)]
    docs = table(spark, texts).select(F.col("doc_id").alias("doc"), F.col("doc_id").alias("row"), "text")
    first = repeats._compare(docs, repeats.LENGTH, repeats.ANCHOR, 4)
    assert first.where("often").count() > 1000
    # Few finds per document, however many share the passage.
    known, left = repeats._found(docs, repeats.LENGTH)
    assert known.count() + left.count() < 5 * len(texts) and left.where("often").isEmpty()
    seen, kept = set(), []
    for text in texts:
        starts = [k for k in range(71) if text[k:k + 100] in seen]
        seen.update(text[k:k + 100] for k in range(71))
        kept.append(text[:starts[0]] if starts else text)
    assert [r.kept.decode() for r in repeats.remove_repeats(table(spark, texts)).orderBy("doc_id").collect()] == kept


def test_anchors_are_dealt_evenly(spark, monkeypatch):
    def bounded(rows, fields, read=repeats.unpacked):
        found = read(rows, fields)
        assert len(found) < 600
        return found

    monkeypatch.setattr(repeats, "unpacked", bounded)
    rng = random.Random(9)
    docs = table(spark, ["".join(rng.choices("abcdefgh ", k=2000)) for _ in range(200)]).selectExpr("doc_id doc", "doc_id row", "text")
    # Some 12,000 stretches, of which none repeats another.
    assert repeats._compare(docs, repeats.LENGTH, repeats.ANCHOR, 64).where("anchor IS NULL").isEmpty()


def test_tokens_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    # Made up: special tokens inside a text, runs of one letter, control characters.
    texts = ODD + ["<|endoftext|> a<|startoftext|>B <|endof", "aaaaaaa hahahaha!!!!", "ΟΔΟΣ İs ½²", "x\x1cy\x85z\tq", "don't I'LL"]
    rows = tokenizer.decode_tokens(tokenizer.encode_texts(table(spark, texts), path), path).collect()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.tokens == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_tokens_of_many_texts_at_once(spark, monkeypatch):
    def bounded(self, chunks, encode=tokenizer.Encoder.encode):
        assert sum(map(len, chunks)) <= 10_000
        return encode(self, chunks)

    for name, limit in (("TEXT_BYTES", 10_000), ("KEPT_WORDS", 3000), ("SPLIT_WORDS", 100), ("SENT_WORDS", 300)):
        monkeypatch.setattr(tokenizer, name, limit, raising=False)
    monkeypatch.setattr(tokenizer.Encoder, "encode", bounded)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng, library = random.Random(10), Tokenizer.from_file(path)
    texts = [" ".join("".join(rng.choices("abcdeé\n1", k=8)) for _ in range(150)) for _ in range(60)]
    rows = tokenizer.encode_texts(table(spark, texts).coalesce(1), path).orderBy("doc_id").collect()
    assert [r.tokens for r in rows] == [library.encode(x, add_special_tokens=False).ids for x in texts]


def test_notices(spark):
    texts = ODD + ["foo " * 50 + x.upper() + " bar" * 50 for x in licenses.TEMPLATES.values()]
    found = {(r.doc_id, r.license) for r in licenses.find_notices(table(spark, texts)).collect()}
    assert {(len(ODD) + i, name) for i, name in enumerate(licenses.TEMPLATES)} <= found
    assert min(i for i, _ in found) == len(ODD)


def test_short_notices(spark):
    # Made up: notices as authors word them.
    notices = {
        "Released under the MIT License.": ["MIT"], "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Available under the GPLv2 or later": ["GPL-2.0-or-later"], "SPDX-License-Identifier: AGPL-3.0-only": ["AGPL-3.0"],
        "You may use it under either the MIT licence or the Apache License 2.0.": ["Apache-2.0", "MIT"],
        "shared under a Creative Commons Attribution-ShareAlike 3.0 Unported License": ["CC-BY-SA-3.0"],
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.": ["LGPL-2.1-or-later"],
        "distributed under the 3-clause BSD license": ["BSD-3-Clause"], "They met under the MIT dome.": []}
    found = licenses.find_notices(table(spark, [f"Some text. {x} More text." for x in notices])).collect()
    assert [sorted(r.license for r in found if r.doc_id == i) for i in range(len(notices))] == list(notices.values())


def test_grades_on_held_out_texts(spark):
    rng = random.Random(5)
    marks = ["awful", "plain", "fine"]  # made up: one telling word per grade
    texts = [" ".join(rng.choice(["the", "of", "and", str(rng.randrange(999)), marks[i % 3]]) for _ in range(60))
             for i in range(600)]
    docs = table(spark, texts)
    ratings = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 3).alias("grade"))
    rows = grading.grade_documents(docs, grading.fit_grades(docs, ratings, F.col("grade"))).where("doc_id >= 300").collect()
    assert np.mean([round(r.expected_grade) == r.doc_id % 3 for r in rows]) > 0.95


def test_likelihood(spark):
    rng = random.Random(6)
    # Made up: two languages that never mix within a text.
    texts = ODD + [" ".join(f"{lang}{rng.randrange(40)}" for _ in range(80)) for lang in "ab" * 300]
    rows = {r.doc_id: r for r in language_model.score_documents(table(spark, texts), F.col("doc_id") % 5 != 0).collect()}
    counts, held = {}, [i for i in range(len(texts)) if i % 5 == 0]
    for i, text in enumerate(texts):
        for word in [*spaced(text), None] if i % 5 else []:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, text in enumerate(texts):
        chances = [np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in [*spaced(text), None]]
        assert rows[i].base_score == pytest.approx(sum(chances)) and rows[i].n_tokens == len(chances)
        assert rows[i].train_tokens == total and rows[i].held_out == (i % 5 == 0)
    assert sum(rows[i].score for i in held[4:]) > sum(rows[i].base_score for i in held[4:])


def test_likelihood_predicts_rarer_words_from_their_context(spark):
    rng = random.Random(9)
    # Made up: ten topics of 50 words that never mix within a text, so that no word is frequent.
    texts = [" ".join(f"{'abcdefghij'[i % 10]}{rng.randrange(50)}" for _ in range(80)) for i in range(2000)]
    held = language_model.score_documents(table(spark, texts), F.col("doc_id") % 7 != 0).where("held_out")
    gain = held.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    # Knowing the topic makes a word ten times as likely, which is 1 in log10.
    assert gain > 0.5


def test_chances_of_all_tokens_sum_to_one():
    rng = np.random.default_rng(4)
    words = language_model.Vocabulary(rng.integers(0, 1 << 60, 3000).astype(np.uint64), 9000 // np.arange(1, 3001),
                                      rng.integers(0, 9, language_model.ENDINGS), 9000)
    trainer, count = language_model.Trainer(words), len(words.kinds)
    trainer.learn(language_model.in_line(rng.integers(0, count, 5000), np.array([0, 5000]), count)[0])
    # Each output after the same words; the last words are the context.
    outputs = np.concatenate([np.tile([7, 2000, 40, 3001], (count, 1)), np.arange(count)[:, None]], axis=1).ravel()
    line, places = language_model.in_line(outputs, np.arange(0, len(outputs) + 1, 5), count)
    chances = 10 ** language_model.log_chances(trainer.model, words, line, places)
    assert chances[4::5].sum() == pytest.approx(1, abs=1e-4)
    assert chances[4::5].std() > 0


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (decontaminate.find_passages(none, items), shingle_join.similar_documents(none),
                   repeats.remove_repeats(none), tokenizer.encode_texts(none, path), licenses.find_notices(none),
                   language_model.score_documents(none, F.lit(True))):
        assert result.count() == 0
