"""Word passages, ranked search and spelling variants against brute-force versions, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetdoc.llm import passages, search, spelling

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
ODD = [None, "", "  \n", "a", "A a A", "É x y", "日本語 🙂 text", "word " * 3000]
# Extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, row string, n_words long, place int"


def table(spark, texts, ids=None):
    return spark.createDataFrame([(i, x, "r", 1, 2) for i, x in zip(ids or range(len(texts)), texts)], SCHEMA)


def without_repeats(texts, window):
    """Words kept of each text, and how many there were."""
    seen, out = set(), []
    for text in texts:
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for k in range(len(words) - window + 1):
            run = tuple(words[k:k + window])
            if run in seen:
                gone.update(range(k, k + window))
            seen.add(run)
        out.append((len(words), " ".join(x for k, x in enumerate(words) if k not in gone)))
    return out


@pytest.mark.parametrize("window", [13, 20, 31])
def test_repeated_word_passages(spark, window):
    rng = random.Random(window)
    words = [f"w{rng.randrange(500)}é" for _ in range(400)]
    texts = list(ODD)
    for _ in range(60):
        start, size, own = rng.randrange(350), rng.randrange(5, 60), [str(rng.random()) for _ in range(rng.randrange(16))]
        texts.append(" ".join(own + words[start:start + size] + own[:3]))
    got = passages.remove_passages(table(spark, texts), window=window)
    assert got.columns == ["doc_id", "text", "row", "place", "n_words", "removed", "kept"]
    rows = {r.doc_id: r for r in got.collect()}
    for i, (count, kept) in enumerate(without_repeats(texts, window)):
        assert (rows[i].n_words, rows[i].kept) == (count, kept)
        assert count - sum(s["end"] - s["start"] for s in rows[i].removed) == len(kept.split())


def test_word_passages_of_many_copies_and_repeated_ids(spark):
    text = " ".join(map(str, range(50)))
    got = passages.remove_passages(table(spark, [text] * 40 + [None], [7] * 20 + [None] * 20 + [1])).collect()
    assert sorted(len(r.kept.split()) for r in got) == [0] * 40 + [50]
    assert next(r.doc_id for r in got if r.kept) == 7
    assert passages.remove_passages(table(spark, []).limit(0)).isEmpty()
    with pytest.raises(ValueError):
        passages.remove_passages(table(spark, [text]), window=12)


def ranked(texts, items, top):
    terms = [Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (x or "").translate(LOWER))) for x in texts]
    number, total = sum(map(bool, terms)), sum(sum(x.values()) for x in terms)
    holders = Counter(t for x in terms for t in x)
    for item, text in items:
        wanted = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
        scores = []
        for i, own in enumerate(terms):
            length = 50 + 50 * sum(own.values()) * number // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * length))
                        for t in wanted if t in own)
            if score > 0:
                scores.append((-score, i))
        yield from ((item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top]))


@pytest.mark.parametrize("block, tile, held", [(4096, 1024, 10**6), (3, 2, 5)])
def test_ranked_search(spark, monkeypatch, block, tile, held):
    rng = random.Random(3)
    texts = ODD + [", ".join(rng.choice(["Ab", "cd", "é", "x1", "q", "zz"]) for _ in range(rng.randrange(12))) for _ in range(80)]
    items = [(i, " ".join(rng.sample(["ab", "CD", "É", "é", "x1", "none", "q"], 3))) for i in range(7)] + [(7, None), (8, "!"), (9, "none")]
    for name, value in (("BLOCK_ITEMS", block), ("TILE_TERMS", tile), ("TILE_DOCS", tile), ("HELD_FINDS", held)):
        monkeypatch.setattr(search, name, value)
    queries = spark.createDataFrame(items, "item_id int, text string")
    got = search.rank_documents(table(spark, texts).repartition(3), queries, top=6)
    assert got.dtypes == [("item_id", "int"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect())) == sorted(ranked(texts, items, 6))


def test_search_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search.rank_documents(table(spark, [None, ""]), items).isEmpty()
    assert search.rank_documents(table(spark, ["a"]), items.limit(0)).isEmpty()


def test_tile_scores_stay_exact_near_the_bound():
    # Made-up weights so large that a whole row of terms in one product would be rounded.
    size = 40
    block = (["q"], np.arange(size, dtype=np.uint64), np.arange(size), np.zeros(size, np.int64))
    weights = np.full(size, (1 << 33) - 1)
    impact = np.full(size, 999_999)
    scores = search.tile_scores(block, weights, np.zeros(size, np.int64), np.arange(size), impact, 1)
    assert scores[0, 0] == size * ((1 << 33) - 1) * 999_999 > 1 << 53


def variants(counts, ratio):
    near = {w: [v for v in counts if v != w and one_edit(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[w]:
            form[w] = best
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("cell", [100_000, 30])
def test_spelling_variants(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 8)
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(7, 10))) for _ in range(40)] + ["abababab", "babababa", "é" * 400]
    text = []
    for rank, word in enumerate(words):
        text += [word] * (2 + 3 ** (rank % 6))
        for _ in range(6):
            k, letter = rng.randrange(len(word)), rng.choice("abcdeéÿ")
            text += [rng.choice([word[:k] + word[k + 1:], word[:k] + letter + word[k:], word[:k] + letter + word[k + 1:]])] * rng.randrange(1, 4)
    rng.shuffle(text)
    texts = ODD + [" ".join(text[i:i + 50]) + ". AbababaB" for i in range(0, len(text), 50)]
    counts = Counter(re.findall("[A-Za-zÀ-ÿ]{7,}", " ".join(x or "" for x in texts).translate(LOWER)))
    got = spelling.group_variants(table(spark, texts).repartition(3), ratio=3).collect()
    want = list(variants({w: n for w, n in counts.items() if n >= 2}, 3))
    assert sorted(map(tuple, got), key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])


def test_no_words_have_no_variants(spark):
    assert spelling.group_variants(table(spark, [None, "", "short words"])).isEmpty()
