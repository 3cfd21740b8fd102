"""Tree search, quality rules and vector codes against plain versions, on small tables with odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import perplexity, tree_search, vector_codes
from tests.conftest import data_root

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def ranked(docs, items, k=10):
    """The best documents of each item, by scoring every pair."""
    known = {i: Counter(TERM.findall((t or "").translate(SMALL))) for i, t in docs}
    known = {i: c for i, c in known.items() if c}
    n_docs, n_terms = len(known), sum(c.total() for c in known.values())
    df = Counter(t for c in known.values() for t in c)
    found = []
    for item, text in items:
        scores = Counter()
        for term, times in Counter(TERM.findall((text or "").translate(SMALL))).items():
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
            for i, c in known.items():
                norm = 25 + 75 * c.total() * n_docs // n_terms
                scores[i] += times * weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * norm))
        best = sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:k]
        found += [(item, rank + 1, i, s) for rank, (i, s) in enumerate(best)]
    return sorted(found)


def test_search_equals_scoring_every_pair(spark, monkeypatch):
    # Small trees, so that there are many of them with several levels each.
    for name, value in {"TREE_DOCUMENTS": 90, "LEAF_DOCUMENTS": 4, "TREE_ITEMS": 7, "LEAF_ITEMS": 2, "FANOUT": 2}.items():
        monkeypatch.setattr(tree_search, name, value)
    rng = np.random.default_rng(3)
    words = [f"w{n}" for n in range(60)] + ["É", "Straße", "x y", "A-b"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 30), p=None)) for _ in range(400)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(900, None), (901, "!?"), (902, texts[0]), (903, "W1 " * 30_000)]
    items = [(i, t) for i, t in enumerate(texts[::20])] + [(50, None), (51, ""), (52, "unknown"), (53, "w1 w1 É")]
    frame = spark.createDataFrame([(*d, 1) for d in [*docs, (None, "w1")]], "doc_id long, text string, term int")
    asked = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id long, text string")
    assert sorted(map(tuple, tree_search.search(frame, asked).collect())) == ranked(docs, items)
    assert tree_search.search(frame.limit(0), asked).count() == 0 and tree_search.search(frame, asked.limit(0)).count() == 0


def test_text_statistics():
    assert perplexity.statistics(None) == perplexity.statistics(" \n") == (0, 0, 0, 0, 0)
    # The windows "a b c" and "b c d" occur twice; "x" is outside of them.
    assert perplexity.statistics("a b c d x\na b c d") == (9, 9, 0, 0, 8)
    assert perplexity.statistics("é# é#\n\n é# é#\né# é#") == (6, 12, 6, 1, 6)
    assert perplexity.statistics("a b &<>") == (2, 6, 3, 0, 0)


def test_chances_of_signs_add_up():
    grams, sizes = perplexity.sequences(["the cat and the hat", None, "AB12  x", ""])
    assert sizes.tolist() == [19, 0, 6, 0]
    model = perplexity.Model(*np.unique(grams, return_counts=True))
    every = np.arange(1 << perplexity.BITS)
    for context in (grams[7] >> perplexity.BITS, 12345):
        chances = np.exp(model.log_probabilities((context << perplexity.BITS) + every))
        assert chances.sum() == pytest.approx(1)


def test_every_character_has_its_own_sequence():
    texts = ["A", "B", "1", "2", "#", "%", "é", "ê", "中", "乭", "\ud800"]
    grams, sizes = perplexity.sequences(texts)
    assert len(set(grams.tolist())) == len(texts) and sizes.tolist() == [1] * len(texts)
    grams, sizes = perplexity.sequences(["a😀", "a😁", "## 11"])
    assert sizes.tolist() == [3, 3, 4] and grams[2] != grams[5]


def test_unusual_texts_are_rejected_and_clean_ones_kept(spark):
    folder = f"{data_root()}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = perplexity.judge(docs).where("not base_failed").join(labels, "doc_id")
    kept = {r["quality"]: r["share"] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.995 and kept[0] < 0.5


def test_odd_rows_are_judged(spark):
    docs = spark.createDataFrame([(1, None, "en", 1), (None, "x", None, 1), (2, "", "en", 1), (2, "", "en", 1), (3, "y " * 60_000, None, 1)],
                                 "doc_id long, text string, lang string, n_words int")
    rows = perplexity.judge(docs).collect()
    assert len(rows) == 5 and all(r["base_failed"] and r["kept"] is False for r in rows)
    assert perplexity.judge(docs.limit(0)).count() == 0


def coded(rows, entries, rounds=4):
    """Codes and codebooks by comparing every part with every entry."""
    rows = sorted(((i, v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)), key=lambda r: (r[0] is None, r[0], r[1]))
    values = np.floor(np.array([v for _, v in rows], float) * 1024).astype(int).reshape(len(rows), 4, -1)
    books = values[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        apart = ((values[:, :, None] - books[None]) ** 2).sum(-1)
        found = apart.argmin(-1)
        for part in range(4 * (not last)):
            for entry in set(found[:, part]):
                members = values[found[:, part] == entry, part]
                books[part, entry] = members.sum(0) // len(members)
    return sorted((i or -1, "".join(f"{e:02x}" for e in f), int(a.min(-1).sum())) for (i, _), f, a in zip(rows, found, apart)), books


def test_vector_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, v) for i, v in enumerate(rng.normal(size=(300, 8)).tolist())]
    vectors += [(1000 + i, vectors[3][1]) for i in range(200)] + [(5, vectors[5][1]), (None, vectors[6][1])]
    odd = [(2000, None), (2001, []), (2002, [None] * 8), (2003, [math.inf] * 8), (2004, [math.nan] + [0.0] * 7)]
    frame = spark.createDataFrame([(*v, 1) for v in vectors + odd], "vec_id long, embedding array<double>, code int")
    for entries in (16, 256):
        found, books = vector_codes.code_vectors(frame, entries=entries)
        rows, expected = coded(vectors, entries)
        assert sorted((r["vec_id"] or -1, r["code"], r["error"]) for r in found.collect()) == rows
        assert (books == expected).all()
    large, _ = vector_codes.code_vectors(spark.createDataFrame([(1, [50_000.5] * 4), (2, [-50_000.0] * 4)], "vec_id long, embedding array<double>"), entries=1)
    assert [r["error"] for r in large.orderBy("vec_id").collect()] == [r[2] for r in coded([(1, [50_000.5] * 4), (2, [-50_000.0] * 4)], 1)[0]]
    assert vector_codes.code_vectors(frame.limit(0))[0].count() == 0
