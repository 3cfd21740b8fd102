"""SimHash groups against all pairs, and what stays of them."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from ledgerline.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


TEXTS = ["", None, "one", "ONE ", "a b", "a b c d e f g", "a  b\tc d e f g", "É é ß x\x0by", "a b c " * 900,
         " ".join(f"w{i}" for i in range(300)), " ".join(f"w{i}" for i in range(299)) + " other"]


def test_fingerprints_match_a_bitwise_count():
    assert [simhash.fingerprint(t) for t in TEXTS] == [plain_fingerprint(t) for t in TEXTS]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_links_are_all_close_pairs(spark, distance):
    rng = np.random.default_rng(distance)
    values = {0, (1 << 64) - 1}
    for start in rng.integers(0, 1 << 63, 40).tolist():
        values.add(start)
        for _ in range(8):
            for bit in rng.integers(0, 64, rng.integers(1, 6)).tolist():
                start ^= 1 << bit
            values.add(start)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), distance).collect()
    pairs = {frozenset((r["src"], r["dst"])) for r in found}
    mask = (1 << 64) - 1
    assert pairs == {frozenset((a, b)) for a in signed for b in signed
                     if a < b and ((a ^ b) & mask).bit_count() <= distance}


def test_groups_and_what_stays(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, "same text here now", "x"), (3, "Same text HERE now", "y"), (3, "Same text HERE now", "y"), (9, None, "n"),
            (8, "", "e"), (7, long, "l"), (6, long + " end", "m"), (None, "no id at all", "z"), (None, "same text here now", "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string").withColumnRenamed("fp", "count")
    groups = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    close = (simhash.fingerprint(long) ^ simhash.fingerprint(long + " end")).bit_count() <= 2
    assert groups == {(5, 3), (3, 3), (9, 8), (8, 8), (7, 6 if close else 7), (6, 6), (None, None), (None, 3)}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(["3", "8", "6", "None"] + ([] if close else ["7"]))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0 == simhash.keep_one_of_each(docs.limit(0)).count()


def test_one_row_stays_of_a_group_without_ids(spark):
    long = [" ".join(f"w{i}" for i in range(3000)) + end for end in ("", " end", " x")]
    close = [t for t in long if (simhash.fingerprint(long[0]) ^ simhash.fingerprint(t)).bit_count() <= 2]
    texts = ["no id at all", "No id AT all", "no id at all", None, "", "kept by its id", *close]
    docs = spark.createDataFrame([*((None, t) for t in texts), (1, "kept by its id")], "doc_id long, text string")
    first = min(close, key=lambda t: (simhash.fingerprint(t) ^ 1 << 63, t))
    kept = simhash.keep_one_of_each(docs).collect()
    assert sorted(kept, key=str) == sorted([(None, "No id AT all"), (None, None), (None, first), (1, "kept by its id")], key=str)
