"""Documents that contain passages of a benchmark, found by greedy string tiling.

A document and a benchmark item are compared when they share a seed: ``min_match`` consecutive words.
Greedy string tiling then marks the longest common run of unmarked words, and the next longest, until
no run of ``min_match`` words is left; common runs are found by Karp-Rabin hashes of word numbers. The
marked share of the item's words is its coverage. Tiles may lie in any order, so a passage whose
sentences were moved about is covered as well as one copied whole.

The benchmark is read in blocks of bounded size, and every block is compared with all documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import small_batches, stored

#: Consecutive words in the shortest tile, and the covered share from which an item counts as contained.
MIN_MATCH = 5
MIN_COVERAGE = 0.5

#: Characters of benchmark text held by a task at a time.
BLOCK_CHARS = 16_000_000

_WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Lower-case words: runs of letters, digits and underscores."""
    return _WORD.findall((text or "").lower())


def rolling_hashes(numbers: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` numbers, modulo 2**64.

    Hashes of long runs are put together from those of runs half as long.
    """
    if len(numbers) < length or not length:
        return np.empty(0, np.uint64)
    if length == 1:
        return numbers.astype(np.uint64)
    half = length // 2
    first, count = rolling_hashes(numbers, half), len(numbers) - length + 1
    second = first if length % 2 == 0 else rolling_hashes(numbers, length - half)
    return first[:count] * np.uint64(pow(int(_BASE), length - half, 1 << 64)) + second[half:half + count]


def tiles(text: np.ndarray, item: np.ndarray, min_match: int = MIN_MATCH) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (start in text, start in item, length) of the marked runs, longest first.

    Runs of the same length are taken in order of their places in the text, then in the item.
    """
    free_text, free_item = np.ones(len(text), bool), np.ones(len(item), bool)
    found = []
    length = _longest(text, item, free_text, free_item, min_match)
    while length >= min_match:
        starts, places = _common_runs(text, item, free_text, free_item, length)
        for i, hashed in starts:
            left = places[hashed]
            # Places that are taken stay taken, so each is passed over once, however often its words repeat.
            while left and not free_item[left[-1]:left[-1] + length].all():
                left.pop()
            if not left or not free_text[i:i + length].all():
                continue
            j = next((j for j in reversed(left) if np.array_equal(text[i:i + length], item[j:j + length])
                      and free_item[j:j + length].all()), None)
            if j is not None:
                free_text[i:i + length] = free_item[j:j + length] = False
                found.append((i, j, length))
        length = min(length - 1, _longest(text, item, free_text, free_item, min_match))
    return found


def _common_runs(text, item, free_text, free_item, length: int) -> tuple[list[tuple[int, int]], dict[int, list[int]]]:
    """Wholly unmarked runs of ``length`` words whose hash both sides have.

    Places in the text with their hashes, and for each hash the places in the item, the last one first.
    """
    def open_runs(numbers, free):
        taken = np.concatenate([[0], np.cumsum(~free)])
        starts = np.flatnonzero(taken[length:] == taken[:-length]) if len(numbers) >= length else np.empty(0, int)
        return starts, rolling_hashes(numbers, length)[starts]

    places, hashes = open_runs(item, free_item)
    by_hash = defaultdict(list)
    for j, h in zip(places[::-1].tolist(), hashes[::-1].tolist()):
        by_hash[h].append(j)
    starts, hashes = open_runs(text, free_text)
    known = np.isin(hashes, np.fromiter(by_hash, np.uint64, len(by_hash)))
    return list(zip(starts[known].tolist(), hashes[known].tolist())), by_hash


def _longest(text, item, free_text, free_item, min_match: int) -> int:
    """Length of the longest common unmarked run, by bisection; 0 if it is below ``min_match``."""
    def shared(length: int) -> bool:
        starts, places = _common_runs(text, item, free_text, free_item, length)
        return any(np.array_equal(text[i:i + length], item[j:j + length]) for i, h in starts for j in places[h])

    low, high = min_match - 1, min(len(text), len(item))
    while low < high:
        middle = (low + high + 1) // 2
        if shared(middle):
            low = middle
        else:
            high = middle - 1
    return low if low >= min_match else 0


class Block:
    """Some benchmark items, prepared for comparison with many documents."""

    def __init__(self, items: list[tuple[int, str]], min_match: int) -> None:
        self.min_match = min_match
        self.numbers: dict[str, int] = {}
        self.items = []
        seeds: dict[int, set[int]] = defaultdict(set)
        for item_id, text in items:
            item = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)], np.uint64)
            for seed in rolling_hashes(item, min_match).tolist():
                seeds[seed].add(len(self.items))
            self.items.append((item_id, item))
        self.seeds = seeds
        self.seed_hashes = np.sort(np.fromiter(seeds, np.uint64, len(seeds)))

    def matches(self, text: str | None, min_coverage: float) -> Iterator[tuple[int, int, int, float]]:
        """(item id, tiles, covered words, coverage) of the items whose coverage reaches the bound.

        Words that no item uses have number 0, which no item has, so runs never cross them.
        """
        known = self.numbers.get
        numbers = np.array([known(w, 0) for w in words_of(text)], np.uint64)
        hashes = rolling_hashes(numbers, self.min_match)
        if not len(hashes) or not len(self.seed_hashes):
            return
        at = np.minimum(np.searchsorted(self.seed_hashes, hashes), len(self.seed_hashes) - 1)
        shared = np.flatnonzero(self.seed_hashes[at] == hashes)
        places = defaultdict(list)
        for i, h in zip(shared.tolist(), hashes[shared].tolist()):
            for k in self.seeds[h]:
                places[k].append(i)
        for k, starts in sorted(places.items()):
            item_id, item = self.items[k]
            # A tile holds only words of shared seeds, so the other words of the text need no search.
            inside = np.zeros(len(numbers) + 1, bool)
            inside[(np.array(starts)[:, None] + np.arange(self.min_match)).ravel()] = True
            near = np.flatnonzero(inside[1:] | inside[:-1])  # with a word before each run to part it from others
            passage = np.where(inside[near], numbers[near], 0).astype(np.uint64)
            found = tiles(passage, item, self.min_match)
            covered = sum(length for _, _, length in found)
            if covered >= min_coverage * len(item):
                yield item_id, len(found), covered, covered / len(item)


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS, id_col: str = "item_id",
                     text_col: str = "text") -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about ``block_chars`` characters, one at a time.

    Items that repeat both id and text come once; NULL texts match nothing and are left out.
    """
    items = stored(benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .where(F.col("text").isNotNull()).distinct(), "benchmark-items")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars)
    for block in range(blocks):
        part = F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block
        yield [(r["id"], r["text"]) for r in items.where(part).orderBy("id", "text").collect()]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
                      min_coverage: float = MIN_COVERAGE, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Every pair of a document and a benchmark item that it contains to at least ``min_coverage``.

    Columns: ``doc_id``, ``item_id``, ``tiles``, ``covered_words``, ``coverage``. Items of fewer words
    than ``min_match`` are too short to tell from chance and match nothing. Repeated documents are
    returned as often as they come.
    """
    small_batches(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, item_id long, tiles int, covered_words int, coverage double"
    out = docs.sparkSession.createDataFrame([], schema)
    for items in benchmark_blocks(benchmark):
        out = out.union(source.mapInArrow(_matcher(items, min_match, min_coverage), schema))
    return out


def _matcher(items: list[tuple[int, str]], min_match: int, min_coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block(items, min_match)
        types = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("tiles", pa.int32()),
                           ("covered_words", pa.int32()), ("coverage", pa.float64())])
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for match in block.matches(text, min_coverage)]
            yield pa.RecordBatch.from_pylist([dict(zip(types.names, r)) for r in rows], schema=types)
    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
                      min_coverage: float = MIN_COVERAGE, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, all columns kept."""
    small_batches(docs.sparkSession)
    for items in benchmark_blocks(benchmark):
        docs = docs.where(~_contains(items, min_match, min_coverage)(F.col(text_col)))
    return docs


def _contains(items: list[tuple[int, str]], min_match: int, min_coverage: float):
    @F.pandas_udf("boolean")
    def contains(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        block = Block(items, min_match)
        for texts in batches:
            yield pd.Series([next(block.matches(t, min_coverage), None) is not None for t in texts], dtype="bool")
    return contains
