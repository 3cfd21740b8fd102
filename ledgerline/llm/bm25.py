"""Exact top-k search by BM25 over inverted index shards.

A shard holds the postings of some documents, sorted by term, with the documents in blocks, and each term's
highest score in every block (block-max WAND). The bar is the k-th best score so far. A query's terms are taken from the
lightest to the heaviest: the pivot is the first term at which their highest scores add up to the bar. A document
without the pivot or a heavier term cannot reach the bar, so only the postings from the pivot on are walked, and only in
blocks whose highest scores reach it. Documents that still can are scored in full. What is skipped cannot
be among the best k, so the result is exact. Document frequencies and the mean length are those of all documents.

Queries are packed into rows as well, and Spark lets every packed row of queries meet every shard. A task takes many
queries through a shard together, each with its own bar and pivot. It keeps the best documents of each query from shard
to shard, so the bar rises with every shard and each query returns once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import words_of
from ledgerline.llm.tables import small_batches, stored
from ledgerline.operators.common import top_k

#: Results per query, and BM25's term saturation and length weight.
K = 10
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

#: Documents and postings in a shard, and documents in a block.
SHARD_DOCUMENTS, SHARD_POSTINGS = 65_536, 600_000
BLOCK_DOCUMENTS = 64

#: A word is common if this share of a shard's documents has it; only so many of the most frequent words are.
COMMON_SHARE, MOST_COMMON = 1 / 50, 1500

#: What keeps rounding from pruning a document that ties; common words are added up in single precision.
MARGIN = 1 + 1e-3

#: Queries go through a shard together, as many as have so many scores of its documents.
SCORES_AT_ONCE = 250_000

#: Query terms in a packed row, and groups of shards that are searched side by side for it.
QUERY_BLOCK_TERMS, SHARD_GROUPS = 500_000, 16

INDEX = "doc_ids binary, lengths binary, terms binary, starts binary, docs binary, counts binary, n_docs long, n_words long"


def term_hash(word: str) -> int:
    """The 64-bit number, as a signed long, that stands for a word."""
    value = xxhash.xxh64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index shards of ``docs``, stored in the shared folder. Rows with a NULL id cannot be named and are left out."""
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Postings()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard.add(doc_id, Counter(words_of(text)))
                if shard.full():
                    yield shard.packed()
                    shard = _Postings()
                    _release()
        if shard.doc_ids:
            yield shard.packed()

    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return stored(source.mapInArrow(run, INDEX), "bm25-index")


def _release() -> None:
    """Give memory back that Arrow keeps for later buffers, since shards need large ones only now and then."""
    pa.default_memory_pool().release_unused()


class _Postings:
    """A shard being filled."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self.terms: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int, counts: Counter) -> None:
        number = self.numbers.setdefault
        self.doc_ids.append(doc_id)
        self.lengths.append(counts.total())
        self.terms.append(np.array([number(w, len(self.numbers)) for w in counts], np.int32))
        self.counts.append(np.fromiter(counts.values(), np.int32, len(counts)))
        self.size += len(counts)

    def full(self) -> bool:
        return len(self.doc_ids) >= SHARD_DOCUMENTS or self.size >= SHARD_POSTINGS

    def packed(self) -> pa.RecordBatch:
        hashes = np.fromiter(map(term_hash, self.numbers), np.int64, len(self.numbers))
        by_hash = np.argsort(hashes)
        place = np.empty_like(by_hash)
        place[by_hash] = np.arange(len(by_hash))
        terms = place[np.concatenate(self.terms)]
        docs = np.repeat(np.arange(len(self.doc_ids), dtype=np.int32), [len(t) for t in self.terms])
        order = np.argsort(terms, kind="stable")
        starts = np.concatenate([[0], np.bincount(terms, minlength=len(hashes)).cumsum()])
        arrays = (np.array(self.doc_ids, np.int64), np.array(self.lengths, np.int64), hashes[by_hash], starts.astype(np.int64),
                  docs[order], np.concatenate(self.counts)[order])
        return pa.RecordBatch.from_arrays(
            [*(pa.array([a.tobytes()], pa.binary()) for a in arrays), pa.array([len(self.doc_ids)]), pa.array([sum(self.lengths)])],
            [field.split()[0] for field in INDEX.split(", ")])


def _spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges from ``starts`` to ``ends``, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (sizes.cumsum() - sizes), sizes)


class Shard:
    """An index shard ready for queries."""

    def __init__(self, row: dict, mean_length: float) -> None:
        def numbers(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(row[name], kind)

        self.doc_ids, self.terms, self.starts = (numbers(n, np.int64) for n in ("doc_ids", "terms", "starts"))
        self.docs, counts = numbers("docs", np.int32), numbers("counts", np.int32)
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * numbers("lengths", np.int64) / mean_length)
        self.impacts = counts * (SATURATION + 1) / (counts + norm[self.docs])
        # Stretches of postings with the same term and block, and each one's highest impact.
        term = np.repeat(np.arange(len(self.terms)), np.diff(self.starts))
        key = term * (len(self.doc_ids) // BLOCK_DOCUMENTS + 1) + self.docs // BLOCK_DOCUMENTS
        self.stretches = np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1, [len(key)]]) if len(key) else np.zeros(1, int)
        self.blocks = self.docs[self.stretches[:-1]] // BLOCK_DOCUMENTS
        self.highest = np.maximum.reduceat(self.impacts, self.stretches[:-1]) if len(key) else self.impacts
        self.first_stretch = np.searchsorted(self.stretches, self.starts)
        self.top = np.maximum.reduceat(self.impacts, self.starts[:-1]) if len(key) else self.impacts
        # The same postings by document and term, for scoring a document in full.
        order = np.argsort(self.docs.astype(np.uint16), kind="stable")
        self.own_terms, self.own_impacts = self.docs[order] * np.int64(len(self.terms)) + term[order], self.impacts[order]
        self.first_docs = np.arange(0, len(self.doc_ids), BLOCK_DOCUMENTS)
        # Words that many of the documents share, as a table of documents and words.
        sizes = np.diff(self.starts)
        self.common = np.flatnonzero(sizes > COMMON_SHARE * len(self.doc_ids))
        self.common = np.sort(self.common[np.argsort(-sizes[self.common], kind="stable")[:MOST_COMMON]])
        self.column = np.full(len(self.terms), -1, np.int32)
        self.column[self.common] = np.arange(len(self.common))
        self.table = np.zeros((len(self.common), len(self.doc_ids)), np.float32)
        posting = _spread(self.starts[self.common], self.starts[self.common + 1])
        self.table[np.repeat(np.arange(len(self.common)), sizes[self.common]), self.docs[posting]] = self.impacts[posting]

    def places(self, terms: np.ndarray) -> np.ndarray:
        """Numbers of terms in this shard, -1 for those it does not have."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def common_scores(self, queries: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What common words add to the score of each document (queries x documents), but for rounding."""
        own = np.repeat(np.arange(len(queries)), [len(terms) for terms, _ in queries])
        at, weights = self.places(np.concatenate([t for t, _ in queries])), np.concatenate([w for _, w in queries])
        return self._common(own[at >= 0], at[at >= 0], weights[at >= 0], len(queries))

    def _common(self, own: np.ndarray, at: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        table = np.zeros((n, len(self.common)), np.float32)
        column = self.column[at]
        here = np.flatnonzero(column >= 0)
        table[own[here], column[here]] = weights[here]
        return table @ self.table

    def search(self, terms: np.ndarray, weights: np.ndarray, common: np.ndarray, k: int, bar: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the best ``k`` documents that reach ``bar``, of equal scores the smallest ids first.

        ``common`` is the query's row of :meth:`common_scores`.
        """
        at = self.places(terms)
        here = at >= 0
        return self.search_all(np.zeros(here.sum(), int), at[here], weights[here], k, np.array([bar]), common[None])[1:]

    def search_all(self, own: np.ndarray, at: np.ndarray, weights: np.ndarray, k: int, bars: np.ndarray,
                   common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """:meth:`search` for many queries: numbers of queries, scores and ids.

        ``own``, ``at`` and ``weights`` are the queries' numbers, their terms' places and weights, in ascending order of
        query and place; ``bars`` has each query's bar.
        """
        n, size = len(bars), len(self.doc_ids)
        if not len(at):
            return np.zeros(0, int), np.zeros(0), np.zeros(0, np.int64)
        scores = self._common(own, at, weights, n) if common is None else common
        rare = np.flatnonzero(self.column[at] < 0)
        highest = weights[rare] * self.top[at[rare]]
        order = np.lexsort((highest, own[rare]))
        rare, highest = rare[order], highest[order]
        query, sums = own[rare], highest.cumsum()
        before = np.concatenate([[0.0], sums])[np.searchsorted(query, np.arange(n))]
        # Terms before the pivot: together with all common words they do not reach the bar.
        light = (scores.max(axis=1)[query] + sums - before[query]) * MARGIN < bars[query]
        below = np.bincount(query[light], highest[light], n)
        heavy, light = rare[~light], rare[light]
        stretch, query, weight = self._stretches(own[heavy], at[heavy], weights[heavy])
        most = np.bincount(query * len(self.first_docs) + self.blocks[stretch], weight * self.highest[stretch], n * len(self.first_docs))
        most = most.reshape(n, -1) + np.maximum.reduceat(scores, self.first_docs, axis=1) + below[:, None]
        scores = scores + self._walk(stretch, query, weight, most * MARGIN >= bars[:, None])
        new = np.flatnonzero(bars == 0)
        if len(new) and size > k:
            # Without a bar no term was light and no block left out, so the k-th best is known but for rounding.
            bars = bars.copy()
            bars[new] = np.partition(scores[new], -k, axis=1)[:, -k] / MARGIN
        reach = (scores + below[:, None]) * MARGIN >= bars[:, None]
        if len(light) and reach.any():
            # The lighter terms skip to the blocks that still have such documents.
            scores += self._walk(*self._stretches(own[light], at[light], weights[light]), np.logical_or.reduceat(reach, self.first_docs, axis=1))
            reach &= scores * MARGIN >= bars[:, None]
        query, docs = np.nonzero(reach & (scores > 0))
        starts = np.searchsorted(own, np.arange(n + 1))
        exact = self._score(docs, starts[query], starts[query + 1], at, weights)
        kept = exact >= bars[query]
        return best_of(query[kept], exact[kept], self.doc_ids[docs[kept]], k)

    def _stretches(self, own: np.ndarray, at: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The stretches of terms, each with its query and weight."""
        starts, ends = self.first_stretch[at], self.first_stretch[at + 1]
        return _spread(starts, ends), np.repeat(own, ends - starts), np.repeat(weights, ends - starts)

    def _walk(self, stretch: np.ndarray, query: np.ndarray, weight: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """What stretches add to the score of each document, in the blocks chosen for each query."""
        chosen = np.flatnonzero(blocks[query, self.blocks[stretch]])
        stretch, size = stretch[chosen], len(self.doc_ids)
        starts, ends = self.stretches[stretch], self.stretches[stretch + 1]
        posting = _spread(starts, ends)
        return np.bincount(np.repeat(query[chosen] * size, ends - starts) + self.docs[posting],
                           np.repeat(weight[chosen], ends - starts) * self.impacts[posting], len(blocks) * size).reshape(-1, size)

    def _score(self, docs: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Full scores of some documents, each for the terms between two rows of ``at``.

        Terms are added in the same order everywhere, so equal texts score the same.
        """
        if not len(docs):
            return np.zeros(0)
        asked, pair = _spread(starts, ends), np.repeat(np.arange(len(docs)), ends - starts)
        term = docs[pair] * len(self.terms) + at[asked]
        posting = np.minimum(np.searchsorted(self.own_terms, term), len(self.own_terms) - 1)
        here = np.flatnonzero(self.own_terms[posting] == term)
        return np.bincount(pair[here], weights[asked[here]] * self.own_impacts[posting[here]], len(docs))


def best_of(query: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` rows of each query, in ascending order of queries."""
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], scores[order][kept], ids[order][kept]


class Queries:
    """A packed row of queries with the best documents found so far. Rows of terms are in ascending order of query and term."""

    def __init__(self, queries: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> None:
        self.ids, starts, self.own = np.unique(queries, return_index=True, return_inverse=True)
        self.starts, self.weights, self.k = np.append(starts, len(queries)), weights.copy(), k
        self.terms, self.numbers = np.unique(terms, return_inverse=True)
        self.best, self.bars = (np.zeros(0, int), np.zeros(0), np.zeros(0, np.int64)), np.zeros(len(self.ids))

    def meet(self, shard: Shard) -> None:
        """Look for better documents in a shard."""
        places, found = shard.places(self.terms), [self.best]
        step = max(SCORES_AT_ONCE // len(shard.doc_ids), 1)
        for first in range(0, len(self.ids), step):
            bars = self.bars[first:first + step]
            rows = slice(self.starts[first], self.starts[first + len(bars)])
            at = places[self.numbers[rows]]
            here = np.flatnonzero(at >= 0)
            query, scores, ids = shard.search_all(self.own[rows][here] - first, at[here], self.weights[rows][here], self.k, bars)
            found.append((query + first, scores, ids))
        self.best = query, scores, _ = best_of(*map(np.concatenate, zip(*found)), self.k)
        counts = np.bincount(query, minlength=len(self.ids))
        full = counts == self.k
        self.bars[full] = scores[counts.cumsum()[full] - 1]

    def results(self) -> pa.RecordBatch:
        """The best documents of all queries."""
        query, scores, ids = self.best
        return pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(ids), pa.array(scores)], ["query_id", "doc_id", "score"])


def search(docs: DataFrame, queries: DataFrame, k: int = K, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``query_id``, ``rank``, ``doc_id`` and ``score`` of the best ``k`` of ``docs`` for every query.

    ``queries`` has the columns ``query_id`` and ``text``. Each distinct word of a query counts once.
    Documents that share no word with it are not returned, so a query without words has no rows. Equal
    scores are ranked by ascending id. A repeated query id stands for the words of all its rows.
    """
    index = build_index(docs, id_col, text_col)
    size = index.agg(F.sum("n_docs"), F.sum("n_words")).first()
    n_docs, mean_length = size[0] or 0, (size[1] or 0) / max(size[0] or 0, 1) or 1.0

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, starts in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(terms, np.int64)),
                                                  pa.array(np.diff(np.frombuffer(starts, np.int64)))], ["term", "n"])

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(map(term_hash, dict.fromkeys(words_of(t)))) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(batch.column(0)), list(map(len, found)))),
                                              pa.array(chain.from_iterable(found), pa.int64())], ["query_id", "term"])

    asked = (queries.where(F.col("query_id").isNotNull()).select(F.col("query_id").cast("long").alias("query_id"), "text")
             .mapInArrow(terms, "query_id long, term long").distinct())
    known = index.select("terms", "starts").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    weighted = stored(asked.join(known, "term").select(
        "query_id", "term", F.log(1 + (n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight")), "bm25-queries")
    # Blocks hold about as many terms each; a query is never split, since its id decides.
    blocks = -(-weighted.count() // QUERY_BLOCK_TERMS)
    packed = stored(weighted.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(max(blocks, 1))).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("query_id", "term", "weight"))).alias("asked")), "bm25-query-blocks")
    # One block to a partition, since a task holds its partition of queries while shards pass by.
    packed = packed.repartition(max(blocks, 1), "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, shard = None, None
        blocks: dict[int, Queries] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                # The rows of a shard follow each other, one for each block of queries.
                if name is None or not row.column("doc_ids").equals(name):
                    shard = None
                    _release()
                    name = row.column("doc_ids")
                    shard = Shard(row.drop_columns(["block", "asked"]).to_pylist()[0], mean_length)
                block = row.column("block")[0].as_py()
                if block not in blocks:
                    blocks[block] = Queries(*(column.to_numpy() for column in row.column("asked").flatten().flatten()), k)
                blocks[block].meet(shard)
        for found in blocks.values():
            yield found.results()

    # A shard is large, so it travels alone.
    small_batches(docs.sparkSession, rows=1)
    found = stored(index.coalesce(SHARD_GROUPS).crossJoin(packed).mapInArrow(run, "query_id long, doc_id long, score double"), "bm25-found")
    small_batches(docs.sparkSession)
    best = top_k(found, ["query_id"], [F.desc("score"), F.asc("doc_id")], k)
    return best.select("query_id", "rank", "doc_id", "score")
