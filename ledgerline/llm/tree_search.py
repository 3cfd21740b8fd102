"""Exact ranked search for a set of items by two trees, one over the items and one over the documents.

A node of the document tree holds, for each term, the highest impact among its documents, and a node of the item
tree the highest weight among its items. The product of the two bounds the score of every pair below them. Where the
bound stays below the weakest k-th best score of the items so far, the whole batch of pairs is left out; none of them
could be among the best. Scores are whole numbers, so results don't depend on the order of work.

Documents and items are stored as rows that each hold one tree's worth, and every document tree meets every item tree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import small_batches, stored
from ledgerline.operators.common import top_k

#: Results for each item.
K = 10

#: Documents and postings of a document tree at most (one longer document aside), and documents of its leaves.
TREE_DOCUMENTS, TREE_POSTINGS, LEAF_DOCUMENTS = 8192, 1_000_000, 64

#: Items and terms of an item tree at most (one longer item aside), and items of its leaves.
TREE_ITEMS, TREE_TERMS, LEAF_ITEMS = 256, 16_384, 8

#: Children of an inner node.
FANOUT = 8

#: Highest impact of a term, for which weights are multiplied.
HIGHEST_IMPACT = 1_000_000


def _term_bytes() -> bytes:
    """What each byte of a text becomes: ASCII capitals turn small, ASCII characters that part terms turn into spaces."""
    table = bytearray(range(256))
    for byte in range(128):
        table[byte] = ord(chr(byte).lower()) if chr(byte).isalnum() else ord(" ")
    return bytes(table)


_TERM_BYTES = _term_bytes()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


class _Tree:
    """Rows of texts that are packed together: ids, lengths, and each text's terms with their counts."""

    FIELDS = {"ids": np.int64, "lengths": np.int64, "sizes": np.int64, "terms": np.int64, "counts": np.int32}
    SCHEMA = ", ".join([*(f"{f} binary" for f in FIELDS), "n_texts long", "n_terms long"])

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.lengths: list[int] = []
        self.sizes: list[int] = []
        self.terms: list[int] = []
        self.counts: list[int] = []

    def packed(self) -> pa.RecordBatch:
        arrays = [pa.array([np.array(getattr(self, f), kind).tobytes()], pa.binary()) for f, kind in self.FIELDS.items()]
        return pa.RecordBatch.from_arrays([*arrays, pa.array([len(self.ids)]), pa.array([sum(self.lengths)])],
                                          [*self.FIELDS, "n_texts", "n_terms"])


def plant(texts: DataFrame, most_texts: int, most_terms: int, name: str, id_col: str, text_col: str) -> DataFrame:
    """The texts that have terms and an id, packed into rows for one tree each and stored in the shared folder."""
    small_batches(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[bytes, int] = {}
        tree = _Tree()
        for batch in batches:
            for number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = Counter(terms_of(text))
                if not counts:
                    continue
                for term in counts:
                    if term not in hashes:
                        value = xxhash.xxh64_intdigest(term)
                        hashes[term] = value - (1 << 64) if value >> 63 else value
                tree.ids.append(number)
                tree.lengths.append(counts.total())
                tree.sizes.append(len(counts))
                tree.terms += map(hashes.__getitem__, counts)
                tree.counts += counts.values()
                if len(tree.ids) >= most_texts or len(tree.terms) >= most_terms:
                    yield tree.packed()
                    tree, hashes = _Tree(), {}
        if tree.ids:
            yield tree.packed()

    source = texts.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return stored(source.mapInArrow(run, _Tree.SCHEMA), name)


def _numbers(row: dict, prefix: str) -> list[np.ndarray]:
    return [np.frombuffer(row[prefix + f], kind) for f, kind in _Tree.FIELDS.items()]


def _maxima(rows: np.ndarray, size: int) -> np.ndarray:
    """The highest values of each ``size`` rows."""
    return np.maximum.reduceat(rows, np.arange(0, len(rows), size), axis=0)


class Best:
    """The best documents so far of each item, highest score first and of equal scores the smallest id."""

    def __init__(self, items: int, k: int) -> None:
        self.scores, self.ids = np.zeros((items, k), np.int64), np.full((items, k), np.iinfo(np.int64).max)

    def weakest(self, items: np.ndarray) -> int:
        """The lowest k-th best score of some items."""
        return self.scores[items, -1].min()

    def offer(self, items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores (items x documents) of some documents."""
        scores = np.concatenate([self.scores[items], scores], axis=1)
        ids = np.concatenate([self.ids[items], np.broadcast_to(ids, (len(items), len(ids)))], axis=1)
        ids = np.where(scores > 0, ids, np.iinfo(np.int64).max)
        order = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[items], self.ids[items] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _levels(leaves: np.ndarray) -> list[np.ndarray]:
    """Maxima of all nodes, the root's level first and the leaves last."""
    levels = [leaves]
    while len(levels[0]) > 1:
        levels.insert(0, _maxima(levels[0], FANOUT))
    return levels


class ItemTree:
    """Items with the weights of their terms."""

    def __init__(self, row: dict) -> None:
        self.ids, _, sizes, terms, counts = _numbers(row, "item_")
        self.terms, at = np.unique(terms, return_inverse=True)
        weights = np.zeros(len(self.terms), np.int64)
        known = np.array([x["term"] for x in row["known"] or []], np.int64)
        weights[np.searchsorted(self.terms, known)] = [x["weight"] for x in row["known"] or []]
        item = np.repeat(np.arange(len(self.ids)), sizes)
        totals = np.bincount(item, counts * weights[at].astype(float), len(self.ids))
        # Whole numbers below 2^53 are exact in doubles, whose products are much faster.
        self.kind = np.float64 if totals.max(initial=0) * HIGHEST_IMPACT < 2 ** 53 else np.int64
        table = np.zeros((len(self.ids), len(self.terms)), self.kind)
        table[item, at] = counts * weights[at]
        # Items whose weightiest terms are neighbours share a leaf.
        order = np.argsort(table.argmax(axis=1), kind="stable")
        self.ids, self.weights = self.ids[order], table[order]
        self.levels = _levels(_maxima(self.weights, LEAF_ITEMS))

    def reached(self, highest: np.ndarray, best: Best) -> np.ndarray:
        """The items that documents with impacts up to ``highest`` could still be among the best of."""
        nodes = np.arange(len(self.levels[0]))
        for depth, level in enumerate(self.levels):
            size = LEAF_ITEMS * FANOUT ** (len(self.levels) - 1 - depth)
            weakest = np.minimum.reduceat(best.scores[:, -1], np.arange(0, len(self.ids), size))[nodes]
            bounds = level[nodes] @ highest
            nodes = nodes[(bounds > 0) & (bounds >= weakest)]
            if depth < len(self.levels) - 1:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[depth + 1])]
        items = (nodes[:, None] * LEAF_ITEMS + np.arange(LEAF_ITEMS)).ravel()
        return items[items < len(self.ids)]


class DocumentTree:
    """Documents with the impacts of those terms that an item tree has."""

    def __init__(self, row: dict, items: ItemTree, n_docs: int, n_terms: int) -> None:
        self.width, self.kind = len(items.terms), items.kind
        ids, lengths, sizes, own, counts = _numbers(row, "")
        at = np.minimum(np.searchsorted(items.terms, own), self.width - 1)
        here = np.flatnonzero(items.terms[at] == own)
        doc, column = np.repeat(np.arange(len(ids)), sizes)[here], at[here]
        norm = np.array([25 + 75 * n * n_docs // n_terms for n in lengths.tolist()], np.int64)
        tf = counts[here].astype(np.int64)
        impact = 1_000_000_000 * tf // (1000 * tf + 8 * norm[doc])
        # Documents whose strongest terms are neighbours share a leaf; those without any of the terms are left out.
        order = np.lexsort((-impact, doc))
        found, first = np.unique(doc[order], return_index=True)
        rank = found[np.argsort(column[order][first], kind="stable")]
        place = np.zeros(len(ids), np.int64)
        place[rank] = np.arange(len(rank))
        order = np.argsort(place[doc], kind="stable")
        self.ids, self.doc, self.column, self.impact = ids[rank], place[doc][order], column[order], impact[order]
        leaves = np.zeros((-(-len(rank) // LEAF_DOCUMENTS), self.width), self.kind)
        np.maximum.at(leaves, (self.doc // LEAF_DOCUMENTS, self.column), self.impact.astype(self.kind))
        self.levels = _levels(leaves)

    def leaf(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a leaf's documents and their impacts (documents x terms)."""
        first = number * LEAF_DOCUMENTS
        ids = self.ids[first:first + LEAF_DOCUMENTS]
        start, end = np.searchsorted(self.doc, (first, first + LEAF_DOCUMENTS))
        impacts = np.zeros((len(ids), self.width), self.kind)
        impacts[self.doc[start:end] - first, self.column[start:end]] = self.impact[start:end]
        return ids, impacts


def search_trees(items: ItemTree, docs: DocumentTree, k: int) -> Best:
    """The best ``k`` documents of one tree for each item of the other."""
    best = Best(len(items.ids), k)

    def visit(depth: int, nodes: np.ndarray) -> None:
        level = docs.levels[depth]
        # The most promising documents come first, so that later ones face higher scores.
        for node in nodes[np.argsort(-(level[nodes] @ items.levels[0][0]), kind="stable")].tolist():
            reached = items.reached(level[node], best)
            if not len(reached):
                continue
            if depth == len(docs.levels) - 1:
                ids, impacts = docs.leaf(node)
                best.offer(reached, (items.weights[reached] @ impacts.T).astype(np.int64), ids)
            else:
                visit(depth + 1, np.arange(node * FANOUT, min((node + 1) * FANOUT, len(docs.levels[depth + 1]))))

    if len(docs.ids):
        visit(0, np.arange(len(docs.levels[0])))
    return best


def search(docs: DataFrame, items: DataFrame, k: int = K, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
           item_text_col: str = "text") -> DataFrame:
    """``item_col``, ``rank``, ``id_col`` and ``score`` of the best ``k`` of ``docs`` for every item.

    A term weighs floor(1000 ln((2 N + 2) / (2 df + 1))), and a document's impact for it grows with its share of the
    text, in whole numbers. Only scores above 0 count; of equal scores the smallest id comes first. Texts without
    terms, NULL ones too, have no results and count for nothing. Rows without an id can't be named and are left out.
    Repeated item rows count once, and different texts of one item id are one item. Repeated documents are ranked
    as often as they are there. Empty tables give no rows.
    """
    index = plant(docs, TREE_DOCUMENTS, TREE_POSTINGS, "search-documents", id_col, text_col)
    once = items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).distinct()
    asked = plant(once.groupBy("id").agg(F.concat_ws("\n", F.sort_array(F.collect_list("text"))).alias("text")).repartition(1),
                  TREE_ITEMS, TREE_TERMS, "search-items", "id", "text")
    size = index.agg(F.sum("n_texts"), F.sum("n_terms")).first()
    n_docs, n_terms = size[0] or 0, size[1] or 1

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, packed in zip(*(c.to_pylist() for c in batch.columns)):
                own, n = np.unique(np.frombuffer(packed, np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.repeat(tree, len(own)), pa.array(own), pa.array(n)], ["tree", "term", "n"])

    # No two item trees share an id, so the packed ids name a tree.
    item_terms = stored(asked.select(F.xxhash64("ids").alias("tree"), "terms").mapInArrow(terms, "tree long, term long, n long"), "search-terms")
    counted = index.select(F.lit(0).cast("long").alias("tree"), "terms").mapInArrow(terms, "tree long, term long, n long").drop("tree") \
        .join(item_terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1)))
    known = item_terms.join(counted, "term").groupBy("tree").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("known"))
    trees = stored(asked.withColumn("tree", F.xxhash64("ids")).join(known, "tree").select(
        *(F.col(f).alias(f"item_{f}") for f in _Tree.FIELDS), "known"), "search-item-trees")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                asked = ItemTree(row)
                best = search_trees(asked, DocumentTree(row, asked, n_docs, n_terms), k)
                hit = best.scores > 0
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(asked.ids, hit.sum(axis=1))), pa.array(best.ids[hit]), pa.array(best.scores[hit])],
                                                 ["item", "doc", "score"])

    # A stated set of items in a few packed rows meets every packed row of documents.
    found = stored(index.crossJoin(trees).mapInArrow(run, "item long, doc long, score long"), "search-found")
    return top_k(found, ["item"], [F.desc("score"), F.asc("doc")], k).select(
        F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
