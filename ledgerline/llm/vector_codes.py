"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by Lloyd's rounds in whole numbers, so the result doesn't depend on how rows are spread.
The parts of all vectors live with the owner of their entry: partitions are dealt by position, entry and salt,
and an entry has as many salts as its share of the parts asks for. An owner sums its resident members to move
its entries. Only parts whose nearest entry changes go through the next shuffle; all others stay where they are.
The codebooks themselves are small (positions x entries x part width) and are the only thing that the driver holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that a vector is cut into, entries of each part's codebook, and rounds of fitting.
PARTS, ENTRIES, ROUNDS = 4, 256, 4

#: Components are multiplied by this and rounded down.
SCALE = 1024

#: Parts that are compared with a codebook at a time.
CHUNK_ROWS = 16_384


def codable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector has components, all of them finite numbers."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)


def whole_numbers(column: pa.Array, parts: int, width: int | None = None) -> np.ndarray:
    """Vectors as whole numbers, shaped (rows, parts, components of a part)."""
    if not len(column):
        return np.zeros((0, parts, width or 0), np.int64)
    lengths = np.unique(column.value_lengths().to_numpy(zero_copy_only=False))
    if len(lengths) > 1 or len(lengths) and (lengths[0] % parts or width not in (None, lengths[0] // parts)):
        raise ValueError(f"vectors must all have the same length, a multiple of {parts}; found {lengths.tolist()}")
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(values) and np.abs(values).max() >= 2 ** 30 / np.sqrt(lengths[0]):
        raise ValueError("components are too large for exact distances")
    return values.astype(np.int64).reshape(len(column), parts, -1)


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of the nearest entry, the lowest of equals, and the squared distance."""
    largest = max(np.abs(values).max(initial=0), np.abs(entries).max(initial=0))
    # Whole numbers below 2^53 are exact in doubles, whose products are much faster.
    kind = np.float64 if 4 * values.shape[1] * int(largest) ** 2 < 2 ** 53 else np.int64
    found, distances = [], []
    columns = entries.astype(kind).T
    lengths = (columns * columns).sum(axis=0)
    for start in range(0, len(values), CHUNK_ROWS):
        rows = values[start:start + CHUNK_ROWS].astype(kind)
        apart = lengths - 2 * (rows @ columns)
        best = apart.argmin(axis=1)
        found.append(best)
        distances.append((apart[np.arange(len(rows)), best] + (rows * rows).sum(axis=1)).astype(np.int64))
    return (np.concatenate(found), np.concatenate(distances)) if found else (np.zeros(0, np.int64),) * 2


def first_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> np.ndarray:
    """The parts of the vectors with the smallest ids, shaped (parts, entries, components of a part)."""
    first = vectors.orderBy(F.asc_nulls_last(id_col), vector_col).limit(entries).select(vector_col).toArrow()
    return whole_numbers(first.column(0).combine_chunks(), parts).transpose(1, 0, 2)


def _slot(number: int) -> int:
    """The partition of a slot number; one function, so that all frames dealt by it count as dealt alike."""
    return number


class _Deal:
    """Which slot a part belongs to, by position, entry and salt."""

    def __init__(self, members: np.ndarray, slots: int) -> None:
        self.slots = slots
        share = members * slots / max(members.sum(), 1)
        self.salts = np.maximum(np.ceil(share), 1).astype(np.int64)  # (positions, entries)
        self.first = (self.salts.ravel().cumsum() - self.salts.ravel()).reshape(members.shape)

    def of(self, position: int, entries: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return (self.first[position, entries] + salts % self.salts[position, entries]) % self.slots


def _small(values: np.ndarray) -> np.ndarray:
    """The numbers in the narrowest type that holds them."""
    return values.astype(np.result_type(np.min_scalar_type(values.min(initial=0)), np.min_scalar_type(values.max(initial=0)), np.int16))


def _gathered(records: Iterator[tuple]) -> Iterator[tuple]:
    """Records of a partition joined to larger ones of the same position."""
    held: dict[int, list[tuple]] = {}
    sizes: dict[int, int] = {}

    def joined(position: int) -> tuple:
        sizes.pop(position)
        return position, *(np.concatenate(x) for x in zip(*held.pop(position)))

    for _, (position, *arrays) in records:
        held.setdefault(position, []).append(tuple(arrays))
        sizes[position] = sizes.get(position, 0) + len(arrays[0])
        if sizes[position] >= CHUNK_ROWS:
            yield joined(position)
    for position in list(held):
        yield joined(position)


def _dealt(position: int, deal: _Deal, entries: np.ndarray, salts: np.ndarray, values: np.ndarray) -> Iterator[tuple]:
    """A record for each slot that some of the parts belong to."""
    slots = deal.of(position, entries, salts)
    order = np.argsort(slots, kind="stable")
    edges = np.flatnonzero(np.diff(slots[order])) + 1
    for rows in np.split(order, edges) if len(order) else []:
        yield int(slots[rows[0]]), (position, entries[rows], salts[rows], values[rows])


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                  id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Codebooks fitted to all ``vectors``, which must be :func:`codable`.

    The first entries are the parts of the vectors with the smallest ids. Each round gives every part to its
    nearest entry and moves each entry to the mean of its parts, rounded down. Entries without parts stay.
    """
    first = books = first_codebooks(vectors, parts, entries, id_col, vector_col)
    if not books.shape[1]:
        return books
    spark = vectors.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _small(whole_numbers(batch.column(1), parts, first.shape[2]))
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (np.array(batch.column(0), np.int64), values)]
                                             + [pa.array([values.dtype.str])], ["salts", "vectors", "kind"])

    # Salts come from ids, so a part that is dealt out again after a lost executor goes to the same place.
    salted = vectors.select(F.xxhash64(id_col).bitwiseAND(F.lit(0x7FFFFFFF)).alias("salt"), vector_col)
    cuts = salted.mapInArrow(cut, "salts binary, vectors binary, kind string").rdd

    def assigned(rows: Iterator) -> Iterator[tuple]:
        for row in rows:
            values = np.frombuffer(row["vectors"], row["kind"]).reshape(-1, parts, first.shape[2])
            for position in range(parts):
                found = nearest(values[:, position], first[position])[0].astype(np.int32)
                yield None, (position, found, np.frombuffer(row["salts"], np.int64), values[:, position])

    def counted(rows: Iterator) -> Iterator[np.ndarray]:
        members = np.zeros(first.shape[:2], np.int64)
        for _, (position, found, *_) in assigned(rows):
            members[position] += np.bincount(found, minlength=members.shape[1])
        yield members

    deal = _Deal(cuts.mapPartitions(counted).treeReduce(np.add), slots)
    homes = cuts.mapPartitions(lambda rows: (r for p, *x in _gathered(assigned(rows)) for r in _dealt(p, deal, *x))) \
        .partitionBy(slots, _slot).persist(StorageLevel.MEMORY_AND_DISK)
    held = [homes]
    for step in range(rounds):
        books, members = _moved(homes, books)
        if step < rounds - 1:
            homes, parted = _migrated(homes, books, _Deal(members, slots), slots)
            held += [parted, homes]
    for rdd in held:
        rdd.unpersist()
    return books


def _moved(homes: RDD, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codebooks with each entry at the mean of its members, and how many members it has."""
    def summed(records: Iterator[tuple]) -> Iterator[tuple]:
        for position, entries, _, values in _gathered(records):
            order = np.argsort(entries, kind="stable")
            own, starts, sizes = np.unique(entries[order], return_index=True, return_counts=True)
            sums = np.add.reduceat(values[order].astype(np.int64), starts, axis=0)
            yield from (((position, int(e)), (int(n), total)) for e, n, total in zip(own, sizes, sums))

    books, members = books.copy(), np.zeros(books.shape[:2], np.int64)
    # At most one row for each entry.
    for place, (size, total) in homes.mapPartitions(summed).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1])).collect():
        books[place], members[place] = total // size, size
    return books, members


def _migrated(homes: RDD, books: np.ndarray, deal: _Deal, slots: int) -> tuple[RDD, RDD]:
    """The parts with the owners of their nearest entries; what keeps its entry isn't shuffled."""
    def assigned(records: Iterator[tuple]) -> Iterator[tuple]:
        for position, entries, salts, values in _gathered(records):
            found = nearest(values, books[position])[0].astype(np.int32)
            stays, goes = found == entries, found != entries
            if stays.any():
                yield -1, (position, found[stays], salts[stays], values[stays])
            yield from _dealt(position, deal, found[goes], salts[goes], values[goes])

    parted = homes.mapPartitions(assigned, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
    moving = parted.filter(lambda record: record[0] >= 0).partitionBy(slots, _slot)
    # Both sides are dealt alike, so the union puts their partitions together without a shuffle.
    return parted.filter(lambda record: record[0] < 0).union(moving).persist(StorageLevel.MEMORY_AND_DISK), parted


def encode(vectors: DataFrame, books: np.ndarray, keep: Sequence[str] = ("vec_id",), vector_col: str = "embedding") -> DataFrame:
    """The columns ``keep`` with ``code`` (two hex digits a part) and ``error`` (squared distances summed over parts)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole_numbers(batch.column(0), len(books), books.shape[2])
            found = [nearest(values[:, part], books[part]) for part in range(len(books))]
            digits = np.stack([f[0] for f in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = [digits[i:i + 2 * len(books)] for i in range(0, len(digits), 2 * len(books))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(codes, pa.string()), pa.array(sum(f[1] for f in found))],
                                             [*keep, "code", "error"])

    schema = vectors.select(*keep).schema.add("code", "string").add("error", "long")
    return vectors.select(vector_col, *keep).mapInArrow(run, schema)


def checksum(books: np.ndarray) -> str:
    """SHA-256 of all entries' numbers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def code_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, id_col: str = "vec_id",
                 vector_col: str = "embedding", keep: Sequence[str] = ()) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to ``vectors`` and encode them; returns the coded rows and the codebooks.

    The rows have ``id_col``, the columns ``keep``, ``code`` and ``error``. Rows whose vector is NULL, empty, or has NULL
    or non-finite components are left out. Repeated rows count and come back as often as they are there. Rows with a NULL
    id are coded too; they are first entries only where other rows don't suffice. With fewer rows than ``entries`` the
    codebooks are as short, and no rows give no rows. Vectors of different lengths raise an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    usable = codable(vectors, vector_col)
    books = fit_codebooks(usable, parts, entries, rounds, id_col, vector_col)
    return encode(usable, books, [id_col, *keep], vector_col), books
