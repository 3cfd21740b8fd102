"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits; documents link when their fingerprints differ in at most ``distance``
bits. The fingerprint is cut into ``distance // 2 + 1`` segments, so that at least one segment of a
linked pair differs in one bit or none. Pairs with an equal segment meet on the segment's value.
Pairs that differ in one bit of a segment meet on the value with that bit taken out: the side whose
bit is 0 is joined to the side whose bit is 1. Every pair that meets is verified on all bits.

Only distinct fingerprints take part, so a group of copies counts once, however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import small_batches, stored
from ledgerline.operators.graph import component_labels

#: Words in a shingle, and the most bits in which linked fingerprints differ.
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

#: The eight bits of every byte value, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_COLUMN = np.arange(8) * 256


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of fewer words
    than a shingle is hashed as a whole; one without words (or NULL) has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(joined, SEED)]
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[:len(words) - shingle + 1]
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[shingle - 1:].tolist())]
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    counts = np.bincount((octets + _BYTE_COLUMN).ravel(), minlength=2048).reshape(8, 256)
    ones = (counts @ _BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col`` and the fingerprint ``fp`` (the 64 bits as a signed long) of every row."""
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fp"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "id long, fp long").withColumnRenamed("id", id_col)


def fingerprint_links(fps: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs ``(src, dst)`` of distinct fingerprints that differ in at most ``distance`` bits.

    ``fps`` has one row per distinct ``fp``. A pair may be returned more than once.
    """
    segments = distance // 2 + 1
    bounds = [round(64 * i / segments) for i in range(segments + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(bounds, bounds[1:])]
    # When the distance is even and no segment is equal, two segments differ in exactly one bit, so
    # one segment needs no variants.
    varied = range(segments - 1 if distance % 2 == 0 else segments)

    def signed(value: int) -> int:
        return value - (1 << 64) if value >= 1 << 63 else value

    def keys(parts: list[tuple[int, int]]) -> F.Column:
        """A row for each (place, mask): the place tells the kinds of keys apart."""
        return F.explode(F.array(*[F.struct(F.lit(place).alias("place"), F.col("fp").bitwiseAND(F.lit(signed(mask)))
                                            .alias("part")) for place, mask in parts]))

    def keyed(df: DataFrame, parts: list[tuple[int, int]], name: str) -> DataFrame:
        return df.select(F.col("fp").alias(name), keys(parts).alias("k")).select(name, "k.place", "k.part")

    def close(df: DataFrame) -> DataFrame:
        return df.where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= distance).select("src", "dst")

    same = [(-1 - i, mask) for i, mask in enumerate(masks)]
    links = close(keyed(fps, same, "src").join(keyed(fps, same, "dst"), ["place", "part"])
                  .where(F.col("src") < F.col("dst")))
    wild = [(bit, masks[i] & ~(1 << bit)) for i in varied for bit in range(bounds[i], bounds[i + 1])]
    if wild:
        def side(name: str, value: int) -> DataFrame:
            bit = F.expr(f"shiftright({name}, place) & 1")
            return keyed(fps, wild, name).where(bit == value)

        links = links.union(close(side("src", 0).join(side("dst", 1), ["place", "part"])))
    return links


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own included. Rows with a
    NULL id take part in links but never name a component; a component of only such rows has NULL.
    Repeated rows are returned as often as they come. No rows give no rows.
    """
    rows = stored(fingerprints(docs, shingle, id_col, text_col), "simhash-fingerprints")
    nodes = stored(rows.groupBy("fp").agg(F.min(id_col).alias("low")), "simhash-nodes")
    labels = component_labels(fingerprint_links(nodes.select("fp"), distance))
    linked = nodes.join(labels.withColumnRenamed("node", "fp"), "fp", "left") \
        .select("fp", "low", F.coalesce("label", "fp").alias("label"))
    lowest = linked.groupBy("label").agg(F.min("low").alias("component_id"))
    named = stored(linked.join(lowest, "label").select("fp", "component_id"), "simhash-components")
    return rows.join(named, "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component, the document with the smallest id.

    Rows that share an id are one document; one of them stays. A row with a NULL id stays only if its whole
    component has no id; of such a component the row with the smallest fingerprint, then text, stays.
    """
    groups = near_duplicates(docs, shingle, distance, id_col, text_col)
    kept = stored(groups.where(F.col(id_col) == F.col("component_id")).groupBy(F.col(id_col).alias("_id")).count(),
                  "simhash-kept")

    def chosen(ids: DataFrame) -> DataFrame:
        return docs.join(ids, docs[id_col] == ids["_id"], "left_semi")

    once = chosen(kept.where("count = 1"))
    nameless = stored(groups.where(F.col(id_col).isNull() & F.col("component_id").isNull())
                      .select(F.conv("fingerprint", 16, -10).cast("long").alias("fp")).distinct(), "simhash-nameless")
    if not nameless.isEmpty():
        once = once.union(_one_without_id(docs.where(F.col(id_col).isNull()), nameless, shingle, distance, text_col))
    repeated = kept.where("count > 1")
    return once if repeated.isEmpty() else once.union(chosen(repeated).dropDuplicates([id_col]))


def _one_without_id(docs: DataFrame, fps: DataFrame, shingle: int, distance: int, text_col: str) -> DataFrame:
    """One row of ``docs`` for each component of the fingerprints ``fps``."""
    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    # A component is labelled with its smallest fingerprint.
    others = component_labels(fingerprint_links(fps, distance)).where("node != label").select(F.col("node").alias("fp"))
    heads = fps.join(others, "fp", "left_anti")
    rows = docs.select(signed(text_col).alias("fp"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.join(heads, "fp", "left_semi").groupBy("fp") \
        .agg(F.min_by("row", F.struct(F.col("row")[text_col])).alias("row")).select("row.*")
