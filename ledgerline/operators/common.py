"""Building blocks shared by several domains: deduplication, skew-safe top-k and dense numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of salt buckets a hot group is spread over before its final top-k.
TOP_K_SALT = 64


def dedup(df: DataFrame, key: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key, keeping the key and ``columns`` (all columns by default).

    Copies of a key are identical rows, so the distinct rows of the key and the needed columns are
    exactly one per key. Grouping on whole rows needs no aggregate buffers, so Spark runs it as a
    hash aggregation with map-side combining; projecting first keeps the shuffle to the columns the
    caller uses.
    """
    needed = set(key) | set(columns if columns is not None else df.columns)
    return df.select(*[c for c in df.columns if c in needed]).distinct()


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank", salt_on: Column | None = None, salt: int = TOP_K_SALT) -> DataFrame:
    """The first ``k`` rows of every group in the given order, numbered 1..k in ``rank_col``.

    Rows are first ranked within (group, salt) so that a group holding a large share of all rows is
    spread over ``salt`` tasks; only the k best of each salt bucket reach the final ranking, which
    is exact because every global top-k row is in its bucket's top k. ``order`` must be a total order
    within the group for the ranks to be deterministic.
    """
    parts = [F.col(c) for c in partition]
    if not parts:
        # A single ranking: each partition keeps its k best and only those are merged.
        best = df.orderBy(*order).limit(k)
        return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    salt_key = F.pmod(F.xxhash64(salt_on if salt_on is not None else F.struct(*df.columns)), F.lit(salt))
    first = Window.partitionBy(*parts, F.col("_salt")).orderBy(*order)
    pre = (df.withColumn("_salt", salt_key)
           .withColumn("_r", F.row_number().over(first))
           .where(F.col("_r") <= k).drop("_r", "_salt"))
    final = Window.partitionBy(*parts).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def dense_numbering(df: DataFrame, order_col: str, out: str = "rownum",
                    checkpoint: bool = True) -> DataFrame:
    """Global 1-based row numbers in ascending order of a unique column, without a one-task window.

    The frame is range-partitioned and sorted on the column, and cut from its lineage so the
    partition boundaries are fixed. Each row gets its partition's offset (the count of rows in
    earlier partitions, a table with one row per partition) plus its place within the partition.
    """
    ranged = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    if checkpoint:
        ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    numbered = ranged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    return numbered.withColumn(out, F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1) \
        .drop("_pid", "_mid", "_offset", "_first")
