"""Tables and exports that grow by loads, of which only recorded ones count.

A load is written to a folder of its own and then recorded. Until then readers don't see it, so a load that stops
anywhere leaves what was there before, and its leftovers do no harm. A load can replace all earlier rows of its label:
the record says so, and the old rows count until that moment. Nothing that is stored is ever changed or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions import sum_usable
from ledgerline.sinks.tables import clustered, write_csv
from ledgerline.sources.payloads import read_exports
from ledgerline.sources.tables import read_or_empty

RECORD = "load string, name string, label string, replaces boolean, rows bigint, recorded_at timestamp"
EXPORT_RECORD = "slice_start timestamp, load string, rows bigint, usdt_amount double"
#: Slices of an export that are written before the next record.
SLICES_AT_A_TIME = 16


def _new_load() -> str:
    return uuid.uuid4().hex[:12]


def record_of(spark: SparkSession, table: str) -> DataFrame:
    """One row for each load of a table and each label in it."""
    return read_or_empty(spark, f"{table}/_loads", RECORD)


def write_load(rows: DataFrame, table: str, replaced: str | None = None, name: str | None = None) -> int:
    """Add rows with a ``date`` and a ``label`` to a table, partitioned by load and day; returns how many.

    With ``replaced``, all earlier rows of that label stop to count, even if there are no new ones. A load with a
    ``name`` that is recorded already isn't written again.
    """
    spark, load = rows.sparkSession, _new_load()
    if name is not None:
        known = record_of(spark, table).where(F.col("name") == name).agg(F.sum("rows")).first()[0]
        if known is not None:
            return known
    (clustered(rows.withColumns({"load": F.lit(load), "day": F.to_date("date")}), ["day"], ["tx_hash"])
     .write.mode("append").partitionBy("load", "day").parquet(table))
    written = _stored(spark, table, rows.schema).where(F.col("load") == load).groupBy("label").count().collect()
    counts = ({replaced: 0} if replaced is not None else {}) | {r["label"]: r["count"] for r in written} or {None: 0}
    now = datetime.now(timezone.utc)
    spark.createDataFrame([(load, name, label, replaced is not None, n, now) for label, n in counts.items()], RECORD) \
        .coalesce(1).write.mode("append").parquet(f"{table}/_loads")
    return sum(counts.values())


def _stored(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    return read_or_empty(spark, table, StructType([*schema.fields]).add("load", "string").add("day", "date"))


def read_loads(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of a table that count: of each label, those since its last replacement."""
    record = record_of(spark, table)
    order = F.struct("recorded_at", "load")
    last = record.where("replaces").groupBy(F.col("label").alias("_of")).agg(F.max(order).alias("_last"))
    current = record.join(last, F.col("label").eqNullSafe(F.col("_of")), "left").where(F.col("_last").isNull() | (order >= F.col("_last")))
    counted = current.select(F.col("load").alias("_load"), F.col("label").alias("_label"))
    same = (F.col("load") == F.col("_load")) & F.col("label").eqNullSafe(F.col("_label"))
    return _stored(spark, table, schema).join(counted, same, "left_semi").select(*schema.fieldNames())


def finish_export(sliced: DataFrame, folder: str, order_by: Sequence[str]) -> DataFrame:
    """Write those slices of an export that aren't recorded as finished, as CSV, and record them.

    ``sliced`` has a ``slice_start`` and the rows to export. Slices are written whole, some at a time, below a folder of
    this run, in folders named for their start; finished ones are left as they are. Returns the record of all slices:
    ``slice_start``, ``rows``, ``usdt_amount`` and ``resumed``, whether this run wrote the slice.
    """
    spark, load = sliced.sparkSession, _new_load()
    finished = read_or_empty(spark, f"{folder}/_finished", EXPORT_RECORD).select("slice_start")
    totals = sliced.join(finished, "slice_start", "left_anti").groupBy("slice_start").agg(
        F.lit(load).alias("load"), F.count(F.lit(1)).alias("rows"), sum_usable("usdt_amount").alias("usdt_amount"))
    # One row for each slice.
    missing = totals.orderBy("slice_start").collect()
    for step in range(0, len(missing), SLICES_AT_A_TIME):
        part = spark.createDataFrame(missing[step:step + SLICES_AT_A_TIME], EXPORT_RECORD)
        # Finished slices can lie between missing ones, so the range only narrows the scan.
        first, last = part.agg(F.unix_micros(F.min("slice_start")), F.unix_micros(F.max("slice_start"))).first()
        near = sliced.where(F.col("slice_start").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
        rows = near.join(part.select("slice_start"), "slice_start", "left_semi")
        write_csv(rows.withColumn("slice_date", F.date_format("slice_start", "yyyy-MM-dd")).drop("slice_start"),
                  f"{folder}/load={load}-{step}", order_by=list(order_by), partition_by=["slice_date"])
        part.withColumn("load", F.lit(f"{load}-{step}")).coalesce(1).write.mode("append").parquet(f"{folder}/_finished")
    return read_or_empty(spark, f"{folder}/_finished", EXPORT_RECORD).select(
        "slice_start", "rows", "usdt_amount", F.col("load").startswith(load).alias("resumed"))


def export_once(rows: DataFrame, folder: str, order_by: Sequence[str], single_file: bool = False) -> str:
    """Write rows as CSV below ``folder`` unless a finished export lies there; returns the name of the export's load."""
    spark, load = rows.sparkSession, _new_load()
    finished = read_or_empty(spark, f"{folder}/_finished", EXPORT_RECORD).select("load").first()
    if finished is not None:
        return finished["load"]
    write_csv(rows, f"{folder}/load={load}", order_by=list(order_by), single_file=single_file)
    spark.createDataFrame([(None, load, None, None)], EXPORT_RECORD).coalesce(1).write.mode("append").parquet(f"{folder}/_finished")
    return load


def read_finished(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows of an export that are recorded as finished; leftovers of stopped runs don't count."""
    record = read_or_empty(spark, f"{folder}/_finished", EXPORT_RECORD).select("load").distinct()
    return read_exports(spark, folder, schema).join(record, "load", "left_semi").drop("load")
