"""Writers for the project's tables: plain appends, audit rows, flow and market tables, CSV exports."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline import schemas

# CSV that reads back unchanged: quotes are doubled, so backslashes stand for themselves, and outer spaces stay.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
WRITE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def write_table(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None,
                schema: StructType | None = None) -> None:
    """Write a frame as Parquet. ``mode`` is 'append', 'replace' or 'fail'."""
    out = df.to(schema) if schema is not None else df
    writer = out.write.mode(WRITE_MODES[mode])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def clustered(df: DataFrame, partition_cols: list[str], spread_cols: list[str]) -> DataFrame:
    """Range-partition rows on the table's partition columns, then on columns that split a large
    partition value, before a partitioned write.

    Each task then writes files for a few partition values only (instead of one file per task and
    value), and one large value, such as a busy day or exchange, is still spread over many tasks.
    """
    return df.repartitionByRange(*partition_cols, *spread_cols)


def store_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str | None = None) -> DataFrame:
    """Save a frame as catalog table ``table``, in ``buckets`` buckets by ``key``, and return it as stored.

    Joins on ``key`` then read the table as it lies, without shuffling it again, if ``buckets`` is at least the
    session's number of shuffle partitions. Raises if the table exists. ``path`` keeps the files outside the warehouse.
    """
    # One task for each bucket, so that each bucket is one file.
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    (writer.option("path", path) if path else writer).saveAsTable(table)
    return df.sparkSession.table(table)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def audit_row(spark: SparkSession, *, project_id: str | None, dataset_id: str | None, table_name: str,
              start_date, end_date, row_count: int, status: str, error_message: str | None = None,
              load_time: datetime | None = None) -> DataFrame:
    """One run record of a load, in the audit log's schema."""
    row = [(project_id, dataset_id, table_name, None if start_date is None else str(start_date),
            None if end_date is None else str(end_date), int(row_count), status, error_message, load_time)]
    df = spark.createDataFrame(row, schemas.AUDIT_LOG)
    if load_time is None:
        df = df.withColumn("load_time", F.current_timestamp())
    return df


def write_audit_row(path: str, row: DataFrame) -> None:
    """Append one run record to the audit log."""
    row.coalesce(1).write.mode("append").parquet(path)


def export_folder(base: str, tag: str, start=None, end=None) -> str:
    """The folder of one export: below its tag, named for its period, so that periods lie side by side.

    ``period=...`` reads back as a column when the tag's folder is read as one table.
    """
    first, last = ("open" if t is None else re.sub(r"[^0-9T]", "", str(t).replace(" ", "T")) for t in (start, end))
    return f"{base}/{tag}/period={first}_{last}"


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None,
              partition_by: list[str] | None = None, single_file: bool = False) -> None:
    """CSV with a header; timestamps written as 'yyyy-MM-dd HH:mm:ss' in UTC, with a fraction if they have one.

    Rows are range-partitioned and sorted on the partition and order columns, so part files read
    in name order give the rows in order and a large folder is still written by many tasks. With
    ``single_file`` the sorted rows go to one file; with ``partition_by`` each value gets its own
    folder. A folder that exists is never replaced; the write raises.
    """
    out = df
    keys = [*(partition_by or []), *(order_by or [])]
    if keys:
        out = out.orderBy(*keys)
    if single_file:
        out = out.coalesce(1)
    text = {c: F.col(c).cast("string") for c, kind in out.dtypes if kind.startswith("timestamp")}
    writer = out.withColumns(text).write.mode("errorifexists").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


__all__ = ["write_table", "store_bucketed", "table_exists", "audit_row", "write_audit_row", "write_csv", "export_folder"]
