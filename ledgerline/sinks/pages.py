"""Numbered rows stored in order with an index of their files, so that a page reads only the files that hold it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of one file. A page of about this size reads one or two files.
ROWS_PER_FILE = 100_000


def store_numbered(numbered: DataFrame, path: str, number: str = "rownum", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write the rows below ``path`` in ascending ``number``, then the index: each file's first and last number.

    The index is written last, to a folder that must not exist. A run that stops before leaves files that nothing
    refers to, and the next run starts anew.
    """
    folder = f"rows-{uuid.uuid4().hex[:12]}"
    numbered.repartitionByRange(number).sortWithinPartitions(number) \
        .write.option("maxRecordsPerFile", rows_per_file).parquet(f"{path}/{folder}")
    files = (numbered.sparkSession.read.schema(numbered.schema).parquet(f"{path}/{folder}")
             .groupBy(F.concat(F.lit(f"{folder}/"), "_metadata.file_name").alias("file"))
             .agg(F.min(number).alias("first"), F.max(number).alias("last")))
    files.coalesce(1).write.parquet(f"{path}/index")


def read_numbered(spark: SparkSession, path: str, first: int, last: int, number: str = "rownum") -> DataFrame:
    """The stored rows numbered ``first`` to ``last``, read from their files alone; no rows where none are stored."""
    index = spark.read.parquet(f"{path}/index")
    # The files of one page: few, whatever the table's size.
    files = [r["file"] for r in index.where((F.col("last") >= first) & (F.col("first") <= last)).collect()]
    if not files:
        any_file = index.select("file").first()
        return spark.read.parquet(f"{path}/{any_file[0]}" if any_file else f"{path}/rows-*").where(F.lit(False))
    return spark.read.parquet(*[f"{path}/{file}" for file in files]).where(F.col(number).between(first, last))
