"""Reading the corpus tables, and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import run_dir
from ledgerline.sources.tables import read_table

#: Rows of one Arrow batch. Texts can be long, so batches are kept small enough for a worker's memory.
BATCH_ROWS = 1000

#: Bytes of one Arrow batch, beyond which a batch ends early.
BATCH_BYTES = 32_000_000


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``, with Arrow batches sized for long texts."""
    small_batches(spark)
    return read_table(spark, root, name)


def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """Send texts to Python workers in batches of ``rows`` rows or ``BATCH_BYTES`` bytes at most."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame written to a new folder under the shared folder and read back.

    It cuts the lineage, so what is built on it does not compute it again, and it gives the planner
    the frame's real size.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
