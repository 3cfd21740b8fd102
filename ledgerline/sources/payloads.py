"""Readers of landed API payloads: observation documents, market catalogues and OHLCV candle lists.

Payloads are JSON documents (one per line) as the upstream services return them; each reader
declares the schema, so no inference pass runs, and flattens the nested parts with generators
that run inside the scan's tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions import ms_to_timestamp, parse_date
from ledgerline.sinks.tables import CSV_OPTIONS

OBSERVATION_PAYLOAD = ("series_id string, "
                       "observations array<struct<date: string, value: string, realtime_start: string>>")
MARKET_PAYLOAD = "exchange string, markets map<string, string>"
CANDLE_PAYLOAD = "exchange string, symbol string, ohlcv array<array<double>>"


def observation_payloads(spark: SparkSession, path: str, series: Sequence[str] | None = None,
                         start=None, end=None) -> DataFrame:
    """Observations of the chosen series between two dates (both inclusive), one row per observation.

    Each document carries a ``series_id`` and its ``observations`` array; rows keep the text values
    as delivered, so the cleaning jobs apply unchanged.
    """
    docs = spark.read.schema(OBSERVATION_PAYLOAD).json(path)
    if series is not None:
        docs = docs.where(F.col("series_id").isin(list(series)))
    rows = docs.select("series_id", F.inline("observations"))
    d = parse_date("date")
    if start is not None:
        rows = rows.where(d >= F.lit(start))
    if end is not None:
        rows = rows.where(d <= F.lit(end))
    return rows.select("series_id", "date", "value", "realtime_start")


def market_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The market catalogue: one row per exchange and listed symbol (the keys of its market map)."""
    docs = spark.read.schema(MARKET_PAYLOAD).json(path)
    return docs.select("exchange", F.explode(F.map_keys("markets")).alias("symbol"))


def candle_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Hourly candles from six-element lists ``[timestamp_ms, open, high, low, close, volume]``.

    Adds ``datetime``, the bar's start as a UTC instant. Short lists give NULL fields.
    """
    docs = spark.read.schema(CANDLE_PAYLOAD).json(path)
    bars = docs.select("exchange", "symbol", F.explode("ohlcv").alias("b"))
    fields = ["open", "high", "low", "close", "volume"]
    out = bars.select("exchange", "symbol", F.get("b", 0).cast("bigint").alias("timestamp"),
                      *[F.get("b", i + 1).alias(n) for i, n in enumerate(fields)])
    return out.withColumn("datetime", ms_to_timestamp("timestamp"))


def payload_documents(spark: SparkSession, path: str, places: Sequence[str], payload: str) -> DataFrame:
    """Raw documents below ``path``, one per line, parsed as the type ``payload``.

    ``places`` are the parts of their folders' names (``name=value``), kept as text. ``payload`` is NULL
    for a document that is no whole JSON text of that kind; nothing of it is used. ``text`` and ``file`` have every
    document as it came and where it lies.
    """
    docs = spark.read.schema(", ".join(["value string", *(f"`{p}` string" for p in places)])).text(path)
    # The text goes into an object of its own, so that lists are parsed as strictly as objects.
    parsed = F.from_json(F.concat(F.lit('{"payload":'), "value", F.lit("}")), f"payload {payload}, damaged string",
                         {"columnNameOfCorruptRecord": "damaged"})
    return docs.select(*places, F.col("value").alias("text"), F.col("_metadata.file_path").alias("file"), parsed.alias("_p")).select(
        *places, "text", "file", F.when(F.col("_p.damaged").isNull(), F.col("_p.payload")).alias("payload"))


def read_exports(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All CSV chunks under an export folder as one frame (a union of the chunks, repeats kept).

    Columns are found by their header and typed by ``schema``; those that the exports lack are left out.
    Folder names such as ``slice_date=2024-01-01`` become columns.
    """
    # An empty field is NULL and a quoted empty one is empty text, if no text can stand for NULL.
    text = spark.read.options(**CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue="\0").csv(folder)
    declared = {f.name: f.dataType for f in schema.fields}
    known = [n for n in declared if n in text.columns]
    return text.select(*[F.col(n).cast(declared[n]).alias(n) for n in known],
                       *[c for c in text.columns if c not in declared])
