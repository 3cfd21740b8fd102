"""Jobs that turn raw API answers into tables and set aside what is damaged.

Answers lie as JSON documents, one per line, in folders named for what they are about. Documents are parsed once, and
every part of them is written to one table by its outcome: ``good`` rows, ``record`` for parts that lack something,
and ``document`` for answers that are no whole JSON text. A damaged answer never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import ms_to_timestamp
from ledgerline.operators.markets import BAR_COLUMNS, CANDLE_KEY, dedup_candles
from ledgerline.session import run_dir, use_utc
from ledgerline.sources.payloads import payload_documents

OBSERVATIONS = "struct<observations: array<struct<date: string, value: string, realtime_start: string>>>"
CATALOGUE = "map<string, struct<market_type: string, active: boolean>>"
BARS = "array<array<double>>"
GOOD, RECORD, DOCUMENT = "good", "record", "document"


def write_outcomes(docs: DataFrame, places: list[str], records: Column, good: Column, table: str) -> None:
    """Write the parts of parsed documents to ``table``, partitioned by outcome.

    ``records`` are a document's parts, and ``good`` tells whether a part, ``record``, is whole. Damaged documents keep
    their text; every row has its place.
    """
    parts = docs.withColumn("record", F.explode_outer(records)).where(F.col("payload").isNull() | F.col("record").isNotNull())
    outcome = F.when(F.col("payload").isNull(), DOCUMENT).when(good, GOOD).otherwise(RECORD)
    (parts.select(*places, "file", "record", F.when(F.col("payload").isNull(), F.col("text")).alias("text"), outcome.alias("outcome"))
     .write.partitionBy("outcome").parquet(table))


def landed(spark: SparkSession, table: str, outcome: str = GOOD) -> DataFrame:
    """The rows of one outcome in a table of landed payloads."""
    return spark.read.parquet(table).where(F.col("outcome") == outcome).drop("outcome")


def land_series(spark: SparkSession, payloads: str, table: str | None = None) -> DataFrame:
    """Observations from the raw answers of an interest-rate service, as text and repeats included.

    Answers lie below ``payloads`` in folders ``series_id=...``. Cut-off answers and records without a date are
    set aside in ``table``, a new folder, beside the good rows.
    """
    use_utc(spark)
    table = table or f"{run_dir(spark, 'series-payloads')}/landed"
    docs = payload_documents(spark, payloads, ["series_id"], OBSERVATIONS)
    write_outcomes(docs, ["series_id"], F.col("payload.observations"), F.col("record.date").isNotNull(), table)
    return landed(spark, table).select("series_id", "record.date", "record.value", "record.realtime_start")


def land_exchanges(spark: SparkSession, payloads: str, table: str | None = None) -> DataFrame:
    """Hourly bars from exchanges' raw answers, each once, with what the exchange's catalogue says of the market.

    Catalogues lie in ``payloads``/markets, in folders ``exchange=...``, and lists of bars in ``payloads``/bars, in
    folders ``exchange=.../symbol=...``. Below ``table``, a new folder, ``bars`` and ``markets`` keep what was landed
    and what was set aside (cut-off answers, and bars that lack an element or a time), and ``history`` has the result.
    """
    use_utc(spark)
    table = table or run_dir(spark, "exchange-payloads")
    places = ["exchange", "symbol"]
    write_outcomes(payload_documents(spark, f"{payloads}/bars", places, BARS), places, F.col("payload"),
                   (F.size("record") == 6) & F.get("record", F.lit(0)).isNotNull(), f"{table}/bars")
    write_outcomes(payload_documents(spark, f"{payloads}/markets", places[:1], CATALOGUE), places[:1],
                   F.map_entries("payload"), F.lit(True), f"{table}/markets")
    bars = dedup_candles(landed(spark, f"{table}/bars").select(
        *places, F.get("record", F.lit(0)).cast("bigint").alias(CANDLE_KEY[2]),
        *[F.get("record", F.lit(i + 1)).alias(c) for i, c in enumerate(BAR_COLUMNS)]))
    listed = landed(spark, f"{table}/markets").select("exchange", F.col("record.key").alias("symbol"), "record.value.*").dropDuplicates(places)
    (bars.join(listed, places, "left")
     .select(*places, "market_type", "active", ms_to_timestamp("timestamp").alias("date"), *BAR_COLUMNS)
     .write.parquet(f"{table}/history"))
    return spark.read.parquet(f"{table}/history")


JOBS = ["land_series", "land_exchanges"]
