"""Structured Streaming jobs over landing folders of transfers, trades and chain transactions.

Each job reads a folder where Parquet files land over time, in landing order, and keeps its
progress in a checkpoint folder. Batches are written so that replaying a batch after a failure
changes nothing: new rows are deduplicated within the batch and against what has already landed
(restricted to the hours the batch touches), and derived tables are rebuilt for those hours from the
landed rows and replaced with dynamic partition overwrite. A restart therefore neither skips nor
repeats rows, late rows are always counted, and the work of a batch does not grow with its day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline import schemas
from ledgerline.functions import HOUR_MS, sum_usable
from ledgerline.operators import flows as FL
from ledgerline.operators import markets as M
from ledgerline.operators import wallets as W
from ledgerline.session import use_utc
from ledgerline.sinks.tables import clustered

#: Ranges of hours that one filter holds at most; beyond it, near ranges are joined.
MAX_SPANS = 50


def transfer_day():
    """UTC day of a transfer's block time."""
    return F.to_date("block_timestamp")


def trade_day():
    """UTC day of a trade's epoch-millisecond time."""
    return F.to_date(F.timestamp_millis("timestamp"))


def landing_stream(spark: SparkSession, source_dir: str, schema: StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    """A stream over a landing folder, oldest files first; a batch takes all new files or the given number."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
           available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _days(batch: DataFrame) -> list:
    # The days one micro-batch touches: bounded by the batch's time span.
    return [r[0] for r in batch.select("day").distinct().collect() if r[0] is not None]


def read_days(spark: SparkSession, table: str, days: list) -> DataFrame | None:
    """The day partitions ``days`` of a day-partitioned table, or None when none of them exists.

    Only those folders are listed (one glob), so the cost does not grow with the table's history.
    """
    if not days:
        return None
    pattern = f"{table}/day={{{','.join(str(d) for d in sorted(days))}}}"
    try:
        return spark.read.option("basePath", table).parquet(pattern)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def hour_spans(batch: DataFrame, time: str, most: int = MAX_SPANS) -> list[tuple[int, int]]:
    """The hours since 1970 that a batch touches, as at most ``most`` ranges (first, end).

    A batch that touches many scattered hours gets wider ranges, which hold hours between them too.
    """
    # Bounded by the batch's time span.
    hours = sorted(r[0] for r in batch.select(_hour(batch, time)).distinct().collect() if r[0] is not None)
    gap = 0
    while True:
        spans: list[tuple[int, int]] = []
        for h in hours:
            if spans and h - spans[-1][1] <= gap:
                spans[-1] = (spans[-1][0], h + 1)
            else:
                spans.append((h, h + 1))
        if len(spans) <= most:
            return spans
        gap = 2 * gap + 1


def _hour(df: DataFrame, time: str) -> Column:
    ms = F.unix_millis(time) if dict(df.dtypes)[time] == "timestamp" else F.col(time)
    return F.floor(ms / F.lit(HOUR_MS))


def in_spans(df: DataFrame, time: str, spans: Sequence[tuple[int, int]]) -> DataFrame:
    """Rows whose time lies in the hour ranges; plain comparisons, so that Parquet skips other row groups."""
    is_instant = dict(df.dtypes)[time] == "timestamp"
    found = F.lit(False)
    for span in spans:
        low, high = (F.timestamp_millis(F.lit(h * HOUR_MS)) if is_instant else F.lit(h * HOUR_MS) for h in span)
        found = found | ((F.col(time) >= low) & (F.col(time) < high))
    return df.where(found)


def land_new(batch: DataFrame, table: str, key: Sequence[str], time: str, day: str = "day") -> DataFrame:
    """Rows of the batch (with a ``day`` column) whose key is not yet in the landed table.

    Copies within the batch collapse first; the comparison reads only the hours that the batch
    touches, which holds because copies of a key share their time.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(list(key))
    landed = read_days(spark, table, _days(fresh))
    if landed is not None:
        landed = in_spans(landed, time, hour_spans(fresh, time))
        fresh = fresh.join(landed.select(day, *key), [day, *key], "left_anti")
    return fresh


def land_and_read(batch: DataFrame, landed: str, key: Sequence[str], time: str) -> DataFrame | None:
    """Land the batch's new rows, then return all landed rows of the hours it touches (None if none).

    The hours come from the whole batch, new rows or not, so a batch that is replayed after a stop between
    landing and the derived table's write still rebuilds them.
    """
    fresh = land_new(batch, landed, key, time)
    clustered(fresh, ["day"], [time, *key]).write.mode("append").partitionBy("day").parquet(landed)
    rows = read_days(batch.sparkSession, landed, _days(batch))
    return None if rows is None else in_spans(rows, time, hour_spans(batch, time))


def transfer_dedup_stream(spark: SparkSession, source_dir: str, landed: str, checkpoint: str,
                          available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Land each transfer once, whatever the delay between its copies; partitioned by day."""
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = land_new(batch.withColumn("day", transfer_day()), landed, FL.TRANSFER_KEY, "block_timestamp")
        clustered(fresh, ["day"], ["block_timestamp", "tx_hash"]).write.mode("append").partitionBy("day").parquet(landed)

    stream = landing_stream(spark, source_dir, schemas.TRANSFERS, files_per_batch)
    return _start(stream, checkpoint, handle, available_now, "transfer_dedup")


def _replace_hours(frame: DataFrame, hour: Column, table: str) -> None:
    """Replace the hours of ``frame`` in a table partitioned by day and hour; other hours stay."""
    out = frame.withColumn("day", F.to_date(hour)).withColumn("hour_of_day", F.hour(hour))
    (clustered(out, ["day", "hour_of_day"], []).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "hour_of_day").parquet(table))


def hourly_token_totals_stream(spark: SparkSession, source_dir: str, landed: str, totals: str,
                               checkpoint: str, available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep hourly per-token totals (rows, usable amount, distinct senders) up to date.

    Every batch lands its new transfers, then rebuilds the totals of the hours it touched from the
    landed rows and replaces those hours, so late rows and replays are handled exactly.
    """
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = land_and_read(batch.withColumn("day", transfer_day()), landed, FL.TRANSFER_KEY, "block_timestamp")
        if rows is None:
            return
        hourly = rows.groupBy("symbol", F.date_trunc("hour", "block_timestamp").alias("hour")).agg(
            F.count(F.lit(1)).alias("transfers"), sum_usable("amount").alias("amount"),
            F.count_distinct(F.lower("from_address")).alias("senders"))
        _replace_hours(hourly, F.col("hour"), totals)

    stream = landing_stream(spark, source_dir, schemas.TRANSFERS, files_per_batch)
    return _start(stream, checkpoint, handle, available_now, "hourly_token_totals")


def trade_candles_stream(spark: SparkSession, source_dir: str, landed: str, bars: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep hourly bars per market up to date from the trade stream; open and close follow
    (timestamp, trade_id), not arrival, because changed hours are rebuilt from landed trades."""
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = land_and_read(batch.withColumn("day", trade_day()), landed, M.TRADE_KEY, "timestamp")
        if rows is not None:
            _replace_hours(M.hourly_candles(rows.drop("day")), F.timestamp_millis("timestamp"), bars)

    stream = landing_stream(spark, source_dir, schemas.TRADES, files_per_batch)
    return _start(stream, checkpoint, handle, available_now, "trade_candles")


def labelled_flows_stream(spark: SparkSession, source_dir: str, labels: DataFrame, flow_table: str,
                          checkpoint: str, token: str = FL.DEFAULT_TOKEN,
                          available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Label newly landed token transfers with sender and receiver entities and append them.

    A transfer already in the flow table (same tx_hash and event_index) is not appended again.
    """
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        t = batch.where(F.col("symbol") == F.lit(token)).withColumn("day", transfer_day())
        fresh = land_new(t, flow_table, FL.TRANSFER_KEY, "block_timestamp")
        labelled = FL.attach_entities(fresh, labels).select(
            "block_timestamp", "tx_hash", "event_index", "from_address", "from_entity", "to_address",
            "to_entity", "amount", "day")
        clustered(labelled, ["day"], ["tx_hash"]).write.mode("append").partitionBy("day").parquet(flow_table)

    stream = landing_stream(spark, source_dir, schemas.TRANSFERS, files_per_batch)
    return _start(stream, checkpoint, handle, available_now, "labelled_flows")


def registry_insert_stream(spark: SparkSession, source_dir: str, labels: DataFrame, registry: str,
                           checkpoint: str, prefixes: Sequence[str] = W.DEFAULT_PREFIXES,
                           start=W.PERIOD_START, end=W.PERIOD_END,
                           available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Insert an exchange wallet into the registry as soon as a qualifying incoming transaction lands.

    The entity comes from the wallet's label rows, so it is the same whichever transaction
    qualifies it; a wallet already in the registry (ignoring case) is never inserted again.
    """
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        active = W.active_wallets(labels, batch, prefixes, start, end)
        current = spark.read.parquet(registry)
        fresh = W.new_wallets(active, current).to(schemas.WALLET_REGISTRY).checkpoint(eager=True)
        fresh.write.mode("append").parquet(registry)

    stream = landing_stream(spark, source_dir, schemas.CHAIN_TRANSACTIONS, files_per_batch)
    return _start(stream, checkpoint, handle, available_now, "registry_inserts")


def watermarked_flow_windows(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                             token: str = FL.DEFAULT_TOKEN, delay: str = "1 hour", width: str = "1 hour",
                             available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Hourly token totals emitted once per window under an event-time watermark on block time.

    Windows are final once the watermark (latest block time seen minus ``delay``) passes their
    end; rows landing after that are dropped, which bounds the state kept. A transfer delivered
    again counts once.
    """
    use_utc(spark)
    stream = landing_stream(spark, source_dir, schemas.TRANSFERS, files_per_batch)
    windows = (stream.where(F.col("symbol") == F.lit(token))
               .withWatermark("block_timestamp", delay)
               .dropDuplicates([*FL.TRANSFER_KEY, "block_timestamp"])
               .groupBy(F.window("block_timestamp", width).alias("w"))
               .agg(F.count(F.lit(1)).alias("transfers"), sum_usable("amount").alias("amount"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "transfers", "amount"))
    writer = (windows.writeStream.queryName("watermarked_flow_windows").outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a stream started with ``available_now`` to finish, re-raising its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()

