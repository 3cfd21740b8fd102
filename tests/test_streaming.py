"""Stream jobs over landing folders built by the tests: final results equal the batch jobs, and a
restart from the same checkpoint after more files land neither skips nor repeats rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import flows as FL
from ledgerline.operators import markets as M
from ledgerline.operators import wallets as W
from ledgerline.sources import tables
from ledgerline.streaming import jobs
from tests.compare import assert_same, rows_of_spark


def land(df, folder, order, pieces):
    """Append the rows to ``folder`` as ``pieces`` files in ascending ``order``."""
    keyed = df.withColumn("_o", F.ntile(pieces).over(Window.orderBy(order)))
    for k in range(1, pieces + 1):
        keyed.where(F.col("_o") == k).drop("_o").coalesce(1).write.mode("append").parquet(folder)


def split_run(spark, df, order, start_stream):
    """Land half the files, run the stream, land the rest (with copies of early rows), run again."""
    base = tempfile.mkdtemp()
    src = f"{base}/landing"
    halves = df.withColumn("_half", F.ntile(2).over(Window.orderBy(order)))
    first = halves.where("_half = 1").drop("_half")
    rest = halves.where("_half = 2").drop("_half")
    land(first, src, order, 3)
    jobs.run_to_end(start_stream(src, base))
    land(rest.unionByName(first.limit(20)), src, order, 3)
    jobs.run_to_end(start_stream(src, base))
    return base


def test_transfer_dedup_stream_restarts_without_duplicates(spark, odd):
    t = tables.transfers(spark, odd)
    base = split_run(spark, t, "inserted_at",
                     lambda src, b: jobs.transfer_dedup_stream(spark, src, f"{b}/landed", f"{b}/ck"))
    landed = spark.read.parquet(f"{base}/landed").select(*schemas.TRANSFERS.fieldNames())
    assert_same(rows_of_spark(landed), rows_of_spark(FL.dedup_transfers(tables.transfers(spark, odd))))


def test_hourly_totals_stream_matches_batch(spark, odd):
    t = tables.transfers(spark, odd)
    base = split_run(spark, t, "inserted_at",
                     lambda src, b: jobs.hourly_token_totals_stream(spark, src, f"{b}/landed", f"{b}/totals", f"{b}/ck"))
    got = spark.read.parquet(f"{base}/totals").select("symbol", "hour", "transfers", "amount", "senders")
    assert_same(rows_of_spark(got), rows_of_spark(FL.token_volume_hourly(t)))


def test_trade_bars_stream_matches_batch(spark, odd):
    t = tables.trades(spark, odd)
    base = split_run(spark, t, "trade_id",
                     lambda src, b: jobs.trade_candles_stream(spark, src, f"{b}/landed", f"{b}/bars", f"{b}/ck"))
    got = spark.read.parquet(f"{base}/bars").drop("day", "hour_of_day")
    assert_same(rows_of_spark(got.select(*M.hourly_candles(t).columns)), rows_of_spark(M.hourly_candles(t)))


def test_labelled_flows_stream_matches_batch(spark, odd):
    t, labels = tables.transfers(spark, odd), tables.address_labels(spark, odd)
    base = split_run(spark, t, "inserted_at",
                     lambda src, b: jobs.labelled_flows_stream(spark, src, labels, f"{b}/flows", f"{b}/ck"))
    got = spark.read.parquet(f"{base}/flows").drop("day")
    want = FL.label_transfers(FL.dedup_transfers(FL.token_transfers(t)), labels).drop("symbol")
    assert_same(rows_of_spark(got), rows_of_spark(want.select(*got.columns)))


def test_registry_stream_inserts_each_wallet_once(spark, sf001):
    labels, tx = tables.address_labels(spark, sf001), tables.chain_transactions(spark, sf001)
    start = tables.wallet_registry(spark, sf001).to(schemas.WALLET_REGISTRY)
    registry = f"{tempfile.mkdtemp()}/registry"
    start.write.parquet(registry)
    base = split_run(spark, tx, "block_timestamp",
                     lambda src, b: jobs.registry_insert_stream(spark, src, labels, registry, f"{b}/ck"))
    inserted = spark.read.parquet(registry).exceptAll(start)
    want = W.new_wallets(W.active_wallets(labels, tx), start)
    assert_same(rows_of_spark(inserted), rows_of_spark(want))
    assert inserted.count() == inserted.select("address").distinct().count()
    assert base


def test_watermark_drops_only_rows_behind_it(spark, sf001):
    t = tables.transfers(spark, sf001)
    base = tempfile.mkdtemp()
    land(t, f"{base}/landing", "inserted_at", 6)
    jobs.run_to_end(jobs.watermarked_flow_windows(spark, f"{base}/landing", f"{base}/out", f"{base}/ck"))
    out = spark.read.parquet(f"{base}/out")
    assert out.count() == out.select("window_start").distinct().count() > 0
    exact = {r[0]: r[1] for r in FL.token_transfers(t).groupBy(F.window("block_timestamp", "1 hour").start)
             .agg(F.count(F.lit(1))).collect()}
    for r in out.collect():
        assert r["transfers"] <= exact[r["window_start"]]


def test_read_days_lists_only_existing_requested_days(spark):
    import datetime as dt
    table = f"{tempfile.mkdtemp()}/t"
    assert jobs.read_days(spark, table, [dt.date(2024, 1, 1)]) is None
    rows = [(dt.date(2024, 1, d), d) for d in (1, 2, 3)]
    spark.createDataFrame(rows, "day date, v int").write.partitionBy("day").parquet(table)
    got = jobs.read_days(spark, table, [dt.date(2024, 1, 1), dt.date(2024, 1, 3), dt.date(2024, 1, 9)])
    assert sorted((r["day"], r["v"]) for r in got.collect()) == [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 3), 3)]
    assert jobs.read_days(spark, table, []) is None


def test_batches_rebuild_only_the_hours_they_touch(spark):
    base = tempfile.mkdtemp()

    def land(*rows):
        # Made-up trades: hour of the day, id and price.
        spark.createDataFrame([("e", "A/B", i, h * 3_600_000, p, 1.0, "buy") for h, i, p in rows], schemas.TRADES) \
            .coalesce(1).write.mode("append").parquet(f"{base}/in")
        jobs.run_to_end(jobs.trade_candles_stream(spark, f"{base}/in", f"{base}/landed", f"{base}/bars", f"{base}/ck"))
        return {r["timestamp"] // 3_600_000: (r["trades"], r["high"], r["f"]) for r in
                spark.read.parquet(f"{base}/bars").withColumn("f", F.input_file_name()).collect()}

    first = land((1, 1, 5.0), (2, 2, 6.0), (5, 3, 7.0))
    second = land((2, 4, 9.0), (2, 2, 6.0))
    assert second[1] == first[1] and second[5] == first[5]
    assert second[2][:2] == (2, 9.0)


def test_scattered_hours_are_covered_by_few_ranges(spark):
    times = spark.createDataFrame([(h * 3_600_000,) for h in (1, 2, 9, 11, 40, 400)], "timestamp long")
    assert jobs.hour_spans(times, "timestamp") == [(1, 3), (9, 10), (11, 12), (40, 41), (400, 401)]
    few = jobs.hour_spans(times, "timestamp", most=3)
    assert len(few) <= 3 and jobs.in_spans(times, "timestamp", few).count() == 6
