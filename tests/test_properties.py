"""Laws the jobs must keep: idempotence, round trips, partitions of the output and rerun safety."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import flows as FL
from ledgerline.operators import series as S
from ledgerline.operators import wallets as W
from ledgerline.plans import flows, markets, rates, wallets
from ledgerline.sources import tables
from tests.compare import assert_same, rows_of_spark


def test_forward_fill_is_idempotent(spark, odd):
    filled = S.forward_fill_series(tables.observations(spark, odd))
    again = S.forward_fill(filled.select("series_id", "date", F.col("value").alias("raw_value")))
    assert_same(rows_of_spark(filled.select("series_id", "date", "value")),
                rows_of_spark(again.select("series_id", "date", "value")))


@pytest.mark.parametrize("cut", [dt.date(2024, 7, 1), dt.date(2024, 12, 2), dt.date(2025, 4, 8)])
def test_seeded_fill_equals_full_fill_after_the_cut(spark, sf001, cut):
    obs = tables.observations(spark, sf001)
    full = S.forward_fill_series(obs).where(F.col("date") >= F.lit(cut)).select("series_id", "date", "value")
    assert_same(rows_of_spark(S.seeded_fill(obs, cut)), rows_of_spark(full))


def test_daily_slices_union_to_the_whole_range(spark, sf001):
    daily = flows.stablecoin_flows_daily(spark, sf001)
    whole = flows.stablecoin_flows(spark, sf001)
    assert_same(rows_of_spark(daily.drop("slice_start")), rows_of_spark(whole))


def test_hourly_slice_counts_add_up(spark, sf001):
    counts = flows.flow_slice_counts(spark, sf001)
    total = FL.token_transfers(tables.transfers(spark, sf001)).count()
    assert counts.agg(F.sum("rows")).first()[0] == total


def test_transfer_dedup_is_idempotent(spark, odd):
    once = FL.dedup_transfers(tables.transfers(spark, odd))
    assert_same(rows_of_spark(FL.dedup_transfers(once)), rows_of_spark(once))
    assert once.count() == once.select("tx_hash", "event_index").distinct().count()


def test_pages_partition_the_numbered_wallets(spark, sf001):
    numbered = wallets.wallet_numbering(spark, sf001)
    n = numbered.count()
    assert sorted(r[0] for r in numbered.select("rownum").collect()) == list(range(1, n + 1))
    pages = W.page_wallets(numbered, page_size=5, cap=None)
    counts = {r["page"]: r["rows"] for r in W.page_counts(pages).collect()}
    assert sum(counts.values()) == n and all(v == 5 for p, v in counts.items() if p < max(counts))
    capped = W.page_wallets(numbered, page_size=5, cap=7)
    assert capped.count() == min(7, n)


def test_numbering_follows_byte_order_across_many_partitions(spark):
    rows = [(f"0x{i:05x}{'ab' if i % 3 else 'AB'}",) for i in range(3000)]
    df = spark.createDataFrame(rows, "address string").select(F.lower("address").alias("address"))
    numbered = W.dense_numbering(df.repartition(13), "address").collect()
    ordered = sorted(r["address"] for r in numbered)
    assert [r["address"] for r in sorted(numbered, key=lambda r: r["rownum"])] == ordered


def test_second_registry_load_adds_nothing(spark, sf001):
    registry = f"{tempfile.mkdtemp()}/registry"
    tables.wallet_registry(spark, sf001).write.parquet(registry)
    labels, tx = tables.address_labels(spark, sf001), tables.chain_transactions(spark, sf001)
    first = wallets.load_new_wallets(spark, labels, tx, registry)
    assert first.inserted_rows == first.inserted.count() > 0 and first.candidates >= first.inserted_rows
    second = wallets.load_new_wallets(spark, labels, tx, registry)
    assert second.inserted_rows == 0


def test_incremental_load_reruns_append_nothing(spark, sf001):
    base = tempfile.mkdtemp()
    target, audit = f"{base}/yields", f"{base}/audit"
    first = rates.incremental_yield_load(spark, sf001, target, audit, today=dt.date(2024, 12, 31))
    n = first.count()
    assert n > 0 and first.agg(F.max("date")).first()[0] <= dt.date(2024, 12, 31)
    second = rates.incremental_yield_load(spark, sf001, target, audit, today=dt.date(2025, 4, 8))
    assert second.agg(F.min("date")).first()[0] > dt.date(2024, 12, 31)
    third = rates.incremental_yield_load(spark, sf001, target, audit, today=dt.date(2025, 4, 8))
    assert third.count() == 0
    log = spark.read.parquet(audit).orderBy("load_time").collect()
    assert [r["status"] for r in log] == ["success", "success", "skipped"]
    assert log[0]["row_count"] == n and log[2]["row_count"] == 0
    stored = spark.read.parquet(target)
    assert stored.count() == stored.select("date").distinct().count()


def test_failed_load_writes_a_failed_audit_row(spark):
    base = tempfile.mkdtemp()
    with pytest.raises(Exception):
        rates.incremental_yield_load(spark, f"{base}/no-such-tables", f"{base}/yields", f"{base}/audit",
                                     today=dt.date(2025, 1, 1))
    row = spark.read.parquet(f"{base}/audit").first()
    assert row["status"] == "failed" and row["error_message"]


def test_flow_table_rerun_replaces_the_tag(spark, sf001):
    table = f"{tempfile.mkdtemp()}/flows"
    a = flows.flow_table_load(spark, sf001, tag="run a", table=table).count()
    flows.flow_table_load(spark, sf001, tag="run b", table=table,
                          start=dt.datetime(2024, 2, 1), end=dt.datetime(2024, 2, 10))
    again = flows.flow_table_load(spark, sf001, tag="run a", table=table).count()
    assert again == a
    stored = flows.read_flow_table(spark, table)
    assert stored.where("label = 'run_a'").count() == a and stored.where("label = 'run_b'").count() > 0


def test_trade_times_round_trip(spark, odd):
    out = markets.trade_time_fields(spark, odd)
    assert out.where(F.col("back_ms") != F.col("timestamp")).count() == 0


def test_trades_or_candles_uses_one_source_per_request(spark, sf001):
    bars = markets.trades_or_candles(spark, sf001)
    assert bars.groupBy("request_id").agg(F.count_distinct("source").alias("n")).where("n > 1").count() == 0


def test_seeded_loads_equal_one_full_load(spark, sf001):
    base = tempfile.mkdtemp()
    full = rates.incremental_yield_load(spark, sf001, f"{base}/full", f"{base}/a1", today=dt.date(2025, 4, 8))
    split = f"{base}/split"
    rates.incremental_yield_load(spark, sf001, split, f"{base}/a2", today=dt.date(2024, 11, 30))
    rates.incremental_yield_load(spark, sf001, split, f"{base}/a2", today=dt.date(2025, 4, 8), seed=True)
    assert_same(rows_of_spark(spark.read.parquet(split)), rows_of_spark(full))


def test_unseeded_batch_leaves_leading_gaps(spark):
    obs = spark.createDataFrame([("A", "2024-01-01", "4.0", "x"), ("A", "2024-01-02", ".", "x"),
                                 ("A", "2024-01-03", "4.1", "x")],
                                "series_id string, date string, value string, realtime_start string")
    batch = S.yield_curve(obs, ["A"], [], start=dt.date(2024, 1, 2)).frame.orderBy("date").collect()
    assert [r["A"] for r in batch] == [None, 4.1]
    seed = spark.createDataFrame([("A", 4.0)], "series_id string, value double")
    seeded = S.yield_curve(obs, ["A"], [], start=dt.date(2024, 1, 2), seed=seed).frame.orderBy("date").collect()
    assert [r["A"] for r in seeded] == [4.0, 4.1]


def test_time_sorted_outputs_are_in_order(spark, sf001):
    dates = [r["date"] for r in rates.yield_curve(spark, sf001).collect()]
    assert dates == sorted(dates)
    times = [r["date"] for r in flows.transfer_window_scan(spark, sf001).collect()]
    assert times == sorted(times)
