"""Tables stored for repeated reading: numbered pages, labels in buckets, and running totals of markets."""

from __future__ import annotations

import random

from ledgerline.operators import flows, totals
from ledgerline.operators import markets as M
from ledgerline.plans import wallets
from ledgerline.sinks.pages import read_numbered, store_numbered
from ledgerline.sinks.tables import store_bucketed
from ledgerline.sources import tables
from tests.compare import assert_same, rows_of_spark

HOUR = M.HOUR_MS


def test_a_page_reads_only_its_files(spark, tmp_path):
    path = str(tmp_path / "pages")
    rows = spark.range(1, 1001).selectExpr("id as rownum", "concat('0x', id) as address").repartition(7)
    store_numbered(rows, path, rows_per_file=50)
    for first, last in ((1, 50), (101, 260), (990, 2000)):
        page = read_numbered(spark, path, first, last)
        assert [r["rownum"] for r in page.orderBy("rownum").collect()] == list(range(first, min(last, 1000) + 1))
        # Files end where a task's rows end, too, so a page can touch a few more than its size needs.
        assert len(page.inputFiles()) <= (last - first) // 50 + 4
    assert read_numbered(spark, path, 1001, 1100).count() == 0
    empty = str(tmp_path / "empty")
    store_numbered(rows.limit(0), empty)
    assert read_numbered(spark, empty, 1, 10).collect() == []


def test_stored_wallets_give_the_numbered_pages(spark, sf001, tmp_path):
    stored = str(tmp_path / "wallets")
    numbered = wallets.wallet_numbering(spark, sf001)
    size = numbered.count() // 3 + 1
    pages = [wallets.wallet_page(spark, sf001, stored, page, size) for page in range(4)]
    assert_same([row for page in pages for row in rows_of_spark(page)], rows_of_spark(numbered))
    assert pages[2].count() and not pages[3].count()


def test_stored_labels_are_not_shuffled_again(spark, sf001, tmp_path):
    transfers, labels = tables.transfers(spark, sf001), tables.address_labels(spark, sf001)
    lists = store_bucketed(flows.label_lists(labels), "labels_by_address", "_addr", 8, str(tmp_path / "labels"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found, plain = flows.attach_label_lists(transfers, lists), flows.attach_entities(transfers, labels)
        exchanges = [f._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for f in (found, plain)]
        # Only the transfers move, once for each side's address.
        assert exchanges[0] == 2 and exchanges[1] > 2
        assert_same(rows_of_spark(found), rows_of_spark(plain))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.sql("DROP TABLE labels_by_address")


def test_running_totals_equal_summed_bars(spark):
    rng = random.Random(5)

    def times(n: int) -> list[int]:
        return [rng.randrange(3000) * HOUR + rng.choice([0, 0, 1, HOUR - 1, rng.randrange(HOUR)]) for _ in range(n)]

    odd = [None, float("nan"), 0.0]
    trades = [("x", rng.choice("ab"), i, t, rng.uniform(1, 9), rng.uniform(0, 50), "buy") for i, t in enumerate(times(800))]
    candles = [("x", rng.choice("bc"), t, *[rng.choice([*odd, *(rng.uniform(1, 9) for _ in range(9))]) for _ in range(5)])
               for t in dict.fromkeys(times(800))]
    asked = [(i, "x", rng.choice("abc"), s, s + int(HOUR * rng.choice([-1, 0, 0.2, 1, 2, 2 ** rng.uniform(0, 12)])))
             for i, s in enumerate(times(600))]
    asked += [(900, "x", "a", -(10 ** 13), 10 ** 14), (901, "x", "c", 5 * HOUR, 9000 * HOUR), (902, "x", "d", 0, HOUR)]
    trades = spark.createDataFrame(trades + trades[:40], "exchange string, symbol string, trade_id long, timestamp long, price double, amount double, side string")
    candles = spark.createDataFrame(candles + candles[:40], "exchange string, symbol string, timestamp long, open double, high double, low double, close double, volume double")
    resolved = spark.createDataFrame(asked, "request_id long, exchange string, symbol string, s long, e long").selectExpr(
        "request_id", "exchange", "symbol", "symbol as adjusted_pair", "true as resolved",
        "cast(timestamp_millis(s) as timestamp_ntz) as start_time", "cast(timestamp_millis(e) as timestamp_ntz) as end_time")
    expected = M.market_summary(resolved, M.trades_or_candles(resolved, trades, candles))
    found = totals.summaries(resolved, trades, candles).select(expected.columns)
    assert found.count() > 100
    assert_same(rows_of_spark(found), rows_of_spark(expected))
