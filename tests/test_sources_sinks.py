"""Payload readers on documents written by the tests, and sinks read back with explicit schemas."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import markets as M
from ledgerline.operators import wallets as W
from ledgerline.plans import flows, markets
from ledgerline.sinks.tables import table_exists, write_table
from ledgerline.sources import payloads
from tests.compare import assert_same, rows_of_spark


def write_lines(docs) -> str:
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "part.json"), "w") as f:
        for d in docs:
            f.write(json.dumps(d) + "\n")
    return folder


def test_observation_payloads_flatten_and_filter(spark):
    # Made-up payloads in the shape the rates service returns.
    path = write_lines([
        {"series_id": "DGS10", "observations": [{"date": "2024-01-01", "value": "4.0", "realtime_start": "2024-01-02"},
                                                {"date": "2024-01-05", "value": ".", "realtime_start": "2024-01-06"}]},
        {"series_id": "DGS2", "observations": [{"date": "2024-01-03", "value": "3.9", "realtime_start": "2024-01-04"}]},
        {"series_id": "DGS2", "observations": []},
    ])
    rows = payloads.observation_payloads(spark, path, ["DGS10"], dt.date(2024, 1, 1), dt.date(2024, 1, 4)).collect()
    assert [(r["series_id"], r["date"], r["value"]) for r in rows] == [("DGS10", "2024-01-01", "4.0")]
    assert payloads.observation_payloads(spark, path).count() == 3


def test_market_payloads_list_symbol_keys(spark):
    # Made-up catalogue documents keyed by symbol.
    path = write_lines([{"exchange": "kraken", "markets": {"USDT/USD": {"id": "x"}, "BTC/USD": {"id": "y"}}},
                        {"exchange": "binance", "markets": {"EUR/USDT": {"id": "z"}}}])
    got = {(r["exchange"], r["symbol"]) for r in payloads.market_payloads(spark, path).collect()}
    assert got == {("kraken", "USDT/USD"), ("kraken", "BTC/USD"), ("binance", "EUR/USDT")}


def test_candle_payloads_name_positions(spark):
    # Made-up OHLCV lists.
    path = write_lines([{"exchange": "kraken", "symbol": "USDT/USD",
                         "ohlcv": [[1704067200000, 1.0, 1.2, 0.9, 1.1, 100.0], [1704070800000, 1.1, 1.1, 1.0, 1.0]]}])
    rows = payloads.candle_payloads(spark, path).orderBy("timestamp").collect()
    assert rows[0]["close"] == 1.1 and rows[0]["volume"] == 100.0
    assert rows[0]["datetime"] == dt.datetime(2024, 1, 1, 0, 0)
    assert rows[1]["volume"] is None


def test_candle_time_is_taken_from_the_first_present_column(spark):
    numeric = spark.createDataFrame([(1704067200000, "junk", 1.0)], "timestamp bigint, Date_UTC_Time string, close double")
    out = M.normalize_candle_time(numeric, for_table=True)
    assert out.columns == ["close", "date"] and out.first()["date"] == dt.datetime(2024, 1, 1)
    text = spark.createDataFrame([("2024-01-01 05:00:00",), ("not a time",)], "datetime string")
    assert [r["date"] for r in M.normalize_candle_time(text).collect()] == [dt.datetime(2024, 1, 1, 5), None]


def test_flow_export_reads_back_as_the_flows(spark, sf001):
    folder = tempfile.mkdtemp()
    out = flows.stablecoin_flows(spark, sf001, tag=" q1 review ", export_dir=folder, table=f"{folder}/table")
    back = payloads.read_exports(spark, f"{folder}/q1_review", schemas.FLOW_TABLE)
    assert_same(rows_of_spark(back.drop("period", "load")), rows_of_spark(out))
    stored = flows.read_flow_table(spark, f"{folder}/table")
    assert stored.count() == out.count() and {r[0] for r in stored.select("label").distinct().collect()} == {"q1_review"}


def test_daily_export_chunks_union_to_the_range(spark, sf001):
    folder = tempfile.mkdtemp()
    daily = flows.stablecoin_flows_daily(spark, sf001, export_dir=folder)
    back = payloads.read_exports(spark, f"{folder}/usdt_flows", schemas.FLOW_TABLE)
    assert "slice_date" in back.columns
    assert_same(rows_of_spark(back.drop("slice_date", "period", "load")), rows_of_spark(daily.drop("slice_start")))
    days = {str(r[0]) for r in back.select("slice_date").distinct().collect()}
    starts = {r[0].strftime("%Y-%m-%d") for r in daily.select("slice_start").distinct().collect()}
    assert days == starts


def test_candle_export_writes_utc_text(spark, sf001):
    folder = tempfile.mkdtemp()
    out = markets.candle_export(spark, sf001, tag="bars", export_dir=folder)
    text = spark.read.text(f"{folder}/bars").collect()
    assert text[0][0].startswith("date,open,high,low,close,volume")
    assert len(text) == out.count() + 1
    assert all(len(line[0].split(",")[0]) == 19 for line in text[1:])
    fields = [line[0].split(",") for line in text[1:]]
    written = [(date, *[float(x) if x else None for x in rest]) for date, *rest in fields]
    bars = out.select(F.date_format("date", "yyyy-MM-dd HH:mm:ss"), "open", "high", "low", "close", "volume")
    assert sorted(map(str, written)) == sorted(str(tuple(r)) for r in bars.collect())


def test_write_modes(spark):
    path = f"{tempfile.mkdtemp()}/t"
    df = spark.createDataFrame([(1,)], "x int")
    assert not table_exists(spark, path)
    write_table(df, path, mode="append")
    write_table(df, path, mode="append")
    assert spark.read.parquet(path).count() == 2
    write_table(df, path, mode="replace")
    assert spark.read.parquet(path).count() == 1
    try:
        write_table(df, path, mode="fail")
        raise AssertionError("a second write in 'fail' mode must raise")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "PATH_ALREADY_EXISTS" in str(exc)


def test_one_page_matches_the_paged_rows(spark, sf001):
    from ledgerline.plans import wallets
    numbered = wallets.wallet_numbering(spark, sf001)
    pages = W.page_wallets(numbered, page_size=4, cap=None)
    one = W.wallet_page(numbered, 2, page_size=4)
    assert_same(rows_of_spark(one), rows_of_spark(pages.where("page = 2").drop("page")))


def test_market_table_holds_thirteen_columns(spark, sf001):
    folder = tempfile.mkdtemp()
    markets.fiat_market_batch_report(spark, sf001, market_table=f"{folder}/m", side_table=f"{folder}/side")
    stored = spark.read.parquet(f"{folder}/m")
    assert sorted(stored.columns) == sorted(schemas.MARKET_TABLE.fieldNames())
    side = spark.read.parquet(f"{folder}/side")
    assert set(r[0] for r in side.select("reason").distinct().collect()) <= {"unresolved", "end_before_start", "no_bars"}
    assert stored.where(F.col("label").isNull()).count() == 0


def test_empty_period_still_writes_a_header(spark, sf001):
    folder = tempfile.mkdtemp()
    out = flows.stablecoin_flows(spark, sf001, start=dt.datetime(2030, 1, 1), end=dt.datetime(2030, 1, 2),
                                 tag="empty run", export_dir=folder, table=f"{folder}/table")
    assert out.count() == 0
    lines = spark.read.text(f"{folder}/empty_run").collect()
    assert [r[0] for r in lines] == [",".join(schemas.FLOW_TABLE.fieldNames())]
