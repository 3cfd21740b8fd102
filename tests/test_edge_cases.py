"""Edge cases on small rows built by the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.functions import round_half_even
from ledgerline.operators import flows as FL
from ledgerline.operators import markets as M
from ledgerline.operators import series as S
from ledgerline.operators import wallets as W
from ledgerline.plans import markets as MP
from ledgerline.plans.rates import load_window

OBS = "series_id string, date string, value string, realtime_start string"
TRANSFERS = ("block_timestamp timestamp, tx_hash string, event_index int, from_address string, "
             "to_address string, symbol string, amount double, inserted_at timestamp")
LABELS = "address string, address_name string, label string, label_type string, label_subtype string"


def obs(spark, rows):
    return spark.createDataFrame([(s, d, v, d) for s, d, v in rows], OBS)


def test_forward_fill_carries_last_value(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04", "2024-01-05"]
    df = obs(spark, zip(["A"] * 5, days, [".", "4.0", ".", "n/a", "4.2"]))
    got = [r["value"] for r in S.forward_fill_series(df).orderBy("date").collect()]
    assert got == [None, 4.0, 4.0, 4.0, 4.2]


def test_fill_happens_before_alignment(spark):
    df = obs(spark, [("A", "2024-01-01", "4"), ("A", "2024-01-02", "5"), ("B", "2024-01-01", "1")])
    curve = S.yield_curve(df, ["A", "B"], [("A", "B")]).frame.orderBy("date").collect()
    assert curve[0]["A_B_spread"] == 3.0
    assert curve[1]["B"] is None and curve[1]["A_B_spread"] is None


def test_absent_series_has_no_column_and_is_reported(spark):
    df = obs(spark, [("A", "2024-01-01", "4")])
    curve = S.yield_curve(df, ["A", "B"], [("A", "B")])
    assert curve.frame.columns == ["date", "A"] and curve.missing == ["B"]
    assert [r[0] for r in S.missing_series(df, ["A", "B"]).collect()] == ["B"]


def test_all_missing_series_keeps_null_columns(spark):
    df = obs(spark, [("A", "2024-01-01", "4"), ("B", "2024-01-01", ".")])
    row = S.yield_curve(df, ["A", "B"], [("A", "B")]).frame.first()
    assert row["B"] is None and row["A_B_spread"] is None and "A_B_spread" in row.asDict()


def test_values_parse_only_as_plain_decimals(spark):
    texts = [" 4.25 ", "-1", "+2.5", "NaN", "1d", "1e3", "", ".", "n/a", None, "3.", "4,5"]
    df = obs(spark, [("A", f"2024-01-{i + 1:02d}", t) for i, t in enumerate(texts)])
    got = [r["value"] for r in S.clean_observations(df).orderBy("date").collect()]
    assert got == [4.25, -1.0, 2.5] + [None] * 9


def test_invalid_dates_are_quarantined(spark):
    df = obs(spark, [("A", "2024-02-30", "1"), ("A", "2024-02-28", "1"), ("A", "2024-2-1", "1")])
    valid, quarantine = S.split_observations(df)
    assert valid.count() == 1 and sorted(r["date"] for r in quarantine.collect()) == ["2024-02-30", "2024-2-1"]


def test_repeated_dates_collapse_to_largest_value(spark):
    df = obs(spark, [("A", "2024-01-01", "1"), ("A", "2024-01-01", "3"), ("A", "2024-01-01", ".")])
    assert [r["raw_value"] for r in S.forward_fill_series(df).collect()] == [3.0]


def test_load_window():
    today = dt.date(2025, 1, 10)
    assert load_window(None, today) == (dt.date(1968, 1, 1), today, "pending")
    assert load_window(today - dt.timedelta(days=1), today) == (today, today, "pending")
    assert load_window(today, today)[2] == "skipped"


def transfers(spark, rows):
    return spark.createDataFrame(rows, TRANSFERS)


def t_row(ts, h, f="0xa", t="0xb", sym="USDT", amount=1.0, idx=0):
    return (ts, h, idx, f, t, sym, amount, ts)


def test_chunk_boundaries_put_each_row_in_one_slice(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [t_row(day.replace(minute=30), "h1"), t_row(day.replace(hour=1, minute=30), "h2"),
            t_row(day.replace(hour=2, minute=30), "h3")]
    sliced = FL.with_slices(transfers(spark, rows), "block_timestamp", day.replace(minute=30),
                            day.replace(hour=2, minute=30), dt.timedelta(hours=1))
    got = sorted((r["tx_hash"], r["slice_index"]) for r in sliced.collect())
    assert got == [("h1", 0), ("h2", 1), ("h3", 1)]


def test_no_slices_when_start_is_not_before_end(spark):
    day = dt.datetime(2024, 1, 1)
    sliced = FL.with_slices(transfers(spark, [t_row(day, "h1")]), "block_timestamp", day, day,
                            dt.timedelta(hours=1))
    assert sliced.count() == 0


def test_label_fan_out(spark):
    ts = dt.datetime(2024, 1, 1)
    t = transfers(spark, [t_row(ts, "h1", "0xS", "0xR"), t_row(ts, "h2", "0xU", None)])
    labels = spark.createDataFrame(
        [("0xs", "s1", "a", "cex", "hot_wallet"), ("0xS", "s2", "b", "cex", "hot_wallet")]
        + [("0xr", f"r{i}", f"r{i}", "cex", "hot_wallet") for i in range(3)], LABELS)
    out = FL.label_transfers(t, labels)
    assert out.where("tx_hash = 'h1'").count() == 6
    lone = out.where("tx_hash = 'h2'").collect()
    assert len(lone) == 1 and lone[0]["from_entity"] is None and lone[0]["to_entity"] is None
    assert {r["from_address"] for r in out.collect()} == {"0xS", "0xU"}


def test_exchange_name_prefixes(spark):
    names = ["Binance 14", "binance-peg", "binance", "binanceus 1", " Binance 3", "BINANCE: Hot Wallet 7",
             "Binance dépôt 2", None]
    labels = spark.createDataFrame([(f"0x{i}", n, "binance", "cex", "x") for i, n in enumerate(names)], LABELS)
    got = {r["address_name"] for r in W.exchange_labels(labels).collect()}
    assert got == {"Binance 14", "binance-peg", "Binance dépôt 2"}


def chain(spark, rows):
    return spark.createDataFrame(rows, "to_address string, block_timestamp timestamp")


def test_activity_period_end_is_inclusive_to_the_second(spark):
    labels = spark.createDataFrame([("0xa", "Binance 1", "binance", "cex", "x"),
                                    ("0xb", "Binance 2", "binance", "cex", "x")], LABELS)
    tx = chain(spark, [("0xA", dt.datetime(2024, 12, 31, 0, 0, 0)), ("0xb", dt.datetime(2024, 12, 31, 0, 0, 1))])
    assert [r["address"] for r in W.active_wallets(labels, tx).collect()] == ["0xa"]


def test_case_variants_merge(spark):
    labels = spark.createDataFrame([("0xAB", "Binance 9", "binance", "cex", "x"),
                                    ("0xab", "binance 1", "binance", "cex", "x")], LABELS)
    tx = chain(spark, [("0xab", dt.datetime(2023, 1, 1))])
    rows = W.active_wallets(labels, tx).collect()
    assert [(r["address"], r["entity"], r["label"]) for r in rows] == [("0xab", "binance 1", "CEX")]


def test_null_registry_address_blocks_nothing(spark):
    active = spark.createDataFrame([("0xa", "binance 1", "CEX"), ("0xb", "binance 2", "CEX")],
                                   "address string, entity string, label string")
    registry = spark.createDataFrame([(None, "x", "CEX"), ("0xA", "y", "CEX")],
                                     "address string, entity string, label string")
    assert [r["address"] for r in W.new_wallets(active, registry).collect()] == ["0xb"]


def markets_df(spark):
    symbols = [("kraken", "USDT/USD"), ("kraken", "USDC/EUR"), ("kraken", "EUR/USD"), ("kraken", "USDC/USDT"),
               ("kraken", "BTC/USD"), ("binance", "EUR/USDT"), ("binance", "USDT/EUR"), ("binance", "USDT/TRY"),
               ("binance", "USDT/RUB"), ("binance", "EUR/USDT:USDT"), ("binance", "BTCUSDT"),
               ("binance", "BTC/USDT/PERP")]
    return spark.createDataFrame([(e, s, "spot", True) for e, s in symbols],
                                 "exchange string, symbol string, market_type string, active boolean")


def test_pair_listing(spark):
    got = {(r["exchange"], r["symbol"]) for r in M.fiat_pairs(markets_df(spark)).collect()}
    assert got == {("kraken", "USDT/USD"), ("kraken", "USDC/EUR"), ("binance", "EUR/USDT"),
                   ("binance", "USDT/EUR"), ("binance", "USDT/TRY"), ("binance", "USDT/RUB")}
    hinted = M.fiat_pairs(markets_df(spark), fiat_hint="try", stable_hint="usdt").collect()
    assert [r["symbol"] for r in hinted] == ["USDT/TRY"]


def test_pair_resolution(spark):
    m = markets_df(spark)
    assert MP.resolve_one(spark, m, "binance", "eur", "usdt") == "EUR/USDT"
    assert MP.resolve_one(spark, m, "binance", "try", "usdt") == "USDT/TRY"
    with pytest.raises(MP.UnresolvedPair, match="JPY/USDT.*USDT/JPY"):
        MP.resolve_one(spark, m, "binance", "jpy", "usdt")
    req = spark.createDataFrame([(1, "binance", " eur", "usdt")], "request_id long, exchange string, base string, quote string")
    assert M.resolve_requests(req, m).first()["symbol"] is None


def bars(spark, rows):
    return spark.createDataFrame([(1, "candles", i, c, c, c, c, v) for i, (c, v) in enumerate(rows)],
                                 "request_id long, source string, timestamp long, open double, high double, "
                                 "low double, close double, volume double")


def test_market_summary_values(spark):
    row = M.summarize_bars(bars(spark, [(1.0, 100.0), (1.1, 300.0)])).first()
    assert (row["usdt_volume"], row["fiat_volume"], row["vwap"], row["trades"]) == (400.0, 430.0, 1.075, 2)


def test_zero_volume_gives_null_vwap(spark):
    row = M.summarize_bars(bars(spark, [(1.0, 0.0), (1.2, 0.0)])).first()
    assert row["vwap"] is None and row["usdt_volume"] == 0.0


def test_missing_values_are_skipped_in_sums(spark):
    row = M.summarize_bars(bars(spark, [(1.0, 100.0), (float("nan"), 50.0), (2.0, None)])).first()
    assert row["usdt_volume"] == 150.0 and row["fiat_volume"] == 100.0 and row["trades"] == 3


def test_rounding_is_half_to_even_like_numpy(spark):
    values = [k / 100 + 0.005 for k in range(-500, 1500)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_even(F.col("v"), 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in values]


def test_default_request_tag(spark):
    req = spark.createDataFrame(
        [(1, "binance", "eur", "USDT", dt.datetime(2024, 3, 1, 14, 5), None),
         (2, "kraken", "a", "b", dt.datetime(2024, 3, 1, 14, 5), " desk review 8\t\n")],
        "request_id long, exchange string, base string, quote string, start_time timestamp_ntz, tag string")
    got = dict(MP.tag_requests(req).collect())
    assert got == {1: "binance_eur_USDT_2024-03-01_14:05", 2: "desk_review_8"}


def test_run_folders_keep_the_configured_uri(spark):
    from ledgerline.session import run_dir
    assert run_dir(spark, "job").startswith(spark.conf.get("spark.checkpoint.dir").rstrip("/") + "/job-")


def test_many_series_align_on_date(spark):
    rows = [(f"S{i:02d}", f"2024-01-{d:02d}", str(i + d / 10), "x") for i in range(40) for d in range(1, 6) if (i + d) % 7]
    df = spark.createDataFrame(rows, OBS)
    ids = [f"S{i:02d}" for i in range(40)]
    wide = S.yield_curve(df, ids, [("S00", "S39")]).frame
    assert wide.columns[:41] == ["date", *ids] and wide.count() == 5
    by_date = {r["date"].day: r for r in wide.collect()}
    for s, d, v, _ in rows:
        assert by_date[int(d[-2:])][s] == float(v)
