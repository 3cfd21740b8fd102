"""Requested periods of every length, reports for a given period, and coverage of odd bars."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from ledgerline.operators import markets as M
from ledgerline.plans import markets

HOUR = M.HOUR_MS
FAR = 253_402_300_799_999  # the last millisecond of the year 9999


def test_periods_of_any_length_find_their_rows(spark):
    rng = random.Random(7)
    facts = [("x", rng.choice("ab"), n, rng.randrange(-40, 5000) * HOUR + rng.choice([0, 1, HOUR - 1, rng.randrange(HOUR)])) for n in range(1500)]
    facts += facts[:50]
    periods = [(n, "x", rng.choice("abc"), start, start + length) for n, (start, length) in enumerate(
        (rng.randrange(-100 * HOUR, 5000 * HOUR), int(HOUR * rng.choice([0, 0.001, 1, 4, 8.5, 2 ** rng.uniform(0, 13)]))) for _ in range(150))]
    periods += [(900, "x", "a", 100 * HOUR, FAR), (901, "x", "b", -(10 ** 14), FAR), (902, "x", "a", 5, 5)]
    frame = spark.createDataFrame(facts, "exchange string, symbol string, trade_id long, timestamp long")
    asked = spark.createDataFrame(periods, "request_id long, exchange string, symbol string, start_ms long, last_ms long")
    found = M.in_periods(asked, frame, M.TRADE_KEY, [])
    expected = {(p[0], f[2]) for p in periods for f in facts if f[1] == p[2] and p[3] <= f[3] <= p[4]}
    rows = [(r["request_id"], r["trade_id"]) for r in found.select("request_id", "trade_id").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_a_report_takes_the_period_that_is_given(spark, sf001):
    first = markets._first_request(spark, sf001)
    market = {"exchange": first["exchange"], "base": first["base"], "quote": first["quote"]}

    def dates(**given):
        rows = markets.fiat_market_report(spark, sf001, export=False, **given).select("date", "label").collect()
        return {r["date"] for r in rows}, {r["label"] for r in rows}

    whole = {"start": dt.datetime(2024, 1, 1), "end": dt.datetime(2024, 4, 1)}
    every, labels = dates(**market, **whole)
    assert every and len(labels) == 1
    middle = sorted(every)[len(every) // 2]
    part = {"start": middle, "end": dt.datetime(9999, 12, 31)}
    assert dates(**market, **part)[0] == {d for d in every if d >= middle} == dates(**part)[0]
    assert dates(start=dt.datetime(2030, 1, 1), end=dt.datetime(2030, 2, 1)) == (set(), set())
    for lacking in (market, {**market, "start": middle}, {"end": middle}, {"exchange": "x", **part}):
        with pytest.raises(ValueError, match="lacks"):
            markets.fiat_market_report(spark, sf001, **lacking)


def test_a_bar_between_hours_fills_none(spark):
    bars = [("x", "a", t, 1.0, 1.0, 1.0, 1.0, 1.0) for t in (0, HOUR, HOUR, HOUR + 5, 3 * HOUR, 3 * HOUR + 7)]
    frame = spark.createDataFrame(bars, "exchange string, symbol string, timestamp long, open double, high double, low double, close double, volume double")
    row = M.candle_coverage(frame).first()
    assert (row["bars"], row["missing_hours"], row["repeated"]) == (5, 1, 1)


def test_hundreds_of_short_hours_form_one_period(spark):
    bars = spark.range(700).selectExpr("'x' AS exchange", "'a' AS symbol", f"id * {HOUR} AS timestamp", "2.0D AS volume")
    trades = spark.sql("SELECT 'x' AS exchange, 'a' AS symbol, 1L AS trade_id, 5L AS timestamp, 1.0D AS amount")
    found = [tuple(r) for r in M.trade_shortfalls(trades, bars).collect()]
    assert found == [("x", "a", 0, 700 * HOUR, 700, 1399.0)]
