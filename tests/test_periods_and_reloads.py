"""Exports of several periods, reloads of the flow table, and market reports against the stored trades."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from ledgerline.functions import parse_decimal
from ledgerline.plans import flows, markets, rates

MIDDLE = dt.datetime(2024, 1, 5, 12)


def test_periods_are_exported_side_by_side(spark, sf001):
    folder = tempfile.mkdtemp()
    Path(folder, "own notes.txt").write_text("kept")
    early = {"start": dt.datetime(2024, 1, 1), "end": MIDDLE}
    late = {"start": MIDDLE + dt.timedelta(seconds=1), "end": dt.datetime(2024, 1, 9)}
    for job, tags in ((flows.stablecoin_flows, ("a", "b")), (flows.stablecoin_flows_daily, ("daily",))):
        for tag in tags:
            rows = [job(spark, sf001, **period, tag=tag, export_dir=folder).count() for period in (early, late)]
            stored = spark.read.option("header", True).csv(f"{folder}/{tag}").groupBy("period").count().collect()
            assert all(rows) and sorted(r["count"] for r in stored) == sorted(rows)
    assert Path(folder, "own notes.txt").read_text() == "kept"


def test_all_flow_jobs_share_one_table(spark, sf001):
    table = f"{tempfile.mkdtemp()}/flows"
    first = flows.flow_table_load(spark, sf001, end=MIDDLE, tag="load: a", table=table).count()
    flows.stablecoin_flows(spark, sf001, end=MIDDLE, tag="other", table=table)
    flows.stablecoin_flows_daily(spark, sf001, start=dt.datetime(2024, 1, 1), end=MIDDLE, tag="daily", table=table)
    second = flows.flow_table_load(spark, sf001, start=MIDDLE + dt.timedelta(seconds=1), tag="load: a", table=table).count()
    counts = {r["label"]: r["count"] for r in flows.read_flow_table(spark, table).groupBy("label").count().collect()}
    assert first and second and counts == {"load:_a": second, "other": first, "daily": first}
    assert flows.flow_table_load(spark, sf001, start=dt.datetime(2031, 1, 1), tag="load: a", table=table).count() == 0


def test_market_report_equals_its_trades(spark, sf001):
    folder = tempfile.mkdtemp()
    out = markets.fiat_market_report(spark, sf001, export_dir=folder, market_table=f"{folder}/table")
    rows = out.collect()
    batch = markets.trades_or_candles(spark, sf001).orderBy("request_id")
    first = batch.select("request_id").first()[0]
    if rows:
        assert round(sum(r["volume"] or 0 for r in rows), 6) in {
            round(r[0], 6) for r in batch.groupBy("request_id").agg(F.sum("volume")).select("sum(volume)").collect()}
    assert first is not None and spark.read.parquet(f"{folder}/table").count() == len(rows)


def test_numbers_end_with_their_last_digit(spark):
    texts = spark.createDataFrame([("1.5\n",), (" 1.5 ",), ("1.5",)], "t string")
    assert [r[0] for r in texts.select(parse_decimal("t")).collect()] == [None, 1.5, 1.5]


def test_an_added_series_keeps_its_column(spark, sf001):
    folder = tempfile.mkdtemp()
    load = {"target": f"{folder}/yields", "audit": f"{folder}/audit"}
    rates.incremental_yield_load(spark, sf001, **load, today=dt.date(2024, 6, 1), series=("DGS10", "DGS2"), spreads=())
    added = rates.incremental_yield_load(spark, sf001, **load, series=("DGS10", "DGS2", "FEDFUNDS"), spreads=())
    assert "FEDFUNDS" in added.columns and added.where("FEDFUNDS is not null").count() > 0
    assert added.agg(F.min("date")).first()[0] > dt.date(2024, 6, 1)
