"""Exports read back unchanged, reloads, merged candle histories and repaired yields."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

from ledgerline import schemas
from ledgerline.plans import flows, markets, rates
from ledgerline.sinks.tables import write_csv

ODD_TEXTS = ['comma, "quoted"', "back\\slash\\", "two\nlines", "carriage\r\nreturn", "  spaces  ", "", None, "Zürich 東京",
             '"', "\\N", "null", "#note", '\\"', "tab\t"]


def flow_rows(spark, texts, tag="t"):
    # Made-up flows whose entity names are hard to write as CSV.
    rows = [(dt.datetime(2024, 1 + i % 3, 28, 23, 59, 59, 123456 if i % 2 else 0), None, f"0x{i}", "0xa", text, None, text,
             0.1 + i / 3, tag) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.FLOW_TABLE)


def keyed(df):
    return sorted(((r["tx_hash"], r["date"], r["from_entity"], r["to_entity"], r["to_address"], r["usdt_amount"])
                   for r in df.collect()), key=repr)


def test_exports_reload_unchanged_and_once(spark):
    base = tempfile.mkdtemp()
    made = flow_rows(spark, [*ODD_TEXTS, "x"])
    other = flow_rows(spark, ["other"], tag="o")
    flows.append_flow_table(other, f"{base}/table")
    flows.export_months(made, f"{base}/archive", "t")
    flows.export_months(other, f"{base}/archive", "o")
    for _ in range(2):
        back = flows.reload_exports(spark, f"{base}/archive", "t", f"{base}/table")
        assert keyed(back) == keyed(made)
    assert back.where("date_UTC <> date_format(date, 'yyyy-MM-dd HH:mm:ss') or label <> 't'").isEmpty()
    assert flows.read_flow_table(spark, f"{base}/table").count() == made.count() + 1


def test_fetched_bars_replace_exported_ones(spark):
    base = tempfile.mkdtemp()
    hour = [dt.datetime(2024, 1, 1, h) for h in range(4)]
    exported = spark.createDataFrame(
        [("e", "A/B", hour[0], 1.0, 1.0, 1.0, float("nan"), None), ("e", "A/B", hour[1], 1.0, 1.0, 1.0, 1.0, 5.0)],
        schemas.BARS)
    write_csv(exported, f"{base}/exports")
    ms = [int(h.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) for h in hour]
    fetched = spark.createDataFrame([("e", "A/B", t, 1.0, 1.0, 1.0, 2.0, v) for t, v in
                                     ((ms[1], None), (ms[2] + 7, 9.0), (ms[2] + 7, 9.0))],
                                    "exchange string, symbol string, timestamp long, open double, high double, "
                                    "low double, close double, volume double")
    out = markets.merge_candle_history(spark, f"{base}/exports", fetched, f"{base}/history").orderBy("date").collect()
    assert [r["date"] for r in out] == [hour[0], hour[1], hour[2] + dt.timedelta(milliseconds=7)]
    assert math.isnan(out[0]["close"]) and [r["volume"] for r in out] == [None, None, 9.0]


def test_repair_changes_revised_dates_only_and_then_nothing(spark):
    base = tempfile.mkdtemp()
    day = [f"2025-01-0{d}" for d in range(1, 6)]
    rows = [("A", day[0], "1.0", day[0]), ("A", day[2], ".", day[2]), ("A", day[3], "4.0", day[3]),
            ("A", day[0], "1.5", day[4]), ("A", day[1], "2.0", day[4]), ("A", day[4], "5.0", day[4])]
    spark.createDataFrame(rows, schemas.OBSERVATIONS).write.parquet(f"{base}/observations.parquet")
    dates = [dt.date.fromisoformat(d) for d in day]
    spark.createDataFrame([(dates[0], 1.0), (dates[2], 1.0), (dates[3], 4.0)], "date date, A double") \
        .write.parquet(f"{base}/stored")
    settings = {"audit": f"{base}/audit", "series": ["A"], "spreads": []}
    changed = rates.repair_yields(spark, base, f"{base}/stored", f"{base}/repaired", **settings)
    assert sorted(map(tuple, changed.collect())) == [
        (dates[0], "A", 1.0, 1.5), (dates[1], "A", None, 2.0), (dates[2], "A", 1.0, 2.0)]
    repaired = spark.read.parquet(f"{base}/repaired")
    assert sorted(map(tuple, repaired.collect())) == list(zip(dates[:4], [1.5, 2.0, 2.0, 4.0]))
    again = rates.repair_yields(spark, base, f"{base}/repaired", f"{base}/third", **settings)
    assert again.isEmpty()
    assert sorted(r["row_count"] for r in spark.read.parquet(f"{base}/audit").collect()) == [0, 3]
