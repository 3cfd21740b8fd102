"""Generated inputs checked against plain-Python models of the same rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators import flows as FL
from ledgerline.operators import series as S

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

value_text = st.one_of(st.sampled_from([".", "", "n/a", "NaN", None, " 1.5 ", "-2", "3.25"]),
                       st.decimals(min_value=-100, max_value=100, places=2, allow_nan=False).map(str))


def python_fill(values):
    out, last = [], None
    for v in values:
        last = v if v is not None else last
        out.append(last)
    return out


def python_parse(text):
    if text is None:
        return None
    t = text.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    whole, _, frac = body.partition(".")
    ok = whole.isdigit() and whole.isascii() and (not _ or (frac.isdigit() and frac.isascii()))
    return float(t) if ok else None


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 40), value_text), min_size=1, max_size=30))
def test_forward_fill_matches_python(spark, rows):
    start = dt.date(2024, 1, 1)
    data = [("S", (start + dt.timedelta(days=d)).isoformat(), v, "x") for d, v in rows]
    df = spark.createDataFrame(data, "series_id string, date string, value string, realtime_start string")
    by_date: dict = {}
    for d, v in rows:
        p = python_parse(v)
        cur = by_date.get(d)
        by_date[d] = p if cur is None else (cur if p is None else max(cur, p))
    dates = sorted(by_date)
    expected = dict(zip(dates, python_fill([by_date[d] for d in dates])))
    got = {(r["date"] - start).days: r["value"] for r in S.forward_fill_series(df).collect()}
    assert got == expected


@SETTINGS
@given(st.lists(st.integers(0, 5 * 3600), min_size=1, max_size=25), st.integers(1, 5 * 3600),
       st.sampled_from([900, 3600, 7200]))
def test_slices_match_python(spark, offsets, span, width_s):
    start = dt.datetime(2024, 1, 1, 0, 30)
    end = start + dt.timedelta(seconds=span)
    rows = [(start + dt.timedelta(seconds=o), f"h{i}", i, "0xa", "0xb", "USDT", 1.0,
             start + dt.timedelta(seconds=o)) for i, o in enumerate(offsets)]
    df = spark.createDataFrame(rows, "block_timestamp timestamp, tx_hash string, event_index int, "
                                     "from_address string, to_address string, symbol string, amount double, "
                                     "inserted_at timestamp")
    width = dt.timedelta(seconds=width_s)
    n = FL.slice_count(start, end, width)
    expected = {}
    for i, o in enumerate(offsets):
        if o <= span and n > 0:
            expected[f"h{i}"] = min(o // width_s, n - 1)
    got = {r["tx_hash"]: r["slice_index"] for r in FL.with_slices(df, "block_timestamp", start, end, width).collect()}
    assert got == expected
