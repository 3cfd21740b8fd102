"""Demand, event study and tracing jobs against their expected-result SQL, and their reports."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import demand as D
from ledgerline.operators import graph as G
from ledgerline.plans import demand, flows, markets
from tests.compare import assert_same, rows_of_duck, rows_of_spark
from tests.conftest import duck

CASES = {
    "trade_flow_reconciliation": (demand.trade_flow_reconciliation, demand.TRADE_FLOW_RECONCILIATION_SQL),
    "macro_market_panel": (demand.macro_market_panel, demand.MACRO_MARKET_PANEL_SQL),
    "fiat_stablecoin_demand": (markets.fiat_stablecoin_demand, markets.FIAT_STABLECOIN_DEMAND_SQL),
    "market_event_study": (markets.market_event_study, markets.MARKET_EVENT_STUDY_SQL),
    "usdt_funds_trace": (flows.usdt_funds_trace, flows.USDT_FUNDS_TRACE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(rows_of_spark(job(spark, root)), rows_of_duck(duck(root), sql))


def test_deposits_that_lead_trading_by_two_days_correlate_there(spark):
    start, amounts = dt.date(2024, 1, 1), [5.0, 1.0, 9.0, 2.0, 7.0, 3.0, 8.0]
    traded = [4.0, 4.0, *amounts[:-2]]
    daily = spark.createDataFrame([("e", start + dt.timedelta(days=i), a, t)
                                   for i, (a, t) in enumerate(zip(amounts, traded))],
                                  "exchange string, day date, deposits double, traded_usdt double")
    found = {r["lag_days"]: r for r in D.deposit_lead(daily, range(4)).collect()}
    assert found[2]["correlation"] == pytest.approx(1.0) and found[2]["days"] == 5
    assert all(abs(found[n]["correlation"]) < 0.99 for n in (0, 1, 3))


def test_deposits_that_never_change_have_no_correlation(spark):
    daily = spark.createDataFrame([("e", dt.date(2024, 1, d), 0.0, float(d)) for d in range(1, 5)],
                                  "exchange string, day date, deposits double, traded_usdt double")
    found = {r["lag_days"]: (r["correlation"], r["days"]) for r in D.deposit_lead(daily, range(3)).collect()}
    assert found == {0: (None, 4), 1: (None, 3), 2: (None, 2)}


def test_funds_follow_time_and_stop_at_exchanges(spark):
    # Made-up transfers: b is paid before a pays it, x is an exchange, and the later way to d is the shorter one.
    rows = [("a", "b", 2), ("b", "c", 1), ("b", "d", 3), ("a", "d", 9), ("d", "f", 4), ("b", "x", 5), ("x", "g", 6),
            ("f", "a", 7), ("b", "h", 2), ("A", "B", 2)]
    transfers = spark.createDataFrame([(f, t, dt.datetime(2024, 1, d), "USDT", 1.0) for f, t, d in rows],
                                      "from_address string, to_address string, block_timestamp timestamp, "
                                      "symbol string, amount double")
    labels = spark.createDataFrame([("X", "Okx", "cex"), ("f", "pool", "defi")],
                                   "address string, label string, label_type string")
    found = {r["address"]: (r["reached_at"].day, r["via"], r["entity"], r["exchange"])
             for r in G.funds_trace(transfers, labels, "A").collect()}
    assert found == {"b": (2, "a", None, False), "d": (3, "b", None, False), "f": (4, "d", "pool", False),
                     "x": (5, "b", "okx", True)}
