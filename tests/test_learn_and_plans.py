"""Learned jobs meet their quality bars; plans stay inside the JVM and push work to the scan."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerline.operators.learn import deposit_wallet_targets
from ledgerline.operators.markets import trade_window
from ledgerline.plans import flows, markets, models, rates, wallets
from ledgerline.sources import tables
from tests.conftest import data_root


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_classifier_auc_on_held_out_addresses(spark):
    root = f"{data_root()}/sf0.1"
    scored = models.exchange_wallet_classifier(spark, root)
    rows = scored.collect()
    addresses = tables.transfers(spark, root).select(F.lower("from_address").alias("a")).union(
        tables.transfers(spark, root).select(F.lower("to_address").alias("a"))).where("a IS NOT NULL").distinct()
    assert len(rows) == addresses.count() == len({r["address"] for r in rows})
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    held = scored.where("held_out").join(deposit_wallet_targets(tables.address_labels(spark, root)), "address")
    assert held.where(~F.col("labelled")).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="target").evaluate(held)
    assert auc >= 0.8


def test_spread_forecast_is_no_worse_than_carrying_the_value(spark, sf001):
    out = models.spread_forecast(spark, sf001).where("split = 'test' AND next_spread IS NOT NULL")
    stats = out.agg(F.avg(F.abs(F.col("forecast") - F.col("next_spread"))).alias("model"),
                    F.avg(F.abs(F.col("spread") - F.col("next_spread"))).alias("carry")).first()
    assert out.count() > 0 and stats["model"] <= 1.1 * stats["carry"]


FACT_JOBS = {
    "label_transfers": flows.label_transfers,
    "daily_entity_netflows": flows.daily_entity_netflows,
    "token_volume_hourly": flows.token_volume_hourly,
    "address_activity_summary": flows.address_activity_summary,
    "top_exchange_depositors": flows.top_exchange_depositors,
    "deposit_sweeps_daily": flows.deposit_sweeps_daily,
    "hourly_candles": markets.hourly_candles,
    "trades_or_candles": markets.trades_or_candles,
    "recent_trades": markets.recent_trades,
    "daily_market_vwap": markets.daily_market_vwap,
    "active_wallets": wallets.active_wallets,
    "wallet_activity_span": wallets.wallet_activity_span,
    "forward_fill_series": rates.forward_fill_series,
    "exchange_deposits_daily": flows.exchange_deposits_daily,
    "late_arrival_report": flows.late_arrival_report,
    "approx_daily_senders": flows.approx_daily_senders,
    "transfer_amount_quantiles": flows.transfer_amount_quantiles,
    "entity_cumulative_netflow": flows.entity_cumulative_netflow,
    "cross_exchange_rate_gaps": markets.cross_exchange_rate_gaps,
    "stablecoin_share_by_fiat": markets.stablecoin_share_by_fiat,
    "trade_size_quantiles": markets.trade_size_quantiles,
    "candle_coverage_report": markets.candle_coverage_report,
    "stablecoin_peg_deviation": markets.stablecoin_peg_deviation,
    "new_wallets": wallets.new_wallets,
}


@pytest.mark.parametrize("name", sorted(FACT_JOBS))
def test_fact_plans_have_no_python_and_no_single_partition(spark, sf001, name):
    text = plan_text(FACT_JOBS[name](spark, sf001))
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert "SinglePartition" not in text


def test_token_and_period_filters_reach_the_scan(spark, sf001):
    import datetime as dt
    text = plan_text(flows.transfer_window_scan(spark, sf001, start=dt.datetime(2024, 2, 1),
                                                end=dt.datetime(2024, 2, 2)))
    scan = text[text.index("Scan parquet"):]
    assert "EqualTo(symbol,USDT)" in scan and "GreaterThanOrEqual(block_timestamp" in scan
    assert "inserted_at" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_registry_activity_reads_only_needed_columns(spark, sf001):
    text = plan_text(wallets.active_wallets(spark, sf001))
    schemas_read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert any("to_address" in s and "value" not in s and "status" not in s for s in schemas_read)


ADDRESS_JOBS = {
    "unlabelled_heavy_receivers": flows.unlabelled_heavy_receivers,
    "top_exchange_depositors": flows.top_exchange_depositors,
    "exchange_deposits_daily": flows.exchange_deposits_daily,
    "wallet_activity_span": wallets.wallet_activity_span,
    "registry_staleness_report": wallets.registry_staleness_report,
}


@pytest.mark.parametrize("name", sorted(ADDRESS_JOBS))
def test_busy_addresses_are_summed_before_they_are_joined(spark, sf001, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = ADDRESS_JOBS[name](spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    facts = [i for i, line in enumerate(lines) if "Relation" in line and "block_timestamp" in line or
             "Relation" in line and "tx_hash" in line]
    assert facts
    for fact in facts:
        # The operators above the fact table, from the table upwards.
        above, level = [], depth[fact]
        for i in range(fact - 1, -1, -1):
            if depth[i] < level:
                above.append(lines[i])
                level = depth[i]
        first_join = next(i for i, line in enumerate(above) if "Join" in line)
        assert any("Aggregate" in line and ("sum(" in line or "max(" in line) for line in above[:first_join])


def test_a_busy_market_day_is_spread_over_tasks(spark):
    start = 1_704_067_200_000  # 2024-01-01 in UTC
    trades = spark.range(2400).selectExpr(
        "'kraken' AS exchange", "'USDT/EUR' AS symbol", "id AS trade_id", f"{start} + id * 36000 AS timestamp",
        "1.0D AS price", "1.0D AS amount", "'buy' AS side")
    request = spark.sql("""SELECT 1L AS request_id, 'kraken' AS exchange, 'USDT/EUR' AS symbol, true AS resolved,
        TIMESTAMP '2024-01-01 00:00:00' AS start_time, TIMESTAMP '2024-01-02 00:00:00' AS end_time""")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        tasks = trade_window(request, trades).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert sum(n for _, n in tasks) == 2400 and len(tasks) >= 4
