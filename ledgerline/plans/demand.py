"""Jobs that put stablecoin flows beside trading and interest rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import demand as D
from ledgerline.plans.markets import _PAIR_CLASS, _STABLES
from ledgerline.plans.rates import _CLEAN_OBSERVATIONS_CTE
from ledgerline.session import run_dir, use_utc
from ledgerline.sources import tables


def trade_flow_reconciliation(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Daily USDT deposits into each exchange next to its traded USDT volume.

    Also writes a report of how deposits relate to the trading of the same day and of the seven days after,
    per exchange, to the folder ``report`` (by default in the run's shared folder).
    """
    use_utc(spark)
    base = run_dir(spark, "trade-flows")
    # Computed once and staged; the report and the returned rows read the staged rows.
    D.deposits_and_trading(tables.transfers(spark, root), tables.address_labels(spark, root),
                           tables.trades(spark, root)).write.parquet(f"{base}/daily")
    daily = spark.read.parquet(f"{base}/daily")
    D.deposit_lead(daily).write.mode("append").parquet(report or f"{base}/deposit_lead")
    return daily


def macro_market_panel(spark: SparkSession, root: str) -> DataFrame:
    """Daily panel of interest rates and spreads beside exchange USDT flows and fiat trading."""
    use_utc(spark)
    return D.macro_panel(tables.observations(spark, root), tables.transfers(spark, root),
                         tables.address_labels(spark, root), tables.trades(spark, root))


# Expected-result SQL (DuckDB) over the landed tables, stating what the jobs above return.

TRADE_FLOW_RECONCILIATION_SQL = r"""
WITH wallets AS (
  SELECT DISTINCT lower(label) AS exchange, lower(address) AS a FROM address_labels
  WHERE address IS NOT NULL AND lower(label) IN (SELECT lower(exchange) FROM trades)
),
tx AS (SELECT DISTINCT ON (tx_hash, event_index) * FROM transfers WHERE symbol = 'USDT'),
deposits AS (
  SELECT w.exchange, CAST(t.block_timestamp AS DATE) AS day, count(*) AS transfers,
         COALESCE(sum(t.amount) FILTER (WHERE NOT isnan(t.amount)), 0) AS deposits
  FROM tx t JOIN wallets w ON w.a = lower(t.to_address)
  WHERE NOT EXISTS (SELECT 1 FROM wallets o WHERE o.exchange = w.exchange AND o.a = lower(t.from_address))
  GROUP BY 1, 2
),
tr AS (
  SELECT DISTINCT ON (exchange, symbol, trade_id) *, string_split(symbol, '/') AS parts FROM trades
  WHERE len(string_split(symbol, '/')) = 2 AND list_contains(string_split(symbol, '/'), 'USDT')
),
traded AS (
  SELECT lower(exchange) AS exchange, CAST(epoch_ms(timestamp) AS DATE) AS day, count(*) AS trades,
         COALESCE(sum(CASE WHEN parts[1] = 'USDT' THEN amount ELSE price * amount END)
                  FILTER (WHERE NOT isnan(price * amount)), 0) AS traded_usdt
  FROM tr WHERE lower(exchange) IN (SELECT exchange FROM wallets) GROUP BY 1, 2
)
SELECT exchange, day, COALESCE(deposits, 0) AS deposits, COALESCE(transfers, 0) AS transfers,
       COALESCE(traded_usdt, 0) AS traded_usdt, COALESCE(trades, 0) AS trades
FROM deposits FULL JOIN traded USING (exchange, day)"""

MACRO_MARKET_PANEL_SQL = "WITH " + _CLEAN_OBSERVATIONS_CTE + r""",
tx AS (SELECT DISTINCT ON (tx_hash, event_index) * FROM transfers WHERE symbol = 'USDT'),
ex AS (SELECT DISTINCT lower(address) AS a FROM address_labels WHERE label_type = 'cex' AND address IS NOT NULL),
sides AS (
  SELECT CAST(block_timestamp AS DATE) AS date, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         COALESCE(lower(from_address) IN (SELECT a FROM ex), false) AS f,
         COALESCE(lower(to_address) IN (SELECT a FROM ex), false) AS t FROM tx
),
flows AS (
  SELECT date, sum(amount) FILTER (WHERE t AND NOT f) AS inflow, sum(amount) FILTER (WHERE f AND NOT t) AS outflow
  FROM sides GROUP BY date
),
tr AS (SELECT DISTINCT ON (exchange, symbol, trade_id) * FROM trades WHERE """ + _PAIR_CLASS + r"""),
traded AS (
  SELECT CAST(epoch_ms(timestamp) AS DATE) AS date,
         sum(CASE WHEN string_split(symbol, '/')[1] IN """ + _STABLES + r""" THEN amount ELSE price * amount END)
           FILTER (WHERE NOT isnan(price * amount)) AS volume
  FROM tr GROUP BY 1
),
days AS (SELECT date, inflow, outflow, volume FROM flows FULL JOIN traded USING (date)),
v AS (SELECT series_id, date, max(value) AS value FROM clean WHERE value IS NOT NULL GROUP BY 1, 2),
rates AS (
  SELECT d.date,
         (SELECT arg_max(value, v.date) FROM v WHERE series_id = 'DGS10' AND v.date <= d.date) AS DGS10,
         (SELECT arg_max(value, v.date) FROM v WHERE series_id = 'DGS2' AND v.date <= d.date) AS DGS2,
         (SELECT arg_max(value, v.date) FROM v WHERE series_id = 'FEDFUNDS' AND v.date <= d.date) AS FEDFUNDS
  FROM days d
)
SELECT date, DGS10, DGS2, FEDFUNDS, DGS10 - DGS2 AS DGS10_DGS2_spread, DGS10 - FEDFUNDS AS DGS10_FEDFUNDS_spread,
       COALESCE(inflow, 0) AS exchange_inflow, COALESCE(outflow, 0) AS exchange_outflow,
       COALESCE(volume, 0) AS stablecoin_volume
FROM days JOIN rates USING (date)"""

JOBS = (
    "trade_flow_reconciliation",
    "macro_market_panel",
)
