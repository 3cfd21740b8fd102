"""Jobs over the market catalogue, trades, candles and market requests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import clean_tag, clean_tag_text, default_tag, ts_lit, wall_clock_to_ms
from ledgerline.operators import markets as M
from ledgerline.operators import totals
from ledgerline.session import run_dir, use_utc
from ledgerline.sinks.tables import clustered, export_folder, write_csv
from ledgerline.sources import tables
from ledgerline.sources.payloads import read_exports


class UnresolvedPair(ValueError):
    """Raised when neither orientation of a requested pair is listed on the exchange."""


def fiat_pair_listing(spark: SparkSession, root: str, exchange: str | None = None,
                      fiat_hint: str | None = None, stable_hint: str | None = None) -> DataFrame:
    """Each exchange's fiat/stablecoin markets, optionally narrowed by hints."""
    use_utc(spark)
    return M.fiat_pairs(tables.markets(spark, root), exchange, fiat_hint, stable_hint)


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    return M.resolve_requests(tables.market_requests(spark, root), tables.markets(spark, root))


def resolve_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every request's pair resolved to a listed symbol in either orientation, or NULL."""
    use_utc(spark)
    return _resolved(spark, root).select("request_id", "exchange", "symbol", "adjusted_pair", "resolved")


def resolve_one(spark: SparkSession, markets: DataFrame, exchange: str, base: str, quote: str) -> str:
    """The listed symbol of one requested pair; raises naming both orientations when neither is listed."""
    req = spark.createDataFrame([(0, exchange, base, quote)], "request_id long, exchange string, base string, quote string")
    row = M.resolve_requests(req, markets).select("symbol").first()
    if row is None or row[0] is None:
        a, b = base.upper(), quote.upper()
        raise UnresolvedPair(f"neither {a}/{b} nor {b}/{a} is listed on {exchange}")
    return row[0]


def trade_window_scan(spark: SparkSession, root: str) -> DataFrame:
    """Trades of each resolved request's market within its time range, each trade once."""
    use_utc(spark)
    tw = M.trade_window(_resolved(spark, root), tables.trades(spark, root))
    return tw.select("request_id", "trade_id", "timestamp", "price", "amount", "side")


def hourly_candles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OHLCV bars per market rolled up from deduplicated trades."""
    use_utc(spark)
    return M.hourly_candles(tables.trades(spark, root))


def trades_or_candles(spark: SparkSession, root: str) -> DataFrame:
    """Per request, hourly bars from its trades, else its stored candles in range."""
    use_utc(spark)
    return M.trades_or_candles(_resolved(spark, root), tables.trades(spark, root), tables.candles(spark, root))


def _summary(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    resolved = _resolved(spark, root)
    bars = M.trades_or_candles(resolved, tables.trades(spark, root), tables.candles(spark, root))
    return resolved, bars, M.market_summary(resolved, bars)


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per request with bars: base and quote volume and close-weighted VWAP, rounded."""
    use_utc(spark)
    return _summary(spark, root)[2].drop("source")


def market_summary_by_totals(spark: SparkSession, root: str) -> DataFrame:
    """The market summaries from running totals: a request's cost doesn't grow with its length.

    Meant for many long or overlapping periods, which would otherwise each read all of their trades.
    """
    use_utc(spark)
    return totals.summaries(_resolved(spark, root), tables.trades(spark, root), tables.candles(spark, root)).drop("source")


def request_bar_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per resolved request: hours in its range, hours with a bar, and the covered share."""
    use_utc(spark)
    resolved = _resolved(spark, root)
    bars = M.trades_or_candles(resolved, tables.trades(spark, root), tables.candles(spark, root))
    return M.bar_coverage(resolved, bars)


def request_tags(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned tag of every request; a missing tag becomes exchange_base_quote_start."""
    use_utc(spark)
    return tag_requests(tables.market_requests(spark, root))


def tag_requests(requests: DataFrame) -> DataFrame:
    """Each request's tag, or its default tag, trimmed with spaces turned into '_'."""
    tag = F.coalesce(F.col("tag"), default_tag("exchange", "base", "quote", "start_time"))
    return requests.select("request_id", clean_tag(tag).alias("tag"))


def fiat_market_batch_report(spark: SparkSession, root: str, market_table: str | None = None,
                             side_table: str | None = None) -> DataFrame:
    """Summaries of every request in one run, with the source of its bars.

    Unresolved requests, requests ending before they start and requests without bars go to a side
    table with a reason; bars with their summaries and tags are appended to the market table,
    partitioned by exchange.
    """
    use_utc(spark)
    base = run_dir(spark, "fiat-market-batch")
    resolved = _resolved(spark, root)
    # Bars are built once and staged in the run's shared folder; the summary, the side table and
    # the market-table append all read the staged bars.
    M.trades_or_candles(resolved, tables.trades(spark, root), tables.candles(spark, root)) \
        .write.parquet(f"{base}/bars")
    bars = spark.read.parquet(f"{base}/bars")
    M.market_summary(resolved, bars).write.parquet(f"{base}/summary")
    summary = spark.read.parquet(f"{base}/summary")
    reason = (F.when(~F.col("resolved"), F.lit("unresolved"))
              .when(F.col("end_time") < F.col("start_time"), F.lit("end_before_start"))
              .otherwise(F.lit("no_bars")))
    side = (resolved.join(summary.select("request_id"), "request_id", "left_anti")
            .select("request_id", "exchange", "base", "quote", "start_time", "end_time", reason.alias("reason")))
    side.write.mode("append").parquet(side_table or f"{base}/unreported_requests")
    tags = tag_requests(tables.market_requests(spark, root)).withColumnRenamed("tag", "label")
    market_rows = M.tagged_bars(bars, summary, tags).drop("request_id").to(schemas.MARKET_TABLE)
    (clustered(market_rows, ["exchange"], ["symbol", "date"])
     .write.mode("append").partitionBy("exchange").parquet(market_table or f"{base}/market_table"))
    return summary


def _first_request(spark: SparkSession, root: str):
    """The smallest-id request whose pair resolves; used when no request is given."""
    row = (_resolved(spark, root).where("resolved")
           .orderBy("request_id").select("exchange", "base", "quote", "start_time", "end_time", "tag").first())
    if row is None:
        raise UnresolvedPair("no market request resolves to a listed pair")
    return row


def fiat_market_report(spark: SparkSession, root: str, exchange: str | None = None, base: str | None = None,
                       quote: str | None = None, start: datetime | None = None, end: datetime | None = None,
                       tag: str | None = None, export_dir: str | None = None,
                       market_table: str | None = None, export: bool = True) -> DataFrame:
    """One market request end to end: resolve (raising when unresolved), build bars, summarise,
    optionally export the bars as CSV in a folder named for the tag, and append the tagged bars with
    the summary to the exchange's market table.

    A report needs a market (``exchange``, ``base`` and ``quote``) and a period (``start`` and ``end``). Without
    a market, that of the first resolvable request of the request table is reported, over the given period or else
    over that request's own. Anything else that is missing raises ValueError."""
    use_utc(spark)
    given = {"exchange": exchange, "base": base, "quote": quote, "start": start, "end": end}
    needed = [n for n in given if given[n] is None]
    if exchange is base is quote is None and len(needed) in (3, 5):
        first = _first_request(spark, root)
        exchange, base, quote = first["exchange"], first["base"], first["quote"]
        if start is None:
            start, end = first["start_time"], first["end_time"]
            tag = tag if tag is not None else first["tag"]
    elif needed:
        raise ValueError(f"a market report lacks: {', '.join(needed)}")
    markets = tables.markets(spark, root)
    symbol = resolve_one(spark, markets, exchange, base, quote)
    market = (F.col("exchange") == exchange) & (F.col("symbol") == symbol)
    market = market & F.col("timestamp").between(*(int(t.replace(tzinfo=timezone.utc).timestamp() * 1000) for t in (start, end)))
    req = spark.createDataFrame([(0, exchange, base, quote, start, end, tag)],
                                "request_id long, exchange string, base string, quote string, "
                                "start_time timestamp_ntz, end_time timestamp_ntz, tag string")
    resolved = M.resolve_requests(req, markets)
    base_dir = run_dir(spark, "fiat-market-report")
    # The request's bars are built once and staged; the summary, the export, the table append and
    # the returned rows all read the staged bars.
    # Constants of the one market reach both scans.
    M.trades_or_candles(resolved, tables.trades(spark, root).where(market), tables.candles(spark, root).where(market)) \
        .write.parquet(f"{base_dir}/bars")
    bars = spark.read.parquet(f"{base_dir}/bars")
    summary = M.market_summary(resolved, bars)
    tags = tag_requests(req).withColumnRenamed("tag", "label")
    M.tagged_bars(bars, summary, tags).drop("request_id").to(schemas.MARKET_TABLE) \
        .write.parquet(f"{base_dir}/report")
    out = spark.read.schema(schemas.MARKET_TABLE).parquet(f"{base_dir}/report")
    if export:
        label = clean_tag_text(tag) if tag is not None else tags.first()["label"]
        write_csv(out.select("date", *M.BAR_COLUMNS), export_folder(export_dir or f"{base_dir}/export", label, start, end),
                  order_by=["date"], single_file=True)
    (clustered(out, ["exchange"], ["symbol", "date"])
     .write.mode("append").partitionBy("exchange").parquet(market_table or f"{base_dir}/market_table"))
    return out


def recent_trades(spark: SparkSession, root: str) -> DataFrame:
    """The five latest trades of every market."""
    use_utc(spark)
    return M.recent_trades(tables.trades(spark, root))


def candle_export(spark: SparkSession, root: str, exchange: str | None = None, symbol: str | None = None,
                  start: datetime | None = None, end: datetime | None = None, tag: str | None = None,
                  export_dir: str | None = None) -> DataFrame:
    """Stored candles of one market and period (both ends inclusive) with UTC dates, written as CSV.

    Without a market, the smallest (exchange, symbol) of the candle table is exported over its
    whole history.
    """
    use_utc(spark)
    candles = tables.candles(spark, root)
    if exchange is None or symbol is None:
        row = candles.select("exchange", "symbol").orderBy("exchange", "symbol").first()
        if row is None:
            return spark.createDataFrame([], "date timestamp, open double, high double, low double, "
                                             "close double, volume double")
        exchange, symbol = row["exchange"], row["symbol"]
    c = M.dedup_candles(candles.where((F.col("exchange") == F.lit(exchange)) & (F.col("symbol") == F.lit(symbol))))
    if start is not None:
        c = c.where(F.col("timestamp") >= wall_clock_to_ms(ts_lit(start)))
    if end is not None:
        c = c.where(F.col("timestamp") <= wall_clock_to_ms(ts_lit(end)))
    out = c.select(F.timestamp_millis("timestamp").alias("date"), *M.BAR_COLUMNS)
    label = clean_tag_text(tag or f"{exchange}_{symbol.replace('/', '_')}")
    write_csv(out, export_folder(export_dir or run_dir(spark, "candle-export"), label, start, end), order_by=["date"], single_file=True)
    return out


def merge_candle_history(spark: SparkSession, exports: str, fetched: DataFrame, history: str) -> DataFrame:
    """One continuous bar history per market from earlier CSV exports and newly fetched candles.

    The merged history is written as a new table at ``history``, partitioned by exchange, and returned.
    """
    use_utc(spark)
    merged = M.merge_bars(read_exports(spark, exports, schemas.BARS), fetched)
    (clustered(merged, ["exchange"], ["symbol", "date"])
     .write.mode("errorifexists").partitionBy("exchange").parquet(history))
    return spark.read.schema(schemas.BARS).parquet(history).select(*schemas.BARS.fieldNames())


def daily_market_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume, quote volume, VWAP, trade count, first and last price per market."""
    use_utc(spark)
    return M.daily_market_vwap(tables.trades(spark, root))


def cross_exchange_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hourly spread between exchanges of each stablecoin's fiat price."""
    use_utc(spark)
    return M.cross_exchange_rate_gaps(tables.trades(spark, root))


def stablecoin_peg_deviation(spark: SparkSession, root: str, parity_fiat: str = "USD") -> DataFrame:
    """Hourly deviation of each stablecoin's USD price from parity, per exchange and symbol."""
    use_utc(spark)
    return M.peg_deviation(tables.trades(spark, root), parity_fiat)


def candle_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles with volume far above the market's trailing week."""
    use_utc(spark)
    return M.candle_volume_anomalies(tables.candles(spark, root))


def candle_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per market: candle span, missing hours, repeated bars and unusable bars."""
    use_utc(spark)
    return M.candle_coverage(tables.candles(spark, root))


def stablecoin_share_by_fiat(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of each stablecoin in the volume traded against each fiat, per exchange."""
    use_utc(spark)
    return M.stablecoin_share(tables.trades(spark, root))


def fiat_stablecoin_demand(spark: SparkSession, root: str) -> DataFrame:
    """Daily net amount of stablecoin bought with each fiat currency."""
    use_utc(spark)
    return M.fiat_stablecoin_demand(tables.trades(spark, root))


def implied_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Daily rate of each fiat currency to the US dollar, as implied by stablecoin trading."""
    use_utc(spark)
    return M.implied_fx_rates(tables.trades(spark, root))


def trade_refetch_plan(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    """Periods in which the collected trades fall short of the exchange's own hourly bars."""
    use_utc(spark)
    return M.trade_shortfalls(tables.trades(spark, root), tables.candles(spark, root), tolerance)


def market_event_study(spark: SparkSession, root: str) -> DataFrame:
    """Per requested market period: how volume and price moved against the equally long period before it."""
    use_utc(spark)
    changes = M.period_changes(_resolved(spark, root), tables.trades(spark, root), tables.candles(spark, root))
    return changes.join(tag_requests(tables.market_requests(spark, root)), "request_id").select(
        "request_id", "tag", *[c for c in changes.columns if c != "request_id"])


def trade_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily median and 99th percentile of trade size per market."""
    use_utc(spark)
    return M.trade_size_quantiles(tables.trades(spark, root))


def trade_time_fields(spark: SparkSession, root: str) -> DataFrame:
    """Trade times as UTC instants, text and hour buckets, with the round trip back to epoch ms."""
    use_utc(spark)
    return M.trade_time_fields(tables.trades(spark, root))


# Expected-result SQL (DuckDB) over the landed tables, stating what the jobs above return with their
# default parameters. Request times are wall clock read as UTC.

_FIATS = "('USD', 'EUR', 'RUB', 'TRY', 'JPY', 'GBP', 'AUD', 'CAD', 'CHF', 'ZAR', 'MXN', 'SGD', 'HKD')"
_STABLES = "('USDT', 'USDC', 'BUSD', 'TUSD', 'DAI', 'GUSD', 'USDP')"

_PAIR_CLASS = r"""
  len(string_split(symbol, '/')) = 2
  AND ((string_split(symbol, '/')[1] IN {f} AND string_split(symbol, '/')[2] IN {s})
    OR (string_split(symbol, '/')[1] IN {s} AND string_split(symbol, '/')[2] IN {f}))""".format(f=_FIATS, s=_STABLES)

FIAT_PAIR_LISTING_SQL = r"""
SELECT DISTINCT exchange, symbol, string_split(symbol, '/')[1] AS base, string_split(symbol, '/')[2] AS quote
FROM markets WHERE """ + _PAIR_CLASS

_RESOLVED_CTE = r"""
listed AS (SELECT DISTINCT exchange, symbol FROM markets),
resolved AS (
  SELECT r.*, COALESCE(f.symbol, b.symbol) AS symbol, COALESCE(f.symbol, b.symbol) AS adjusted_pair,
         COALESCE(f.symbol, b.symbol) IS NOT NULL AS resolved,
         epoch_ms(r.start_time) AS start_ms, epoch_ms(r.end_time) AS end_ms
  FROM market_requests r
  LEFT JOIN listed f ON f.exchange = r.exchange AND f.symbol = upper(r.base) || '/' || upper(r.quote)
  LEFT JOIN listed b ON b.exchange = r.exchange AND b.symbol = upper(r.quote) || '/' || upper(r.base)
),
tr AS (SELECT DISTINCT ON (exchange, symbol, trade_id) * FROM trades),
cd AS (SELECT DISTINCT ON (exchange, symbol, timestamp) * FROM candles),
window_trades AS (
  SELECT q.request_id, t.* FROM resolved q JOIN tr t ON t.exchange = q.exchange AND t.symbol = q.symbol
  WHERE q.resolved AND t.timestamp >= q.start_ms AND t.timestamp < q.end_ms
),
trade_bars AS (
  SELECT request_id, 'trades' AS source, timestamp - (timestamp % 3600000) AS timestamp,
         arg_min(price, (timestamp, trade_id)) AS open, max(price) AS high, min(price) AS low,
         arg_max(price, (timestamp, trade_id)) AS close, sum(amount) AS volume
  FROM window_trades GROUP BY request_id, timestamp - (timestamp % 3600000)
),
candle_bars AS (
  SELECT q.request_id, 'candles' AS source, c.timestamp, c.open, c.high, c.low, c.close, c.volume
  FROM resolved q JOIN cd c ON c.exchange = q.exchange AND c.symbol = q.symbol
  WHERE q.resolved AND c.timestamp BETWEEN q.start_ms AND q.end_ms
    AND q.request_id NOT IN (SELECT request_id FROM window_trades)
),
bars AS (SELECT * FROM trade_bars UNION ALL SELECT * FROM candle_bars),
summary AS (
  SELECT b.request_id, q.exchange, q.symbol, q.adjusted_pair, min(b.source) AS source,
         round_even(COALESCE(sum(b.volume) FILTER (WHERE NOT isnan(b.volume)), 0) * 100, 0) / 100 AS usdt_volume,
         round_even(COALESCE(sum(b.volume * b.close) FILTER (WHERE NOT isnan(b.volume) AND NOT isnan(b.close)), 0)
                    * 100, 0) / 100 AS fiat_volume,
         round_even(COALESCE(sum(b.volume * b.close) FILTER (WHERE NOT isnan(b.volume) AND NOT isnan(b.close)), 0)
                    / nullif(COALESCE(sum(b.volume) FILTER (WHERE NOT isnan(b.volume)), 0), 0) * 10000, 0)
                    / 10000 AS vwap,
         count(*) AS trades, q.start_time AS start, q.end_time AS "end"
  FROM bars b JOIN resolved q USING (request_id)
  GROUP BY b.request_id, q.exchange, q.symbol, q.adjusted_pair, q.start_time, q.end_time
)"""

RESOLVE_PAIRS_SQL = "WITH " + _RESOLVED_CTE + r"""
SELECT request_id, exchange, symbol, adjusted_pair, resolved FROM resolved"""

TRADE_WINDOW_SCAN_SQL = "WITH " + _RESOLVED_CTE + r"""
SELECT request_id, trade_id, timestamp, price, amount, side FROM window_trades"""

TRADES_OR_CANDLES_SQL = "WITH " + _RESOLVED_CTE + r"""
SELECT request_id, source, timestamp, open, high, low, close, volume FROM bars"""

MARKET_SUMMARY_SQL = "WITH " + _RESOLVED_CTE + r"""
SELECT request_id, exchange, symbol, adjusted_pair, usdt_volume, fiat_volume, vwap, trades, start, "end"
FROM summary"""

FIAT_MARKET_BATCH_REPORT_SQL = "WITH " + _RESOLVED_CTE + r"""
SELECT request_id, exchange, symbol, adjusted_pair, source, usdt_volume, fiat_volume, vwap, trades, start, "end"
FROM summary"""

HOURLY_CANDLES_SQL = r"""
WITH tr AS (SELECT DISTINCT ON (exchange, symbol, trade_id) * FROM trades)
SELECT exchange, symbol, timestamp - (timestamp % 3600000) AS timestamp,
       arg_min(price, (timestamp, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (timestamp, trade_id)) AS close, sum(amount) AS volume, count(*) AS trades
FROM tr GROUP BY exchange, symbol, timestamp - (timestamp % 3600000)"""

RECENT_TRADES_SQL = r"""
WITH tr AS (SELECT DISTINCT ON (exchange, symbol, trade_id) * FROM trades),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY exchange, symbol ORDER BY timestamp DESC, trade_id DESC) AS position
  FROM tr
)
SELECT exchange, symbol, CAST(position AS INTEGER) AS position, trade_id, timestamp, price, amount
FROM ranked WHERE position <= 5"""

DAILY_MARKET_VWAP_SQL = r"""
WITH tr AS (SELECT DISTINCT ON (exchange, symbol, trade_id) * FROM trades)
SELECT exchange, symbol, CAST(epoch_ms(timestamp) AS DATE) AS day, sum(amount) AS volume,
       sum(price * amount) AS quote_volume, sum(price * amount) / nullif(sum(amount), 0) AS vwap,
       count(*) AS trades, arg_min(price, (timestamp, trade_id)) AS first_price,
       arg_max(price, (timestamp, trade_id)) AS last_price
FROM tr GROUP BY 1, 2, 3"""

CROSS_EXCHANGE_RATE_GAPS_SQL = r"""
WITH tr AS (SELECT DISTINCT ON (exchange, symbol, trade_id) * FROM trades WHERE """ + _PAIR_CLASS + r"""),
bars AS (
  SELECT exchange, symbol, timestamp - (timestamp % 3600000) AS timestamp,
         arg_max(price, (timestamp, trade_id)) AS close
  FROM tr GROUP BY exchange, symbol, timestamp - (timestamp % 3600000)
),
rates AS (
  SELECT exchange, timestamp,
         CASE WHEN string_split(symbol, '/')[1] IN """ + _STABLES + r""" THEN string_split(symbol, '/')[2]
              ELSE string_split(symbol, '/')[1] END AS fiat,
         CASE WHEN string_split(symbol, '/')[1] IN """ + _STABLES + r""" THEN string_split(symbol, '/')[1]
              ELSE string_split(symbol, '/')[2] END AS stablecoin,
         CASE WHEN string_split(symbol, '/')[1] IN """ + _STABLES + r""" THEN close ELSE 1.0 / nullif(close, 0) END AS rate
  FROM bars
)
SELECT fiat, stablecoin, timestamp, count(DISTINCT exchange) AS exchanges, min(rate) AS low, max(rate) AS high,
       (max(rate) - min(rate)) / nullif(min(rate), 0) AS gap
FROM rates GROUP BY fiat, stablecoin, timestamp HAVING count(DISTINCT exchange) >= 2"""

CANDLE_VOLUME_ANOMALIES_SQL = r"""
WITH cd AS (SELECT DISTINCT ON (exchange, symbol, timestamp) * FROM candles),
stats AS (
  SELECT exchange, symbol, timestamp, volume, avg(volume) OVER w AS mean, stddev_samp(volume) OVER w AS stddev,
         count(volume) OVER w AS n
  FROM cd WHERE volume IS NOT NULL
  WINDOW w AS (PARTITION BY exchange, symbol ORDER BY timestamp RANGE BETWEEN 604800000 PRECEDING AND 1 PRECEDING)
),
scored AS (
  SELECT *, CASE WHEN n >= 24 AND stddev <> 0 THEN (volume - mean) / stddev END AS z FROM stats
)
SELECT exchange, symbol, timestamp, volume, mean, stddev, z, n FROM scored WHERE z > 3"""

CANDLE_COVERAGE_REPORT_SQL = r"""
WITH cd AS (
  SELECT DISTINCT ON (exchange, symbol, timestamp) *, min(timestamp) OVER (PARTITION BY exchange, symbol) AS started FROM candles
),
rows AS (SELECT exchange, symbol, count(*) AS n FROM candles GROUP BY 1, 2),
bars AS (
  SELECT exchange, symbol, min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS bars,
         count(*) FILTER (WHERE (timestamp - started) % 3600000 = 0) AS on_hour,
         count(*) FILTER (WHERE volume IS NULL OR isnan(open) OR isnan(high) OR isnan(low) OR isnan(close)) AS unusable
  FROM cd GROUP BY 1, 2
)
SELECT b.exchange, b.symbol, b.first_ts, b.last_ts, b.bars,
       CAST(floor((b.last_ts - b.first_ts) / 3600000) + 1 - b.on_hour AS BIGINT) AS missing_hours,
       r.n - b.bars AS repeated, b.unusable
FROM bars b JOIN rows r USING (exchange, symbol)"""

STABLECOIN_SHARE_BY_FIAT_SQL = r"""
WITH tr AS (SELECT DISTINCT ON (exchange, symbol, trade_id) * FROM trades WHERE """ + _PAIR_CLASS + r"""),
v AS (
  SELECT exchange, CAST(epoch_ms(timestamp) AS DATE) AS day,
         CASE WHEN string_split(symbol, '/')[1] IN """ + _STABLES + r""" THEN string_split(symbol, '/')[2]
              ELSE string_split(symbol, '/')[1] END AS fiat,
         CASE WHEN string_split(symbol, '/')[1] IN """ + _STABLES + r""" THEN string_split(symbol, '/')[1]
              ELSE string_split(symbol, '/')[2] END AS stablecoin,
         CASE WHEN string_split(symbol, '/')[1] IN """ + _STABLES + r""" THEN amount ELSE price * amount END AS sv
  FROM tr
),
per AS (SELECT exchange, fiat, stablecoin, day, sum(sv) AS volume FROM v GROUP BY 1, 2, 3, 4)
SELECT exchange, fiat, stablecoin, day, volume,
       volume / nullif(sum(volume) OVER (PARTITION BY exchange, fiat, day), 0) AS share
FROM per"""

REQUEST_TAGS_SQL = r"""
SELECT request_id,
       replace(trim(COALESCE(tag, exchange || '_' || base || '_' || quote || '_' || strftime(start_time, '%Y-%m-%d_%H:%M')),
                    ' ' || chr(9) || chr(13) || chr(10)), ' ', '_') AS tag
FROM market_requests"""

TRADE_TIME_FIELDS_SQL = r"""
SELECT trade_id, timestamp, epoch_ms(timestamp) AS ts, strftime(epoch_ms(timestamp), '%Y-%m-%d %H:%M:%S') AS ts_text,
       timestamp - (timestamp % 3600000) AS hour_ms, epoch_ms(epoch_ms(timestamp)) AS back_ms
FROM trades"""

REQUEST_BAR_COVERAGE_SQL = "WITH " + _RESOLVED_CTE + r""",
spans AS (
  SELECT request_id, exchange, symbol,
         CAST(((end_ms - end_ms % 3600000) - (start_ms - start_ms % 3600000)) / 3600000 + 1 AS BIGINT) AS hours
  FROM resolved WHERE resolved AND end_ms >= start_ms
),
have AS (SELECT request_id, count(DISTINCT timestamp) AS n, min(source) AS source FROM bars GROUP BY request_id)
SELECT s.request_id, s.exchange, s.symbol, h.source, s.hours, COALESCE(h.n, 0) AS hours_with_bars,
       COALESCE(h.n, 0) / s.hours AS coverage
FROM spans s LEFT JOIN have h USING (request_id)"""

STABLECOIN_PEG_DEVIATION_SQL = r"""
WITH tr AS (
  SELECT DISTINCT ON (exchange, symbol, trade_id) * FROM trades WHERE """ + _PAIR_CLASS + r"""
),
cls AS (
  SELECT *, string_split(symbol, '/')[1] IN """ + _STABLES + r""" AS stable_base,
         CASE WHEN string_split(symbol, '/')[1] IN """ + _STABLES + r""" THEN string_split(symbol, '/')[2]
              ELSE string_split(symbol, '/')[1] END AS fiat,
         CASE WHEN string_split(symbol, '/')[1] IN """ + _STABLES + r""" THEN string_split(symbol, '/')[1]
              ELSE string_split(symbol, '/')[2] END AS stablecoin
  FROM tr
),
bars AS (
  SELECT exchange, stablecoin, symbol, timestamp - (timestamp % 3600000) AS hour,
         arg_max(price, (timestamp, trade_id)) AS close, bool_or(stable_base) AS stable_base,
         sum(CASE WHEN stable_base THEN amount ELSE price * amount END) AS volume
  FROM cls WHERE fiat = 'USD' GROUP BY 1, 2, 3, 4
)
SELECT exchange, stablecoin, symbol, hour AS timestamp,
       CASE WHEN stable_base THEN close ELSE 1.0 / nullif(close, 0) END AS rate,
       CASE WHEN stable_base THEN close ELSE 1.0 / nullif(close, 0) END - 1.0 AS deviation, volume
FROM bars"""

FIAT_STABLECOIN_DEMAND_SQL = r"""
WITH tr AS (SELECT DISTINCT ON (exchange, symbol, trade_id) *, string_split(symbol, '/')[1] AS b,
                   string_split(symbol, '/')[2] AS q FROM trades WHERE """ + _PAIR_CLASS + r"""),
v AS (
  SELECT CASE WHEN b IN """ + _STABLES + r""" THEN q ELSE b END AS fiat, CAST(epoch_ms(timestamp) AS DATE) AS day,
         CASE WHEN b IN """ + _STABLES + r""" THEN amount ELSE price * amount END AS sv,
         CASE WHEN side = 'buy' THEN b IN """ + _STABLES + r"""
              WHEN side = 'sell' THEN q IN """ + _STABLES + r""" END AS buys
  FROM tr
)
SELECT fiat, day, COALESCE(sum(sv) FILTER (WHERE buys AND NOT isnan(sv)), 0) AS bought,
       COALESCE(sum(sv) FILTER (WHERE NOT buys AND NOT isnan(sv)), 0) AS sold,
       COALESCE(sum(sv) FILTER (WHERE buys IS NULL AND NOT isnan(sv)), 0) AS unknown,
       COALESCE(sum(CASE WHEN buys THEN sv WHEN NOT buys THEN -sv END) FILTER (WHERE NOT isnan(sv)), 0) AS net,
       count(*) AS trades
FROM v GROUP BY fiat, day"""

MARKET_EVENT_STUDY_SQL = "WITH " + _RESOLVED_CTE + r""",
events AS (
  SELECT q.request_id, q.exchange, q.symbol, q.start_ms, q.end_ms, 2 * q.start_ms - q.end_ms AS prior_ms, b.source
  FROM resolved q JOIN (SELECT DISTINCT request_id, source FROM bars) b USING (request_id)
  WHERE q.end_ms > q.start_ms
),
prior_bars AS (
  SELECT e.request_id, arg_max(t.price, (t.timestamp, t.trade_id)) AS close, sum(t.amount) AS volume
  FROM events e JOIN tr t ON t.exchange = e.exchange AND t.symbol = e.symbol
  WHERE e.source = 'trades' AND t.timestamp >= e.prior_ms AND t.timestamp < e.start_ms
  GROUP BY e.request_id, t.timestamp - t.timestamp % 3600000
  UNION ALL
  SELECT e.request_id, c.close, c.volume FROM events e JOIN cd c ON c.exchange = e.exchange AND c.symbol = e.symbol
  WHERE e.source = 'candles' AND c.timestamp >= e.prior_ms AND c.timestamp < e.start_ms
),
sides AS (
  SELECT request_id, false AS prior, close, volume FROM bars
  UNION ALL SELECT request_id, true, close, volume FROM prior_bars
),
totals AS (
  SELECT request_id, prior, COALESCE(sum(volume) FILTER (WHERE NOT isnan(volume)), 0) AS volume,
         COALESCE(sum(volume * close) FILTER (WHERE NOT isnan(volume) AND NOT isnan(close)), 0) AS quote
  FROM sides GROUP BY request_id, prior
),
rates AS (SELECT request_id, prior, volume, quote / nullif(volume, 0) AS vwap FROM totals),
tags AS (""" + REQUEST_TAGS_SQL + r""")
SELECT e.request_id, g.tag, e.exchange, e.symbol, e.source, a.volume, p.volume AS prior_volume,
       a.volume / nullif(p.volume, 0) - 1 AS volume_change, a.vwap, p.vwap AS prior_vwap,
       a.vwap / nullif(p.vwap, 0) - 1 AS vwap_change
FROM events e JOIN tags g USING (request_id) JOIN rates a ON a.request_id = e.request_id AND NOT a.prior
LEFT JOIN rates p ON p.request_id = e.request_id AND p.prior"""

# Jobs runnable by name from the command line, each taking (spark, tables folder).
IMPLIED_FX_RATES_SQL = r"""
WITH t AS (
  SELECT DISTINCT ON (exchange, symbol, trade_id) *, string_split(symbol, '/')[1] AS b, string_split(symbol, '/')[2] AS q
  FROM trades WHERE """ + _PAIR_CLASS + r"""
),
d AS (
  SELECT CASE WHEN b IN """ + _FIATS + r""" THEN b ELSE q END AS fiat, CAST(epoch_ms(timestamp) AS DATE) AS day,
         sum(CASE WHEN b IN """ + _FIATS + r""" THEN amount ELSE price * amount END) AS fiat_amount,
         sum(CASE WHEN b IN """ + _FIATS + r""" THEN price * amount ELSE amount END) AS volume, count(*) AS trades
  FROM t WHERE price > 0 AND amount > 0 AND NOT isnan(price) AND NOT isnan(amount) GROUP BY 1, 2
)
SELECT d.fiat, d.day, d.fiat_amount / d.volume AS coin_price, d.fiat_amount / d.volume / (u.fiat_amount / u.volume) AS usd_rate,
       d.volume, d.trades
FROM d LEFT JOIN d u ON u.day = d.day AND u.fiat = 'USD'"""

TRADE_REFETCH_PLAN_SQL = r"""
WITH t AS (SELECT DISTINCT exchange, symbol, trade_id, timestamp, amount FROM trades),
c AS (SELECT DISTINCT ON (exchange, symbol, timestamp) * FROM candles SEMI JOIN trades USING (exchange, symbol)),
s AS (
  SELECT c.exchange, c.symbol, c.timestamp, any_value(c.volume) AS volume, coalesce(sum(t.amount), 0) AS traded
  FROM c LEFT JOIN t ON t.exchange = c.exchange AND t.symbol = c.symbol AND t.timestamp >= c.timestamp AND t.timestamp < c.timestamp + 3600000
  GROUP BY 1, 2, 3
),
n AS (
  SELECT *, timestamp - 3600000 * row_number() OVER (PARTITION BY exchange, symbol, timestamp % 3600000 ORDER BY timestamp) AS run
  FROM s WHERE volume IS NOT NULL AND NOT isnan(volume) AND traded < volume * 0.99
)
SELECT exchange, symbol, min(timestamp) AS start_ms, max(timestamp) + 3600000 AS end_ms, count(*) AS hours, sum(volume - traded) AS missing_volume
FROM n GROUP BY exchange, symbol, run"""

JOBS = (
    "implied_fx_rates",
    "trade_refetch_plan",
    "fiat_pair_listing",
    "resolve_pairs",
    "trade_window_scan",
    "hourly_candles",
    "trades_or_candles",
    "market_summary",
    "market_summary_by_totals",
    "fiat_market_report",
    "fiat_market_batch_report",
    "recent_trades",
    "candle_export",
    "daily_market_vwap",
    "cross_exchange_rate_gaps",
    "stablecoin_peg_deviation",
    "candle_volume_anomalies",
    "candle_coverage_report",
    "stablecoin_share_by_fiat",
    "trade_size_quantiles",
    "request_tags",
    "trade_time_fields",
    "request_bar_coverage",
    "fiat_stablecoin_demand",
    "market_event_study",
)
