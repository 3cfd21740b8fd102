"""Fiat/stablecoin markets: pair discovery, request resolution, bars, summaries and market reports.

Trades and candles are fact tables keyed by market; one market per exchange is much busier than
the rest. Requests select time ranges of a market. Matching a request to its trades is a range
join. Each request is covered by a handful of equal stretches of time, whose width is a power of two hours
that suits its length; a trade meets requests on one key for each width that its market's requests use. So the
join is an equi-join, and a request takes a few rows whether it spans an hour or is open until the year 9999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import (
    HOUR_MS, floor_to, ms_to_timestamp, nan_to_null, round_half_even, sum_usable, usable,
    wall_clock_to_ms,
)
from ledgerline.operators.common import dedup, top_k

# Fiat currencies and stablecoins recognised in market symbols.
FIATS = ("USD", "EUR", "RUB", "TRY", "JPY", "GBP", "AUD", "CAD", "CHF", "ZAR", "MXN", "SGD", "HKD")
STABLECOINS = ("USDT", "USDC", "BUSD", "TUSD", "DAI", "GUSD", "USDP")
TRADE_KEY = ("exchange", "symbol", "trade_id")
CANDLE_KEY = ("exchange", "symbol", "timestamp")
BAR_COLUMNS = ("open", "high", "low", "close", "volume")
# Least stretches of time that a long requested period is cut into, so that a busy market is spread over tasks.
STRETCHES = 4


def symbol_parts(symbol: Column) -> tuple[Column, Column, Column]:
    """Whether the symbol has exactly one '/', and the base and quote around it."""
    parts = F.split(symbol, "/", -1)
    return F.size(parts) == 2, F.get(parts, 0), F.get(parts, 1)


def classify_pair(df: DataFrame, symbol: str = "symbol") -> DataFrame:
    """Keep fiat/stablecoin symbols and add ``base``, ``quote``, ``fiat``, ``stablecoin`` and
    ``stable_base`` (true when the base is the stablecoin)."""
    one_slash, base, quote = symbol_parts(F.col(symbol))
    fiat_stable = base.isin(*FIATS) & quote.isin(*STABLECOINS)
    stable_fiat = base.isin(*STABLECOINS) & quote.isin(*FIATS)
    return (df.where(one_slash & (fiat_stable | stable_fiat))
            .withColumn("base", base).withColumn("quote", quote)
            .withColumn("stable_base", F.col("base").isin(*STABLECOINS))
            .withColumn("fiat", F.when(F.col("stable_base"), F.col("quote")).otherwise(F.col("base")))
            .withColumn("stablecoin", F.when(F.col("stable_base"), F.col("base")).otherwise(F.col("quote"))))


def fiat_pairs(markets: DataFrame, exchange: str | None = None, fiat_hint: str | None = None,
               stable_hint: str | None = None) -> DataFrame:
    """Each exchange's fiat/stablecoin markets, optionally narrowed by hints that must equal the
    base or the quote after upper-casing. Activity flag and market type are ignored."""
    m = markets if exchange is None else markets.where(F.col("exchange") == F.lit(exchange))
    pairs = classify_pair(m.select("exchange", "symbol"))
    for hint in (fiat_hint, stable_hint):
        if hint is not None:
            h = F.upper(F.lit(hint))
            pairs = pairs.where((F.col("base") == h) | (F.col("quote") == h))
    return pairs.select("exchange", "symbol", "base", "quote").dropDuplicates(["exchange", "symbol"])


def listed_symbols(markets: DataFrame) -> DataFrame:
    """Distinct (exchange, symbol) pairs of the catalogue."""
    return markets.select("exchange", "symbol").dropDuplicates(["exchange", "symbol"])


def resolve_requests(requests: DataFrame, markets: DataFrame) -> DataFrame:
    """Add ``symbol`` ('A/B' if listed on the request's exchange, else 'B/A', else NULL) with
    A and B the upper-cased, untrimmed currencies; ``adjusted_pair`` and ``resolved``."""
    listed = listed_symbols(markets)
    a, b = F.upper("base"), F.upper("quote")
    r = requests.withColumn("_ab", F.concat(a, F.lit("/"), b)).withColumn("_ba", F.concat(b, F.lit("/"), a))
    fwd = listed.select(F.col("exchange").alias("_e1"), F.col("symbol").alias("_s1"))
    rev = listed.select(F.col("exchange").alias("_e2"), F.col("symbol").alias("_s2"))
    j = (r.join(fwd, (F.col("exchange") == F.col("_e1")) & (F.col("_ab") == F.col("_s1")), "left")
         .join(rev, (F.col("exchange") == F.col("_e2")) & (F.col("_ba") == F.col("_s2")), "left"))
    sym = F.coalesce("_s1", "_s2")
    out = j.withColumn("symbol", sym).withColumn("adjusted_pair", sym) \
        .withColumn("resolved", F.col("symbol").isNotNull())
    return out.drop("_ab", "_ba", "_e1", "_s1", "_e2", "_s2")


def with_request_ms(resolved: DataFrame) -> DataFrame:
    """Add ``start_ms`` and ``end_ms``, the request's wall-clock times read as UTC epoch ms."""
    return (resolved.withColumn("start_ms", wall_clock_to_ms("start_time"))
            .withColumn("end_ms", wall_clock_to_ms("end_time")))


def _covered(periods: DataFrame) -> DataFrame:
    """Add ``_level``: stretches of 2^level hours. Long periods take at least ``STRETCHES`` and at most twice as many and one."""
    hours = (F.col("last_ms") - F.col("start_ms")) / F.lit(HOUR_MS)
    return periods.withColumn("_level", F.floor(F.log2(F.greatest(hours / F.lit(STRETCHES), F.lit(1.0)))))


def _stretch(ms: Column) -> Column:
    """Number of the stretch of the row's ``_level`` that holds a time."""
    return F.floor(ms / (F.lit(HOUR_MS) * F.pow(F.lit(2.0), F.col("_level"))))


def dedup_trades(trades: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (exchange, symbol, trade_id) with the given columns; copies are identical."""
    return dedup(trades, TRADE_KEY, columns)


def dedup_candles(candles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (exchange, symbol, timestamp) with the given columns; repeated bars are identical."""
    return dedup(candles, CANDLE_KEY, columns)


def in_periods(periods: DataFrame, facts: DataFrame, key: tuple[str, ...], columns: list[str]) -> DataFrame:
    """Fact rows of each period's market with start_ms <= timestamp <= last_ms, each once per period.

    Facts first meet one row for each requested market, which drops those of other markets and times before
    copies are removed, and names the widths that the market's periods use.
    """
    covered = _covered(periods)
    # One bit for each level: the levels of a market fit into one number.
    asked = covered.groupBy("exchange", "symbol").agg(
        F.min("start_ms").alias("_first"), F.max("last_ms").alias("_last"),
        F.bit_or(F.pow(F.lit(2.0), F.col("_level")).cast("bigint")).alias("_levels"))
    wanted = facts.join(asked, ["exchange", "symbol"]).where(F.col("timestamp").between(F.col("_first"), F.col("_last")))
    used = F.filter(F.sequence(F.lit(0), F.lit(62)), lambda level: F.getbit("_levels", level) == 1)
    rows = (dedup(wanted, key, ["_levels", "timestamp", *columns]).withColumn("_level", F.explode(used))
            .withColumn("_stretch", _stretch(F.col("timestamp"))).drop("_levels"))
    stretches = covered.withColumn("_stretch", F.explode(F.sequence(_stretch(F.col("start_ms")), _stretch(F.col("last_ms")))))
    return rows.join(stretches, ["exchange", "symbol", "_level", "_stretch"]).where(
        F.col("timestamp").between(F.col("start_ms"), F.col("last_ms")))


def trade_window(resolved: DataFrame, trades: DataFrame) -> DataFrame:
    """Trades of each resolved request's market with start_ms <= timestamp < end_ms, each once."""
    req = with_request_ms(resolved.where("resolved")).where(F.col("end_ms") > F.col("start_ms"))
    periods = req.select("request_id", "exchange", "symbol", "start_ms", (F.col("end_ms") - 1).alias("last_ms"))
    return in_periods(periods, trades, TRADE_KEY, ["price", "amount", "side"]).select(
        "request_id", "exchange", "symbol", "trade_id", "timestamp", "price", "amount", "side")


def _bar_aggregates() -> list[Column]:
    order = F.struct("timestamp", "trade_id")
    return [F.min_by("price", order).alias("open"), F.max("price").alias("high"),
            F.min("price").alias("low"), F.max_by("price", order).alias("close"),
            F.sum("amount").alias("volume"), F.count(F.lit(1)).alias("trades")]


def hourly_candles(trades: DataFrame) -> DataFrame:
    """Hourly OHLCV bars per market from deduplicated trades; open and close by (timestamp, trade_id)."""
    t = dedup_trades(trades, ["timestamp", "price", "amount"])
    return (t.groupBy("exchange", "symbol", floor_to("timestamp", HOUR_MS).alias("hour"))
            .agg(*_bar_aggregates())
            .select("exchange", "symbol", F.col("hour").alias("timestamp"), *BAR_COLUMNS, "trades"))


def trades_or_candles(resolved: DataFrame, trades: DataFrame, candles: DataFrame) -> DataFrame:
    """Per request: hourly bars from its trades in range if it has any, else its stored candles with
    start_ms <= timestamp <= end_ms (each bar once, missing values kept)."""
    tw = trade_window(resolved, trades)
    trade_bars = (tw.groupBy("request_id", floor_to("timestamp", HOUR_MS).alias("hour"))
                  .agg(*_bar_aggregates())
                  .select("request_id", F.lit("trades").alias("source"), F.col("hour").alias("timestamp"),
                          *BAR_COLUMNS))
    with_trades = tw.select("request_id").distinct()
    req = (with_request_ms(resolved.where("resolved")).where(F.col("end_ms") >= F.col("start_ms"))
           .join(with_trades, "request_id", "left_anti"))
    periods = req.select("request_id", "exchange", "symbol", "start_ms", F.col("end_ms").alias("last_ms"))
    candle_bars = in_periods(periods, candles, CANDLE_KEY, list(BAR_COLUMNS)).select(
        "request_id", F.lit("candles").alias("source"), "timestamp", *BAR_COLUMNS)
    return trade_bars.unionByName(candle_bars)


def period_changes(resolved: DataFrame, trades: DataFrame, candles: DataFrame) -> DataFrame:
    """Volume and VWAP of each request's period beside the equally long period right before it.

    Both periods are read in one pass over trades and one over candles. Bars come from the trades if the
    request's own period has any, else from its stored candles, and the prior period uses the same source.
    A candle at the request's start belongs to the request only. Requests without bars are left out.
    """
    req = with_request_ms(resolved.where("resolved")).where(F.col("end_ms") > F.col("start_ms"))
    periods = req.select("request_id", "exchange", "symbol", F.col("start_ms").alias("event_ms"), "end_ms",
                         (2 * F.col("start_ms") - F.col("end_ms")).alias("start_ms"))
    prior = F.col("timestamp") < F.col("event_ms")
    traded = in_periods(periods.withColumn("last_ms", F.col("end_ms") - 1), trades, TRADE_KEY, ["price", "amount"])
    trade_bars = (traded.groupBy("request_id", prior.alias("prior"), floor_to("timestamp", HOUR_MS).alias("hour"))
                  .agg(*_bar_aggregates()))
    candle_bars = in_periods(periods.withColumn("last_ms", F.col("end_ms")), candles, CANDLE_KEY,
                             ["close", "volume"]).withColumn("prior", prior)

    def totals(bars: DataFrame, source: str) -> DataFrame:
        both = usable("volume") & usable("close")
        measures = []
        for name, side in (("", ~F.col("prior")), ("prior_", F.col("prior"))):
            volume = F.sum(F.when(side, F.coalesce(nan_to_null("volume"), F.lit(0.0))))
            quote = F.sum(F.when(side & both, F.col("volume") * F.col("close")).when(side, F.lit(0.0)))
            measures += [volume.alias(f"{name}volume"),
                         F.try_divide(quote, F.nullif(volume, F.lit(0.0))).alias(f"{name}vwap")]
        # The volume is NULL only where the period has no bars.
        return bars.groupBy("request_id").agg(*measures).where(F.col("volume").isNotNull()).select(
            "request_id", F.struct(F.lit(source).alias("source"), "volume", "prior_volume", "vwap",
                                   "prior_vwap").alias(source))

    found = totals(trade_bars, "trades").join(totals(candle_bars, "candles"), "request_id", "full").select(
        "request_id", F.coalesce("trades", "candles").alias("_t")).select("request_id", "_t.*")

    def change(name: str) -> Column:
        return F.try_divide(F.col(name), F.nullif(F.col(f"prior_{name}"), F.lit(0.0))) - 1

    return req.select("request_id", "exchange", "symbol").join(found, "request_id").select(
        "request_id", "exchange", "symbol", "source", "volume", "prior_volume", change("volume").alias("volume_change"),
        "vwap", "prior_vwap", change("vwap").alias("vwap_change"))


def summarize_bars(bars: DataFrame) -> DataFrame:
    """Per request: base volume, quote volume and close-weighted VWAP, rounded half to even.

    ``usdt_volume`` and ``fiat_volume`` keep their names even when the base is the fiat.
    """
    vol = nan_to_null("volume")
    both = usable("volume") & usable("close")
    agg = bars.groupBy("request_id").agg(
        F.coalesce(F.sum(vol), F.lit(0.0)).alias("_v"),
        F.coalesce(F.sum(F.when(both, F.col("volume") * F.col("close"))), F.lit(0.0)).alias("_q"),
        F.count(F.lit(1)).alias("trades"),
        F.first("source").alias("source"))
    return agg.select(
        "request_id", "source",
        round_half_even(F.col("_v"), 2).alias("usdt_volume"),
        round_half_even(F.col("_q"), 2).alias("fiat_volume"),
        round_half_even(F.try_divide(F.col("_q"), F.nullif(F.col("_v"), F.lit(0.0))), 4).alias("vwap"),
        "trades")


def bar_coverage(resolved: DataFrame, bars: DataFrame) -> DataFrame:
    """Per resolved request with a valid range: hours its range spans, hours with a bar, and the share.

    Hours are counted on the hour grid from the hour holding start_ms to the hour holding end_ms.
    """
    req = with_request_ms(resolved.where("resolved")).where(F.col("end_ms") >= F.col("start_ms"))
    spans = req.select("request_id", "exchange", "symbol",
                       ((floor_to("end_ms", HOUR_MS) - floor_to("start_ms", HOUR_MS)) / F.lit(HOUR_MS) + 1)
                       .cast("bigint").alias("hours"))
    have = bars.groupBy("request_id").agg(F.count_distinct("timestamp").alias("hours_with_bars"),
                                          F.first("source").alias("source"))
    return (spans.join(have, "request_id", "left")
            .select("request_id", "exchange", "symbol", "source", "hours",
                    F.coalesce("hours_with_bars", F.lit(0)).cast("bigint").alias("hours_with_bars"),
                    (F.coalesce("hours_with_bars", F.lit(0)) / F.col("hours")).alias("coverage")))


def market_summary(resolved: DataFrame, bars: DataFrame) -> DataFrame:
    """Summaries of the requests with at least one bar, with the request's identity and UTC times."""
    s = summarize_bars(bars)
    r = resolved.select("request_id", "exchange", "symbol", "adjusted_pair",
                        F.col("start_time").cast("timestamp").alias("start"),
                        F.col("end_time").cast("timestamp").alias("end"))
    return s.join(r, "request_id").select(
        "request_id", "exchange", "symbol", "adjusted_pair", "source", "usdt_volume", "fiat_volume", "vwap",
        "trades", "start", "end")


def tagged_bars(bars: DataFrame, summary: DataFrame, tags: DataFrame) -> DataFrame:
    """Bars with their request's summary and tag, in the 13-column market table layout."""
    s = summary.select("request_id", "vwap", "exchange", "symbol", "adjusted_pair", "usdt_volume", "fiat_volume")
    return (bars.join(s, "request_id").join(tags, "request_id")
            .select(ms_to_timestamp("timestamp").alias("date"), *BAR_COLUMNS, "vwap", "exchange", "symbol",
                    "adjusted_pair", "label", "usdt_volume", "fiat_volume", "request_id"))


def normalize_candle_time(candles: DataFrame, for_table: bool = False) -> DataFrame:
    """Give candles a ``date`` instant from whichever time column they carry.

    ``date`` is used when present, else ``timestamp``, else ``datetime``. Numeric values are epoch
    milliseconds; text is parsed leniently, and text that is not a time becomes NULL. For a table
    load, the other time columns are dropped.
    """
    kinds = dict(candles.dtypes)
    source = next((c for c in ("date", "timestamp", "datetime") if c in kinds), None)
    if source is None:
        return candles.withColumn("date", F.lit(None).cast("timestamp"))
    kind = kinds[source]
    if kind in ("bigint", "int", "double", "float", "smallint") or kind.startswith("decimal"):
        date = ms_to_timestamp(F.col(source).try_cast("bigint"))
    elif kind == "string":
        date = F.try_to_timestamp(F.col(source))
    else:
        date = F.col(source).cast("timestamp")
    out = candles.withColumn("date", date)
    if for_table:
        out = out.drop(*[c for c in ("timestamp", "datetime", "Date_UTC_Time") if c in out.columns])
    return out


def merge_bars(earlier: DataFrame, fetched: DataFrame) -> DataFrame:
    """One bar per market and instant from two sources, whose times may come in different forms.

    Where both hold a bar, the fetched one counts, since an earlier export may have caught an unfinished
    hour. Bars whose time cannot be read have no place in a history and are left out.
    """
    key = ["exchange", "symbol", "date"]
    sides = [normalize_candle_time(bars, for_table=True).select(*key, *BAR_COLUMNS, F.lit(rank).alias("_rank"))
             for rank, bars in enumerate((earlier, fetched))]
    both = sides[0].unionByName(sides[1]).where(F.col("date").isNotNull())
    return both.groupBy(*key).agg(F.max_by(F.struct(*BAR_COLUMNS), "_rank").alias("_bar")).select(*key, "_bar.*")


def recent_trades(trades: DataFrame, k: int = 5) -> DataFrame:
    """The k latest trades of every market by (timestamp, trade_id) descending."""
    t = dedup_trades(trades, ["timestamp", "price", "amount"])
    ranked = top_k(t, ["exchange", "symbol"], [F.col("timestamp").desc(), F.col("trade_id").desc()], k,
                   rank_col="position", salt_on=F.col("trade_id"))
    return ranked.select("exchange", "symbol", F.col("position").cast("int"), "trade_id", "timestamp", "price",
                         "amount")


def daily_market_vwap(trades: DataFrame) -> DataFrame:
    """Per market and UTC day: volume, quote volume, VWAP, trade count, first and last price."""
    t = dedup_trades(trades, ["timestamp", "price", "amount"])
    order = F.struct("timestamp", "trade_id")
    agg = t.groupBy("exchange", "symbol", F.to_date(ms_to_timestamp("timestamp")).alias("day")).agg(
        F.sum("amount").alias("volume"), F.sum(F.col("price") * F.col("amount")).alias("quote_volume"),
        F.count(F.lit(1)).alias("trades"), F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("last_price"))
    return agg.select("exchange", "symbol", "day", "volume", "quote_volume",
                      F.try_divide("quote_volume", F.nullif(F.col("volume"), F.lit(0.0))).alias("vwap"),
                      "trades", "first_price", "last_price")


def cross_exchange_rate_gaps(trades: DataFrame) -> DataFrame:
    """Hourly spread between exchanges of the fiat price of a stablecoin, both orientations on one
    scale (fiat units per stablecoin unit)."""
    bars = classify_pair(hourly_candles(classify_pair(trades).select(*trades.columns)))
    # A zero close has no inverse; it gives a NULL rate instead of failing the job.
    rate = F.when(F.col("stable_base"), F.col("close")).otherwise(F.try_divide(F.lit(1.0), F.col("close")))
    agg = bars.groupBy("fiat", "stablecoin", "timestamp").agg(
        F.count_distinct("exchange").alias("exchanges"), F.min(rate).alias("low"), F.max(rate).alias("high"))
    return agg.where(F.col("exchanges") >= 2).select(
        "fiat", "stablecoin", "timestamp", "exchanges", "low", "high",
        F.try_divide(F.col("high") - F.col("low"), F.col("low")).alias("gap"))


def peg_deviation(trades: DataFrame, parity_fiat: str = "USD") -> DataFrame:
    """Hourly deviation from parity of each stablecoin's price in ``parity_fiat``, per exchange.

    Bars come from trades of stablecoin/fiat symbols in either orientation; ``rate`` is fiat units
    per stablecoin unit from the hour's close, ``deviation`` is rate minus one, and ``volume`` is the
    hour's traded stablecoin amount.
    """
    pairs = classify_pair(dedup_trades(trades, ["timestamp", "price", "amount"])).where(
        F.col("fiat") == F.lit(parity_fiat))
    stable_amount = F.when(F.col("stable_base"), F.col("amount")).otherwise(F.col("price") * F.col("amount"))
    order = F.struct("timestamp", "trade_id")
    bars = pairs.groupBy("exchange", "stablecoin", "symbol", floor_to("timestamp", HOUR_MS).alias("hour")).agg(
        F.max_by("price", order).alias("close"), F.first("stable_base").alias("stable_base"),
        F.sum(stable_amount).alias("volume"))
    rate = F.when(F.col("stable_base"), F.col("close")).otherwise(F.try_divide(F.lit(1.0), F.col("close")))
    return bars.select("exchange", "stablecoin", "symbol", F.col("hour").alias("timestamp"), rate.alias("rate"),
                       (rate - F.lit(1.0)).alias("deviation"), "volume")


def candle_volume_anomalies(candles: DataFrame, hours: int = 168, min_n: int = 24,
                            threshold: float = 3.0) -> DataFrame:
    """Candles whose volume is more than ``threshold`` standard deviations above the market's
    trailing week. Each market's bars are hourly, so its window is calendar-bounded."""
    c = dedup_candles(candles)
    w = (Window.partitionBy("exchange", "symbol").orderBy("timestamp")
         .rangeBetween(-hours * HOUR_MS, -1))
    stats = c.where(F.col("volume").isNotNull()).select(
        "exchange", "symbol", "timestamp", "volume",
        F.avg("volume").over(w).alias("mean"), F.stddev_samp("volume").over(w).alias("stddev"),
        F.count("volume").over(w).alias("n"))
    z = F.when((F.col("n") >= min_n) & (F.col("stddev") != 0), (F.col("volume") - F.col("mean")) / F.col("stddev"))
    return stats.withColumn("z", z).where(F.col("z") > threshold).select(
        "exchange", "symbol", "timestamp", "volume", "mean", "stddev", "z", "n")


def candle_coverage(candles: DataFrame) -> DataFrame:
    """Per market: span of bars, missing hours inside it, repeated rows and unusable bars."""
    rows = candles.groupBy("exchange", "symbol").agg(F.count(F.lit(1)).alias("_rows"))
    bad = (F.col("volume").isNull() | F.isnan("open") | F.isnan("high") | F.isnan("low") | F.isnan("close"))
    # Hours count from a market's first bar; bars that lie between them fill none, so bars are first summed by offset.
    by_offset = dedup_candles(candles).groupBy("exchange", "symbol", F.pmod("timestamp", F.lit(HOUR_MS)).alias("_offset")).agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.count_if(bad).alias("_bad"))
    bars = by_offset.groupBy("exchange", "symbol").agg(
        F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"), F.sum("_n").alias("bars"),
        F.sum("_bad").alias("unusable"), F.min_by("_n", "_first").alias("_hours"))
    steps = F.floor((F.col("last_ts") - F.col("first_ts")) / F.lit(HOUR_MS)) + 1
    return bars.join(rows, ["exchange", "symbol"]).select(
        "exchange", "symbol", "first_ts", "last_ts", "bars",
        (steps - F.col("_hours")).cast("bigint").alias("missing_hours"),
        (F.col("_rows") - F.col("bars")).alias("repeated"), "unusable")


def stablecoin_trades(trades: DataFrame) -> DataFrame:
    """Trades of fiat/stablecoin symbols, each once, with their UTC ``day`` and stablecoin ``volume``."""
    t = classify_pair(dedup_trades(trades, ["timestamp", "price", "amount", "side"]))
    volume = F.when(F.col("stable_base"), F.col("amount")).otherwise(F.col("price") * F.col("amount"))
    return t.withColumn("day", F.to_date(ms_to_timestamp("timestamp"))).withColumn("volume", volume)


def stablecoin_share(trades: DataFrame) -> DataFrame:
    """Daily share of each stablecoin in the volume traded against each fiat, per exchange."""
    per = stablecoin_trades(trades).groupBy("exchange", "fiat", "stablecoin", "day").agg(
        F.sum("volume").alias("volume"))
    total = F.sum("volume").over(Window.partitionBy("exchange", "fiat", "day"))
    return per.withColumn("share", F.try_divide(F.col("volume"), total))


def fiat_stablecoin_demand(trades: DataFrame) -> DataFrame:
    """Per fiat and UTC day: stablecoin bought and sold with it, and the net amount bought.

    ``side`` says what happened to the base, so a sale of the base buys the stablecoin where that is the
    quote. Volume of trades without a known side is kept apart.
    """
    t = stablecoin_trades(trades)
    known = F.coalesce(F.col("side").isin("buy", "sell"), F.lit(False))
    buys = (F.col("side") == F.lit("buy")) == F.col("stable_base")
    return t.groupBy("fiat", "day").agg(
        sum_usable(F.when(known & buys, F.col("volume"))).alias("bought"),
        sum_usable(F.when(known & ~buys, F.col("volume"))).alias("sold"),
        sum_usable(F.when(~known, F.col("volume"))).alias("unknown"),
        F.count(F.lit(1)).alias("trades")).select(
        "fiat", "day", "bought", "sold", "unknown", (F.col("bought") - F.col("sold")).alias("net"), "trades")


def trade_size_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of trade size per market and UTC day."""
    t = dedup_trades(trades, ["timestamp", "amount"])
    q = F.percentile_approx("amount", [0.5, 0.99], accuracy)
    return (t.groupBy("exchange", "symbol", F.to_date(ms_to_timestamp("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("exchange", "symbol", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")))


def trade_time_fields(trades: DataFrame) -> DataFrame:
    """Epoch-ms trade times as UTC instants, text and hour buckets, and back to epoch ms."""
    ts = ms_to_timestamp("timestamp")
    return trades.select("trade_id", "timestamp", ts.alias("ts"),
                         F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("ts_text"),
                         floor_to("timestamp", HOUR_MS).alias("hour_ms"),
                         F.unix_millis(ts).alias("back_ms"))


def implied_fx_rates(trades: DataFrame) -> DataFrame:
    """Per fiat and UTC day: its price of a stablecoin, and from that its rate to the US dollar.

    Trades count by their amounts on either side, so the listed orientation doesn't matter. ``usd_rate`` is NULL on
    days on which no stablecoin was traded against the dollar.
    """
    real = F.lit(True)
    for c in ("price", "amount"):
        real = real & usable(c) & (F.col(c) > 0)
    fiat_amount = F.when(F.col("stable_base"), F.col("price") * F.col("amount")).otherwise(F.col("amount"))
    daily = stablecoin_trades(trades.where(real)).groupBy("fiat", "day").agg(
        F.sum(fiat_amount).alias("_fiat"), F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("trades"))
    priced = daily.withColumn("coin_price", F.try_divide("_fiat", "volume"))
    dollar = priced.where(F.col("fiat") == F.lit("USD")).select("day", F.col("coin_price").alias("_usd"))
    return priced.join(dollar, "day", "left").select(
        "fiat", "day", "coin_price", F.try_divide("coin_price", "_usd").alias("usd_rate"), "volume", "trades")


def trade_shortfalls(trades: DataFrame, candles: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Periods in which a market's trades fall short of its stored bars, to be fetched again.

    A bar is short if its volume, less the tolerance, exceeds the traded amount of the hour from its time on. Bars an
    hour apart that are all short form a period. Trades are summed by hours that begin as the market's bars do,
    so they meet bars on equal keys and a busy hour is one row.
    """
    market = ["exchange", "symbol"]
    offset = F.pmod("timestamp", F.lit(HOUR_MS))
    bars = dedup_candles(candles, ["volume"]).withColumn("_offset", offset)
    starts = candles.select(*market, offset.alias("_offset")).distinct()
    start = F.col("timestamp") - F.pmod(F.col("timestamp") - F.col("_offset"), F.lit(HOUR_MS))
    once = dedup_trades(trades, ["timestamp", "amount"])
    traded = (once.join(starts, market).groupBy(*market, start.alias("timestamp")).agg(sum_usable("amount").alias("_traded")))
    both = bars.join(trades.select(*market).distinct(), market, "left_semi").join(traded, [*market, "timestamp"], "left")
    amount = F.coalesce("_traded", F.lit(0.0))
    short = both.where(usable("volume") & (amount < F.col("volume") * F.lit(1.0 - tolerance)))
    # Consecutive hours share the difference between their time and their number.
    number = F.row_number().over(Window.partitionBy(*market, "_offset").orderBy("timestamp")).cast("bigint")
    return (short.withColumn("_run", F.col("timestamp") - number * F.lit(HOUR_MS))
            .groupBy(*market, "_run").agg(
                F.min("timestamp").alias("start_ms"), (F.max("timestamp") + F.lit(HOUR_MS)).alias("end_ms"),
                F.count(F.lit(1)).alias("hours"), F.sum(F.col("volume") - amount).alias("missing_volume")).drop("_run"))
