"""Market summaries from running totals, for long and overlapping periods.

A period's whole hours are the difference of two running totals, however many there are; only the trades or bars
of its first and last part of an hour are read for the period itself. The totals are decimals, so that a
difference is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import floor_to, round_half_even, usable
from ledgerline.operators import markets as M

#: Type of the totals, with ten places after the point.
EXACT = "decimal(38,10)"
MARKET = ("exchange", "symbol")
SUMS = ("volume", "quote", "bars")


def _sums() -> list[Column]:
    """Volume, volume times close, and number of a group's bars; missing and NaN values add nothing."""
    quote = F.when(usable("volume") & usable("close"), F.col("volume") * F.col("close"))
    return [F.coalesce(F.sum(value.cast(EXACT)), F.lit(0)).cast(EXACT).alias(name)
            for name, value in (("volume", F.when(usable("volume"), F.col("volume"))), ("quote", quote))] + [
        F.count(F.lit(1)).alias("bars")]


def _hour(ms: str) -> Column:
    return F.floor(F.col(ms) / F.lit(M.HOUR_MS))


def totals_before(bars: DataFrame, hours: DataFrame) -> DataFrame:
    """Running totals of each market's ``bars`` before the asked ``hours`` (``exchange``, ``symbol``, ``hour``).

    An hour is asked once, however many periods begin or end there, so the rows of a market are bounded by its hours.
    """
    asked = hours.distinct().select("*", *[F.lit(0).cast("bigint" if s == "bars" else EXACT).alias(s) for s in SUMS], F.lit(True).alias("asked"))
    held = bars.groupBy(*MARKET, _hour("timestamp").alias("hour")).agg(*_sums()).withColumn("asked", F.lit(False))
    earlier = Window.partitionBy(*MARKET).orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    return held.unionByName(asked).select(*MARKET, "hour", "asked", *[
        F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(s) for s in SUMS]).where("asked").drop("asked")


def period_totals(periods: DataFrame, bars: DataFrame, edge_bars) -> DataFrame:
    """Volume, quote volume and number of bars of each period that has any.

    ``periods`` has ``request_id``, the market, ``start_ms`` and ``last_ms``. ``edge_bars`` gives the bars of periods
    shorter than an hour, by ``request_id``.
    """
    first, after = F.ceil(F.col("start_ms") / F.lit(M.HOUR_MS)), F.floor((F.col("last_ms") + 1) / F.lit(M.HOUR_MS))
    parted = periods.withColumns({"first": first, "after": after})
    whole = parted.where("first < after")
    begun, ended = F.col("first") * F.lit(M.HOUR_MS), F.col("after") * F.lit(M.HOUR_MS)

    def edge(start: Column, last: Column) -> Column:
        return F.struct(start.alias("start_ms"), last.alias("last_ms"))

    both = F.array(edge(F.col("start_ms"), begun - 1), edge(ended, F.col("last_ms")))
    inside = F.array(edge(F.col("start_ms"), F.col("last_ms")))
    edges = parted.select("request_id", *MARKET, F.inline(F.when(F.col("first") > F.col("after"), inside).otherwise(both))) \
        .where("start_ms <= last_ms")

    totals = totals_before(bars, whole.select(*MARKET, F.explode(F.array("first", "after")).alias("hour")))

    def at(bound: str, sign: int) -> DataFrame:
        """The totals at one end of each period's whole hours."""
        return whole.select("request_id", *MARKET, F.col(bound).alias("hour")).join(totals, [*MARKET, "hour"]).select(
            "request_id", *[(F.col(s) * F.lit(sign)).cast("bigint" if s == "bars" else EXACT).alias(s) for s in SUMS])

    parts = at("after", 1).unionByName(at("first", -1)).unionByName(edge_bars(edges).groupBy("request_id").agg(*_sums()))
    return parts.groupBy("request_id").agg(*[F.sum(s).alias(s) for s in SUMS]).where("bars > 0")


def summaries(resolved: DataFrame, trades: DataFrame, candles: DataFrame) -> DataFrame:
    """What ``markets.market_summary`` returns for the bars of ``markets.trades_or_candles``, from running totals.

    Trades count if a request has any in its period, else stored candles, of which one at the period's end counts too.
    """
    req = M.with_request_ms(resolved.where("resolved"))
    asked = req.select(*MARKET).distinct()
    of_trades = req.where("end_ms > start_ms").select("request_id", *MARKET, "start_ms", (F.col("end_ms") - 1).alias("last_ms"))
    of_candles = req.where("end_ms >= start_ms").select("request_id", *MARKET, "start_ms", F.col("end_ms").alias("last_ms"))

    def edge_trades(edges: DataFrame) -> DataFrame:
        found = M.in_periods(edges, trades, M.TRADE_KEY, ["price", "amount"])
        return found.groupBy("request_id", floor_to("timestamp", M.HOUR_MS).alias("hour")).agg(
            F.sum("amount").alias("volume"), F.max_by("price", F.struct("timestamp", "trade_id")).alias("close"))

    def edge_candles(edges: DataFrame) -> DataFrame:
        return M.in_periods(edges, candles, M.CANDLE_KEY, ["close", "volume"])

    traded = period_totals(of_trades, M.hourly_candles(trades.join(asked, [*MARKET], "left_semi")), edge_trades)
    stored = period_totals(of_candles, M.dedup_candles(candles.join(asked, [*MARKET], "left_semi"), ["close", "volume"]), edge_candles)
    sides = [side.select("request_id", F.struct(F.lit(name).alias("source"), *SUMS).alias(name))
             for name, side in (("trades", traded), ("candles", stored))]
    found = sides[0].join(sides[1], "request_id", "full").select("request_id", F.coalesce("trades", "candles").alias("_s"))
    volume, quote = F.col("_s.volume").cast("double"), F.col("_s.quote").cast("double")
    return req.join(found, "request_id").select(
        "request_id", *MARKET, "adjusted_pair", "_s.source", round_half_even(volume, 2).alias("usdt_volume"),
        round_half_even(quote, 2).alias("fiat_volume"),
        round_half_even(F.try_divide(quote, F.nullif(volume, F.lit(0.0))), 4).alias("vwap"), F.col("_s.bars").alias("trades"),
        F.col("start_time").cast("timestamp").alias("start"), F.col("end_time").cast("timestamp").alias("end"))
