"""Stablecoin demand: exchange deposits beside trading, and both beside interest rates.

Transfers are summed per day and pair of addresses before they meet the labels, so a busy wallet never
reaches a join with all its transfers. What is compared afterwards has a row per exchange and day at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import ms_to_timestamp, sum_usable
from ledgerline.operators import series as S
from ledgerline.operators.flows import DEFAULT_TOKEN, dedup_transfers, token_transfers
from ledgerline.operators.markets import dedup_trades, stablecoin_trades, symbol_parts


def daily_pairs(transfers: DataFrame, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Per UTC day, sender and receiver (lower case): the token's usable amount and number of transfers."""
    t = dedup_transfers(token_transfers(transfers, token),
                        ["block_timestamp", "from_address", "to_address", "amount"])
    return t.groupBy(F.to_date("block_timestamp").alias("day"), F.lower("from_address").alias("sender"),
                     F.lower("to_address").alias("receiver")).agg(
        sum_usable("amount").alias("amount"), F.count(F.lit(1)).alias("transfers"))


def deposits_and_trading(transfers: DataFrame, labels: DataFrame, trades: DataFrame,
                         token: str = DEFAULT_TOKEN) -> DataFrame:
    """Per exchange and UTC day: token deposits into its wallets from outside, and its traded token volume.

    An exchange is one that trades and, ignoring case, labels some address. A side without rows is 0.
    """
    trading = trades.select(F.lower("exchange").alias("exchange")).distinct()
    wallets = (labels.where(F.col("address").isNotNull())
               .select(F.lower("label").alias("exchange"), F.lower("address").alias("wallet")).distinct()
               .join(trading, "exchange", "left_semi"))
    received = (daily_pairs(transfers, token).join(wallets.withColumnRenamed("wallet", "receiver"), "receiver")
                .groupBy("exchange", "day", "sender")
                .agg(F.sum("amount").alias("amount"), F.sum("transfers").alias("transfers")))
    deposits = (received.join(wallets.withColumnRenamed("wallet", "sender"), ["exchange", "sender"], "left_anti")
                .groupBy("exchange", "day")
                .agg(F.sum("amount").alias("deposits"), F.sum("transfers").alias("transfers")))

    one_slash, base, quote = symbol_parts(F.col("symbol"))
    in_token = F.when(base == F.lit(token), F.col("amount")).otherwise(F.col("price") * F.col("amount"))
    traded = (dedup_trades(trades.where(one_slash & ((base == F.lit(token)) | (quote == F.lit(token)))),
                           ["timestamp", "price", "amount"])
              .groupBy(F.lower("exchange").alias("exchange"), F.to_date(ms_to_timestamp("timestamp")).alias("day"))
              .agg(sum_usable(in_token).alias("traded_usdt"), F.count(F.lit(1)).alias("trades"))
              .join(wallets.select("exchange").distinct(), "exchange", "left_semi"))
    return deposits.join(traded, ["exchange", "day"], "full").select(
        "exchange", "day", F.coalesce("deposits", F.lit(0.0)).alias("deposits"),
        F.coalesce("transfers", F.lit(0)).cast("bigint").alias("transfers"),
        F.coalesce("traded_usdt", F.lit(0.0)).alias("traded_usdt"),
        F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"))


def deposit_lead(daily: DataFrame, lags: Sequence[int] = range(8)) -> DataFrame:
    """Per exchange and lag in days: correlation of deposits with the volume traded that many days later.

    Days without a row between an exchange's first and last day count as zero. NULL where one side is
    constant or there are fewer than two pairs of days. An exchange has one row per calendar day here.
    """
    span = daily.groupBy("exchange").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    filled = span.join(daily, ["exchange", "day"], "left").select(
        "exchange", "day", F.coalesce("deposits", F.lit(0.0)).alias("deposits"),
        F.coalesce("traded_usdt", F.lit(0.0)).alias("traded"))
    w = Window.partitionBy("exchange").orderBy("day")
    later = F.explode(F.array(*[
        F.struct(F.lit(n).alias("lag_days"), F.col(f"_{n}").alias("later")) for n in lags]))
    pairs = (filled.select("exchange", "deposits", *[F.lead("traded", n).over(w).alias(f"_{n}") for n in lags])
             .select("exchange", "deposits", later.alias("l")).where(F.col("l.later").isNotNull()))
    # Spark's own correlation fails on a constant side.
    correlation = F.try_divide(F.covar_pop("deposits", "l.later"), F.stddev_pop("deposits") * F.stddev_pop("l.later"))
    return pairs.groupBy("exchange", "l.lag_days").agg(
        F.nanvl(correlation, F.lit(None).cast("double")).alias("correlation"),
        F.count(F.lit(1)).alias("days"))


def macro_panel(obs: DataFrame, transfers: DataFrame, labels: DataFrame, trades: DataFrame,
                series: Sequence[str] = S.DEFAULT_SERIES, spreads=S.DEFAULT_SPREADS,
                token: str = DEFAULT_TOKEN) -> DataFrame:
    """Per UTC day with a token transfer or a fiat/stablecoin trade: the latest value of each series, the
    spreads, token flows into and out of exchange wallets, and the traded stablecoin volume.

    The ordered window that carries rates forward runs over one row per calendar date.
    """
    exchange = (labels.where((F.col("label_type") == F.lit("cex")) & F.col("address").isNotNull())
                .select(F.lower("address").alias("wallet")).distinct().withColumn("known", F.lit(True)))
    flows = (daily_pairs(transfers, token)
             .join(exchange.select(F.col("wallet").alias("sender"), F.col("known").alias("from_exchange")),
                   "sender", "left")
             .join(exchange.select(F.col("wallet").alias("receiver"), F.col("known").alias("to_exchange")),
                   "receiver", "left"))
    into, out_of = F.col("to_exchange").isNotNull(), F.col("from_exchange").isNotNull()
    flows = flows.groupBy("day").agg(F.sum(F.when(into & ~out_of, F.col("amount"))).alias("exchange_inflow"),
                                     F.sum(F.when(out_of & ~into, F.col("amount"))).alias("exchange_outflow"))
    volume = stablecoin_trades(trades).groupBy("day").agg(sum_usable("volume").alias("stablecoin_volume"))
    days = flows.join(volume, "day", "full").select(
        F.col("day").alias("date"), F.lit(True).alias("_panel"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("exchange_inflow", "exchange_outflow", "stablecoin_volume")])

    values = S.collapse_daily(S.clean_observations(obs.where(F.col("series_id").isin(list(series)))))
    rates = S.align_series(values.withColumnRenamed("raw_value", "value"), series)
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = rates.join(days, "date", "full").select(
        "date", *[F.last(S.quoted(s), ignorenulls=True).over(so_far).alias(s) for s in series],
        "exchange_inflow", "exchange_outflow", "stablecoin_volume", "_panel").where("_panel")
    return S.add_spreads(carried, spreads).select(
        "date", *[S.quoted(s) for s in series], *[S.quoted(S.spread_name(a, b)) for a, b in spreads],
        "exchange_inflow", "exchange_outflow", "stablecoin_volume")
