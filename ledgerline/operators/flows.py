"""Stablecoin transfers: scans, entity labelling, slicing, daily flows and address activity.

Transfers are the fact table and grow without bound; labels are a dimension of at most a few rows
per address. One exchange hot wallet can receive a large share of all transfers, so every join on
an address is many-to-one against a dimension grouped by the lower-cased address (AQE splits the
hot partition), and every aggregation runs with partial aggregation before its shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import nan_to_null, sum_usable, ts_lit, usable, utc_text
from ledgerline.operators.common import dedup, top_k

DEFAULT_TOKEN = "USDT"
TRANSFER_KEY = ("tx_hash", "event_index")
HEX_HASH = r"^0[xX][0-9a-fA-F]{64}\z"
HEX_ADDRESS = r"^0[xX][0-9a-fA-F]{40}\z"


def in_range(c: Column, start=None, end=None) -> Column:
    """True for values in [start, end]; a missing bound leaves that side open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= ts_lit(start))
    if end is not None:
        cond = cond & (c <= ts_lit(end))
    return cond


def token_transfers(transfers: DataFrame, token: str = DEFAULT_TOKEN, start=None, end=None) -> DataFrame:
    """Transfers of one token (exact, case-sensitive) with block time in [start, end]."""
    return transfers.where((F.col("symbol") == F.lit(token)) & in_range(F.col("block_timestamp"), start, end))


def dedup_transfers(transfers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (tx_hash, event_index) with the given columns; redelivered copies are identical."""
    return dedup(transfers, TRANSFER_KEY, columns)


def window_scan(transfers: DataFrame, token: str = DEFAULT_TOKEN, start=None, end=None) -> DataFrame:
    """Transfers of a token in [start, end] in the flow layout, in ascending time."""
    return (token_transfers(transfers, token, start, end)
            .select(F.col("block_timestamp").alias("date"), "tx_hash", "from_address", "to_address",
                    F.col("amount").alias("usdt_amount"))
            .orderBy("date"))


def label_lists(labels: DataFrame) -> DataFrame:
    """All label values of each lower-cased address, repeats kept: ``(_addr, _labels)``."""
    return (labels.where(F.col("address").isNotNull())
            .groupBy(F.lower("address").alias("_addr"))
            .agg(F.collect_list(F.struct("label")).alias("_labels")))


def attach_entities(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``from_entity`` and ``to_entity`` by case-insensitive address match.

    A sender with m label rows and a receiver with n give m*n rows; no match keeps one row with a
    NULL entity. The joins are many-to-one against labels grouped per address, and the fan-out is
    an ``explode_outer`` afterwards, so a hot address never multiplies inside the join.
    """
    return attach_label_lists(transfers, label_lists(labels))


def attach_label_lists(transfers: DataFrame, lists: DataFrame) -> DataFrame:
    """As :func:`attach_entities`, with labels that :func:`label_lists` has grouped already, such as stored ones."""
    sender = lists.select(F.col("_addr").alias("_from_key"), F.col("_labels").alias("_from_labels"))
    receiver = lists.select(F.col("_addr").alias("_to_key"), F.col("_labels").alias("_to_labels"))
    joined = (transfers
              .join(sender, F.lower(transfers["from_address"]) == F.col("_from_key"), "left")
              .join(receiver, F.lower(transfers["to_address"]) == F.col("_to_key"), "left"))
    return (joined
            .withColumn("_fl", F.explode_outer("_from_labels"))
            .withColumn("_tl", F.explode_outer("_to_labels"))
            .withColumn("from_entity", F.col("_fl.label"))
            .withColumn("to_entity", F.col("_tl.label"))
            .drop("_from_key", "_to_key", "_from_labels", "_to_labels", "_fl", "_tl"))


def label_transfers(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Transfers in the labelled layout, with both entities attached."""
    return attach_entities(transfers, labels).select(
        "block_timestamp", "tx_hash", "event_index", "from_address", "from_entity", "to_address",
        "to_entity", "symbol", "amount")


def normalize_flows(flows: DataFrame, tag: Column | str | None) -> DataFrame:
    """Flow-table types: date, its UTC text, text hashes and addresses (NULL kept), NaN amounts as NULL."""
    tag_col = tag if isinstance(tag, Column) else F.lit(tag).cast("string")
    cols = [F.col("block_timestamp").alias("date"), utc_text("block_timestamp").alias("date_UTC"),
            F.col("tx_hash").cast("string").alias("tx_hash"),
            F.col("from_address").cast("string").alias("from_address")]
    if "from_entity" in flows.columns:
        cols.append(F.col("from_entity"))
    cols.append(F.col("to_address").cast("string").alias("to_address"))
    if "to_entity" in flows.columns:
        cols.append(F.col("to_entity"))
    cols += [nan_to_null(F.col("amount").cast("double")).alias("usdt_amount"), tag_col.alias("label")]
    return flows.select(*cols)


def stablecoin_flows(transfers: DataFrame, labels: DataFrame, tag, token: str = DEFAULT_TOKEN,
                     start=None, end=None) -> DataFrame:
    """Labelled transfers of a token in [start, end], in the nine-column flow layout."""
    return normalize_flows(attach_entities(token_transfers(transfers, token, start, end), labels), tag)


def slice_count(start: datetime, end: datetime, width: timedelta) -> int:
    """Number of slices of ``width`` needed to cover [start, end); zero when start >= end."""
    if start >= end:
        return 0
    span = end - start
    return -(-span // width)


def slice_index(ts: Column, start: datetime, end: datetime, width: timedelta) -> Column:
    """Index of the slice holding ``ts``: slices are counted from ``start``, a row at ``end`` goes
    to the last one, and a row on an inner boundary only to the later slice."""
    n = slice_count(start, end, width)
    width_us = int(width / timedelta(microseconds=1))
    start_us = F.unix_micros(ts_lit(start))
    k = F.floor((F.unix_micros(ts) - start_us) / F.lit(width_us)).cast("bigint")
    return F.least(k, F.lit(max(n - 1, 0)).cast("bigint"))


def with_slices(flows: DataFrame, ts: str, start: datetime, end: datetime, width: timedelta) -> DataFrame:
    """Add ``slice_index``, ``slice_start`` and ``slice_end`` (clipped to ``end``)."""
    width_us = int(width / timedelta(microseconds=1))
    k = slice_index(F.col(ts), start, end, width)
    start_col = ts_lit(start)
    s = F.timestamp_micros(F.unix_micros(start_col) + k * F.lit(width_us))
    e = F.least(F.timestamp_micros(F.unix_micros(start_col) + (k + 1) * F.lit(width_us)),
                ts_lit(end))
    return (flows.where(F.lit(slice_count(start, end, width) > 0) & in_range(F.col(ts), start, end))
            .withColumn("slice_index", k).withColumn("slice_start", s).withColumn("slice_end", e))


def slice_counts(transfers: DataFrame, start: datetime, end: datetime, width: timedelta,
                 token: str = DEFAULT_TOKEN) -> DataFrame:
    """Rows and usable amount per slice holding at least one transfer of the token."""
    sliced = with_slices(token_transfers(transfers, token), "block_timestamp", start, end, width)
    return sliced.groupBy("slice_index", "slice_start", "slice_end").agg(
        F.count(F.lit(1)).alias("rows"), sum_usable("amount").alias("amount"))


def entity_map(labels: DataFrame) -> DataFrame:
    """One entity per lower-cased address: the smallest lower-cased label."""
    return (labels.where(F.col("address").isNotNull())
            .groupBy(F.lower("address").alias("address"))
            .agg(F.min(F.lower("label")).alias("entity")))


def members(labels: DataFrame, entity: str, subtype: str | None = None) -> DataFrame:
    """Distinct lower-cased addresses with a label row of the entity (and subtype, if given)."""
    cond = F.lower("label") == F.lit(entity.lower())
    if subtype is not None:
        cond = cond & (F.col("label_subtype") == F.lit(subtype))
    return labels.where(cond & F.col("address").isNotNull()).select(F.lower("address").alias("address")).distinct()


def daily_entity_netflows(transfers: DataFrame, labels: DataFrame, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Daily inflow, outflow and net flow per entity; transfers inside one entity count in neither."""
    ent = entity_map(labels)
    t = (dedup_transfers(token_transfers(transfers, token), ["block_timestamp", "from_address", "to_address", "amount"])
         .where(usable("amount"))
         .select(F.to_date("block_timestamp").alias("day"), F.lower("from_address").alias("f"),
                 F.lower("to_address").alias("t"), "amount"))
    j = (t.join(ent.select(F.col("address").alias("f"), F.col("entity").alias("fe")), "f", "left")
         .join(ent.select(F.col("address").alias("t"), F.col("entity").alias("te")), "t", "left"))
    differs = ~F.coalesce(F.col("fe") == F.col("te"), F.lit(False))
    sides = F.array(
        F.struct(F.when(differs, F.col("te")).alias("entity"), F.col("amount").alias("inflow"),
                 F.lit(0.0).alias("outflow")),
        F.struct(F.when(differs, F.col("fe")).alias("entity"), F.lit(0.0).alias("inflow"),
                 F.col("amount").alias("outflow")))
    per_side = j.select("day", F.explode(sides).alias("s")).where(F.col("s.entity").isNotNull())
    return (per_side.groupBy("day", F.col("s.entity").alias("entity"))
            .agg(F.sum("s.inflow").alias("inflow"), F.sum("s.outflow").alias("outflow"),
                 F.count(F.lit(1)).alias("transfers"))
            .select("day", "entity", "inflow", "outflow", (F.col("inflow") - F.col("outflow")).alias("net"),
                    "transfers"))


def cumulative_netflows(daily: DataFrame) -> DataFrame:
    """Running net position change of each entity: the sum of its daily net flows up to each day.

    One entity has at most one row per calendar day, so the ordered window per entity is bounded
    by the calendar, not by the number of transfers.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("entity").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("entity", "day", "net", F.sum("net").over(w).alias("position"),
                        F.sum("transfers").over(w).alias("transfers_to_date"))


def exchange_deposits(transfers: DataFrame, labels: DataFrame, period: Column, entity: str = "binance",
                      token: str = DEFAULT_TOKEN) -> DataFrame:
    """Deposits into the entity's addresses from addresses outside it: one row per ``period`` and sender.

    Transfers are summed per period and pair of addresses before they meet the labels, and per period
    and sender before the entity's own senders are taken out, so a busy address never reaches a join
    with all its transfers.
    """
    m = members(labels, entity)
    totals = [F.sum("amount").alias("amount"), F.sum("transfers").alias("transfers")]
    t = dedup_transfers(token_transfers(transfers, token),
                        ["block_timestamp", "from_address", "to_address", "amount"])
    pairs = t.groupBy(period.alias("period"), F.lower("from_address").alias("sender"),
                      F.lower("to_address").alias("receiver")).agg(
        sum_usable("amount").alias("amount"), F.count(F.lit(1)).alias("transfers"))
    into = (pairs.join(m.withColumnRenamed("address", "receiver"), "receiver", "left_semi")
            .groupBy("period", "sender").agg(*totals))
    return into.join(m.withColumnRenamed("address", "sender"), "sender", "left_anti")


def exchange_deposits_daily(transfers: DataFrame, labels: DataFrame, entity: str = "binance") -> DataFrame:
    """Per UTC day: deposits into the entity, their usable amount and distinct senders."""
    d = exchange_deposits(transfers, labels, F.to_date("block_timestamp"), entity)
    return d.groupBy(F.col("period").alias("day")).agg(
        F.sum("transfers").alias("transfers"), F.sum("amount").alias("amount"), F.count("sender").alias("senders"))


def top_exchange_depositors(transfers: DataFrame, labels: DataFrame, entity: str = "binance",
                            k: int = 10) -> DataFrame:
    """Per calendar month, the k senders that sent the most to the entity, ties by sender."""
    month = F.trunc(F.to_date("block_timestamp"), "month")
    per_sender = exchange_deposits(transfers, labels, month, entity).withColumnRenamed("period", "month")
    ranked = top_k(per_sender, ["month"], [F.col("amount").desc(), F.col("sender").asc()], k,
                   salt_on=F.col("sender"))
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "sender", "amount", "transfers")


def token_volume_hourly(transfers: DataFrame) -> DataFrame:
    """Per symbol (as stored) and UTC hour: transfers, usable amount and distinct senders."""
    t = dedup_transfers(transfers, ["symbol", "block_timestamp", "from_address", "amount"])
    return t.groupBy("symbol", F.date_trunc("hour", "block_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("transfers"), sum_usable("amount").alias("amount"),
        F.count_distinct(F.lower("from_address")).alias("senders"))


def unlabelled_heavy_receivers(transfers: DataFrame, labels: DataFrame, k: int = 100,
                               token: str = DEFAULT_TOKEN) -> DataFrame:
    """The k unlabelled receivers of the most token amount, ties by address."""
    t = dedup_transfers(token_transfers(transfers, token), ["from_address", "to_address", "amount"]) \
        .where(F.col("to_address").isNotNull()).select(
        F.lower("to_address").alias("address"), F.lower("from_address").alias("sender"), "amount")
    known = labels.where(F.col("address").isNotNull()).select(F.lower("address").alias("address"))
    # Summed before the join, so a busy receiver meets the labels as one row.
    per = t.groupBy("address").agg(
        sum_usable("amount").alias("amount"), F.count(F.lit(1)).alias("transfers"),
        F.count_distinct("sender").alias("senders")).join(known, "address", "left_anti")
    ranked = top_k(per, [], [F.col("amount").desc(), F.col("address").asc()], k, salt_on=F.col("address"))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "address", "amount", "transfers", "senders")


def late_arrival_report(transfers: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per UTC day of block time: rows, rows landing more than an hour late, and the worst delay."""
    t = dedup_transfers(transfers, ["block_timestamp", "inserted_at"])
    delay_us = F.unix_micros("inserted_at") - F.unix_micros("block_timestamp")
    return t.groupBy(F.to_date("block_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_us > F.lit(late_after_s * 1_000_000)).alias("late"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).cast("bigint").alias("max_delay_s"))


def deposit_sweeps_daily(transfers: DataFrame, labels: DataFrame, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Transfers from an entity's deposit wallets to its own hot wallets, per day and entity."""
    def wallets(subtype: str, name: str) -> DataFrame:
        return (labels.where((F.col("label_subtype") == F.lit(subtype)) & F.col("address").isNotNull())
                .select(F.lower("address").alias(name), F.lower("label").alias("entity")).distinct())

    t = dedup_transfers(token_transfers(transfers, token),
                        ["block_timestamp", "from_address", "to_address", "amount"]).select(
        F.to_date("block_timestamp").alias("day"), F.lower("from_address").alias("dep"),
        F.lower("to_address").alias("hot"), "amount")
    j = t.join(wallets("deposit_wallet", "dep"), "dep").join(wallets("hot_wallet", "hot"), ["hot", "entity"])
    return j.groupBy("day", "entity").agg(
        F.count(F.lit(1)).alias("sweeps"), sum_usable("amount").alias("amount"),
        F.count_distinct("dep").alias("wallets"))


def address_activity(transfers: DataFrame, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Per lower-cased address: first and last transfer time, counts and token amounts each way."""
    t = dedup_transfers(transfers, ["block_timestamp", "from_address", "to_address", "symbol", "amount"])
    amt = F.when((F.col("symbol") == F.lit(token)) & usable("amount"), F.col("amount")).otherwise(F.lit(0.0))
    sides = F.array(
        F.struct(F.lower("from_address").alias("address"), F.lit(1).alias("sent"), F.lit(0).alias("received"),
                 amt.alias("usdt_sent"), F.lit(0.0).alias("usdt_received")),
        F.struct(F.lower("to_address").alias("address"), F.lit(0).alias("sent"), F.lit(1).alias("received"),
                 F.lit(0.0).alias("usdt_sent"), amt.alias("usdt_received")))
    s = t.select("block_timestamp", F.explode(sides).alias("s")).where(F.col("s.address").isNotNull())
    return s.groupBy(F.col("s.address").alias("address")).agg(
        F.min("block_timestamp").alias("first_seen"), F.max("block_timestamp").alias("last_seen"),
        F.sum("s.sent").cast("bigint").alias("sent"), F.sum("s.received").cast("bigint").alias("received"),
        F.sum("s.usdt_sent").alias("usdt_sent"), F.sum("s.usdt_received").alias("usdt_received"))


def amount_quantiles(transfers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median, 90th and 99th percentile of usable amounts per stored symbol."""
    t = dedup_transfers(transfers, ["symbol", "block_timestamp", "amount"]).where(
        usable("amount") & F.col("symbol").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy("symbol", F.to_date("block_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("symbol", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_daily_senders(transfers: DataFrame, token: str = DEFAULT_TOKEN, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact transfer count and HyperLogLog estimates of distinct senders and receivers."""
    t = token_transfers(transfers, token)
    return t.groupBy(F.to_date("block_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.approx_count_distinct(F.lower("from_address"), rsd).alias("senders"),
        F.approx_count_distinct(F.lower("to_address"), rsd).alias("receivers"))


def validation_reason(df: DataFrame) -> Column:
    """The first failing check of a transfer row, or NULL when it passes every check."""
    amount = F.col("amount")
    return (F.when(~F.coalesce(F.col("tx_hash").rlike(HEX_HASH), F.lit(False)), F.lit("bad_hash"))
            .when(~F.coalesce(F.col("from_address").rlike(HEX_ADDRESS), F.lit(False)), F.lit("bad_from"))
            .when(~F.coalesce(F.col("to_address").rlike(HEX_ADDRESS), F.lit(False)), F.lit("bad_to"))
            .when(F.col("symbol").isNull(), F.lit("no_symbol"))
            .when(amount.isNull() | F.isnan(amount) | (amount < 0), F.lit("bad_amount")))


def validate_transfers(transfers: DataFrame) -> DataFrame:
    """Every transfer row with ``reason`` (first failing check) and ``valid``; all columns kept."""
    return transfers.withColumn("reason", validation_reason(transfers)).withColumn(
        "valid", F.col("reason").isNull())


def wallet_counterparties(transfers: DataFrame, registry: DataFrame, token: str = DEFAULT_TOKEN) -> DataFrame:
    """Addresses outside the registry that dealt in a token directly with a registered wallet, and how.

    Transfers are first summed per sender and receiver, so a busy wallet has one row for each partner. The first
    wallet is that of the earliest contact, the smallest address if several share its time.
    """
    once = dedup_transfers(token_transfers(transfers, token), ["block_timestamp", "from_address", "to_address", "amount"])
    pairs = once.groupBy(F.lower("from_address").alias("sender"), F.lower("to_address").alias("receiver")).agg(
        F.min("block_timestamp").alias("first"), F.max("block_timestamp").alias("last"), sum_usable("amount").alias("amount"))
    known = (registry.where(F.col("address").isNotNull()).groupBy(F.lower("address").alias("wallet"))
             .agg(F.min(F.lower("entity")).alias("entity")))
    marked = pairs
    for side in ("sender", "receiver"):
        marked = marked.join(known.select(F.col("wallet").alias(side), F.lit(True).alias(f"{side}_known")), side, "left")
    to_wallet = F.col("receiver_known").isNotNull()
    contacts = marked.where(to_wallet != F.col("sender_known").isNotNull()).select(
        F.when(to_wallet, F.col("sender")).otherwise(F.col("receiver")).alias("address"),
        F.when(to_wallet, F.col("receiver")).otherwise(F.col("sender")).alias("wallet"), to_wallet.alias("out"), "first", "last", "amount")
    # One row for each address and wallet before the last grouping, so that wallets can be counted.
    each = contacts.where(F.col("address").isNotNull()).groupBy("address", "wallet").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum(F.when(F.col("out"), F.col("amount")).otherwise(0.0)).alias("sent"),
        F.sum(F.when(F.col("out"), F.lit(0.0)).otherwise(F.col("amount"))).alias("received"))
    found = each.groupBy("address").agg(
        F.min(F.struct("first", "wallet")).alias("_f"), F.max("last").alias("last_contact"), F.count(F.lit(1)).alias("wallets"),
        F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    sent = pairs.groupBy(F.col("sender").alias("address")).agg(F.sum("amount").alias("_all"))
    return (found.withColumn("wallet", F.col("_f.wallet")).join(known, "wallet").join(sent, "address", "left").select(
        "address", F.col("_f.first").alias("first_contact"), "last_contact", F.col("wallet").alias("first_wallet"), "entity", "wallets",
        "sent", "received", F.try_divide("sent", F.nullif(F.coalesce("_all", F.lit(0.0)), F.lit(0.0))).alias("sent_share")))
