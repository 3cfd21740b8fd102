"""Exchange wallets: label filtering, activity, registry comparison, numbering and paging.

Chain transactions are the fact table; a busy exchange address can receive a large share of them.
Activity is decided by a semi join against the distinct receiving addresses of the period, which
partial aggregation collapses before the shuffle, so a hot address never reaches the join as more
than one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import ts_lit
from ledgerline.operators.common import dense_numbering

# Name prefixes of one exchange's labels (with the trailing space and hyphen), and the default
# activity period, both ends inclusive.
DEFAULT_PREFIXES = ("binance ", "binance-")
PERIOD_START = datetime(2022, 1, 1, 0, 0, 0)
PERIOD_END = datetime(2024, 12, 31, 0, 0, 0)
REGISTRY_LABEL = "CEX"
PAGE_SIZE = 100_000


def exchange_labels(labels: DataFrame, prefixes: Sequence[str] = DEFAULT_PREFIXES) -> DataFrame:
    """Label rows whose lower-cased name (untrimmed) starts with one of the prefixes."""
    name = F.lower("address_name")
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | name.startswith(p)
    return labels.where(F.coalesce(cond, F.lit(False)))


def named_exchanges(labels: DataFrame) -> DataFrame:
    """Label rows whose name belongs to an exchange: lower-cased ``address`` and ``name``, and the ``exchange``.

    Exchanges are the labels of type 'cex'. A name belongs to an exchange that it starts with, followed by a space or
    hyphen, and of several to the longest. Names meet exchanges on equal prefixes, one for each length that
    exchanges have and the name can be parted at, so no name is compared with every exchange.
    """
    exchanges = (labels.where((F.col("label_type") == F.lit("cex")) & (F.trim("label") != F.lit("")))
                 .select(F.lower("label").alias("exchange")).distinct())
    # One row with a few numbers.
    lengths = exchanges.agg(F.collect_set(F.length("exchange")).alias("_lengths"))
    names = (labels.where(F.col("address").isNotNull() & F.col("address_name").isNotNull())
             .select(F.lower("address").alias("address"), F.lower("address_name").alias("name")).distinct())
    parted = F.filter("_lengths", lambda n: F.substring("name", n + F.lit(1), F.lit(1)).isin(" ", "-"))
    prefixes = names.join(F.broadcast(lengths)).withColumn("_length", F.explode(parted)).drop("_lengths")
    return (prefixes.join(exchanges, F.substring("name", F.lit(1), F.col("_length")) == F.col("exchange"))
            .groupBy("address", "name").agg(F.max_by("exchange", "_length").alias("exchange")))


def active_exchange_wallets(labels: DataFrame, transactions: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """One row per lower-cased address of any exchange that received a transaction in the period.

    ``entity`` is the smallest of the address's names that belong to an exchange, and ``exchange`` the one it names.
    """
    active = named_exchanges(labels).join(receivers_in_period(transactions, start, end), "address", "left_semi")
    return active.groupBy("address").agg(F.min(F.struct("name", "exchange")).alias("_n")).select(
        "address", F.col("_n.exchange").alias("exchange"), F.col("_n.name").alias("entity"), F.lit(REGISTRY_LABEL).alias("label"))


def receivers_in_period(transactions: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Distinct lower-cased receiving addresses of transactions in [start, end]."""
    return (transactions
            .where(F.col("block_timestamp").between(ts_lit(start), ts_lit(end)) & F.col("to_address").isNotNull())
            .select(F.lower("to_address").alias("address")).distinct())


def active_wallets(labels: DataFrame, transactions: DataFrame, prefixes: Sequence[str] = DEFAULT_PREFIXES,
                   start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """One row per lower-cased exchange address that received a transaction in the period.

    ``entity`` is the smallest lower-cased matching name among the address's label rows.
    """
    lab = exchange_labels(labels, prefixes).select(
        F.lower("address").alias("address"), F.lower("address_name").alias("name"))
    active = lab.join(receivers_in_period(transactions, start, end), "address", "left_semi")
    return active.groupBy("address").agg(F.min("name").alias("entity")).select(
        "address", "entity", F.lit(REGISTRY_LABEL).alias("label"))


def registry_keys(registry: DataFrame) -> DataFrame:
    """Distinct lower-cased non-NULL registry addresses."""
    return registry.where(F.col("address").isNotNull()).select(F.lower("address").alias("address")).distinct()


def new_wallets(active: DataFrame, registry: DataFrame) -> DataFrame:
    """Active wallets whose address matches no registry address, ignoring case; NULLs block nothing."""
    return active.join(registry_keys(registry), "address", "left_anti")


def number_wallets(active: DataFrame) -> DataFrame:
    """Global 1-based row numbers in ascending (byte) order of the unique lower-cased address."""
    numbered = dense_numbering(active, "address", "rownum")
    return numbered.select("rownum", "address", "entity", "label")


def page_wallets(numbered: DataFrame, page_size: int = PAGE_SIZE, cap: int | None = None) -> DataFrame:
    """Pages of fixed size over the numbered rows, up to an optional row cap."""
    rows = numbered if cap is None else numbered.where(F.col("rownum") <= F.lit(cap))
    return rows.select(F.floor((F.col("rownum") - 1) / F.lit(page_size)).cast("bigint").alias("page"),
                       "rownum", "address", "entity", "label")


def wallet_page(numbered: DataFrame, page: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """One page of the numbered wallets: rows with page * size < rownum <= (page + 1) * size."""
    lo = page * page_size
    return numbered.where((F.col("rownum") > F.lit(lo)) & (F.col("rownum") <= F.lit(lo + page_size)))


def page_counts(pages: DataFrame) -> DataFrame:
    """Rows per page; the number of rows of this frame is the number of pages."""
    return pages.groupBy("page").agg(F.count(F.lit(1)).alias("rows"))


def canonical_registry(registry: DataFrame) -> DataFrame:
    """One row per lower-cased non-NULL address, with the smallest entity and label and a copy count."""
    return (registry.where(F.col("address").isNotNull())
            .groupBy(F.lower("address").alias("address"))
            .agg(F.min(F.lower("entity")).alias("entity"), F.min("label").alias("label"),
                 F.count(F.lit(1)).alias("copies")))


def staleness(registry: DataFrame, labels: DataFrame, transactions: DataFrame, as_of,
              dormant_days: int = 90, prefixes: Sequence[str] = DEFAULT_PREFIXES) -> DataFrame:
    """Registered wallets whose exchange label changed or that stopped receiving transactions.

    One row per canonical registry address. ``label_entity`` is the smallest lower-cased matching
    exchange name among the address's label rows now; ``entity_changed`` is true when it is missing
    or differs from the registered entity. ``dormant`` is true when the last received transaction is
    missing or older than ``dormant_days`` before ``as_of``.
    """
    reg = canonical_registry(registry).select("address", F.col("entity").alias("registry_entity"))
    current = (exchange_labels(labels, prefixes).where(F.col("address").isNotNull())
               .groupBy(F.lower("address").alias("address"))
               .agg(F.min(F.lower("address_name")).alias("label_entity")))
    last = (transactions.where(F.col("to_address").isNotNull())
            .groupBy(F.lower("to_address").alias("address")).agg(F.max("block_timestamp").alias("last_received")))
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(dormant_days)} DAYS")
    out = reg.join(current, "address", "left").join(last, "address", "left")
    return out.select(
        "address", "registry_entity", "label_entity", "last_received",
        (F.col("label_entity").isNull() | (F.col("label_entity") != F.col("registry_entity"))).alias("entity_changed"),
        (F.col("last_received").isNull() | (F.col("last_received") < cutoff)).alias("dormant"))


def activity_span(registry: DataFrame, transactions: DataFrame) -> DataFrame:
    """First and last received transaction, and the count received, of every registered address."""
    keys = registry_keys(registry)
    received = (transactions.where(F.col("to_address").isNotNull())
                .groupBy(F.lower("to_address").alias("address"))
                .agg(F.min("block_timestamp").alias("first_received"), F.max("block_timestamp").alias("last_received"),
                     F.count(F.lit(1)).alias("received")))
    return (keys.join(received, "address", "left")
            .select("address", "first_received", "last_received",
                    F.coalesce("received", F.lit(0)).cast("bigint").alias("received")))
