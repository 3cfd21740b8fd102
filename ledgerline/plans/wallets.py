"""Jobs over address labels, chain transactions and the exchange-wallet registry."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import utc_datetime
from ledgerline.operators import wallets as W
from ledgerline.session import use_utc
from ledgerline.sinks.pages import read_numbered, store_numbered
from ledgerline.sinks.tables import table_exists
from ledgerline.sources import tables

_LOG = logging.getLogger(__name__)


def exchange_label_filter(spark: SparkSession, root: str, prefixes: Sequence[str] = W.DEFAULT_PREFIXES) -> DataFrame:
    """Label rows whose lower-cased name starts with one of the exchange's prefixes."""
    use_utc(spark)
    return W.exchange_labels(tables.address_labels(spark, root), prefixes).select(
        "address", "address_name", "label", "label_type", "label_subtype")


def active_wallets(spark: SparkSession, root: str, prefixes: Sequence[str] = W.DEFAULT_PREFIXES,
                   start=W.PERIOD_START, end=W.PERIOD_END) -> DataFrame:
    """Exchange-labelled addresses that received a transaction in the activity period."""
    use_utc(spark)
    return W.active_wallets(tables.address_labels(spark, root), tables.chain_transactions(spark, root),
                            prefixes, start, end)


def new_wallets(spark: SparkSession, root: str, prefixes: Sequence[str] = W.DEFAULT_PREFIXES,
                start=W.PERIOD_START, end=W.PERIOD_END) -> DataFrame:
    """Active exchange wallets that the registry lacks, compared without case."""
    use_utc(spark)
    active = W.active_wallets(tables.address_labels(spark, root), tables.chain_transactions(spark, root),
                              prefixes, start, end)
    return W.new_wallets(active, tables.wallet_registry(spark, root))


def wallet_numbering(spark: SparkSession, root: str) -> DataFrame:
    """Global 1-based numbers of the active wallets in address order."""
    use_utc(spark)
    return W.number_wallets(active_wallets(spark, root))


def wallet_pages(spark: SparkSession, root: str, page_size: int = W.PAGE_SIZE,
                 cap: int | None = None) -> DataFrame:
    """The numbered active wallets split into fixed-size pages, all or up to ``cap`` rows; page counts are logged."""
    use_utc(spark)
    pages = W.page_wallets(wallet_numbering(spark, root), page_size, cap)
    report_pages(pages)
    return pages


def wallet_page(spark: SparkSession, root: str, stored: str, page: int, page_size: int = W.PAGE_SIZE) -> DataFrame:
    """One page of the numbered active wallets, counted from 0, from the wallets stored at ``stored``.

    The first call numbers the wallets and stores them there. Later calls, for whichever page and page size, read
    only the files that hold the page, so that going through all pages reads the wallets once.
    """
    use_utc(spark)
    if not table_exists(spark, f"{stored}/index"):
        store_numbered(wallet_numbering(spark, root), stored)
    return read_numbered(spark, stored, page * page_size + 1, (page + 1) * page_size)


def report_pages(pages: DataFrame) -> dict[int, int]:
    """Log and return the rows of every page; one row per page is collected."""
    counts = {r["page"]: r["rows"] for r in W.page_counts(pages).collect()}
    _LOG.info("%d pages: %s", len(counts), dict(sorted(counts.items())))
    return counts


def registry_canonical(spark: SparkSession, root: str) -> DataFrame:
    """The registry with one row per lower-cased address and NULL addresses removed."""
    use_utc(spark)
    return W.canonical_registry(tables.wallet_registry(spark, root))


def wallet_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last received transaction, and the count received, per registered wallet."""
    use_utc(spark)
    return W.activity_span(tables.wallet_registry(spark, root), tables.chain_transactions(spark, root))


def registry_staleness_report(spark: SparkSession, root: str, dormant_days: int = 90) -> DataFrame:
    """Registered wallets whose exchange label changed or that received nothing in the last
    ``dormant_days`` days before the latest transaction of the table."""
    use_utc(spark)
    tx = tables.chain_transactions(spark, root)
    latest = tx.agg(F.unix_micros(F.max("block_timestamp"))).first()[0]
    as_of = utc_datetime(latest) if latest is not None else datetime.now(timezone.utc)
    return W.staleness(tables.wallet_registry(spark, root), tables.address_labels(spark, root), tx, as_of,
                       dormant_days)


@dataclass
class RegistryLoad:
    """Outcome of a registry load: the inserted rows and the two counts it reports."""

    inserted: DataFrame
    candidates: int
    inserted_rows: int


def load_new_wallets(spark: SparkSession, labels: DataFrame, transactions: DataFrame, registry_path: str,
                     prefixes: Sequence[str] = W.DEFAULT_PREFIXES, start=W.PERIOD_START,
                     end=W.PERIOD_END) -> RegistryLoad:
    """Append the active exchange wallets the registry lacks; existing rows are never changed.

    The comparison is against the registry as stored when the run starts, so a rerun after a stop
    inserts only what is still missing and a rerun after success inserts nothing. Both the number of
    candidates and the number of inserted rows are reported.
    """
    use_utc(spark)
    return _insert(W.active_wallets(labels, transactions, prefixes, start, end), registry_path)


def load_all_exchanges(spark: SparkSession, labels: DataFrame, transactions: DataFrame, registry_path: str,
                       start=W.PERIOD_START, end=W.PERIOD_END) -> RegistryLoad:
    """As :func:`load_new_wallets`, for the wallets of all exchanges that the labels know, in one run.

    The inserted rows name their exchange too, and candidates and inserted rows are logged for each exchange.
    """
    use_utc(spark)
    return _insert(W.active_exchange_wallets(labels, transactions, start, end), registry_path)


def _insert(active: DataFrame, registry_path: str) -> RegistryLoad:
    spark = active.sparkSession
    registry = spark.read.parquet(registry_path)
    # Kept, since both counting and comparing read it and the transactions are large.
    active = active.checkpoint(eager=True)
    # Materialise the inserts before appending, since the registry being read is also the target.
    batch = W.new_wallets(active, registry).checkpoint(eager=True)
    metrics = Observation("registry_inserts")
    batch.to(schemas.WALLET_REGISTRY).observe(metrics, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(registry_path)
    candidates = active.count()
    inserted = int(metrics.get["rows"])
    _LOG.info("registry load: %d candidate rows, %d inserted", candidates, inserted)
    if "exchange" in active.columns:
        counts = active.groupBy("exchange").agg(F.count(F.lit(1)).alias("candidates")).join(
            batch.groupBy("exchange").agg(F.count(F.lit(1)).alias("inserted")), "exchange", "left")
        # One row for each exchange.
        for row in counts.orderBy("exchange").collect():
            _LOG.info("%s: %d candidate rows, %d inserted", row["exchange"], row["candidates"], row["inserted"] or 0)
    return RegistryLoad(batch, candidates, inserted)


def all_exchanges_registry_load(spark: SparkSession, root: str, registry: str) -> DataFrame:
    """Append the active wallets of all exchanges that the table at ``registry`` lacks; returns them with their exchange."""
    return load_all_exchanges(spark, tables.address_labels(spark, root), tables.chain_transactions(spark, root), registry).inserted


def registry_load(spark: SparkSession, root: str, registry: str) -> DataFrame:
    """Append the active exchange wallets that the table at ``registry`` lacks; returns the appended rows."""
    return load_new_wallets(spark, tables.address_labels(spark, root), tables.chain_transactions(spark, root),
                            registry).inserted


# Expected-result SQL (DuckDB) over the landed tables, stating what the jobs above return with their
# default parameters (prefixes 'binance ' and 'binance-', period 2022-01-01 to 2024-12-31 00:00).

EXCHANGE_LABEL_FILTER_SQL = r"""
SELECT address, address_name, label, label_type, label_subtype FROM address_labels
WHERE starts_with(lower(address_name), 'binance ') OR starts_with(lower(address_name), 'binance-')"""

_ACTIVE_CTE = r"""
lab AS (
  SELECT lower(address) AS address, lower(address_name) AS name FROM address_labels
  WHERE starts_with(lower(address_name), 'binance ') OR starts_with(lower(address_name), 'binance-')
),
rx AS (
  SELECT DISTINCT lower(to_address) AS address FROM chain_transactions
  WHERE to_address IS NOT NULL
    AND (block_timestamp AT TIME ZONE 'UTC') BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
),
active AS (
  SELECT address, min(name) AS entity, 'CEX' AS label FROM lab WHERE address IN (SELECT address FROM rx)
  GROUP BY address
)"""

ACTIVE_WALLETS_SQL = "WITH " + _ACTIVE_CTE + "\nSELECT address, entity, label FROM active"

NEW_WALLETS_SQL = "WITH " + _ACTIVE_CTE + r"""
SELECT address, entity, label FROM active
WHERE address NOT IN (SELECT lower(address) FROM wallet_registry WHERE address IS NOT NULL)"""

WALLET_NUMBERING_SQL = "WITH " + _ACTIVE_CTE + r"""
SELECT row_number() OVER (ORDER BY address) AS rownum, address, entity, label FROM active"""

WALLET_PAGES_SQL = "WITH " + _ACTIVE_CTE + r""",
numbered AS (SELECT row_number() OVER (ORDER BY address) AS rownum, address, entity, label FROM active)
SELECT CAST(floor((rownum - 1) / 100000) AS BIGINT) AS page, rownum, address, entity, label FROM numbered
WHERE rownum <= 7000000"""

REGISTRY_CANONICAL_SQL = r"""
SELECT lower(address) AS address, min(lower(entity)) AS entity, min(label) AS label, count(*) AS copies
FROM wallet_registry WHERE address IS NOT NULL GROUP BY 1"""

WALLET_ACTIVITY_SPAN_SQL = r"""
WITH keys AS (SELECT DISTINCT lower(address) AS address FROM wallet_registry WHERE address IS NOT NULL),
rx AS (
  SELECT lower(to_address) AS address, min(block_timestamp AT TIME ZONE 'UTC') AS first_received,
         max(block_timestamp AT TIME ZONE 'UTC') AS last_received, count(*) AS received
  FROM chain_transactions WHERE to_address IS NOT NULL GROUP BY 1
)
SELECT k.address, r.first_received, r.last_received, COALESCE(r.received, 0) AS received
FROM keys k LEFT JOIN rx r USING (address)"""
REGISTRY_STALENESS_REPORT_SQL = r"""
WITH reg AS (
  SELECT lower(address) AS address, min(lower(entity)) AS registry_entity FROM wallet_registry
  WHERE address IS NOT NULL GROUP BY 1
),
cur AS (
  SELECT lower(address) AS address, min(lower(address_name)) AS label_entity FROM address_labels
  WHERE address IS NOT NULL
    AND (starts_with(lower(address_name), 'binance ') OR starts_with(lower(address_name), 'binance-'))
  GROUP BY 1
),
tx AS (SELECT lower(to_address) AS address, block_timestamp AT TIME ZONE 'UTC' AS ts FROM chain_transactions
       WHERE to_address IS NOT NULL),
last AS (SELECT address, max(ts) AS last_received FROM tx GROUP BY 1),
as_of_time AS (SELECT max(block_timestamp AT TIME ZONE 'UTC') AS t FROM chain_transactions)
SELECT r.address, r.registry_entity, c.label_entity, l.last_received,
       c.label_entity IS NULL OR c.label_entity <> r.registry_entity AS entity_changed,
       l.last_received IS NULL OR l.last_received < (SELECT t FROM as_of_time) - INTERVAL 90 DAY AS dormant
FROM reg r LEFT JOIN cur c USING (address) LEFT JOIN last l USING (address)"""


ALL_EXCHANGES_REGISTRY_LOAD_SQL = r"""
WITH exchanges AS (SELECT DISTINCT lower(label) AS exchange FROM address_labels WHERE label_type = 'cex' AND trim(label) <> ''),
named AS (
  SELECT lower(address) AS address, lower(address_name) AS name, arg_max(exchange, length(exchange)) AS exchange
  FROM address_labels JOIN exchanges
    ON starts_with(lower(address_name), exchange || ' ') OR starts_with(lower(address_name), exchange || '-')
  WHERE address IS NOT NULL GROUP BY 1, 2
)
SELECT address, arg_min(exchange, name) AS exchange, min(name) AS entity, 'CEX' AS label FROM named
WHERE address IN (SELECT lower(to_address) FROM chain_transactions
                  WHERE block_timestamp BETWEEN TIMESTAMPTZ '2022-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 00:00:00+00')
  AND address NOT IN (SELECT lower(address) FROM wallet_registry WHERE address IS NOT NULL)
GROUP BY address"""

# Jobs runnable by name from the command line, each taking (spark, tables folder).
JOBS = (
    "registry_load",
    "all_exchanges_registry_load",
    "exchange_label_filter",
    "active_wallets",
    "new_wallets",
    "wallet_numbering",
    "wallet_pages",
    "wallet_page",
    "registry_canonical",
    "wallet_activity_span",
    "registry_staleness_report",
)
