"""Jobs over the stablecoin transfer table and the address label dimension."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import clean_tag_text, utc_datetime, utc_text
from ledgerline.operators import flows as FL
from ledgerline.operators import graph as G
from ledgerline.session import run_dir, use_utc
from ledgerline.sinks.loads import export_once, finish_export, read_loads, write_load
from ledgerline.sinks.tables import export_folder, write_csv
from ledgerline.sources import tables
from ledgerline.sources.payloads import read_exports

DEFAULT_TAG = "usdt_flows"
_LOG = logging.getLogger(__name__)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def tag_value(spark: SparkSession, tag: str) -> str:
    """The tag trimmed of whitespace at both ends, each remaining space replaced by '_'."""
    return clean_tag_text(tag)


def token_time_range(spark: SparkSession, root: str, token: str = FL.DEFAULT_TOKEN):
    """Smallest and largest block time of the token's transfers (one aggregated row)."""
    row = (FL.token_transfers(tables.transfers(spark, root), token)
           .agg(F.unix_micros(F.min("block_timestamp")), F.unix_micros(F.max("block_timestamp"))).first())
    return utc_datetime(row[0]), utc_datetime(row[1])


def transfer_window_scan(spark: SparkSession, root: str, token: str = FL.DEFAULT_TOKEN,
                         start=None, end=None) -> DataFrame:
    """Transfers of one token in [start, end] in the flow layout, in ascending time."""
    use_utc(spark)
    return FL.window_scan(tables.transfers(spark, root), token, start, end)


def label_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Every transfer, any token and time, with sender and receiver entities attached."""
    use_utc(spark)
    return FL.label_transfers(tables.transfers(spark, root), tables.address_labels(spark, root))


def normalize_flows(spark: SparkSession, root: str, tag: str = DEFAULT_TAG,
                    token: str = FL.DEFAULT_TOKEN) -> DataFrame:
    """The token's transfers coerced to the flow table's types, with the cleaned run tag."""
    use_utc(spark)
    t = FL.token_transfers(tables.transfers(spark, root), token)
    return FL.normalize_flows(t, tag_value(spark, tag))


def flow_slice_counts(spark: SparkSession, root: str, start: datetime | None = None,
                      end: datetime | None = None, width: timedelta = HOUR,
                      token: str = FL.DEFAULT_TOKEN) -> DataFrame:
    """Rows and amount per slice of [start, end]; the range defaults to the token's whole history."""
    use_utc(spark)
    if start is None or end is None:
        lo, hi = token_time_range(spark, root, token)
        start, end = start or lo, end or hi
    if start is None:
        return spark.createDataFrame([], "slice_index bigint, slice_start timestamp, slice_end timestamp, "
                                         "rows bigint, amount double")
    return FL.slice_counts(tables.transfers(spark, root), start, end, width, token)


def transfer_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Transfers with redelivered copies removed: one row per (tx_hash, event_index)."""
    use_utc(spark)
    return FL.dedup_transfers(tables.transfers(spark, root))


def transfer_validation(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Reason code and validity per transfer row; invalid rows go with all columns to a quarantine table."""
    use_utc(spark)
    checked = FL.validate_transfers(tables.transfers(spark, root))
    path = quarantine_path or f"{run_dir(spark, 'transfer-quarantine')}/rows"
    checked.where(~F.col("valid")).drop("valid").write.mode("append").parquet(path)
    return checked.select("tx_hash", "event_index", "block_timestamp", "valid", "reason")


def _flow_frame(spark: SparkSession, root: str, tag: str, token: str, start, end) -> DataFrame:
    return FL.stablecoin_flows(tables.transfers(spark, root), tables.address_labels(spark, root),
                               tag_value(spark, tag), token, start, end)


def append_flow_table(flows: DataFrame, table: str, name: str | None = None) -> int:
    """Add flows to the flow table as one load; returns the rows written. A named load is added only once."""
    return write_load(flows.to(schemas.FLOW_TABLE), table, name=name)


def read_flow_table(spark: SparkSession, table: str) -> DataFrame:
    """The flow table's rows: of every tag those loaded since it was last replaced."""
    return read_loads(spark, table, schemas.FLOW_TABLE)


def stablecoin_flows(spark: SparkSession, root: str, start=None, end=None, tag: str = DEFAULT_TAG,
                     token: str = FL.DEFAULT_TOKEN, export_dir: str | None = None,
                     table: str | None = None, single_file: bool = False) -> DataFrame:
    """Labelled token transfers of a period: exported as CSV in a folder named for the tag and period, in
    date order, and appended to the flow table. A failed write raises.

    The export is written as part files in date order (parts read in name order give the rows in
    order); ``single_file`` funnels them into one file for small periods. A rerun with the same folder and table after a
    stop does what is missing: a finished export is kept, and its rows are appended only once.
    """
    use_utc(spark)
    base = run_dir(spark, "stablecoin-flows")
    # The labelled rows are computed once and staged in the run's shared folder; the export, the
    # table append and the returned frame all read the staged table.
    _flow_frame(spark, root, tag, token, start, end).write.parquet(f"{base}/staged")
    flows = spark.read.schema(schemas.FLOW_TABLE).parquet(f"{base}/staged")
    folder = export_folder(export_dir or f"{base}/export", tag_value(spark, tag), start, end)
    export = export_once(flows, folder, ["date", "tx_hash"], single_file)
    append_flow_table(flows, table or f"{base}/flow_table", name=export)
    return flows


def sliced_flows(spark: SparkSession, root: str, start: datetime | None = None, end: datetime | None = None,
                 tag: str = DEFAULT_TAG, token: str = FL.DEFAULT_TOKEN, width: timedelta = DAY) -> tuple[DataFrame, datetime, datetime]:
    """Labelled flows of a period with the start of their slice, staged in slice order, and the period itself.

    Without a start or end, the period is that of the token's transfers.
    """
    use_utc(spark)
    if start is None or end is None:
        lo, hi = token_time_range(spark, root, token)
        start, end = start or lo, end or hi
    path = f"{run_dir(spark, 'sliced-flows')}/staged"
    if start is None:
        return spark.createDataFrame([], schemas.FLOW_TABLE).select(F.lit(None).cast("timestamp").alias("slice_start"), "*"), start, end
    sliced = FL.with_slices(_flow_frame(spark, root, tag, token, start, end), "date", start, end, width)
    sliced.select("slice_start", *schemas.FLOW_TABLE.fieldNames()).repartitionByRange("slice_start", "tx_hash").write.parquet(path)
    return spark.read.parquet(path), start, end


def stablecoin_flows_daily(spark: SparkSession, root: str, start: datetime | None = None,
                           end: datetime | None = None, tag: str = DEFAULT_TAG,
                           token: str = FL.DEFAULT_TOKEN, width: timedelta = DAY,
                           export_dir: str | None = None, table: str | None = None) -> DataFrame:
    """Labelled flows cut into slices counted from ``start``; one CSV folder per non-empty slice,
    named for the slice's start date, and optionally an append of every slice to the flow table.

    A rerun with the same folder after a stop writes only the slices that are missing.
    """
    flows, start, end = sliced_flows(spark, root, start, end, tag, token, width)
    if start is None:
        return flows
    folder = export_folder(export_dir or run_dir(spark, "stablecoin-flows-daily"), tag_value(spark, tag), start, end)
    record = finish_export(flows, folder, ["date", "tx_hash"])
    if table is not None:
        append_flow_table(flows.drop("slice_start"), table, name=folder)
    per_slice = {str(r["slice_start"]): r["rows"] for r in record.collect()}
    _LOG.info("%d non-empty slices: %s", len(per_slice), per_slice)
    return flows


def flow_export_resume(spark: SparkSession, root: str, export_dir: str, start: datetime | None = None, end: datetime | None = None,
                       tag: str = DEFAULT_TAG, token: str = FL.DEFAULT_TOKEN, width: timedelta = DAY) -> DataFrame:
    """Finish a sliced export that stopped midway, and report its slices and which of them this run wrote."""
    flows, start, end = sliced_flows(spark, root, start, end, tag, token, width)
    return finish_export(flows, export_folder(export_dir, tag_value(spark, tag), start, end), ["date", "tx_hash"])


def rows_per_slice(sliced: DataFrame) -> DataFrame:
    """Report of rows per slice of a sliced flow frame."""
    return sliced.groupBy("slice_start").agg(F.count(F.lit(1)).alias("rows"))


def flow_table_load(spark: SparkSession, root: str, start=None, end=None, tag: str = DEFAULT_TAG,
                    token: str = FL.DEFAULT_TOKEN, table: str | None = None) -> DataFrame:
    """Load a tag's flows into the flow table, replacing all of that tag's earlier rows.

    The new rows count from the moment that all of them are written, and the earlier ones until then. So a stopped
    load leaves the tag as it was, a rerun leaves exactly one load, and other tags are untouched. Returns the
    table's rows carrying the tag.
    """
    use_utc(spark)
    table = table or f"{run_dir(spark, 'flow-table')}/flows"
    return replace_tag(_flow_frame(spark, root, tag, token, start, end), tag_value(spark, tag), table)


def replace_tag(flows: DataFrame, label: str, table: str) -> DataFrame:
    """Make the flows the only rows of their tag in the flow table; returns the tag's stored rows."""
    write_load(flows.to(schemas.FLOW_TABLE), table, replaced=label)
    return read_flow_table(flows.sparkSession, table).where(F.col("label") == F.lit(label))


def export_months(flows: DataFrame, archive: str, tag: str) -> None:
    """Export flows as CSV, one folder per UTC calendar month below their tag; existing exports are kept.

    The tag and the period show in where an export lies, so its rows hold neither.
    """
    month = F.trunc(F.to_date("date"), "month")
    rows = flows.drop("date_UTC", "label")
    # One row per calendar month.
    for first in sorted(r[0] for r in flows.select(month).distinct().collect()):
        following = (first + timedelta(days=31)).replace(day=1)
        period = rows.where((F.col("date") >= F.lit(first)) & (F.col("date") < F.lit(following)))
        write_csv(period, export_folder(archive, tag, first, following - DAY), order_by=["date", "tx_hash"])


def reload_exports(spark: SparkSession, archive: str, tag: str, table: str | None = None) -> DataFrame:
    """Rebuild a tag's rows of the flow table from its exported CSV files of all periods.

    Every exported row is loaded once, repeats included, in place of the tag's earlier rows, so a rerun
    leaves exactly one load. Returns the tag's stored rows.
    """
    use_utc(spark)
    label = tag_value(spark, tag)
    rows = read_exports(spark, f"{archive}/{label}", schemas.FLOW_TABLE)
    flows = rows.withColumn("date_UTC", utc_text("date")).withColumn("label", F.lit(label))
    return replace_tag(flows.select(*schemas.FLOW_TABLE.fieldNames()), label,
                       table or f"{run_dir(spark, 'flow-table')}/flows")


def kyc_wallet_counterparties(spark: SparkSession, root: str) -> DataFrame:
    """Addresses that dealt in USDT directly with a registered exchange wallet, where their owner may be identified."""
    use_utc(spark)
    return FL.wallet_counterparties(tables.transfers(spark, root), tables.wallet_registry(spark, root))


def daily_entity_netflows(spark: SparkSession, root: str) -> DataFrame:
    """Daily USDT inflow, outflow and net flow per labelled entity."""
    use_utc(spark)
    return FL.daily_entity_netflows(tables.transfers(spark, root), tables.address_labels(spark, root))


def entity_cumulative_netflow(spark: SparkSession, root: str) -> DataFrame:
    """Running net USDT position change per labelled entity, day by day."""
    use_utc(spark)
    daily = FL.daily_entity_netflows(tables.transfers(spark, root), tables.address_labels(spark, root))
    return FL.cumulative_netflows(daily)


def exchange_deposits_daily(spark: SparkSession, root: str, entity: str = "binance") -> DataFrame:
    """Daily USDT received by one entity's addresses from addresses outside it."""
    use_utc(spark)
    return FL.exchange_deposits_daily(tables.transfers(spark, root), tables.address_labels(spark, root), entity)


def top_exchange_depositors(spark: SparkSession, root: str, entity: str = "binance") -> DataFrame:
    """Per month, the ten senders that sent the most USDT to one entity."""
    use_utc(spark)
    return FL.top_exchange_depositors(tables.transfers(spark, root), tables.address_labels(spark, root), entity)


def token_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly transfer count, usable amount and distinct senders per stored symbol."""
    use_utc(spark)
    return FL.token_volume_hourly(tables.transfers(spark, root))


def unlabelled_heavy_receivers(spark: SparkSession, root: str) -> DataFrame:
    """The 100 unlabelled addresses that received the most USDT."""
    use_utc(spark)
    return FL.unlabelled_heavy_receivers(tables.transfers(spark, root), tables.address_labels(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day, transfers that landed more than an hour after their block time, and the worst delay."""
    use_utc(spark)
    return FL.late_arrival_report(tables.transfers(spark, root))


def deposit_sweeps_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily USDT swept from each entity's deposit wallets into its own hot wallets."""
    use_utc(spark)
    return FL.deposit_sweeps_daily(tables.transfers(spark, root), tables.address_labels(spark, root))


def address_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per address: first and last transfer, counts and USDT sent and received."""
    use_utc(spark)
    return FL.address_activity(tables.transfers(spark, root))


def transfer_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily median, 90th and 99th percentile of amounts per token."""
    use_utc(spark)
    return FL.amount_quantiles(tables.transfers(spark, root))


def approx_daily_senders(spark: SparkSession, root: str) -> DataFrame:
    """Daily USDT transfers with approximate distinct senders and receivers."""
    use_utc(spark)
    return FL.approx_daily_senders(tables.transfers(spark, root))


def transfer_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the USDT transfer graph, with their sizes."""
    use_utc(spark)
    return G.connected_components(tables.transfers(spark, root))


def flow_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Amount-weighted PageRank of addresses in the USDT transfer graph."""
    use_utc(spark)
    return G.pagerank(tables.transfers(spark, root))


def exchange_upstream_hops(spark: SparkSession, root: str, entity: str = "binance") -> DataFrame:
    """Addresses within three directed USDT hops of an entity's wallets, with the shortest distance."""
    use_utc(spark)
    return G.upstream_hops(tables.transfers(spark, root), tables.address_labels(spark, root), entity)


def usdt_funds_trace(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Where USDT of an address could have gone: addresses reached, when, through whom, at which exchanges.

    Without a source, the unlabelled sender of the largest transfer is followed.
    """
    use_utc(spark)
    transfers, labels = tables.transfers(spark, root), tables.address_labels(spark, root)
    source = source or G.largest_unlabelled_sender(transfers, labels)
    if source is None:
        return spark.createDataFrame(
            [], "address string, reached_at timestamp, via string, entity string, exchange boolean")
    return G.funds_trace(transfers, labels, source)


def deposit_wallet_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled senders whose USDT all goes to one entity's hot wallets, attributed to it."""
    use_utc(spark)
    return G.deposit_attribution(tables.transfers(spark, root), tables.address_labels(spark, root))


# Expected-result SQL (DuckDB) over the landed tables, stating what the jobs above return with their
# default parameters. Times are compared as UTC wall clock.

_TX_CTE = r"""
tx AS (
  SELECT * REPLACE (block_timestamp AT TIME ZONE 'UTC' AS block_timestamp,
                    inserted_at AT TIME ZONE 'UTC' AS inserted_at)
  FROM transfers
),
dd AS (SELECT DISTINCT ON (tx_hash, event_index) * FROM tx)"""

_USABLE_SUM = "COALESCE(sum(amount) FILTER (WHERE NOT isnan(amount)), 0)"

_FLOWS_CTE = _TX_CTE + r""",
flows AS (
  SELECT t.block_timestamp AS date, strftime(t.block_timestamp, '%Y-%m-%d %H:%M:%S') AS date_UTC, t.tx_hash,
         t.from_address, lf.label AS from_entity, t.to_address, lt.label AS to_entity,
         CASE WHEN isnan(t.amount) THEN NULL ELSE t.amount END AS usdt_amount, 'usdt_flows' AS label
  FROM tx t
  LEFT JOIN address_labels lf ON lower(t.from_address) = lower(lf.address)
  LEFT JOIN address_labels lt ON lower(t.to_address) = lower(lt.address)
  WHERE t.symbol = 'USDT'
)"""

TRANSFER_WINDOW_SCAN_SQL = "WITH " + _TX_CTE + r"""
SELECT block_timestamp AS date, tx_hash, from_address, to_address, amount AS usdt_amount
FROM tx WHERE symbol = 'USDT' ORDER BY date"""

LABEL_TRANSFERS_SQL = "WITH " + _TX_CTE + r"""
SELECT t.block_timestamp, t.tx_hash, t.event_index, t.from_address, lf.label AS from_entity, t.to_address,
       lt.label AS to_entity, t.symbol, t.amount
FROM tx t
LEFT JOIN address_labels lf ON lower(t.from_address) = lower(lf.address)
LEFT JOIN address_labels lt ON lower(t.to_address) = lower(lt.address)"""

NORMALIZE_FLOWS_SQL = "WITH " + _TX_CTE + r"""
SELECT block_timestamp AS date, strftime(block_timestamp, '%Y-%m-%d %H:%M:%S') AS date_UTC, tx_hash,
       from_address, to_address, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS usdt_amount,
       'usdt_flows' AS label
FROM tx WHERE symbol = 'USDT'"""

FLOW_SLICE_COUNTS_SQL = "WITH " + _TX_CTE + r""",
u AS (SELECT * FROM tx WHERE symbol = 'USDT'),
p AS (
  SELECT min(block_timestamp) AS s, max(block_timestamp) AS e,
         CAST(ceil((epoch_us(max(block_timestamp)) - epoch_us(min(block_timestamp))) / 3600e6) AS BIGINT) AS n
  FROM u
),
k AS (
  SELECT u.amount, p.s, p.e,
         least(CAST(floor((epoch_us(u.block_timestamp) - epoch_us(p.s)) / 3600e6) AS BIGINT), p.n - 1) AS slice_index
  FROM u, p WHERE p.n > 0
)
SELECT slice_index, s + to_hours(slice_index) AS slice_start, least(s + to_hours(slice_index + 1), e) AS slice_end,
       count(*) AS rows, """ + _USABLE_SUM + r""" AS amount
FROM k GROUP BY slice_index, s, e"""

TRANSFER_DEDUP_SQL = "WITH " + _TX_CTE + r"""
SELECT block_timestamp, tx_hash, event_index, from_address, to_address, symbol, amount, inserted_at FROM dd"""

TRANSFER_VALIDATION_SQL = "WITH " + _TX_CTE + r""",
checked AS (
  SELECT *, CASE
      WHEN NOT COALESCE(regexp_full_match(tx_hash, '0[xX][0-9a-fA-F]{64}'), false) THEN 'bad_hash'
      WHEN NOT COALESCE(regexp_full_match(from_address, '0[xX][0-9a-fA-F]{40}'), false) THEN 'bad_from'
      WHEN NOT COALESCE(regexp_full_match(to_address, '0[xX][0-9a-fA-F]{40}'), false) THEN 'bad_to'
      WHEN symbol IS NULL THEN 'no_symbol'
      WHEN amount IS NULL OR isnan(amount) OR amount < 0 THEN 'bad_amount' END AS reason
  FROM tx
)
SELECT tx_hash, event_index, block_timestamp, reason IS NULL AS valid, reason FROM checked"""

STABLECOIN_FLOWS_SQL = "WITH " + _FLOWS_CTE + "\nSELECT * FROM flows"

STABLECOIN_FLOWS_DAILY_SQL = "WITH " + _FLOWS_CTE + r""",
p AS (SELECT min(date) AS s, max(date) AS e FROM flows)
SELECT least(s + to_days(CAST(floor((epoch_us(f.date) - epoch_us(s)) / 86400e6) AS INTEGER)),
             s + to_days(CAST(ceil((epoch_us(e) - epoch_us(s)) / 86400e6) AS INTEGER) - 1)) AS slice_start,
       f.*
FROM flows f, p WHERE e > s"""

DAILY_ENTITY_NETFLOWS_SQL = "WITH " + _TX_CTE + r""",
ent AS (SELECT lower(address) AS a, min(lower(label)) AS e FROM address_labels WHERE address IS NOT NULL GROUP BY 1),
d AS (
  SELECT CAST(block_timestamp AS DATE) AS day, lower(from_address) AS f, lower(to_address) AS t, amount
  FROM dd WHERE symbol = 'USDT' AND amount IS NOT NULL AND NOT isnan(amount)
),
j AS (SELECT d.*, ef.e AS fe, et.e AS te FROM d LEFT JOIN ent ef ON ef.a = d.f LEFT JOIN ent et ON et.a = d.t),
sides AS (
  SELECT day, te AS entity, amount AS inflow, 0.0 AS outflow FROM j WHERE te IS NOT NULL AND (fe IS NULL OR fe <> te)
  UNION ALL
  SELECT day, fe, 0.0, amount FROM j WHERE fe IS NOT NULL AND (te IS NULL OR te <> fe)
)
SELECT day, entity, sum(inflow) AS inflow, sum(outflow) AS outflow, sum(inflow) - sum(outflow) AS net,
       count(*) AS transfers
FROM sides GROUP BY day, entity"""

_DEPOSITS_CTE = _TX_CTE + r""",
m AS (SELECT DISTINCT lower(address) AS a FROM address_labels WHERE lower(label) = 'binance' AND address IS NOT NULL),
d AS (
  SELECT * FROM dd WHERE symbol = 'USDT' AND lower(to_address) IN (SELECT a FROM m)
    AND lower(from_address) NOT IN (SELECT a FROM m)
)"""

EXCHANGE_DEPOSITS_DAILY_SQL = "WITH " + _DEPOSITS_CTE + r"""
SELECT CAST(block_timestamp AS DATE) AS day, count(*) AS transfers, """ + _USABLE_SUM + r""" AS amount,
       count(DISTINCT lower(from_address)) AS senders
FROM d GROUP BY 1"""

TOP_EXCHANGE_DEPOSITORS_SQL = "WITH " + _DEPOSITS_CTE + r""",
per AS (
  SELECT CAST(date_trunc('month', block_timestamp) AS DATE) AS month, lower(from_address) AS sender,
         """ + _USABLE_SUM + r""" AS amount, count(*) AS transfers
  FROM d GROUP BY 1, 2
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY amount DESC, sender) AS rank FROM per)
SELECT month, rank, sender, amount, transfers FROM ranked WHERE rank <= 10"""

TOKEN_VOLUME_HOURLY_SQL = "WITH " + _TX_CTE + r"""
SELECT symbol, date_trunc('hour', block_timestamp) AS hour, count(*) AS transfers, """ + _USABLE_SUM + r""" AS amount,
       count(DISTINCT lower(from_address)) AS senders
FROM dd GROUP BY 1, 2"""

UNLABELLED_HEAVY_RECEIVERS_SQL = "WITH " + _TX_CTE + r""",
d AS (
  SELECT lower(to_address) AS address, lower(from_address) AS sender, amount FROM dd
  WHERE symbol = 'USDT' AND to_address IS NOT NULL
    AND lower(to_address) NOT IN (SELECT lower(address) FROM address_labels WHERE address IS NOT NULL)
),
per AS (
  SELECT address, """ + _USABLE_SUM + r""" AS amount, count(*) AS transfers, count(DISTINCT sender) AS senders
  FROM d GROUP BY 1
)
SELECT row_number() OVER (ORDER BY amount DESC, address) AS rank, address, amount, transfers, senders
FROM per QUALIFY rank <= 100"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + _TX_CTE + r"""
SELECT CAST(block_timestamp AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(inserted_at) - epoch_us(block_timestamp) > 3600000000) AS late,
       CAST(max(floor((epoch_us(inserted_at) - epoch_us(block_timestamp)) / 1e6)) AS BIGINT) AS max_delay_s
FROM dd GROUP BY 1"""

DEPOSIT_SWEEPS_DAILY_SQL = "WITH " + _TX_CTE + r""",
dep AS (SELECT DISTINCT lower(address) AS a, lower(label) AS e FROM address_labels
        WHERE label_subtype = 'deposit_wallet' AND address IS NOT NULL),
hot AS (SELECT DISTINCT lower(address) AS a, lower(label) AS e FROM address_labels
        WHERE label_subtype = 'hot_wallet' AND address IS NOT NULL),
j AS (
  SELECT CAST(t.block_timestamp AS DATE) AS day, dep.e AS entity, lower(t.from_address) AS w, t.amount
  FROM dd t JOIN dep ON dep.a = lower(t.from_address) JOIN hot ON hot.a = lower(t.to_address) AND hot.e = dep.e
  WHERE t.symbol = 'USDT'
)
SELECT day, entity, count(*) AS sweeps, """ + _USABLE_SUM + r""" AS amount, count(DISTINCT w) AS wallets
FROM j GROUP BY 1, 2"""

ADDRESS_ACTIVITY_SUMMARY_SQL = "WITH " + _TX_CTE + r""",
sides AS (
  SELECT lower(from_address) AS address, block_timestamp AS ts, 1 AS sent, 0 AS received,
         CASE WHEN symbol = 'USDT' AND amount IS NOT NULL AND NOT isnan(amount) THEN amount ELSE 0 END AS us,
         0.0 AS ur
  FROM dd WHERE from_address IS NOT NULL
  UNION ALL
  SELECT lower(to_address), block_timestamp, 0, 1, 0.0,
         CASE WHEN symbol = 'USDT' AND amount IS NOT NULL AND NOT isnan(amount) THEN amount ELSE 0 END
  FROM dd WHERE to_address IS NOT NULL
)
SELECT address, min(ts) AS first_seen, max(ts) AS last_seen, sum(sent) AS sent, sum(received) AS received,
       sum(us) AS usdt_sent, sum(ur) AS usdt_received
FROM sides GROUP BY address"""

EXCHANGE_UPSTREAM_HOPS_SQL = "WITH " + _TX_CTE + r""",
e AS (SELECT DISTINCT lower(from_address) AS s, lower(to_address) AS d FROM tx
      WHERE symbol = 'USDT' AND from_address IS NOT NULL AND to_address IS NOT NULL),
targets AS (SELECT DISTINCT lower(address) AS a FROM address_labels WHERE lower(label) = 'binance' AND address IS NOT NULL),
h1 AS (SELECT DISTINCT s AS a FROM e WHERE d IN (SELECT a FROM targets)),
h2 AS (SELECT DISTINCT s AS a FROM e WHERE d IN (SELECT a FROM h1)),
h3 AS (SELECT DISTINCT s AS a FROM e WHERE d IN (SELECT a FROM h2)),
hops AS (SELECT a, 1 AS h FROM h1 UNION ALL SELECT a, 2 FROM h2 UNION ALL SELECT a, 3 FROM h3)
SELECT a AS address, CAST(min(h) AS INTEGER) AS hops FROM hops
WHERE a NOT IN (SELECT a FROM targets) GROUP BY a"""

DEPOSIT_WALLET_ATTRIBUTION_SQL = "WITH " + _TX_CTE + r""",
hot AS (
  SELECT lower(address) AS a, CASE WHEN min(lower(label)) = max(lower(label)) THEN min(lower(label)) END AS e
  FROM address_labels WHERE label_subtype = 'hot_wallet' AND address IS NOT NULL GROUP BY 1
),
d AS (
  SELECT lower(t.from_address) AS address, hot.e, t.amount FROM dd t LEFT JOIN hot ON hot.a = lower(t.to_address)
  WHERE t.symbol = 'USDT'
    AND lower(t.from_address) NOT IN (SELECT lower(address) FROM address_labels WHERE address IS NOT NULL)
),
per AS (
  SELECT address, count(*) AS sweeps, count(e) AS to_hot, min(e) AS entity, max(e) AS hi,
         """ + _USABLE_SUM + r""" AS amount
  FROM d GROUP BY address
)
SELECT address, entity, sweeps, amount FROM per WHERE sweeps >= 2 AND to_hot = sweeps AND entity = hi"""

STREAMING_LABELLED_FLOWS_SQL = "WITH " + _TX_CTE + r"""
SELECT t.block_timestamp, t.tx_hash, t.event_index, t.from_address, lf.label AS from_entity, t.to_address,
       lt.label AS to_entity, t.amount
FROM dd t
LEFT JOIN address_labels lf ON lower(t.from_address) = lower(lf.address)
LEFT JOIN address_labels lt ON lower(t.to_address) = lower(lt.address)
WHERE t.symbol = 'USDT'"""

ENTITY_CUMULATIVE_NETFLOW_SQL = "WITH " + _TX_CTE + r""",
ent AS (SELECT lower(address) AS a, min(lower(label)) AS e FROM address_labels WHERE address IS NOT NULL GROUP BY 1),
d AS (
  SELECT CAST(block_timestamp AS DATE) AS day, lower(from_address) AS f, lower(to_address) AS t, amount
  FROM dd WHERE symbol = 'USDT' AND amount IS NOT NULL AND NOT isnan(amount)
),
j AS (SELECT d.*, ef.e AS fe, et.e AS te FROM d LEFT JOIN ent ef ON ef.a = d.f LEFT JOIN ent et ON et.a = d.t),
sides AS (
  SELECT day, te AS entity, amount AS net FROM j WHERE te IS NOT NULL AND (fe IS NULL OR fe <> te)
  UNION ALL
  SELECT day, fe, -amount FROM j WHERE fe IS NOT NULL AND (te IS NULL OR te <> fe)
),
daily AS (SELECT entity, day, sum(net) AS net, count(*) AS transfers FROM sides GROUP BY entity, day)
SELECT entity, day, net,
       sum(net) OVER (PARTITION BY entity ORDER BY day ROWS UNBOUNDED PRECEDING) AS position,
       sum(transfers) OVER (PARTITION BY entity ORDER BY day ROWS UNBOUNDED PRECEDING) AS transfers_to_date
FROM daily"""

USDT_FUNDS_TRACE_SQL = r"""
WITH RECURSIVE paid AS (
  SELECT lower(from_address) AS s, lower(to_address) AS d, block_timestamp AS ts, amount FROM transfers
  WHERE symbol = 'USDT' AND from_address IS NOT NULL AND to_address IS NOT NULL AND amount > 0 AND NOT isnan(amount)
),
named AS (
  SELECT lower(address) AS a, min(lower(label)) AS entity, COALESCE(bool_or(label_type = 'cex'), false) AS exchange
  FROM address_labels WHERE address IS NOT NULL GROUP BY 1
),
source AS (SELECT s FROM paid WHERE s NOT IN (SELECT a FROM named) ORDER BY amount DESC, s LIMIT 1),
e AS (
  SELECT DISTINCT s, d, ts FROM paid
  WHERE s NOT IN (SELECT a FROM named WHERE exchange) AND d NOT IN (SELECT s FROM source)
),
reach AS (
  SELECT s, d, ts FROM e WHERE s IN (SELECT s FROM source)
  UNION SELECT e.s, e.d, e.ts FROM reach r JOIN e ON e.s = r.d AND e.ts > r.ts
),
earliest AS (SELECT d, min(ts) AS ts FROM reach GROUP BY d)
SELECT r.d AS address, r.ts AS reached_at, min(r.s) AS via, n.entity, COALESCE(n.exchange, false) AS exchange
FROM reach r JOIN earliest f ON f.d = r.d AND f.ts = r.ts LEFT JOIN named n ON n.a = r.d
GROUP BY r.d, r.ts, n.entity, n.exchange"""

# Jobs runnable by name from the command line, each taking (spark, tables folder).
KYC_WALLET_COUNTERPARTIES_SQL = r"""
WITH w AS (SELECT lower(address) AS wallet, min(lower(entity)) AS entity FROM wallet_registry WHERE address IS NOT NULL GROUP BY 1),
t AS (
  SELECT DISTINCT ON (tx_hash, event_index) block_timestamp AS seen, lower(from_address) AS s, lower(to_address) AS r,
         CASE WHEN isnan(amount) THEN 0 ELSE coalesce(amount, 0) END AS amount
  FROM transfers WHERE symbol = 'USDT'
),
c AS (
  SELECT s AS address, r AS wallet, seen, amount AS sent, 0 AS received FROM t WHERE r IN (SELECT wallet FROM w) AND s NOT IN (SELECT wallet FROM w)
  UNION ALL
  SELECT r, s, seen, 0, amount FROM t WHERE s IN (SELECT wallet FROM w) AND r IS NOT NULL AND r NOT IN (SELECT wallet FROM w)
),
a AS (
  SELECT address, min(seen) AS first_contact, max(seen) AS last_contact, arg_min(wallet, (seen, wallet)) AS first_wallet,
         count(DISTINCT wallet) AS wallets, sum(sent) AS sent, sum(received) AS received
  FROM c GROUP BY address
)
SELECT a.address, first_contact, last_contact, first_wallet, entity, wallets, sent, received,
       sent / nullif((SELECT sum(amount) FROM t WHERE s = a.address), 0) AS sent_share
FROM a JOIN w ON w.wallet = first_wallet"""

JOBS = (
    "reload_exports",
    "kyc_wallet_counterparties",
    "transfer_window_scan",
    "label_transfers",
    "normalize_flows",
    "flow_slice_counts",
    "transfer_dedup",
    "transfer_validation",
    "stablecoin_flows",
    "stablecoin_flows_daily",
    "flow_table_load",
    "flow_export_resume",
    "daily_entity_netflows",
    "entity_cumulative_netflow",
    "exchange_deposits_daily",
    "top_exchange_depositors",
    "token_volume_hourly",
    "unlabelled_heavy_receivers",
    "late_arrival_report",
    "deposit_sweeps_daily",
    "address_activity_summary",
    "transfer_amount_quantiles",
    "approx_daily_senders",
    "transfer_components",
    "flow_pagerank",
    "exchange_upstream_hops",
    "deposit_wallet_attribution",
    "usdt_funds_trace",
)
