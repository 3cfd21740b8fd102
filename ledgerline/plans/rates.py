"""Jobs over the interest-rate observations table.

Each job takes a session and the folder holding the landed tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import series as S
from ledgerline.session import run_dir, use_utc
from ledgerline.sinks.tables import audit_row, table_exists, write_audit_row, write_table
from ledgerline.sources import tables

_LOG = logging.getLogger(__name__)
# First date loaded into an empty yields table.
HISTORY_START = date(1968, 1, 1)


def yield_curve(spark: SparkSession, root: str, series: Sequence[str] = S.DEFAULT_SERIES,
                spreads=S.DEFAULT_SPREADS, start=None, end=None) -> DataFrame:
    """Wide daily table of the configured series, filled per series, with spreads, in date order."""
    use_utc(spark)
    curve = S.yield_curve(tables.observations(spark, root), series, spreads, start, end)
    if curve.missing:
        _LOG.warning("requested series without rows: %s", ", ".join(curve.missing))
    _LOG.info("rows left out for invalid dates: %d", curve.invalid_dates())
    return curve.frame.orderBy("date")


def yields_as_known(spark: SparkSession, root: str, series: Sequence[str] = S.DEFAULT_SERIES, spreads=S.DEFAULT_SPREADS) -> DataFrame:
    """Daily yields and spreads as they were known on each day, for backtests free of hindsight."""
    use_utc(spark)
    return S.curve_as_known(tables.observations(spark, root), series, spreads)


def yield_curve_build(spark: SparkSession, root: str, series: Sequence[str] = S.DEFAULT_SERIES,
                      spreads=S.DEFAULT_SPREADS, start=None, end=None) -> S.YieldCurve:
    """The yield curve with its report: series without rows and rows left out for bad dates."""
    use_utc(spark)
    return S.yield_curve(tables.observations(spark, root), series, spreads, start, end)


def clean_observations(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed observations; rows with an invalid date go to a quarantine table."""
    use_utc(spark)
    valid, quarantine = S.split_observations(tables.observations(spark, root))
    path = quarantine_path or f"{run_dir(spark, 'observation-quarantine')}/rows"
    quarantine.write.mode("append").parquet(path)
    return valid


def forward_fill_series(spark: SparkSession, root: str) -> DataFrame:
    """Long-form forward fill of every series, one row per series and date."""
    use_utc(spark)
    return S.forward_fill_series(tables.observations(spark, root))


def missing_series(spark: SparkSession, root: str, series: Sequence[str] = S.DEFAULT_SERIES,
                   start=None, end=None) -> DataFrame:
    """Requested series with no valid-date rows in the window."""
    use_utc(spark)
    return S.missing_series(tables.observations(spark, root), series, start, end)


def series_high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Per series: latest date, latest date with a value, that value and the row count."""
    use_utc(spark)
    return S.series_high_water_marks(tables.observations(spark, root))


def latest_vintage_observations(spark: SparkSession, root: str) -> DataFrame:
    """One value per series and date from the most recently published rows."""
    use_utc(spark)
    return S.latest_vintage(tables.observations(spark, root))


def series_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Every published vintage of each series and date, with the size of each revision."""
    use_utc(spark)
    return S.revision_history(tables.observations(spark, root))


def observation_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per series, row counts by defect: invalid dates, missing markers, junk, repeats, revisions."""
    use_utc(spark)
    return S.quality_report(tables.observations(spark, root))


def series_window_scan(spark: SparkSession, root: str, series: Sequence[str] = S.DEFAULT_SERIES,
                       start=HISTORY_START, end=None) -> DataFrame:
    """Raw rows of the chosen series from ``start`` to ``end``, both inclusive and None for open, as fetched."""
    use_utc(spark)
    return S.window_scan(tables.observations(spark, root), series, start, end)


def reverse_repo_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily overnight reverse repo values over the preset period, without filling."""
    use_utc(spark)
    return S.reverse_repo_history(tables.observations(spark, root))


def daily_series_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change of each filled series from its previous observed date."""
    use_utc(spark)
    return S.daily_changes(S.forward_fill_series(tables.observations(spark, root)))


def monthly_series_means(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean, low, high and days with a value per series."""
    use_utc(spark)
    return S.monthly_means(tables.observations(spark, root))


def series_gap_report(spark: SparkSession, root: str, series: Sequence[str] | None = None) -> DataFrame:
    """Runs of business days without a usable value inside each series' span."""
    use_utc(spark)
    return S.gap_report(tables.observations(spark, root), series)


def rolling_spread_stats(spark: SparkSession, root: str, rows: int = 30) -> DataFrame:
    """Trailing 30-row mean, standard deviation and z-score of each configured spread."""
    use_utc(spark)
    curve = S.yield_curve(tables.observations(spark, root)).frame
    return S.rolling_stats(S.long_spreads(curve), rows)


def series_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of each series' values."""
    use_utc(spark)
    return S.value_quantiles(tables.observations(spark, root))


def spread_inversion_spells(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of curve dates on which the 10-year minus 2-year spread is negative."""
    use_utc(spark)
    return S.inversion_spells(S.yield_curve(tables.observations(spark, root)).frame)


def seeded_incremental_fill(spark: SparkSession, root: str, cut=date(2025, 1, 1)) -> DataFrame:
    """Forward fill of the batch from ``cut`` on, carrying each series' last earlier value in."""
    use_utc(spark)
    return S.seeded_fill(tables.observations(spark, root), cut)


def curve_schema_columns(series: Sequence[str], spreads) -> list[str]:
    """The yields table's columns: date, the configured series, then the configured spreads."""
    return ["date", *dict.fromkeys(series), *[S.spread_name(a, b) for a, b in spreads]]


def pad_columns(wide: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add NULL DOUBLE columns for configured series or spreads that had no data, in config order."""
    out = wide
    for c in columns:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("double"))
    extra = [c for c in out.columns if c not in columns]
    return out.select(*[S.quoted(c) for c in columns], *[S.quoted(c) for c in extra])


def latest_stored_date(spark: SparkSession, path: str):
    """Largest stored date of a yields table; None when the table is absent or empty."""
    if not table_exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max("date")).first()[0]


def load_window(latest, today: date, default_start: date = HISTORY_START):
    """Start, end and status of an incremental load: the day after the stored mark up to today."""
    start = default_start if latest is None else latest + timedelta(days=1)
    return start, today, ("skipped" if start > today else "pending")


def stored_seed(spark: SparkSession, path: str, series: Sequence[str]) -> DataFrame:
    """The last stored non-NULL value of each series column of a yields table: ``(series_id, value)``.

    One aggregated row is built (one ``max_by`` per series), then turned into one row per series.
    """
    stored = spark.read.parquet(path)
    present = [s for s in series if s in stored.columns]
    if not present:
        return spark.createDataFrame([], "series_id string, value double")
    last = stored.agg(*[F.max_by(S.quoted(s), F.when(S.quoted(s).isNotNull(), F.col("date"))).alias(s)
                        for s in present])
    pairs = F.explode(F.array(*[F.struct(F.lit(s).alias("series_id"), S.quoted(s).cast("double").alias("value"))
                                for s in present]))
    return last.select(pairs.alias("p")).select("p.series_id", "p.value").where(F.col("value").isNotNull())


def incremental_yield_load(spark: SparkSession, root: str, target: str | None = None,
                           audit: str | None = None, today: date | None = None,
                           series: Sequence[str] = S.DEFAULT_SERIES, spreads=S.DEFAULT_SPREADS,
                           table_name: str = "daily_treasury_yields", seed: bool = False) -> DataFrame:
    """Append the yield-curve rows for dates not yet stored, and record one audit row.

    The window runs from the day after the stored high-water mark (or 1968-01-01) to ``today``;
    filling sees only that window, unless ``seed`` carries each series' last stored value into it.
    Dates at or before the mark are never loaded again, so a rerun after success appends nothing
    and a rerun after a stop before the append loads the same window. Returns exactly the appended
    rows.
    """
    use_utc(spark)
    if target is None or audit is None:
        base = run_dir(spark, "yield-load")
        target = target or f"{base}/{table_name}"
        audit = audit or f"{base}/load_audit_log"
    today = today or date.today()
    columns = curve_schema_columns(series, spreads)
    latest = start = None
    try:
        latest = latest_stored_date(spark, target)
        start, end, status = load_window(latest, today)
        if status == "skipped":
            write_audit_row(audit, audit_row(spark, project_id=None, dataset_id=None, table_name=target,
                                             start_date=start, end_date=end, row_count=0, status="skipped"))
            return spark.createDataFrame([], _curve_struct(columns))
        # Every configured column is kept (NULL when its series has no rows in the window).
        carried = stored_seed(spark, target, series) if (seed and latest is not None) else None
        curve = S.yield_curve(tables.observations(spark, root), series, spreads, start, end,
                              seed=carried, detect_missing=False)
        rows = pad_columns(curve.frame, columns)
        metrics = Observation("yield_load")
        # The count sits above the sort, so the sort's sampling pass is not counted.
        counted = rows.orderBy("date").observe(metrics, F.count(F.lit(1)).alias("rows"))
        write_table(counted, target, mode="append")
        written = int(metrics.get["rows"])
        write_audit_row(audit, audit_row(spark, project_id=None, dataset_id=None, table_name=target,
                                         start_date=start, end_date=end, row_count=written,
                                         status="success"))
    except Exception as exc:
        write_audit_row(audit, audit_row(spark, project_id=None, dataset_id=None, table_name=target,
                                         start_date=start, end_date=today, row_count=0, status="failed",
                                         error_message=str(exc)))
        raise
    stored = spark.read.schema(_curve_struct(columns)).parquet(target)
    return stored.where(F.col("date") > F.lit(latest)) if latest is not None else stored


def repair_yields(spark: SparkSession, root: str, stored: str, repaired: str, audit: str,
                  series: Sequence[str] = S.DEFAULT_SERIES, spreads=S.DEFAULT_SPREADS,
                  table_name: str = "daily_treasury_yields") -> DataFrame:
    """Bring a yields table up to date with values revised or published late; returns what changed.

    Dates up to the latest stored one are rebuilt from the most recently published values; later dates are
    left to the incremental load. The result is written as a new table at ``repaired`` and the stored one is
    kept, so a stopped run loses nothing and can be repeated. Dates without observations keep their row. The
    audit row counts the changed and inserted dates. One row per changed date and column is returned.
    """
    use_utc(spark)
    columns = curve_schema_columns(series, spreads)
    latest = None
    try:
        latest = latest_stored_date(spark, stored)
        old = spark.read.schema(_curve_struct(columns)).parquet(stored).select(
            "date", F.struct(*[S.quoted(c) for c in columns[1:]]).alias("old"))
        new = S.vintage_curve(tables.observations(spark, root), series, spreads).where(
            F.col("date") <= F.lit(latest)).select("date", F.struct(*[S.quoted(c) for c in columns[1:]]).alias("new"))
        # One row per calendar date, staged so that the table and the report agree.
        base = run_dir(spark, "yield-repair")
        old.join(new, "date", "full").write.parquet(f"{base}/compared")
        compared = spark.read.parquet(f"{base}/compared")
        compared.select("date", F.coalesce("new", "old").alias("row")).select("date", "row.*").orderBy("date") \
            .write.mode("errorifexists").parquet(repaired)
        touched = compared.where(F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))).count()
        write_audit_row(audit, audit_row(spark, project_id=None, dataset_id=None, table_name=table_name,
                                         start_date=None, end_date=latest, row_count=touched, status="success"))
    except Exception as exc:
        write_audit_row(audit, audit_row(spark, project_id=None, dataset_id=None, table_name=table_name,
                                         start_date=None, end_date=latest, row_count=0, status="failed",
                                         error_message=str(exc)))
        raise
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("old")[c].alias("old_value"), F.col("new")[c].alias("new_value"))
        for c in columns[1:]]))
    return (compared.where(F.col("new").isNotNull()).select("date", cells.alias("c")).select("date", "c.*")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def _curve_struct(columns: Sequence[str]):
    from pyspark.sql.types import DateType, DoubleType, StructField, StructType
    return StructType([StructField(columns[0], DateType(), True)]
                      + [StructField(c, DoubleType(), True) for c in columns[1:]])



# Expected-result SQL (DuckDB) over the landed tables, stating what the jobs above return with their
# default parameters. Tests run both and compare.

_CLEAN_OBSERVATIONS_CTE = r"""
clean AS (
  SELECT series_id, CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) AS date,
         CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(trim(value) AS DOUBLE) END AS value,
         realtime_start
  FROM observations
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(date, '%Y-%m-%d') IS NOT NULL
)"""

_FILLED_CTE = _CLEAN_OBSERVATIONS_CTE + r""",
collapsed AS (SELECT series_id, date, max(value) AS raw_value FROM clean GROUP BY series_id, date),
filled AS (
  SELECT series_id, date, raw_value,
         last_value(raw_value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
  FROM collapsed
)"""

_CURVE_CTE = _CLEAN_OBSERVATIONS_CTE + r""",
collapsed AS (
  SELECT series_id, date, max(value) AS raw_value FROM clean
  WHERE series_id IN ('DGS10', 'DGS2', 'FEDFUNDS') GROUP BY series_id, date),
filled AS (
  SELECT series_id, date,
         last_value(raw_value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
  FROM collapsed
),
wide AS (
  SELECT date, max(CASE WHEN series_id = 'DGS10' THEN value END) AS DGS10,
         max(CASE WHEN series_id = 'DGS2' THEN value END) AS DGS2,
         max(CASE WHEN series_id = 'FEDFUNDS' THEN value END) AS FEDFUNDS
  FROM filled GROUP BY date
),
curve AS (
  SELECT date, DGS10, DGS2, FEDFUNDS, DGS10 - DGS2 AS DGS10_DGS2_spread, DGS10 - FEDFUNDS AS DGS10_FEDFUNDS_spread
  FROM wide
)"""

YIELD_CURVE_SQL = "WITH " + _CURVE_CTE + "\nSELECT * FROM curve ORDER BY date"

CLEAN_OBSERVATIONS_SQL = "WITH " + _CLEAN_OBSERVATIONS_CTE + "\nSELECT series_id, date, value, realtime_start FROM clean"

FORWARD_FILL_SERIES_SQL = "WITH " + _FILLED_CTE + "\nSELECT series_id, date, raw_value, value FROM filled"

MISSING_SERIES_SQL = "WITH " + _CLEAN_OBSERVATIONS_CTE + r"""
SELECT series_id FROM (VALUES ('DGS10'), ('DGS2'), ('FEDFUNDS')) AS wanted(series_id)
WHERE series_id NOT IN (SELECT series_id FROM clean)"""

SERIES_HIGH_WATER_MARKS_SQL = "WITH " + _CLEAN_OBSERVATIONS_CTE + r""",
marks AS (
  SELECT series_id, max(date) AS last_date, max(date) FILTER (WHERE value IS NOT NULL) AS last_value_date,
         count(*) AS rows
  FROM clean GROUP BY series_id
),
per_date AS (SELECT series_id, date, max(value) AS v FROM clean GROUP BY series_id, date)
SELECT m.series_id, m.last_date, m.last_value_date, p.v AS last_value, m.rows
FROM marks m LEFT JOIN per_date p ON p.series_id = m.series_id AND p.date = m.last_value_date"""

LATEST_VINTAGE_OBSERVATIONS_SQL = "WITH " + _CLEAN_OBSERVATIONS_CTE + r""",
latest AS (
  SELECT series_id, date, max(realtime_start) AS published, count(DISTINCT realtime_start) AS versions
  FROM clean GROUP BY series_id, date
)
SELECT l.series_id, l.date, max(c.value) AS value, l.published, l.versions
FROM latest l JOIN clean c ON c.series_id = l.series_id AND c.date = l.date AND c.realtime_start = l.published
GROUP BY l.series_id, l.date, l.published, l.versions"""

OBSERVATION_QUALITY_REPORT_SQL = r"""
WITH marked AS (
  SELECT *, COALESCE(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND TRY_STRPTIME(date, '%Y-%m-%d') IS NOT NULL, false) AS ok
  FROM observations
),
counts AS (
  SELECT series_id, count(*) AS rows, count(*) FILTER (WHERE NOT ok) AS invalid_dates,
         count(*) FILTER (WHERE ok AND (value IS NULL OR value = '.')) AS missing,
         count(*) FILTER (WHERE ok AND value IS NOT NULL AND value <> '.'
                          AND NOT regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?')) AS junk
  FROM marked GROUP BY series_id
),
distinct_rows AS (SELECT series_id, count(*) AS d FROM (SELECT DISTINCT * FROM observations) GROUP BY series_id),
revised AS (
  SELECT series_id, count(*) FILTER (WHERE v > 1) AS revised_dates
  FROM (SELECT series_id, date, count(DISTINCT realtime_start) AS v FROM marked WHERE ok GROUP BY series_id, date)
  GROUP BY series_id
)
SELECT c.series_id, c.rows, c.invalid_dates, c.missing, c.junk, c.rows - d.d AS exact_repeats,
       COALESCE(r.revised_dates, 0) AS revised_dates
FROM counts c JOIN distinct_rows d USING (series_id) LEFT JOIN revised r USING (series_id)"""

SERIES_WINDOW_SCAN_SQL = r"""
SELECT series_id, date, value, realtime_start FROM observations
WHERE series_id IN ('DGS10', 'DGS2', 'FEDFUNDS')
  AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) BETWEEN DATE '1968-01-01' AND DATE '2025-04-08'"""

REVERSE_REPO_HISTORY_SQL = "WITH " + _CLEAN_OBSERVATIONS_CTE + r"""
SELECT date, max(value) AS RRPONTSYD FROM clean
WHERE series_id = 'RRPONTSYD' AND date BETWEEN DATE '2013-10-14' AND DATE '2025-04-08'
GROUP BY date"""

DAILY_SERIES_CHANGES_SQL = "WITH " + _FILLED_CTE + r"""
SELECT series_id, date, value, lag(date) OVER w AS prev_date, value - lag(value) OVER w AS change
FROM filled WINDOW w AS (PARTITION BY series_id ORDER BY date)"""

MONTHLY_SERIES_MEANS_SQL = "WITH " + _CLEAN_OBSERVATIONS_CTE + r""",
collapsed AS (SELECT series_id, date, max(value) AS v FROM clean GROUP BY series_id, date)
SELECT series_id, CAST(date_trunc('month', date) AS DATE) AS month, avg(v) AS mean, min(v) AS low,
       max(v) AS high, count(v) AS days
FROM collapsed GROUP BY 1, 2"""

SERIES_GAP_REPORT_SQL = "WITH " + _CLEAN_OBSERVATIONS_CTE + r""",
valued AS (SELECT DISTINCT series_id, date FROM clean WHERE value IS NOT NULL),
span AS (SELECT series_id, min(date) AS lo, max(date) AS hi FROM valued GROUP BY series_id),
days AS (
  SELECT s.series_id, CAST(g.d AS DATE) AS d
  FROM span s, generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
  WHERE isodow(g.d) <= 5
),
flagged AS (
  SELECT d.series_id, d.d, v.date IS NULL AS gap,
         row_number() OVER (PARTITION BY d.series_id ORDER BY d.d) AS rn
  FROM days d LEFT JOIN valued v ON v.series_id = d.series_id AND v.date = d.d
),
islands AS (
  SELECT series_id, d, rn - row_number() OVER (PARTITION BY series_id ORDER BY d) AS grp
  FROM flagged WHERE gap
)
SELECT series_id, min(d) AS gap_start, max(d) AS gap_end, count(*) AS business_days
FROM islands GROUP BY series_id, grp"""

ROLLING_SPREAD_STATS_SQL = "WITH " + _CURVE_CTE + r""",
long AS (
  SELECT 'DGS10_DGS2_spread' AS spread, date, DGS10_DGS2_spread AS value FROM curve
  UNION ALL SELECT 'DGS10_FEDFUNDS_spread', date, DGS10_FEDFUNDS_spread FROM curve
),
stats AS (
  SELECT spread, date, value, avg(value) OVER w AS mean, stddev_samp(value) OVER w AS stddev,
         count(value) OVER w AS n
  FROM long WINDOW w AS (PARTITION BY spread ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT spread, date, value, mean, stddev,
       CASE WHEN stddev IS NOT NULL AND stddev <> 0 THEN (value - mean) / stddev END AS z, n
FROM stats WHERE value IS NOT NULL"""

SEEDED_INCREMENTAL_FILL_SQL = "WITH " + _FILLED_CTE + r"""
SELECT series_id, date, value FROM filled WHERE date >= DATE '2025-01-01'"""

SPREAD_INVERSION_SPELLS_SQL = "WITH " + _CURVE_CTE + r""",
marked AS (
  SELECT date, DGS10_DGS2_spread AS s, COALESCE(DGS10_DGS2_spread < 0, false) AS neg FROM curve
),
runs AS (
  SELECT date, s, neg, sum(CASE WHEN neg THEN 0 ELSE 1 END) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS run
  FROM marked
)
SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS days, min(s) AS min_spread
FROM runs WHERE neg GROUP BY run"""
SERIES_REVISION_HISTORY_SQL = "WITH " + _CLEAN_OBSERVATIONS_CTE + r""",
per_vintage AS (
  SELECT series_id, date, realtime_start, max(value) AS value FROM clean GROUP BY series_id, date, realtime_start
)
SELECT series_id, date, realtime_start,
       CAST(row_number() OVER w AS INTEGER) AS vintage, value, lag(value) OVER w AS previous_value,
       value - lag(value) OVER w AS revision
FROM per_vintage WINDOW w AS (PARTITION BY series_id, date ORDER BY realtime_start)"""


# Jobs runnable by name from the command line, each taking (spark, tables folder).
YIELDS_AS_KNOWN_SQL = r"""
WITH c AS (
  SELECT series_id, CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) AS date, realtime_start,
         CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(value) AS DOUBLE) END AS value
  FROM observations
  WHERE series_id IN ('DGS10', 'DGS2', 'FEDFUNDS') AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_STRPTIME(date, '%Y-%m-%d') IS NOT NULL
),
v AS (
  SELECT series_id, date, realtime_start, max(value) AS value,
         lead(realtime_start) OVER (PARTITION BY series_id, date ORDER BY realtime_start) AS replaced
  FROM c GROUP BY series_id, date, realtime_start
),
k AS (
  SELECT d.day, v.series_id, arg_max(v.value, v.date) AS value
  FROM (SELECT DISTINCT date AS day FROM c) d LEFT JOIN v
    ON v.date <= d.day AND v.realtime_start <= strftime(d.day, '%Y-%m-%d')
   AND (v.replaced IS NULL OR v.replaced > strftime(d.day, '%Y-%m-%d')) AND v.value IS NOT NULL
  GROUP BY 1, 2
),
w AS (
  SELECT day, max(value) FILTER (WHERE series_id = 'DGS10') AS a, max(value) FILTER (WHERE series_id = 'DGS2') AS b,
         max(value) FILTER (WHERE series_id = 'FEDFUNDS') AS f FROM k GROUP BY day
)
SELECT day AS date, a AS DGS10, b AS DGS2, f AS FEDFUNDS, a - b AS DGS10_DGS2_spread, a - f AS DGS10_FEDFUNDS_spread FROM w"""

JOBS = (
    "repair_yields",
    "yields_as_known",
    "yield_curve",
    "clean_observations",
    "forward_fill_series",
    "missing_series",
    "series_high_water_marks",
    "latest_vintage_observations",
    "observation_quality_report",
    "series_revision_history",
    "series_window_scan",
    "reverse_repo_history",
    "incremental_yield_load",
    "seeded_incremental_fill",
    "daily_series_changes",
    "monthly_series_means",
    "series_gap_report",
    "rolling_spread_stats",
    "series_value_quantiles",
    "spread_inversion_spells",
)
