"""Interest-rate series: cleaning, forward fill, alignment on date and spreads.

Observations arrive in long form ``(series_id, date, value, realtime_start)`` with text values. A
series holds at most one row per calendar day and vintage, so a single series is bounded by the
calendar (a few hundred rows a year); the table grows by adding series. Per-series windows are
therefore partitioned by ``series_id`` and never see more than one series' history.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import is_decimal_text, parse_date, parse_decimal

# Series and spreads loaded by default: 10-year and 2-year Treasury yields and the fed funds rate.
DEFAULT_SERIES = ("DGS10", "DGS2", "FEDFUNDS")
DEFAULT_SPREADS = (("DGS10", "DGS2"), ("DGS10", "FEDFUNDS"))
# Overnight reverse repo series and the period of its preset history.
REVERSE_REPO_SERIES = "RRPONTSYD"
REVERSE_REPO_START = date(2013, 10, 14)
REVERSE_REPO_END = date(2025, 4, 8)


def quoted(name: str) -> Column:
    """A column whose name may contain dots (series IDs become column names)."""
    return F.col("`" + name.replace("`", "``") + "`")


def spread_name(long: str, short: str) -> str:
    """Column name of the spread long minus short."""
    return f"{long}_{short}_spread"


def _in_range(c: Column, start, end) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return cond


def split_observations(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows with a real yyyy-MM-dd date, and the quarantined rest with their original columns.

    Values parse when, trimmed of spaces, they are plain decimal numbers; everything else is NULL.
    Repeated rows stay.
    """
    parsed = obs.withColumn("_date", parse_date("date"))
    valid = parsed.where(F.col("_date").isNotNull()).select(
        "series_id", F.col("_date").alias("date"), parse_decimal("value").alias("value"), "realtime_start")
    quarantine = parsed.where(F.col("_date").isNull()).drop("_date")
    return valid, quarantine


def clean_observations(obs: DataFrame) -> DataFrame:
    """Typed observations with a real date; see ``split_observations``."""
    return split_observations(obs)[0]


def collapse_daily(clean: DataFrame) -> DataFrame:
    """One row per (series_id, date) carrying the largest parsed value as ``raw_value``.

    Repeats and vintages are merged before the forward fill brings the rows of a series together.
    """
    return clean.groupBy("series_id", "date").agg(F.max("value").alias("raw_value"))


def fill_window() -> Window:
    """Rows of one series from its first date up to the current one."""
    return (Window.partitionBy("series_id").orderBy("date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def forward_fill(collapsed: DataFrame, value: str = "raw_value", out: str = "value") -> DataFrame:
    """Carry the latest earlier non-NULL value of the same series forward; leading gaps stay NULL.

    No rows are added for absent dates. Filling a filled frame changes nothing.
    """
    return collapsed.withColumn(out, F.last(value, ignorenulls=True).over(fill_window()))


def forward_fill_series(obs: DataFrame) -> DataFrame:
    """Long-form filled history of every series: ``series_id, date, raw_value, value``."""
    return forward_fill(collapse_daily(clean_observations(obs)))


def select_series(clean: DataFrame, series: Sequence[str], start=None, end=None) -> DataFrame:
    """Rows of the chosen series (exact match) with dates in [start, end]."""
    return clean.where(F.col("series_id").isin(list(series)) & _in_range(F.col("date"), start, end))


def present_series(rows: DataFrame, series: Sequence[str]) -> list[str]:
    """The requested series that have at least one row, in the requested order.

    The result is bounded by the request, so collecting it is safe.
    """
    found = {r[0] for r in rows.select("series_id").distinct().collect()}
    return [s for s in dict.fromkeys(series) if s in found]


def align_series(filled: DataFrame, series: Sequence[str]) -> DataFrame:
    """One row per date on which any listed series has a row, one column per series.

    A column is NULL on dates its series lacks; nothing is filled across absent dates. Spark's
    pivot with the explicit series list aggregates by (date, series) first and then places each
    value by its index, so the cost per row does not grow with the number of series.
    """
    if not series:
        return filled.select("date").distinct()
    return (filled.where(F.col("series_id").isin(list(series)))
            .groupBy("date").pivot("series_id", list(series)).agg(F.max("value")))


def add_spreads(wide: DataFrame, spreads: Iterable[tuple[str, str]]) -> DataFrame:
    """Add ``{long}_{short}_spread = long - short`` in order, skipping pairs with an absent column."""
    out = wide
    for long, short in spreads:
        if long in out.columns and short in out.columns:
            out = out.withColumn(spread_name(long, short), quoted(long) - quoted(short))
    return out


@dataclass
class YieldCurve:
    """Result of a yield-curve build: the wide frame, the series that had no rows and bad dates."""

    frame: DataFrame
    present: list[str]
    missing: list[str]
    quarantine: DataFrame

    def invalid_dates(self) -> int:
        """Number of rows left out because their date is not a real yyyy-MM-dd date."""
        return self.quarantine.count()


def yield_curve(obs: DataFrame, series: Sequence[str] = DEFAULT_SERIES,
                spreads: Iterable[tuple[str, str]] = DEFAULT_SPREADS, start=None, end=None,
                seed: DataFrame | None = None, detect_missing: bool = True) -> YieldCurve:
    """Wide daily table of the chosen series, cleaned and filled per series, with spreads.

    Filling happens per series before the alignment, and sees only rows in [start, end]. ``seed``
    optionally supplies ``(series_id, value)`` carried into the window from an earlier load.
    With ``detect_missing`` off, every requested series gets a column (all NULL when it has no
    rows) and no job runs to find the absent ones.
    """
    clean, quarantine = split_observations(obs.where(F.col("series_id").isin(list(series))))
    rows = select_series(clean, series, start, end)
    present = present_series(rows, series) if detect_missing else list(dict.fromkeys(series))
    missing = [s for s in dict.fromkeys(series) if s not in present]
    filled = forward_fill(collapse_daily(rows))
    if seed is not None:
        filled = (filled.join(seed.select("series_id", F.col("value").alias("_seed")), "series_id", "left")
                  .withColumn("value", F.coalesce("value", "_seed")).drop("_seed"))
    wide = add_spreads(align_series(filled, present), spreads)
    return YieldCurve(wide, present, missing, quarantine)


def vintage_curve(obs: DataFrame, series: Sequence[str] = DEFAULT_SERIES,
                  spreads: Iterable[tuple[str, str]] = DEFAULT_SPREADS) -> DataFrame:
    """The yield curve from the most recently published value of each series and date."""
    values = latest_vintage(obs.where(F.col("series_id").isin(list(series))))
    filled = forward_fill(values.select("series_id", "date", F.col("value").alias("raw_value")))
    return add_spreads(align_series(filled, series), spreads)


def missing_series(obs: DataFrame, series: Sequence[str], start=None, end=None) -> DataFrame:
    """Requested series with no row with a valid date in [start, end]."""
    spark = obs.sparkSession
    wanted = spark.createDataFrame([(s,) for s in dict.fromkeys(series)], "series_id string")
    present = select_series(clean_observations(obs), series, start, end).select("series_id")
    return wanted.join(present, "series_id", "left_anti")


def series_high_water_marks(obs: DataFrame) -> DataFrame:
    """Per series: latest date, latest date with a usable value, that value and the row count."""
    clean = clean_observations(obs)
    return clean.groupBy("series_id").agg(
        F.max("date").alias("last_date"),
        F.max(F.when(F.col("value").isNotNull(), F.col("date"))).alias("last_value_date"),
        F.max_by(F.col("value"), F.when(F.col("value").isNotNull(),
                                        F.struct("date", "value"))).alias("last_value"),
        F.count(F.lit(1)).alias("rows"),
    )


def latest_vintage(obs: DataFrame) -> DataFrame:
    """One value per series and date from the most recently published rows."""
    clean = clean_observations(obs)
    return clean.groupBy("series_id", "date").agg(
        F.max_by(F.col("value"), F.struct("realtime_start",
                                          F.coalesce(F.col("value"), F.lit(float("-inf"))))).alias("value"),
        F.max("realtime_start").alias("published"),
        F.count_distinct("realtime_start").alias("versions"),
    )


def revision_history(obs: DataFrame) -> DataFrame:
    """Every published vintage of each series and date, with the change from the vintage before.

    Repeated rows of one vintage collapse to their largest parsed value. ``vintage`` numbers the
    vintages of a date from 1 in publication order; ``revision`` is the value minus the previous
    vintage's value (NULL for the first vintage or when either is NULL). Each (series, date) has a
    handful of vintages, so the window per date is small.
    """
    per_vintage = (clean_observations(obs).groupBy("series_id", "date", "realtime_start")
                   .agg(F.max("value").alias("value")))
    w = Window.partitionBy("series_id", "date").orderBy("realtime_start")
    prev = F.lag("value").over(w)
    return per_vintage.select("series_id", "date", "realtime_start",
                              F.row_number().over(w).cast("int").alias("vintage"), "value",
                              prev.alias("previous_value"), (F.col("value") - prev).alias("revision"))


def quality_report(obs: DataFrame) -> DataFrame:
    """Per series, row counts by defect: invalid dates, missing markers, junk, repeats, revisions."""
    d = parse_date("date")
    valid = d.isNotNull()
    missing_marker = F.col("value").isNull() | (F.col("value") == F.lit("."))
    counts = obs.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~valid).alias("invalid_dates"),
        F.count_if(valid & missing_marker).alias("missing"),
        F.count_if(valid & ~missing_marker & ~is_decimal_text("value")).alias("junk"),
    )
    distinct_rows = obs.distinct().groupBy("series_id").agg(F.count(F.lit(1)).alias("_distinct"))
    revised = (obs.where(valid).groupBy("series_id", d.alias("d"))
               .agg(F.count_distinct("realtime_start").alias("_v"))
               .groupBy("series_id").agg(F.count_if(F.col("_v") > 1).alias("revised_dates")))
    return (counts.join(distinct_rows, "series_id").join(revised, "series_id", "left")
            .select("series_id", "rows", "invalid_dates", "missing", "junk",
                    (F.col("rows") - F.col("_distinct")).alias("exact_repeats"),
                    F.coalesce("revised_dates", F.lit(0)).cast("bigint").alias("revised_dates")))


def window_scan(obs: DataFrame, series: Sequence[str], start, end) -> DataFrame:
    """Raw rows of the chosen series with a valid date in [start, end], unchanged, repeats kept."""
    d = parse_date("date")
    return obs.where(F.col("series_id").isin(list(series)) & d.isNotNull()
                     & _in_range(d, start, end)).select("series_id", "date", "value", "realtime_start")


def reverse_repo_history(obs: DataFrame, start=REVERSE_REPO_START, end=REVERSE_REPO_END) -> DataFrame:
    """Daily overnight reverse repo values over the preset period, largest parsed value per date."""
    rows = select_series(clean_observations(obs), [REVERSE_REPO_SERIES], start, end)
    return rows.groupBy("date").agg(F.max("value").alias(REVERSE_REPO_SERIES))


def daily_changes(filled: DataFrame) -> DataFrame:
    """Change of each series from its previous observed date."""
    w = Window.partitionBy("series_id").orderBy("date")
    return filled.select(
        "series_id", "date", "value",
        F.lag("date").over(w).alias("prev_date"),
        (F.col("value") - F.lag("value").over(w)).alias("change"),
    )


def monthly_means(obs: DataFrame) -> DataFrame:
    """Monthly mean, low, high and count of days with a value, per series, without filling."""
    collapsed = clean_observations(obs).groupBy("series_id", "date").agg(F.max("value").alias("v"))
    return collapsed.groupBy("series_id", F.trunc("date", "month").alias("month")).agg(
        F.avg("v").alias("mean"), F.min("v").alias("low"), F.max("v").alias("high"),
        F.count("v").alias("days"))


EPOCH_MONDAY = date(1970, 1, 5)


def business_days_through(c: Column) -> Column:
    """Number of Monday-to-Friday days from 1970-01-05 (a Monday) up to and including ``c``."""
    days = F.datediff(c, F.lit(EPOCH_MONDAY))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)) + 1, F.lit(5))


def business_day_date(n: Column) -> Column:
    """The date of the n-th business day counted by ``business_days_through``."""
    k = n - 1
    return F.date_add(F.lit(EPOCH_MONDAY), (F.floor(k / 5) * 7 + F.pmod(k, F.lit(5))).cast("int"))


def gap_report(obs: DataFrame, series: Sequence[str] | None = None) -> DataFrame:
    """Runs of business days with no usable value inside each series' span of usable values.

    Between two consecutive dates a < b with a value, the business days strictly between them form
    one gap; their number is the business-day count through b, minus that through a, minus one if
    b is itself a business day. No calendar is generated.
    """
    clean = clean_observations(obs)
    if series is not None:
        clean = clean.where(F.col("series_id").isin(list(series)))
    valued = clean.where(F.col("value").isNotNull()).select("series_id", "date").distinct()
    # A weekend value does not break a run of business days, but the span runs from the first to
    # the last value on any day.
    whole = Window.partitionBy("series_id")
    points = (valued.withColumn("_lo", F.min("date").over(whole)).withColumn("_hi", F.max("date").over(whole))
              .where(F.dayofweek("date").between(2, 6) | (F.col("date") == F.col("_lo"))
                     | (F.col("date") == F.col("_hi")))
              .select("series_id", "date"))
    w = Window.partitionBy("series_id").orderBy("date")
    pairs = points.withColumn("next", F.lead("date").over(w)).where(F.col("next").isNotNull())
    through_a = business_days_through(F.col("date"))
    b_is_weekday = F.dayofweek("next").between(2, 6).cast("int")
    missing = business_days_through(F.col("next")) - through_a - b_is_weekday
    gaps = pairs.withColumn("_a", through_a).withColumn("_n", missing).where(F.col("_n") > 0)
    return gaps.select("series_id", business_day_date(F.col("_a") + 1).alias("gap_start"),
                       business_day_date(F.col("_a") + F.col("_n")).alias("gap_end"),
                       F.col("_n").cast("bigint").alias("business_days"))


def spread_columns(wide: DataFrame) -> list[str]:
    """The spread columns of a wide curve."""
    return [c for c in wide.columns if c.endswith("_spread")]


def long_spreads(wide: DataFrame) -> DataFrame:
    """The spread columns of a yield curve as rows ``(spread, date, value)``, one per curve row."""
    names = spread_columns(wide)
    if not names:
        return wide.where(F.lit(False)).select(F.lit("").alias("spread"), "date", F.lit(0.0).alias("value"))
    stacked = wide.select("date", F.explode(F.array(*[
        F.struct(F.lit(n).alias("spread"), quoted(n).alias("value")) for n in names])).alias("s"))
    return stacked.select("s.spread", "date", "s.value")


def rolling_stats(spreads: DataFrame, rows: int = 30) -> DataFrame:
    """Trailing mean, sample standard deviation and z-score over each curve row and the ``rows - 1``
    rows before it, using the non-NULL values among them; rows with a NULL spread get no output.

    Each spread is one calendar-bounded sequence, so the window per spread stays small.
    """
    w = Window.partitionBy("spread").orderBy("date").rowsBetween(-(rows - 1), Window.currentRow)
    out = spreads.select(
        "spread", "date", "value",
        F.avg("value").over(w).alias("mean"),
        F.stddev_samp("value").over(w).alias("stddev"),
        F.count("value").over(w).alias("n"),
    )
    z = F.when(F.col("stddev").isNotNull() & (F.col("stddev") != 0),
               (F.col("value") - F.col("mean")) / F.col("stddev"))
    return out.where(F.col("value").isNotNull()).select("spread", "date", "value", "mean", "stddev",
                                                        z.alias("z"), "n")


def value_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of each series' parsed values."""
    vals = clean_observations(obs).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.01, 0.25, 0.5, 0.75, 0.99], accuracy)
    return (vals.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("series_id", "n", *[F.col("q")[i].alias(n) for i, n in
                                        enumerate(["p01", "p25", "p50", "p75", "p99"])]))


def inversion_spells(curve: DataFrame, column: str = "DGS10_DGS2_spread") -> DataFrame:
    """Maximal runs of consecutive curve rows whose spread is below zero.

    The curve holds one row per calendar date, so the ordered window over it is calendar-bounded.
    """
    if column not in curve.columns:
        spark = curve.sparkSession
        return spark.createDataFrame(
            [], "first_date date, last_date date, days bigint, min_spread double")
    w = Window.orderBy("date")
    neg = F.coalesce(quoted(column) < 0, F.lit(False))
    marked = curve.select("date", quoted(column).alias("s"), neg.alias("neg"))
    # Run id: number of non-negative rows so far; rows of one spell share it.
    runs = marked.withColumn("run", F.sum(F.when(~F.col("neg"), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (runs.where("neg").groupBy("run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"), F.min("s").alias("min_spread"))
        .drop("run"))


def seeded_fill(obs: DataFrame, cut) -> DataFrame:
    """Forward fill of the batch on or after ``cut``, seeded by each series' last value before it."""
    collapsed = collapse_daily(clean_observations(obs))
    stored = collapsed.where(F.col("date") < F.lit(cut))
    batch = collapsed.where(F.col("date") >= F.lit(cut))
    seed = (stored.where(F.col("raw_value").isNotNull()).groupBy("series_id")
            .agg(F.max_by("raw_value", "date").alias("seed")))
    filled = forward_fill(batch)
    return (filled.join(seed, "series_id", "left")
            .select("series_id", "date", F.coalesce("value", "seed").alias("value")))


# Days are numbered from before the first date that a text can name, and end before the last level's second stretch.
_DAY_SHIFT, _LEVELS = 1_000_000, 22


def curve_as_known(obs: DataFrame, series: Sequence[str] = DEFAULT_SERIES,
                   spreads: Iterable[tuple[str, str]] = DEFAULT_SPREADS) -> DataFrame:
    """The wide curve with, on each date, only what was published by then.

    A published value holds for its date until the next publication for that date. This span of days is cut into
    stretches of doubling width, at most two of each. A stretch keeps the value of its latest date; a day looks up one
    stretch of each width and takes the latest date among them. So neither spans nor days are compared pairwise.
    A publication date that isn't in the calendar counts from the next month on; rows without any are left out.
    """
    rows = clean_observations(obs.where(F.col("series_id").isin(list(series))))
    month = F.try_to_date(F.concat(F.substring("realtime_start", 1, 7), F.lit("-01")), "yyyy-MM-dd")
    published = F.coalesce(parse_date("realtime_start"), F.add_months(month, 1))
    versions = rows.groupBy("series_id", "date", published.alias("published")).agg(
        F.max_by("value", F.struct("realtime_start", F.coalesce(F.col("value"), F.lit(float("-inf"))))).alias("value"))
    following = F.lead("published").over(Window.partitionBy("series_id", "date").orderBy("published"))
    day = F.unix_date(F.greatest("date", "published")) + _DAY_SHIFT
    spans = (versions.where(F.col("published").isNotNull()).withColumn("_from", day)
             .withColumn("_to", F.coalesce(F.unix_date(following) + _DAY_SHIFT, F.lit(1 << _LEVELS)))
             .where(F.col("value").isNotNull() & (F.col("_from") < F.col("_to"))))

    def cut(level: Column) -> Column:
        width = F.pow(F.lit(2.0), level)
        first, last = F.ceil(F.col("_from") / width), F.floor(F.col("_to") / width)
        ends = F.array(F.when(first % 2 == 1, first), F.when(last % 2 == 1, last - 1))
        return F.when(first < last, F.transform(F.array_distinct(F.array_compact(ends)), lambda n: F.struct(level.alias("level"), n.alias("stretch"))))

    levels = F.sequence(F.lit(0), F.lit(_LEVELS))
    stretches = (spans.withColumn("_s", F.explode(F.flatten(F.array_compact(F.transform(levels, cut)))))
                 .groupBy("series_id", "_s.level", "_s.stretch").agg(F.max(F.struct("date", "value")).alias("latest")))
    days = rows.select(F.col("date").alias("day")).distinct()
    asked = days.withColumn("level", F.explode(levels)).withColumn(
        "stretch", F.floor((F.unix_date("day") + _DAY_SHIFT) / F.pow(F.lit(2.0), F.col("level"))))
    known = asked.join(stretches, ["level", "stretch"]).groupBy("day", "series_id").agg(F.max("latest").alias("latest"))
    values = days.join(known, "day", "left").select(F.col("day").alias("date"), "series_id", F.col("latest.value").alias("value"))
    wide = values.groupBy("date").agg(*[F.max(F.when(F.col("series_id") == F.lit(s), F.col("value"))).alias(s) for s in series])
    return add_spreads(wide, spreads)
