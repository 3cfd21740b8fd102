"""Column helpers: parsing, cleaning, rounding and time conversion.

All helpers return built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, then an optional point followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A calendar date written as yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Characters stripped from both ends of a tag.
TAG_STRIP = " \t\r\n"
HOUR_MS = 3_600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """The number in a text value, or NULL for missing markers, junk, NaN and NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_decimal_text(c) -> Column:
    """True when the value, trimmed of spaces, is a plain decimal number; NULL text gives False."""
    return F.coalesce(F.trim(_col(c)).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_date(c) -> Column:
    """The DATE in a yyyy-MM-dd text, or NULL when the text is not a real calendar date."""
    text = _col(c)
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def usable(c) -> Column:
    """True for a value that is neither NULL nor NaN."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v)


def sum_usable(c) -> Column:
    """Sum of non-NULL, non-NaN values; 0 when there are none."""
    return F.coalesce(F.sum(nan_to_null(c)), F.lit(0.0))


def round_half_even(c, places: int) -> Column:
    """Scale by 10^places, round to the nearest integer with halves to even, and scale back."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clean_tag(c) -> Column:
    """Trim spaces, tabs, carriage returns and line feeds at both ends; each other space becomes '_'."""
    return F.replace(F.btrim(_col(c), F.lit(TAG_STRIP)), F.lit(" "), F.lit("_"))


def clean_tag_text(tag: str) -> str:
    """``clean_tag`` for a tag given as a parameter rather than a column."""
    return tag.strip(TAG_STRIP).replace(" ", "_")


def default_tag(exchange, base, quote, start) -> Column:
    """``{exchange}_{base}_{quote}_{yyyy-MM-dd_HH:mm of start}`` with every part as typed."""
    return F.concat_ws("_", _col(exchange), _col(base), _col(quote),
                       F.date_format(_col(start), "yyyy-MM-dd_HH:mm"))


def ms_to_timestamp(c) -> Column:
    """Epoch milliseconds to a UTC instant."""
    return F.timestamp_millis(_col(c))


def timestamp_to_ms(c) -> Column:
    """A UTC instant, or a wall-clock value read as UTC, to epoch milliseconds."""
    return F.unix_millis(_col(c).cast("timestamp"))


def wall_clock_to_ms(c) -> Column:
    """Epoch milliseconds of a wall-clock (timestamp without zone) value meant as UTC.

    Jobs pin the session time zone to UTC, so the cast keeps the wall clock unchanged.
    """
    return F.unix_millis(_col(c).cast("timestamp"))


def floor_to(c, width_ms: int) -> Column:
    """Epoch milliseconds rounded down to a multiple of ``width_ms``."""
    v = _col(c)
    return v - F.pmod(v, F.lit(width_ms))


def utc_text(c) -> Column:
    """An instant as 'yyyy-MM-dd HH:mm:ss' in the session time zone (UTC for every job)."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def lower_address(c) -> Column:
    """An address lower-cased for case-insensitive matching."""
    return F.lower(_col(c))


def ts_lit(value) -> Column:
    """A timestamp literal read as UTC wall clock, independent of the machine's local time zone.

    Aware datetimes are converted to UTC first; dates stay dates.
    """
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    if isinstance(value, date):
        return F.lit(value)
    return F.lit(value)


def utc_datetime(micros: int | None) -> datetime | None:
    """Epoch microseconds as an aware UTC datetime."""
    if micros is None:
        return None
    return datetime.fromtimestamp(micros / 1_000_000, tz=timezone.utc)
