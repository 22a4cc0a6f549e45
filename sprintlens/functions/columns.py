"""Scalar column functions for untidy export cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sprintlens import config

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(config.WHITESPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; keep case; empty -> null.

    Spark's ``trim`` only removes ASCII spaces, while exports carry tabs,
    line breaks and no-break spaces around keys and names.
    """
    return F.nullif(strip_text(c), F.lit(""))


def label_text(c: Column | str) -> Column:
    """A sheet or header label: no-break spaces become spaces, then trimmed."""
    return strip_text(F.replace(_col(c), F.lit(config.NBSP), F.lit(" ")))


def lower_label(c: Column | str) -> Column:
    """Trimmed, lower-cased label used for case-insensitive comparisons."""
    return F.lower(label_text(c))


def to_number_or_null(c: Column | str) -> Column:
    """Read a number from text; anything that is not a plain finite number is null.

    ``try_cast`` alone would accept '1d' and 'NaN', so the text must first
    consist of digits, signs, dots and exponents only.
    """
    text = strip_text(c)
    value = F.when(text.rlike(config.NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def to_number(c: Column | str) -> Column:
    """Like :func:`to_number_or_null`, but unreadable values count as 0."""
    return F.coalesce(to_number_or_null(c), F.lit(0.0))


def to_datetime(c: Column | str) -> Column:
    """Parse an export date-time with the known layouts; unreadable -> null.

    The result carries no time zone (``timestamp_ntz``): texts are read as UTC and turned
    back by counting seconds, so the session time zone and its clock changes play no part.
    A cheap shape test guards each layout: a failed parse raises inside the
    JVM, which costs far more than the regex.
    """
    text = strip_text(c)
    attempts = [
        F.when(text.rlike(shape), F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{pattern} Z")))
        for pattern, shape in zip(config.DATETIME_PATTERNS, config.DATETIME_SHAPES)
    ]
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=F.unix_seconds(F.coalesce(*attempts)))


def is_done(c: Column | str) -> Column:
    """True when the trimmed, lower-cased status is a finished status; null is not done."""
    return F.coalesce(F.lower(clean_text(c)).isin(*config.DONE_STATUSES), F.lit(False))


def project_of(key: Column | str) -> Column:
    """Project prefix of a ticket key, or null when the key has none."""
    return F.nullif(F.regexp_extract(_col(key), config.PROJECT_PATTERN, 1), F.lit(""))


def round_even(c: Column | str, places: int = 2) -> Column:
    """Round half to even on the scaled double (1 hour = 0.125 days -> 0.12)."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def hours_to_days(hours: Column | str) -> Column:
    return round_even(_col(hours) / F.lit(float(config.HOURS_PER_DAY)))


def safe_pct(part: Column | str, total: Column | str, places: int = 2, zero_when_empty: bool = True) -> Column:
    """``part / total * 100`` rounded; 0 (or null) when the total is not positive."""
    pct = round_even(_col(part) / _col(total) * F.lit(100.0), places)
    fallback = F.lit(0.0) if zero_when_empty else F.lit(None).cast("double")
    return F.when(_col(total) > 0, pct).otherwise(fallback)


def priority_rank(c: Column | str, scale: tuple[str, ...]) -> Column:
    """Sort rank of a priority on the given scale; unknown values rank 99."""
    mapping = F.create_map(*[x for i, p in enumerate(scale) for x in (F.lit(p), F.lit(i))])
    return F.coalesce(F.try_element_at(mapping, F.lower(_col(c))), F.lit(config.PRIORITY_UNKNOWN_RANK))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days between two timestamps (elapsed seconds / 86400), rounded to 2 places."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return round_even(micros / F.lit(1e6 * config.SECONDS_PER_DAY))


def display_date(c: Column | str) -> Column:
    """Dates shown as yyyy-MM-dd; nulls as empty text."""
    return F.coalesce(F.date_format(_col(c), "yyyy-MM-dd"), F.lit(""))


def display_text(c: Column | str) -> Column:
    """Any value shown as text; nulls as empty text."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))
