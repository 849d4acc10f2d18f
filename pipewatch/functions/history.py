"""Column expressions over the scheduler history.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where Catalyst can push them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Task statuses written by the scheduler.
STATUSES = ("PENDING", "RUNNING", "DONE", "FAILED", "DISABLED")

# Pipeline signatures of support-file pipelines contain one of these markers,
# compared after lower-casing the signature.
SUPPORT_FILE_MARKERS = ("5-support_files", "5_support_files")

# Task families whose name starts with this text are ad-hoc client pulls and
# are left out of the reports (case-sensitive).
EXCLUDED_NAME_PREFIX = "client."

# Length of the client code at the start of a pipeline signature.
CLIENT_CODE_LENGTH = 7


def ts_lit(day: dt.date | str) -> Column:
    """Midnight at the start of `day` as a TIMESTAMP_NTZ literal."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(dt.datetime(day.year, day.month, day.day))


def in_date_window(
    ts: Column,
    date_start: dt.date | str | None = None,
    date_end: dt.date | str | None = None,
    include_end_day: bool = False,
) -> Column:
    """`date_start 00:00 <= ts <= date_end 00:00`, each bound optional.

    The end bound is midnight at the start of the end day, so that day is
    excluded but for its first instant. `include_end_day` keeps the whole end
    day instead (`ts < date_end + 1 day`). `ts` stays bare so the comparison
    reaches the Parquet or JDBC scan.
    """
    cond = F.lit(True)
    if date_start is not None:
        cond = cond & (ts >= ts_lit(date_start))
    if date_end is not None:
        if include_end_day:
            end = dt.date.fromisoformat(date_end) if isinstance(date_end, str) else date_end
            cond = cond & (ts < ts_lit(end + dt.timedelta(days=1)))
        else:
            cond = cond & (ts <= ts_lit(date_end))
    return cond


def day_window_contains(day: Column, is_midnight: Column, date_start: Column, date_end: Column) -> Column:
    """The day-grained form of `in_date_window` for per-day pre-aggregates.

    An event of calendar day `day` lies in [date_start 00:00, date_end 00:00]
    when its day is inside [date_start, date_end), or it falls exactly on
    midnight of date_end.
    """
    return (day >= date_start) & ((day < date_end) | ((day == date_end) & is_midnight))


def client_id(signature: Column) -> Column:
    """Client code: the first seven characters of the signature, as written."""
    return F.substring(signature, 1, CLIENT_CODE_LENGTH)


def is_support_file_signature(signature: Column, markers=SUPPORT_FILE_MARKERS) -> Column:
    low = F.lower(signature)
    cond = F.lit(False)
    for marker in markers:
        cond = cond | low.contains(marker)
    return F.coalesce(cond, F.lit(False))


def is_reported_family(name: Column, excluded_prefix: str = EXCLUDED_NAME_PREFIX) -> Column:
    """Non-null task family that does not start with the excluded prefix."""
    return name.isNotNull() & ~name.startswith(excluded_prefix)


def pattern_alternation(patterns) -> str | None:
    """Joins client patterns into one unanchored regular expression."""
    patterns = list(patterns or [])
    return "|".join(patterns) if patterns else None


def matches_client_patterns(client: Column, patterns, match: str = "regex") -> Column:
    """Client filter. `regex`: any pattern occurs in the code (unanchored,
    case-sensitive). `prefix`: the code starts with a pattern taken literally.
    No patterns means no filter."""
    patterns = list(patterns or [])
    if not patterns:
        return F.lit(True)
    if match == "prefix":
        cond = F.lit(False)
        for p in patterns:
            cond = cond | client.startswith(F.lit(p))
        return F.coalesce(cond, F.lit(False))
    if match != "regex":
        raise ValueError(f"unknown client match mode {match!r}")
    return F.coalesce(client.rlike(pattern_alternation(patterns)), F.lit(False))


def matches_pattern_array(client: Column, patterns: Column) -> Column:
    """Per-row form of the regex client filter against an array column.
    A null or empty array matches every client."""
    return (
        patterns.isNull()
        | (F.size(patterns) == 0)
        | F.coalesce(F.regexp_like(client, F.array_join(patterns, "|")), F.lit(False))
    )


def hour_of(ts: Column) -> Column:
    return F.hour(ts)


def micros_of(ts: Column) -> Column:
    """Microseconds since 1970 of a zone-less timestamp, whatever the session's
    time zone."""
    seconds = F.unix_date(ts.cast("date")) * F.lit(86_400).cast("long") + F.hour(ts) * 3_600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def hour_start(ts: Column) -> Column:
    """A zone-less timestamp cut to its hour."""
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def weekday_of(ts: Column) -> Column:
    """Day of week with Monday = 0."""
    return F.weekday(ts)


def yearmo_of(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def count_status(event_name: Column, status: str) -> Column:
    """Aggregate: rows whose status is exactly `status`."""
    return F.count(F.when(event_name == status, 1))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator)


def window_start(as_of: Column) -> Column:
    """First day of the third whole month before the month of `as_of`."""
    return F.add_months(F.trunc(as_of, "MM"), -3)


def window_end(as_of: Column) -> Column:
    """Last day of the month before the month of `as_of`."""
    return F.date_sub(F.trunc(as_of, "MM"), 1)


def percent_text(rate: Column) -> Column:
    """A rate as percent text with two decimals, thousands separators and '%'."""
    return F.concat(F.format_number(rate * 100, 2), F.lit("%"))
