"""Timestamp text and time arithmetic in the wire format of the readings.

Messages carry times as 'YYYY-MM-DD HH:MM:SS.ffffff', with the fraction left
out when it is zero.  A plain Spark string cast would trim trailing zeros of
the fraction ('.120000' becomes '.12'), so the text is rendered explicitly.

Truck clocks are zone-less (TIMESTAMP_NTZ) while broker times are instants
(TIMESTAMP).  The helpers compare them by reading the zone-less time as UTC,
through epoch microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "1970-01-01 00:00:00"


def epoch_ntz() -> Column:
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz")


def render_time(ts: Column) -> Column:
    """Render a TIMESTAMP_NTZ as wire text; null stays null."""
    full = F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def instant_to_utc_ntz(ts: Column) -> Column:
    """The UTC wall clock of an instant, as a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch_ntz())


def render_instant_utc(ts: Column) -> Column:
    """Render a TIMESTAMP (an instant) as its UTC wall-clock wire text."""
    return render_time(instant_to_utc_ntz(ts))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(instant_to_utc_ntz(ts))


def ntz_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zone-less time read as UTC."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)


def seconds_between(earlier: Column, later: Column) -> Column:
    """``later - earlier`` in seconds (DOUBLE, microsecond precision).

    Both arguments are epoch microseconds (BIGINT).
    """
    return (later - earlier) / F.lit(1_000_000.0)
