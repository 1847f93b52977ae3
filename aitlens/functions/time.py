"""Column expressions for stamps.

Stamps arrive as ISO-8601 text in several styles. A stamp is valid when it has the strict layout
``yyyy-mm-dd[T ]hh:mm:ss[.f][Z|+hh:mm|-hh:mm]`` and names a real date and time. Zone-less stamps are
UTC. Conversion appends ``Z`` to zone-less text, so the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The accepted stamp layout (ASCII digits).
STAMP_LAYOUT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})?"
_ZONE_SUFFIX = r"(?:Z|[+-][0-9]{2}:[0-9]{2})$"


def iso_to_utc(text: Column) -> Column:
    """Stamp text already known to have the strict layout -> UTC instant, NULL if not a real date-time.

    ``try_cast`` gives NULL for impossible dates (month 13, 30 February, hour 25) instead of failing.
    """
    with_zone = F.when(text.rlike(_ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return with_zone.try_cast("timestamp")


def parse_stamp(text: Column) -> Column:
    """Strict stamp text -> UTC instant; NULL when the layout is wrong or the date-time is not real."""
    return F.when(text.rlike(rf"^{STAMP_LAYOUT}\z"), iso_to_utc(text))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds (double, microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def floor_minute(ts: Column) -> Column:
    """Truncate an instant to its whole UTC minute, independent of the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(60_000_000)) * F.lit(60_000_000))
