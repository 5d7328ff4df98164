"""UTC date and timestamp functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursegauge.functions.expressions import ColumnOrName

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def _floor_micros(instant: ColumnOrName, unit: int) -> Column:
    micros = F.unix_micros(instant)
    return micros - F.pmod(micros, F.lit(unit))


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (_floor_micros(instant, _DAY_MICROS) / _DAY_MICROS).cast("int")
    )


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return F.timestamp_micros(_floor_micros(instant, _HOUR_MICROS))


def add_seconds(instant: ColumnOrName, seconds: Column) -> Column:
    """Add the given number of elapsed seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(instant) + seconds.cast("bigint") * 1_000_000
    )


def parse_utc_time(text: ColumnOrName) -> Column:
    """A valid time written like ``2024-01-31T09:30:00Z``; anything else is null."""
    return F.regexp_extract(text, r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z", 0).try_cast(
        "timestamp"
    )
