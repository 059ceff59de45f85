"""Wall-clock arithmetic that is independent of daylight saving time and the session time zone.

`date_trunc` and `date_format` convert TIMESTAMP_NTZ values through the session time zone, which shifts
timestamps that fall in a DST gap. These helpers use TIMESTAMP_NTZ throughout.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.city import TIME_ZONE

SECONDS_PER_HOUR = 3600
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _epoch_seconds_sql(time_col: str) -> str:
    # unix_timestamp truncates fractional seconds towards the epoch, so pre-1970 values need an offset to round down.
    return f"unix_timestamp(if({time_col} < {_EPOCH}, {time_col} - INTERVAL '0.999999' SECOND, {time_col}))"


def epoch_seconds(time_col: str) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    return F.expr(_epoch_seconds_sql(time_col))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds between two timestamps, truncating each to whole seconds first."""
    return F.expr(f"{_epoch_seconds_sql(end_col)} - {_epoch_seconds_sql(start_col)}")


def seconds_to_microminutes(seconds: Column) -> Column:
    """Convert whole seconds to millionths of a minute, rounded to the nearest integer so that sums are exact."""
    return F.floor(seconds * (1e6 / 60) + 0.5)


def epoch_hours(time_col: str) -> Column:
    """Return the hours since the Unix epoch, rounded down. Differences count the hour boundaries crossed."""
    return F.expr(f"floor({_epoch_seconds_sql(time_col)} / {SECONDS_PER_HOUR})")


def hour_start(epoch_hour: Column) -> Column:
    """Convert an `epoch_hours` value to the timestamp at the start of that hour."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '1' HOUR") * epoch_hour


def to_utc_time(instant_col: str) -> Column:
    """Convert an instant, such as a file's modification time, to a TIMESTAMP_NTZ in UTC."""
    return F.expr(f"{_EPOCH} + INTERVAL '0.000001' SECOND * unix_micros({instant_col})")


def utc_to_local_time(utc_time: Column) -> Column:
    """Convert a UTC timestamp to the city's local time, so that load times can be compared with trip times."""
    return F.convert_timezone(F.lit("UTC"), F.lit(TIME_ZONE), utc_time)


def current_local_time() -> Column:
    """Return the current time in the city's time zone."""
    return utc_to_local_time(to_utc_time("current_timestamp()"))


def format_iso_minute(time_col: str) -> Column:
    """Format a timestamp as `yyyy-MM-ddTHH:mm`."""
    return F.expr(f"replace(left(CAST({time_col} AS STRING), 16), ' ', 'T')")


def day_start(day: date) -> Column:
    """Return the timestamp at the start of the given date."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def date_of(time_col: str) -> Column:
    """Cast a date or timestamp to a date."""
    return F.expr(f"CAST({time_col} AS DATE)")


def month_start(time_col: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.expr(f"trunc(CAST({time_col} AS DATE), 'month')")


def is_weekend(time_col: str) -> Column:
    """Return whether a date or timestamp falls on a Saturday or Sunday."""
    return F.expr(f"weekday(CAST({time_col} AS DATE)) >= 5")


def is_on_dates(time_col: str, dates: Collection[date]) -> Column:
    """Return whether a date or timestamp falls on one of the given dates."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return F.expr(
        f"CAST({time_col} AS DATE) IN ({date_literals})" if dates else "false"
    )
