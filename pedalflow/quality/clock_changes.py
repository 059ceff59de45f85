"""Detect rides whose duration is distorted by daylight saving time (DST).

Trip timestamps are local wall-clock times, and the models do not adjust them. A ride that spans the spring
transition appears an hour longer, and one that spans the autumn transition an hour shorter, often enough to be dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.city import TIME_ZONE
from pedalflow.operators.trips import duration_seconds, rejection_reason


def _utc_offset_lag_seconds(time_sql: str) -> Column:
    """Return the seconds that local time lags UTC. Skipped and ambiguous times use the pre-transition offset."""
    return F.expr(
        f"unix_timestamp(convert_timezone('{TIME_ZONE}', 'UTC', {time_sql})) - unix_timestamp({time_sql})"
    )


def dst_affected_rides(deduplicated_trips: DataFrame) -> DataFrame:
    """Return the deduplicated trips that span a DST transition, with apparent and true duration and cleaning outcome.

    A ride that appears to end before it starts, with both times in the repeated hour, is assumed to span the transition.
    """
    offset_change = _utc_offset_lag_seconds("ended_at") - _utc_offset_lag_seconds(
        "started_at"
    )
    overlap_seconds = _utc_offset_lag_seconds(
        "ended_at + INTERVAL '1' HOUR"
    ) - _utc_offset_lag_seconds("started_at")
    correction = F.when(F.expr("ended_at >= started_at"), offset_change).when(
        (offset_change == 0) & (overlap_seconds > 0), overlap_seconds
    )
    return deduplicated_trips.where(correction != 0).select(
        "ride_id",
        "started_at",
        "ended_at",
        duration_seconds().alias("apparent_seconds"),
        (duration_seconds() + correction).alias("true_seconds"),
        F.coalesce(rejection_reason(), F.lit("kept")).alias("outcome"),
    )
