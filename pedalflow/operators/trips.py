"""Clean raw trips: cast types, deduplicate by ride_id, filter invalid rows and add derived columns."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions import clock
from pedalflow.functions.geo import in_service_area
from pedalflow.functions.parsing import parse_number, parse_time
from pedalflow.operators.membership import bloom_might_contain
from pedalflow.schemas import RIDER_TYPES

# Validity thresholds: maximum hour boundaries crossed, and minimum duration of a same-station trip.
MAX_HOUR_BOUNDARIES = 24
MIN_ROUND_TRIP_SECONDS = 60

COORDINATES = ("start_lat", "start_lng", "end_lat", "end_lng")
STATION_COLUMNS = (
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
)
TYPED_COLUMNS = (
    "ride_id",
    "rideable_type",
    "member_casual",
    "started_at",
    "ended_at",
    *STATION_COLUMNS,
    *COORDINATES,
)

# Deduplication keeps the first row when ordered by these columns, ascending with nulls last. The earliest
# start takes precedence; the other columns are tie-breakers that make the result deterministic.
DEDUP_ORDER = (
    "started_at",
    "ended_at",
    "rideable_type",
    *STATION_COLUMNS,
    *COORDINATES,
    "member_casual",
)


def cast_trips(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast raw trips to the typed schema, followed by `extra_columns`. Unparseable values become null."""
    # Use a generator to parse each timestamp once. Spark would inline a plain expression into every filter on it.
    times = F.stack(F.lit(1), parse_time("started_at"), parse_time("ended_at")).alias(
        "start_time", "end_time"
    )
    conversions = {
        "member_casual": F.lower(F.trim("member_casual")),
        "started_at": F.col("start_time"),
        "ended_at": F.col("end_time"),
        "start_station_name": F.trim("start_station_name"),
        "end_station_name": F.trim("end_station_name"),
        **{coordinate: parse_number(coordinate) for coordinate in COORDINATES},
    }
    return (
        raw.select("*", times)
        .withColumns(conversions)
        .selectExpr(*TYPED_COLUMNS, *extra_columns)
    )


def pack_trip() -> Column:
    """Pack the typed columns, except ride_id, into a struct that sorts by `DEDUP_ORDER`."""
    fields = ", ".join(
        f"{column} IS NULL AS no_{column}, {column}" for column in DEDUP_ORDER
    )
    return F.expr(f"struct({fields})")


def unpack_trip(rides: DataFrame, struct_column: str, *extra_columns: str) -> DataFrame:
    """Restore the typed columns from ride_id and the `pack_trip` struct in `struct_column`."""
    fields = (
        f"{struct_column}.{column}" for column in TYPED_COLUMNS if column != "ride_id"
    )
    return rides.selectExpr("ride_id", *fields, *extra_columns)


def may_be_duplicate(df: DataFrame) -> Column:
    """Return a Bloom filter predicate matching every duplicated ride_id, including null, with some false positives.

    The ids are counted eagerly, and only their hashes are shuffled.
    """
    id_hash = F.xxhash64("ride_id")
    return bloom_might_contain(
        id_hash,
        df.groupBy(id_hash.alias("digest")).count().where("count > 1").select("digest"),
    )


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Return one row per ride_id with its input row count in `copies`. All null ids count as one ride.

    Using `min` allows map-side partial aggregation, so even a heavily skewed ride_id shuffles only one row
    per task.
    """
    rides = (
        trips.select("ride_id", pack_trip().alias("copy"))
        .groupBy("ride_id")
        .agg(F.min("copy").alias("copy"), F.count("*").alias("copies"))
    )
    return unpack_trip(rides, "copy", "copies")


def duration_seconds() -> Column:
    """Return a typed trip's wall-clock duration in whole seconds."""
    return clock.seconds_between("started_at", "ended_at")


def rejection_reason(prefix: str = "") -> Column:
    """Return the first validation rule that a typed row fails, or null for a valid trip.

    A `prefix` such as "copy." applies the rules to the fields of a struct.
    """
    start = f"{prefix}started_at"
    end = f"{prefix}ended_at"
    origin = f"{prefix}start_station_id"
    destination = f"{prefix}end_station_id"
    is_round_trip = F.expr(f"{origin} = coalesce({destination}, {origin})")
    return (
        F.when(F.isnull(start), "missing_start")
        .when(F.isnull(end), "missing_end")
        .when(F.expr(f"{end} <= {start}"), "not_after_start")
        .when(
            clock.epoch_hours(end) - clock.epoch_hours(start) > MAX_HOUR_BOUNDARIES,
            "too_long",
        )
        .when(
            (clock.seconds_between(start, end) < MIN_ROUND_TRIP_SECONDS)
            & is_round_trip,
            "false_start",
        )
    )


def filter_valid_trips(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep the trips that pass row-level validation and add the derived columns."""
    return with_derived_columns(
        trips.where(rejection_reason().isNull()), *extra_columns
    )


def with_derived_columns(trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the typed columns, followed by duration, flag and calendar columns, then `extra_columns`."""
    derived = {
        "trip_duration_min": clock.seconds_to_microminutes(duration_seconds()) / 1e6,
        "station_missing": F.isnull("start_station_name"),
        "geo_bad": ~in_service_area("start_lat", "start_lng"),
        "trip_date": clock.date_of("started_at"),
        "trip_hour": clock.hour_start(clock.epoch_hours("started_at")),
        "day_of_week": F.dayname(clock.date_of("started_at")),
        "is_weekend": clock.is_weekend("started_at"),
    }
    return trips.withColumns(derived).selectExpr(
        *TYPED_COLUMNS, *derived, *extra_columns
    )


def clean_trips(raw: DataFrame) -> DataFrame:
    """Cast, deduplicate and validate trips. A ride is dropped if its selected row fails, even if a duplicate passes."""
    return filter_valid_trips(deduplicate_trips(cast_trips(raw)))


def clean_trips_in_bulk(raw: DataFrame) -> DataFrame:
    """Compute `clean_trips`, shuffling only `may_be_duplicate` rows at the cost of two extra scans of the raw table."""
    maybe_duplicate = may_be_duplicate(raw)
    deduplicated = deduplicate_trips(cast_trips(raw.where(maybe_duplicate))).drop(
        "copies"
    )
    return filter_valid_trips(
        cast_trips(raw.where(~maybe_duplicate)).union(deduplicated)
    )


def clean_movements(raw: DataFrame) -> DataFrame:
    """Compute `clean_trips` with coordinates and rider type pruned, so they are neither read nor shuffled.

    These columns come last in `DEDUP_ORDER`, so they only break ties between otherwise identical rows.
    """
    pruned = (*COORDINATES, "member_casual")
    return clean_trips(
        raw.withColumns(dict.fromkeys(pruned, F.lit(None).cast("string")))
    ).drop(*pruned)


def clean_trips_between(raw: DataFrame, start: date, end: date) -> DataFrame:
    """Return the clean trips that start in [`start`, `end`), shuffling full rows only for that range.

    A duplicate that starts after the range never takes precedence over one inside it, so it is filtered out.
    One that starts before the range always does, so only its ride_id is needed to exclude the ride.
    """
    started_at = F.col("started_at")
    rides = (
        cast_trips(raw)
        .where(started_at < clock.day_start(end))
        .select(
            "ride_id",
            F.when(started_at >= clock.day_start(start), pack_trip()).alias("copy"),
        )
        .groupBy("ride_id")
        .agg(
            F.min("copy").alias("chosen"), F.bool_or(F.isnull("copy")).alias("claimed")
        )
    )
    return filter_valid_trips(unpack_trip(rides.where("NOT claimed"), "chosen"))


def is_known_rider_type() -> Column:
    """True for members and casual riders, but not for null or unexpected rider types."""
    return F.col("member_casual").isin(*RIDER_TYPES)


def has_station(*id_columns: str) -> Column:
    """True where none of the station ids is null or empty."""
    return F.expr(" AND ".join(f"{column} != ''" for column in id_columns))


def trip_month() -> Column:
    """Truncate trip_date to the first day of the month."""
    return clock.month_start("trip_date").alias("trip_month")
