"""Input table schemas. Raw values are stored as strings and cast in staging."""

# Fields of the trip, weather and holiday CSV files, in file order.
TRIP_FIELDS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)
WEATHER_FIELDS = (
    "weather_time",
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
    "apparent_temperature",
)
HOLIDAY_FIELDS = ("holiday_date", "holiday_name")

# Maps each weather API metric to its column name in the clean tables.
WEATHER_METRICS = {
    "temperature_2m": "temp_c",
    "precipitation": "precip_mm",
    "wind_speed_10m": "wind_kmh",
    "apparent_temperature": "feels_like_c",
}

# Columns of raw_trips that identify a single load of a source file.
LOAD_KEY = ("source_file", "loaded_at")

# Expected values of member_casual after standardisation.
RIDER_TYPES = ("member", "casual")


def _string_columns_ddl(fields: tuple[str, ...]) -> str:
    return ", ".join(f"{field} string" for field in fields)


INPUT_SCHEMAS = {
    "raw_trips": f"{_string_columns_ddl(TRIP_FIELDS)}, source_file string, loaded_at timestamp_ntz",
    "raw_weather": f"{_string_columns_ddl(WEATHER_FIELDS)}, _ingested_at timestamp_ntz",
    "raw_holidays": _string_columns_ddl(HOLIDAY_FIELDS),
    "weather_responses": (
        "response_id bigint, fetched_at timestamp_ntz, start_date date, end_date date, "
        "http_status int, payload string"
    ),
    "holiday_responses": (
        "response_id bigint, fetched_at timestamp_ntz, request_year int, country_code string, "
        "http_status int, payload string"
    ),
}
