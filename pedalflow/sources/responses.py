"""Parsing and flattening of logged weather and holiday API responses.

Failed requests and malformed payloads are skipped without raising, so a bad response never blocks a refresh.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.parsing import parse_number
from pedalflow.schemas import WEATHER_METRICS

HTTP_OK = 200
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _parse_json_body(responses: DataFrame, schema: str, start_char: str) -> DataFrame:
    """Keep successful responses whose payload is a single JSON value starting with `start_char`, parsed into `body`.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is first wrapped in an
    array that ends with its checksum. The checksum is the second element only if there is no trailing content.
    """
    wrapped = f"""from_json('[' || payload || ',"' || md5(payload) || '"]', 'array<string>', {_STRICT_JSON_OPTIONS})"""
    return (
        responses.where(F.col("http_status") == HTTP_OK)
        .where(F.col("payload").rlike(rf"^\s*\{start_char}"))
        .where(f"slice({wrapped}, 2, 2) = array(md5(payload))")
        # Use explode so each body is parsed only once, regardless of how many fields are selected from it.
        .selectExpr(
            "*",
            f"explode(array(from_json(payload, '{schema}', {_STRICT_JSON_OPTIONS}))) AS body",
        )
        .drop("payload")
    )


def weather_entries(responses: DataFrame) -> DataFrame:
    """Explode each valid response's parallel hourly arrays to one row per index, truncated to the shortest array."""
    fields = ("time", *WEATHER_METRICS)
    schema = (
        f"hourly struct<{', '.join(f'{field}: array<string>' for field in fields)}>"
    )
    min_length_sql = (
        f"least({', '.join(f'coalesce(array_size({field}), 0)' for field in fields)})"
    )
    entries_sql = f"slice(arrays_zip({', '.join(fields)}), 1, {min_length_sql})"
    return (
        _parse_json_body(responses, schema, "{")
        .select("response_id", "fetched_at", "body.hourly.*")
        .selectExpr(
            "response_id",
            "fetched_at",
            f"posexplode({entries_sql}) AS (entry_no, entry)",
        )
        .select(
            "response_id",
            "entry_no",
            "fetched_at",
            F.col("entry.time").alias("weather_time"),
            *(
                parse_number(f"entry.{metric}").alias(metric)
                for metric in WEATHER_METRICS
            ),
        )
    )


def latest_weather(entries: DataFrame, key: str = "weather_time") -> DataFrame:
    """Return all four metrics from the most recently fetched entry for each non-null key."""
    latest_entry = F.max(
        F.struct("fetched_at", "response_id", "entry_no", *WEATHER_METRICS)
    )
    return (
        entries.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(latest_entry.alias("entry"))
        .select(key, *(f"entry.{metric}" for metric in WEATHER_METRICS))
    )


def usable_holiday_responses(responses: DataFrame) -> DataFrame:
    """Return the successful responses whose payload is a JSON array of objects, parsed into `body`."""
    parsed = _parse_json_body(
        responses, "array<struct<date: string, name: string>>", "["
    )
    return parsed.where("forall(body, element -> element IS NOT NULL)")


def latest_response_per_year(
    responses: DataFrame, country_code: str, first_year: int, last_year: int
) -> DataFrame:
    """Return a country's latest valid response for each year. Holidays that it omits are considered withdrawn."""
    recency_window = Window.partitionBy("request_year").orderBy(
        F.desc("fetched_at"), F.desc("response_id")
    )
    return (
        responses.where(F.col("country_code") == country_code)
        .where(F.col("request_year").between(first_year, last_year))
        .withColumn("recency", F.row_number().over(recency_window))
        .where("recency = 1")
        .drop("recency")
    )


def holiday_entries(responses: DataFrame) -> DataFrame:
    """Explode valid, parsed responses to one row per holiday, leaving the date and name unmodified."""
    request_columns = ("request_year", "country_code")
    return responses.selectExpr(
        "response_id", *request_columns, "posexplode(body) AS (entry_no, entry)"
    ).selectExpr(
        "response_id",
        "entry_no",
        *request_columns,
        "entry.date AS holiday_date",
        "entry.name AS holiday_name",
    )
