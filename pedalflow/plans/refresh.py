"""Refresh the raw weather and holiday tables from API responses, for the date range of the trips."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalflow.city import COUNTRY_CODE
from pedalflow.functions.clock import current_local_time
from pedalflow.functions.parsing import parse_time
from pedalflow.operators.period import Period, build_request_plan
from pedalflow.schemas import HOLIDAY_FIELDS, INPUT_SCHEMAS, WEATHER_FIELDS
from pedalflow.sources import responses as service
from pedalflow.sources.csv_files import write_csv
from pedalflow.sources.scratch import materialized
from pedalflow.sources.services import call_services
from pedalflow.sources.tables import small_table
from pedalflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_RESPONSE_LOGS = {"weather": "weather_responses", "holidays": "holiday_responses"}


@dataclass(frozen=True)
class Services:
    """API URL templates. Each `{column}` placeholder is filled from that column of `build_request_plan`'s output."""

    weather_url: str
    holiday_url: str
    timeout_seconds: float = 120


def fetch_responses(warehouse: Warehouse, services: Services, period: Period) -> None:
    """Call the APIs for the period and append the results to weather_responses and holiday_responses.

    Failed calls are logged too, and a ConnectionError is then raised so that the run retries.
    """
    response_logs = {
        kind: warehouse.log(name, "fetch_id") for kind, name in _RESPONSE_LOGS.items()
    }
    fetch_id = 1 + max(
        (batch_id for table in response_logs.values() for batch_id in table.batches()),
        default=0,
    )
    # response_id is the fetch_id followed by the requested year, or by 0000 for weather.
    response_id = F.coalesce("request_year", F.lit(0)).cast("long") + fetch_id * 10_000
    plan = build_request_plan(
        small_table(warehouse.spark, [period], "start_date date, end_date date")
    )
    requests = plan.withColumns(
        {"response_id": response_id, "fetched_at": current_local_time()}
    )

    url_templates = {"weather": services.weather_url, "holidays": services.holiday_url}
    with materialized(
        call_services(requests, url_templates, services.timeout_seconds)
    ) as responses:
        for kind, name in _RESPONSE_LOGS.items():
            response_logs[kind].put(
                fetch_id,
                responses.where(F.col("kind") == kind).to(
                    StructType.fromDDL(INPUT_SCHEMAS[name])
                ),
            )
        if failed_count := responses.where(
            ~F.col("http_status").eqNullSafe(service.HTTP_OK)
        ).count():
            raise ConnectionError(
                f"{failed_count} service calls failed; they are logged under fetch_id {fetch_id}."
            )


def refresh_weather(warehouse: Warehouse, responses: DataFrame, period: Period) -> int:
    """Overwrite raw_weather with the latest entry for each timestamp in the period, and return the row count."""
    entries = service.weather_entries(responses).where(
        period.holds_text(F.expr("left(weather_time, 10)"))
    )
    string_columns = (F.col(field).cast("string") for field in WEATHER_FIELDS)
    weather = service.latest_weather(entries).select(
        *string_columns, current_local_time().alias("_ingested_at")
    )
    row_count = warehouse.table("raw_weather").replace(weather)
    log.info("Loaded %d weather readings for %s to %s", row_count, *period)
    return row_count


def _current_holidays(responses: DataFrame, period: Period) -> DataFrame:
    valid_responses = service.usable_holiday_responses(responses)
    latest_responses = service.latest_response_per_year(
        valid_responses, COUNTRY_CODE, period.start.year, period.end.year
    )
    return service.holiday_entries(latest_responses).select(*HOLIDAY_FIELDS)


def refresh_holidays(warehouse: Warehouse, responses: DataFrame, period: Period) -> int:
    """Overwrite raw_holidays with the period's holidays from each year's latest response, and return the row count."""
    holidays = _current_holidays(responses, period).where(
        period.holds_text(F.col("holiday_date"))
    )
    row_count = warehouse.table("raw_holidays").replace(holidays)
    log.info("Loaded %d holidays for %s to %s", row_count, *period)
    return row_count


def export_holidays(responses: DataFrame, period: Period, folder: str) -> str:
    """Write the period's holidays to a single CSV file that the holiday loader can read, and return its folder.

    The file is written to a subfolder named after the period, overwriting any previous export there.
    """
    holidays = (
        _current_holidays(responses, period)
        .withColumn(
            "holiday_date", parse_time("holiday_date").cast("date").cast("string")
        )
        .where(period.holds_text(F.col("holiday_date")))
    )
    output_path = f"{folder}/holidays_{period.start}_{period.end}"
    write_csv(holidays, output_path)
    return output_path
