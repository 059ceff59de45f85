"""HTTP client for the weather and holiday services. Each request yields a row, whether or not it succeeds."""

from collections.abc import Mapping
from http.client import HTTPException
from string import Formatter
from urllib.error import HTTPError
from urllib.request import urlopen

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.sources.responses import HTTP_OK


def build_url(template: str) -> Column:
    """Build a URL by replacing each `{column}` placeholder with that column's URL-encoded value."""
    parts = []
    for literal_text, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if column:
            parts.append(F.url_encode(F.col(column).cast("string")))
    return F.concat(*parts)


def call_services(
    requests: DataFrame, templates: Mapping[str, str], timeout_seconds: float
) -> DataFrame:
    """Send each request and add http_status and payload columns, both null if the service did not respond.

    `templates` maps each request kind to its `build_url` template. Executors send the requests
    every time the result is evaluated, so materialize it before reusing it.
    """

    @F.udf(returnType="http_status int, payload string", useArrow=False)
    def fetch_url(url: str) -> tuple[int | None, str | None]:
        try:
            with urlopen(url, timeout=timeout_seconds) as response:
                return response.status or HTTP_OK, response.read().decode(
                    errors="replace"
                )
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None

    url = F.coalesce(
        *(
            F.when(F.col("kind") == kind, build_url(template))
            for kind, template in templates.items()
        )
    )
    return requests.withColumn("response", fetch_url.asNondeterministic()(url)).select(
        *requests.columns, "response.*"
    )
