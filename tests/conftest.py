import json
import os

import pytest
from pyspark.sql import SparkSession

from pedalflow.operators import skew
from pedalflow.plans.load import CsvFolders
from pedalflow.plans.refresh import Services
from pedalflow.schemas import HOLIDAY_FIELDS, WEATHER_FIELDS, WEATHER_METRICS
from pedalflow.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.support import make_weather_row, trip, write_csv


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Chicago")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def city():
    """Return the input directory holding nine months of data for a small city."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write small input tables in which nearly every row is an edge case."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def all_keys_hot(spark, monkeypatch):
    """Salt every key with more than two rows, and disable automatic broadcast joins and AQE."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    monkeypatch.setattr(skew, "ROWS_PER_PART", 2)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def csv_folders(tmp_path):
    """Write CSVs for two trips with matching holiday and weather rows, plus synthetic malformed lines."""
    write_csv(
        tmp_path / "trips" / "january.csv",
        [trip("a"), "too,short", '"cut short', trip("b")],
    )
    write_csv(
        tmp_path / "weather" / "january.csv",
        [make_weather_row("2022-01-05T08:00"), "too,short"],
        WEATHER_FIELDS,
    )
    write_csv(
        tmp_path / "holidays" / "2022.csv", ["2022-01-05,Bell Day"], HOLIDAY_FIELDS
    )
    return CsvFolders(*(str(tmp_path / dataset) for dataset in CsvFolders._fields))


@pytest.fixture
def services(tmp_path):
    """Stub the weather and holiday APIs with local files containing synthetic responses."""
    hourly = {"time": ["2022-01-05T08:00", "2022-02-21T08:00"]} | {
        metric: [5, 21] for metric in WEATHER_METRICS
    }
    (tmp_path / "41.88_-87.63.json").write_text(json.dumps({"hourly": hourly}))
    (tmp_path / "2022_US.json").write_text(
        json.dumps([{"date": "2022-02-21", "name": "Spoke Day"}])
    )
    base_uri = tmp_path.as_uri()
    return Services(
        base_uri + "/{latitude}_{longitude}.json",
        base_uri + "/{request_year}_{country_code}.json",
    )
