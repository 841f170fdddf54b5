import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from marketlake.session import build_session
from tests.messy import make_messy_tables
from tests.support import SMALL_GROUP_SETTINGS, make_source

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC and with DST to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the generated marketplace at scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "messy", "empty"])
def any_source(request, data_dir, tmp_path_factory) -> Path:
    """Parametrize tests over two marketplace scale factors, messy tables and empty tables."""
    if request.param.startswith("sf"):
        return data_dir / request.param
    tables = make_messy_tables(3, non_finite=True) if request.param == "messy" else {}
    return make_source(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture
def lake_dir(tmp_path) -> str:
    return str(tmp_path / "lake")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, object]], None]]:
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def apply_overrides(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Lower Spark's size thresholds so it plans small tables as it would large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 40,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


@pytest.fixture
def small_groups(configure) -> None:
    """Treat groups of more than three rows as oversized to exercise the group-splitting code."""
    configure(SMALL_GROUP_SETTINGS)
