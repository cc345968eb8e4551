from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from marginwise.jobs.publish import publish_summary
from marginwise.schemas import RawTables
from marginwise.session import build_session
from marginwise.sources.database import Database
from tests import tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[dict[str, object]], None]) -> None:
    """Disable partition coalescing and auto-broadcast so small inputs shuffle like large ones."""
    configure(
        {
            "spark.sql.shuffle.partitions": 7,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def database(spark: SparkSession, tmp_path: Path) -> Database:
    """Return an empty database."""
    return Database(spark, str(tmp_path / "database"))


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return tables.write_raw_tables(
        tmp_path_factory.mktemp("shop"), tables.SAMPLE_TABLES
    )


@pytest.fixture
def shop(spark: SparkSession, tmp_path: Path, shop_dir: str) -> Database:
    """Return a new database backed by the sample shop's raw tables."""
    return Database(spark, str(tmp_path / "shop"), shop_dir)


@pytest.fixture(scope="session")
def shop_raw(spark: SparkSession, shop_dir: str) -> RawTables:
    return Database(spark, shop_dir).raw_tables()


@pytest.fixture(scope="session")
def shop_summary(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory, shop_dir: str
) -> DataFrame:
    return publish_summary(
        Database(spark, str(tmp_path_factory.mktemp("summary")), shop_dir)
    )
