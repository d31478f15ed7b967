import os
from pathlib import Path

import pytest

from tests.support import configured
from tests.tables import write_tables
from tillstar.models.star import Star
from tillstar.operators import skew
from tillstar.session import build_session
from tillstar.sinks.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a DST time zone; results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Codegen is slower than interpreting a few rows. The SQL comparison tests enable it.
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dirs():
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def star_of(spark, tmp_path_factory):
    """Return a factory that builds a star schema from raw rows passed as keyword arguments."""
    return lambda **rows: Star.over(
        spark, write_tables(tmp_path_factory.mktemp("raw"), **rows)
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths: disable auto-broadcast and sample every row for hot keys."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
