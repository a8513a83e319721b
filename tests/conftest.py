from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetlens.jobs.run import Run
from fleetlens.schemas import SOURCE_SCHEMAS
from fleetlens.session import build_session
from fleetlens.sinks.warehouse import Warehouse
from fleetlens.sources.catalog import Sources
from tests.samples import FLEETS, RUN_AT, make_source_df


def pytest_configure() -> None:
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        # This zone has a DST transition within the test data, exposing results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
    }
    session = build_session(4, settings)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def make_run(spark: SparkSession, warehouse: Warehouse) -> Callable[..., Run]:
    """Return a factory for run contexts that share the test's warehouse.

    Pass sources as lists of rows. Omitted sources are empty, except ``fleets``, which defaults to ``FLEETS``.
    """

    def _make_run(at=RUN_AT, folder=None, **rows) -> Run:
        rows = {"fleets": FLEETS, **rows}
        tables = {
            name: make_source_df(spark, name, rows.get(name, []))
            for name in {*SOURCE_SCHEMAS, *rows}
        }
        return Run(Sources(spark, folder and str(folder), tables), warehouse, at)

    return _make_run
