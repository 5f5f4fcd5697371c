from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests import awkward
from tests.support import write_tables
from wardlake.clock import TRIAL_RUN_TIME
from wardlake.run import Run
from wardlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # The tests rerun many small query plans, so codegen and plan descriptions dominate the runtime.
        "spark.sql.codegen.cache.maxEntries": "10000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with DST that is neither UTC nor the lake's.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of generated sample tables. Set ``TEST_DATA_SCALE`` to use another scale factor."""
    return (
        f"{os.environ['TEST_DATA_DIR']}/{os.environ.get('TEST_DATA_SCALE', 'sf0.01')}"
    )


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small hand-built tables covering each rule's edge cases and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config defaults. The keys are unset on teardown."""
    overridden_keys = set()

    def set_conf(settings: dict[str, str]) -> None:
        overridden_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def executed_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is written, checkpointed or collected during the test."""
    plans = []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(instance, *args, **kwargs):
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(instance, *args, **kwargs)

        return wrapper

    actions = {
        type(spark.range(0)): (
            "checkpoint",
            "collect",
            "count",
            "isEmpty",
            "toArrow",
            "toLocalIterator",
        ),
        DataFrameWriter: ("save", "parquet", "text"),
    }
    for cls, method_names in actions.items():
        for name in method_names:
            monkeypatch.setattr(cls, name, with_plan_capture(getattr(cls, name)))
    return plans


@pytest.fixture
def lake(tmp_path: Path) -> Path:
    return tmp_path / "the lake"


@pytest.fixture
def run(spark: SparkSession, lake: Path) -> Run:
    return Run(spark, str(lake), TRIAL_RUN_TIME)
