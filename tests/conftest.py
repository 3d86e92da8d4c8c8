import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tapewatch.plans import intervals, joins, slicing
from tapewatch.queries import catalog
from tapewatch.session import get_or_create_session
from tapewatch.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables, write_tables
from tests.building import make_records


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving, since results must not depend on the time zone."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_or_create_session("tapewatch-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def small_sample_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    temp_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(temp_dir)
    return str(temp_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    temp_dir = tmp_path_factory.mktemp("empty")
    write_tables(temp_dir)
    return str(temp_dir)


@pytest.fixture
def query(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFrame]:
    """Return a function that runs a catalog query on a feed of default trades with overrides, plus any other tables."""

    def run_query(name: str, *overrides: dict, **tables: list[dict]) -> DataFrame:
        temp_dir = tmp_path_factory.mktemp(name)
        write_tables(temp_dir, make_records(overrides), **tables)
        return catalog()[name](spark, str(temp_dir))

    return run_query


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tiny_slices(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the skew thresholds so that keys with a few rows count as hot and are split as finely as the sample allows."""
    monkeypatch.setattr(slicing, "SAMPLE_EVERY", 1)
    monkeypatch.setattr(slicing, "SAMPLES_PER_HOT_KEY", 3)
    monkeypatch.setattr(slicing, "SAMPLES_PER_SLICE", 1)
    monkeypatch.setattr(intervals, "STRETCH", 16)
    monkeypatch.setattr(joins, "TILE_ROWS", 2)


@pytest.fixture
def settings(spark: SparkSession) -> Iterator:
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def large_table_plans(tiny_slices: None, settings) -> None:
    """Force small tables to use large-table plans: shuffle joins, salted joins and hot key slicing."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample data with default plans and the edge-case data with `large_table_plans`."""
    if request.param == "awkward":
        request.getfixturevalue("large_table_plans")
    return request.getfixturevalue(f"{request.param}_dir")
