import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from docloom.operators.sizing import BROADCAST_LIMIT_SETTING
from docloom.session import build_session
from docloom.sources.catalog import Catalog, read_catalog
from tests.awkward import generate_edge_case_tables
from tests.six_films import SIX_FILMS
from tests.support import Dataset, settings_changed

# Plan small tables as if they were huge: disable broadcasts and partition coalescing. Also change the session
# time zone and ANSI mode, because results must not depend on either.
HUGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Australia/Adelaide",
    "spark.sql.ansi.enabled": "false",
}

# Broadcast only the smallest tables, so that a single query mixes broadcast and shuffle joins.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT_SETTING: "16000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

MODES = {"": {}, "large": LARGE_DATA_CONF, "huge": HUGE_DATA_CONF}
DEFAULT_DATASETS = ("awkward-1", "awkward-2:huge", "sf0.001")


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data",
        action="append",
        help="tables to run the queries on: awkward-SEED, empty, or a folder in TEST_DATA_DIR; "
        "add :large or :huge to plan as for such tables",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data",
            metafunc.config.getoption("data", None) or DEFAULT_DATASETS,
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("docloom-tests", "local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with settings_changed(spark, HUGE_DATA_CONF):
        yield


@pytest.fixture
def task_total(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[str, Callable], int]:
    """Return a function that runs an action and sums a Spark event log metric across its tasks."""

    def sum_task_metric(metric: str, action: Callable[[], object]) -> int:
        jvm = spark._jvm
        sc = spark.sparkContext._jsc.sc()
        log_dir = tmp_path_factory.mktemp("events")
        log_conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        return sum(
            map(int, re.findall(rf'"{metric}":(\d+)', (log_dir / "log").read_text()))
        )

    return sum_task_metric


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory):
    """Return a function that opens a dataset by name and caches it for the session."""
    cache: dict[str, Dataset] = {}

    def open_dataset(name: str) -> Dataset:
        if name not in cache:
            if name == "empty" or name.startswith("awkward-"):
                tables = (
                    {}
                    if name == "empty"
                    else generate_edge_case_tables(int(name.removeprefix("awkward-")))
                )
                cache[name] = Dataset.write(tmp_path_factory.mktemp(name), **tables)
            else:
                cache[name] = Dataset(Path(os.environ["TEST_DATA_DIR"]) / name)
        return cache[name]

    return open_dataset


@pytest.fixture
def data(
    request: pytest.FixtureRequest, spark: SparkSession, datasets
) -> Iterator[Dataset]:
    name, _, mode = request.param.partition(":")
    with settings_changed(spark, MODES[mode]):
        yield datasets(name)


@pytest.fixture
def six_films(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Catalog]:
    """Return a factory for the hand-written six-film catalogue. Keyword arguments override individual tables."""

    def make_catalog(**overrides: list[tuple]) -> Catalog:
        return read_catalog(
            spark,
            Dataset.write(
                tmp_path_factory.mktemp("films"), **SIX_FILMS | overrides
            ).dir,
        )

    return make_catalog
