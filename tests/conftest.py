from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.samples import write_synthetic_data
from upliftspark.runtime import build_session
from upliftspark.sources.store import Store, Table

# The tests run many short jobs that would not benefit from the optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-Xmn400m",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=400m",
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session with task retries, in a DST time zone to expose time zone bugs."""
    session = build_session(
        "upliftspark-tests",
        **{
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.buffer.pageSize": "2m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    """Disable AQE partition coalescing and automatic broadcast joins to mimic large datasets."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def lookups(monkeypatch) -> list[tuple[DataFrame, DataFrame]]:
    """Record a (lookup result, full table) pair for each ``Store.look_up`` call."""
    original_look_up, calls = Store.look_up, []

    def spy_look_up(store: Store, table: Table, *args) -> DataFrame:
        calls.append((original_look_up(store, table, *args), store.read(table)))
        return calls[-1][0]

    monkeypatch.setattr(Store, "look_up", spy_look_up)
    return calls


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def planted(tmp_path_factory) -> str:
    """Return a directory of synthetic data with a known outreach effect and edge-case rows."""
    return write_synthetic_data(tmp_path_factory.mktemp("planted"))


@pytest.fixture(scope="session")
def landing(planted, tmp_path_factory) -> str:
    """Return a landing directory with each synthetic table split round-robin into three files."""
    landing_dir = tmp_path_factory.mktemp("landing")
    for path in Path(planted).iterdir():
        table = pq.read_table(path)
        (landing_dir / path.name).mkdir()
        for part in range(3):
            part_table = table.take(list(range(part, len(table), 3)))
            pq.write_table(part_table, landing_dir / path.name / f"{part}.parquet")
    return str(landing_dir)
