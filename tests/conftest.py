"""Fixtures for all tests. ``TEST_DATA_DIR`` names the folder that holds the sample datasets."""

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ordermesh.model.graph import Graph
from ordermesh.session import create_local_session
from ordermesh.sources.inputs import UNIT_LABELS, read_graph
from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Warehouse
from tests.support import made_up, messy

# Tests run thousands of tiny jobs, so the optimizing JIT compiler is not worth its overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn400m"
)


def sample_folder(size: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {size}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = create_local_session(
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.log.level": "FATAL",
            # Results must not depend on the time zone, so use one with a fractional UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the medium-sized sample input folder."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return a sample input folder large enough to evaluate estimates and models."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes datasets to an input folder; omitted datasets are empty."""
    return lambda **datasets: made_up.write_folder(
        tmp_path_factory.mktemp("input"), datasets
    )


@pytest.fixture(scope="session")
def graph_of(spark, folder_of) -> Callable[..., Graph]:
    """Return a factory that builds a graph from any number of node and edge lists."""

    def build_graph(*row_lists: list[dict]) -> Graph:
        datasets = defaultdict(list)
        for row in chain(*row_lists):
            kind = (
                "edges"
                if "src" in row
                else "units" if row["label"] in UNIT_LABELS else "nodes"
            )
            datasets[f"graph_{kind}"].append(row)
        return read_graph(spark, folder_of(**datasets))

    return build_graph


@pytest.fixture(scope="session")
def messy_rows() -> dict[str, list[dict]]:
    return messy.generate_datasets(seed=7)


@pytest.fixture(scope="session")
def messy_folder(folder_of, messy_rows) -> str:
    return folder_of(**messy_rows)


@pytest.fixture(scope="session")
def empty_folder(folder_of) -> str:
    return folder_of()


@pytest.fixture
def scratch(spark) -> Iterator[Scratch]:
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def watch_writes(monkeypatch) -> Callable[..., list]:
    """Return a function that starts recording a metric for Parquet writes to matching paths."""

    def install_spy(
        measure: Callable[[DataFrame], object], path_part: str = ""
    ) -> list:
        original_write = DataFrameWriter.parquet
        measurements = []

        def write_spy(writer: DataFrameWriter, path: str, **options: object) -> None:
            if path_part in path:
                measurements.append(measure(writer._df))
            original_write(writer, path, **options)

        monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
        return measurements

    return install_spy
