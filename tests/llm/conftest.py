"""Fixtures for the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from ordermesh.llm.runtime import corpus_session


@pytest.fixture(autouse=True)
def prepared(spark) -> Iterator[None]:
    with corpus_session(spark):
        yield


@pytest.fixture
def docs_of(spark) -> Callable[..., DataFrame]:
    """Return a factory for (id, text) documents; each extra column is filled with its own name."""

    def build_docs(
        rows: Iterable[tuple], extra: Iterable[str] = (), partitions: int = 3
    ) -> DataFrame:
        rows = list(rows)
        columns = {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
        } | {name: pa.array([name] * len(rows), pa.string()) for name in extra}
        return spark.createDataFrame(pa.table(columns)).coalesce(partitions)

    return build_docs
