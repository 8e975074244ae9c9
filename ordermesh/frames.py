"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ordermesh.errors import SchemaMismatchError


class LazyFrames(Mapping[str, DataFrame]):
    """Mapping of names to lazily loaded DataFrames, so a job lists only the files it reads."""

    def __init__(
        self, names: Collection[str], loader: Callable[[str], DataFrame]
    ) -> None:
        self._names = names
        self._open = cache(loader)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._open(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Optionally null-fill missing columns."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small DataFrame of literal rows in the JVM to avoid starting a Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows], default=str
    )
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Reorder the columns of ``df`` to match ``schema`` without casting, adding or dropping any.

    Raises:
        SchemaMismatchError: if a column is missing, unexpected or of the wrong type.
    """
    expected = {field.simpleString() for field in schema}
    actual = {field.simpleString() for field in df.schema}
    if actual != expected:
        raise SchemaMismatchError(
            f"{table}: missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )
    return df if df.columns == schema.names else df.select(*schema.names)
