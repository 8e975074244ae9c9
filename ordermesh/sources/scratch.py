"""Intermediate tables in the cluster's shared folder."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ordermesh.errors import ConfigurationError
from ordermesh.sources.files import PrivateFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A session on a single machine that names none gets a temporary one.

    Raises:
        ConfigurationError: on a cluster that names none.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ConfigurationError(
            f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ordermesh-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> PrivateFolder:
    """Return a uniquely named subfolder of the shared folder."""
    return PrivateFolder(spark, get_shared_folder(spark), prefix)


def save_result(df: DataFrame) -> DataFrame:
    """Materialize a job's result in a separate table so that its ``Scratch`` can be closed."""
    return _materialize(df, create_scratch_folder(df.sparkSession, "result").root)


def _materialize(df: DataFrame, url: str, codec: str | None = None) -> DataFrame:
    df.write.parquet(url, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(url)


class Scratch:
    """Stores a job's intermediate results as Parquet tables in the shared folder.

    A materialized table truncates lineage, survives executor loss, and gives Spark an accurate size
    for broadcast decisions. Operators that take a ``Scratch`` return DataFrames backed by it, so
    consume them, or pass them to ``save_result``, before exiting the ``with`` block, which deletes
    the tables. Tables are compressed with ``codec``, which defaults to the session's.
    """

    def __init__(self, spark: SparkSession, codec: str | None = None) -> None:
        self.spark = spark
        self._codec = codec
        self._folder = create_scratch_folder(spark, "scratch")
        self._tables: dict[DataFrame, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and return a DataFrame that reads the result."""
        name = uuid.uuid4().hex
        materialized_df = _materialize(df, self._folder.url(name), self._codec)
        self._tables[materialized_df] = name
        return materialized_df

    def advance(self, previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
        """Materialize the next iteration's state, then delete the previous one if stored here."""
        materialized_df = self.keep(next_df)
        if previous_df in self._tables:
            self._folder.remove(self._tables.pop(previous_df))
        return materialized_df

    def new_url(self) -> str:
        """Return a unique URL for temporary files that are deleted when this context exits."""
        return self._folder.url(uuid.uuid4().hex)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._folder.remove()
