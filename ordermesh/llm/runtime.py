"""Spark session setup for jobs whose rows are whole documents."""

import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import ordermesh
from ordermesh.sources.scratch import create_scratch_folder

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_library_lock = Lock()


@contextmanager
def corpus_session(spark: SparkSession) -> Iterator[None]:
    """Distribute the library to the executors and set two configs unless they are already set.

    Within the block, shuffle files are cleaned up as soon as their downstream table is written.
    Arrow batches are limited to 4 MB. That limit remains after exit, because results may be
    evaluated lazily. Neither config affects results.
    """
    _distribute_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")
    cleanup_was_unset = spark.conf.get(_SHUFFLE_FILE_CLEANUP, None) is None
    if cleanup_was_unset:
        spark.conf.set(_SHUFFLE_FILE_CLEANUP, "true")
    try:
        yield
    finally:
        if cleanup_was_unset:
            spark.conf.unset(_SHUFFLE_FILE_CLEANUP)


def _distribute_library(spark: SparkSession) -> None:
    """Zip and ship the library as ``--py-files`` would, unless it already runs from an archive."""
    package_dir = Path(ordermesh.__file__).parent
    with _library_lock:
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        folder = create_scratch_folder(spark, "library")
        folder.publish("ordermesh-modules.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(folder.url("ordermesh-modules.zip"))
        _contexts_with_library.add(spark.sparkContext)
