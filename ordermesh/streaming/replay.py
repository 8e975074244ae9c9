"""Replay stored rows through a streaming job, for backfills or for testing on real data."""

import uuid
from collections.abc import Callable, Sequence
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ordermesh.sources.files import Folder
from ordermesh.sources.parquet_options import DENSE_CODEC
from ordermesh.sources.scratch import Scratch

DEFAULT_NUM_BATCHES = 3


class Feed(NamedTuple):
    """Input rows for one stream and each row's batch number, derived from a row hash by default."""

    rows: DataFrame
    delivery: Column | None = None


def read_input_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files arriving under ``input_dir`` as a stream with the given schema."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


def assign_batches_by_hash(
    df: DataFrame, deliveries: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Assign each row to one of ``deliveries`` batches by hashing all of its columns."""
    return F.pmod(F.xxhash64(*df.columns), F.lit(deliveries))


def assign_batches_by_range(
    df: DataFrame, column: str, deliveries: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Assign rows to batches of roughly equal size by ascending ranges of ``column``."""
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    bounds = df.agg(F.percentile_approx(column, quantiles)).first()[0] or []
    return sum(((F.col(column) > bound).cast("int") for bound in bounds[:-1]), F.lit(0))


def replay(
    df: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    batch_number: Column | None = None,
) -> None:
    """Run ``replay_feeds`` on a single feed, using a temporary input folder."""
    with Scratch(df.sparkSession) as scratch:
        replay_feeds([Feed(df, batch_number)], job, scratch.new_url())


def replay_feeds(
    feeds: Sequence[Feed], job: Callable[..., DataStreamWriter], root: str
) -> None:
    """Write each feed, unchanged, to an input folder under ``root`` and run ``job`` on the streams.

    Batches arrive in ascending order, one per feed at a time. The job starts for each round and
    stops once it has processed the available data, as a scheduled job would. Calling again with the
    same ``root`` resumes where this call stopped, without redelivering any rows.
    """
    spark = feeds[0].rows.sparkSession
    folder = Folder(spark, root)

    def process_available() -> None:
        streams = (
            read_input_stream(
                spark, folder.url(f"inbox/{feed_index}"), feed.rows.schema
            )
            for feed_index, feed in enumerate(feeds)
        )
        job(*streams).trigger(availableNow=True).start().awaitTermination()

    pending = [
        _stage_pending_batches(folder, f"waiting/{i}", feed)
        for i, feed in enumerate(feeds)
    ]
    if len(folder.glob("inbox/*")) == len(feeds):
        process_available()
    for batch_numbers in zip_longest(*pending):
        for feed_index, batch_number in enumerate(batch_numbers):
            if batch_number is not None:
                folder.move(
                    f"waiting/{feed_index}/lot={batch_number}",
                    f"inbox/{feed_index}/{batch_number}",
                )
        process_available()


def _stage_pending_batches(folder: Folder, path: str, feed: Feed) -> list[int]:
    """Stage a feed's batches on the first call, and return the batch numbers still pending."""
    if not folder.exists(path):
        temp_path = f"{path}-{uuid.uuid4().hex}"
        batch_number = (
            assign_batches_by_hash(feed.rows)
            if feed.delivery is None
            else feed.delivery
        )
        batched_df = feed.rows.withColumn("lot", batch_number)
        batched_df.write.parquet(
            folder.url(temp_path), partitionBy="lot", compression=DENSE_CODEC
        )
        if not folder.glob(f"{temp_path}/lot=*"):
            # Write one empty batch so the job still creates its tables.
            feed.rows.write.parquet(folder.url(f"{temp_path}/lot=0"))
        folder.move(temp_path, path)
    return sorted(
        int(batch_dir.rpartition("=")[2]) for batch_dir in folder.glob(f"{path}/lot=*")
    )
