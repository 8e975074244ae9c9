"""A streaming sink that commits each micro-batch as one warehouse batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ordermesh.sources.scratch import Scratch
from ordermesh.sources.warehouse import Batch, Warehouse

# Stages a micro-batch's changes on the warehouse batch. Scratch data is kept until the commit.
MicroBatchHandler = Callable[[DataFrame, Batch, Scratch], None]


def write_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: MicroBatchHandler,
    scratch_codec: str | None = None,
) -> DataStreamWriter:
    """Return a writer that applies ``handler`` to every micro-batch; set a trigger and start it.

    On restart, Spark replays the last micro-batch with the same epoch id. That id is part of the
    batch id, so an uncommitted batch is retried and a committed one is skipped. The checkpoint is
    stored inside the warehouse, so that neither can be restored without the other.
    """

    def commit_micro_batch(df: DataFrame, epoch_id: int) -> None:
        batch_id = f"{name}:{epoch_id}"
        if batch_id in warehouse.batches:
            # A stateful stream saves its state only when its output is consumed.
            df.write.format("noop").mode("append").save()
            return
        with Scratch(warehouse.spark, scratch_codec) as scratch, warehouse.batch(
            batch_id
        ) as batch:
            handler(df, batch, scratch)

    checkpoint_dir = warehouse.stream_folder(name)
    return stream.writeStream.foreachBatch(commit_micro_batch).option(
        "checkpointLocation", checkpoint_dir
    )
