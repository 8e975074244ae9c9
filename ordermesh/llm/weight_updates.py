"""Aggregate the weight updates that training tasks make to their model replicas.

Each task emits sparse updates: only the weight rows it changed, grouped into blocks. Deltas are
quantized to integers, so their sum is exact and independent of arrival order. Tree aggregation
keeps the input of each task bounded as the number of senders grows.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermesh.llm.class_tree import BRANCHING_FACTOR
from ordermesh.llm.maxent import MaxEnt

QUANTIZATION_STEP = 2.0**-8
# Maximum number of updates to one block that are merged at a node of the aggregation tree.
FAN_IN = 32

_BLOCK_ROWS = 1_024
_UPDATE_ARROW_SCHEMA = pa.schema(
    {
        "sender": pa.int32(),
        "block": pa.int32(),
        "rows": pa.binary(),
        "weights": pa.binary(),
        "evidence": pa.binary(),
    }
)
SCHEMA = from_arrow_schema(_UPDATE_ARROW_SCHEMA)


def report(sender: int, old: MaxEnt, new: MaxEnt) -> Iterator[pa.RecordBatch]:
    """Yield the quantized deltas from ``old`` to ``new``, one ``SCHEMA`` row per changed block."""
    for block, start in enumerate(range(0, len(old.weights), _BLOCK_ROWS)):
        rows = slice(start, start + _BLOCK_ROWS)
        deltas = (
            new.weights[rows] - old.weights[rows],
            new.evidence[rows] - old.evidence[rows],
        )
        weights, evidence = (
            np.rint(delta / QUANTIZATION_STEP).astype(np.int64) for delta in deltas
        )
        yield from _pack_update(sender, block, weights, evidence)


def total(updates: DataFrame, num_senders: int, fan_in: int = FAN_IN) -> DataFrame:
    """Tree-aggregate the updates of consecutively numbered senders into one row per block.

    Each level uses one partition per sender, so a task reads about as much as one sender wrote.
    """
    while num_senders > 1:
        num_groups = -(-num_senders // fan_in)
        updates = (
            updates.withColumn("sender", F.col("sender") % num_groups)
            .repartition(num_senders, "sender", "block")
            .mapInArrow(_sum_updates, SCHEMA)
        )
        num_senders = num_groups
    return updates


def apply_mean_update(
    model: MaxEnt, summed_updates: Iterable[tuple], num_senders: int
) -> None:
    """Apply the mean delta to ``model`` in place, given the rows returned by ``total``."""
    for _, block, *packed in summed_updates:
        rows, weights, evidence = _unpack_update(*packed)
        rows = block * _BLOCK_ROWS + rows
        model.weights[rows] += weights * (QUANTIZATION_STEP / num_senders)
        model.evidence[rows] += evidence * (QUANTIZATION_STEP / num_senders)


def _sum_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weight_sums = defaultdict(
        lambda: np.zeros((_BLOCK_ROWS, BRANCHING_FACTOR), np.int64)
    )
    evidence_sums = defaultdict(lambda: np.zeros(_BLOCK_ROWS, np.int64))
    for batch in batches:
        for sender, block, *packed in zip(*batch.to_pydict().values()):
            rows, weights, evidence = _unpack_update(*packed)
            weight_sums[sender, block][rows] += weights
            evidence_sums[sender, block][rows] += evidence
    for key, weights in weight_sums.items():
        yield from _pack_update(*key, weights, evidence_sums[key])


def _pack_update(
    sender: int, block: int, weights: np.ndarray, evidence: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a sparse update with the block's non-zero rows, or nothing if all rows are zero."""
    rows = np.flatnonzero(weights.any(axis=1) | (evidence != 0))
    if rows.size:
        fields = (
            sender,
            block,
            *map(_encode_min_width, (rows, weights[rows], evidence[rows])),
        )
        yield pa.record_batch(
            [[field] for field in fields], schema=_UPDATE_ARROW_SCHEMA
        )


def _encode_min_width(values: np.ndarray) -> bytes:
    """Serialize integers in the narrowest signed dtype that fits, followed by its byte width."""
    downcast = values.astype(np.min_scalar_type(min(values.min(), ~values.max())))
    return downcast.tobytes() + bytes([downcast.itemsize])


def _unpack_update(*packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows, weights, evidence = (
        np.frombuffer(data[:-1], f"i{data[-1]}") for data in packed
    )
    return rows.astype(np.int64), weights.reshape(-1, BRANCHING_FACTOR), evidence
