"""Build word shingle sets and find the shingles shared between them.

Shingles and whole sets are identified by 64-bit fingerprints. Any number of documents with
identical shingles are treated as a single set from the first pass onward.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermesh.llm import arrays
from ordermesh.llm.columns import text_key_columns
from ordermesh.llm.words import NON_SPACE, TokenizedTexts
from ordermesh.operators.joins import shuffle_partitions
from ordermesh.sources.scratch import Scratch

SHINGLES_PER_TASK = 1_500_000
# The count at which a shingle is hot, and how many of the hottest are spread across all tasks.
HOT_COUNT = 1_000
MAX_HOT_SHINGLES = 500_000

_SLICE_BYTES = 4 << 20
_REPEATS_IN_SLICE = 4
_CENSUS = pa.schema(
    dict.fromkeys(
        ["doc_id", "content", "set_id", "size", "shingle", "seen"], pa.int64()
    )
)


def shingle_sets(
    docs: DataFrame, width: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Build the shingle sets and count every shingle in two passes over the texts.

    Returns:
        Per document: ``doc_id``, a hash of its text as ``content``, ``set_id`` and ``size``.
        Per set with potentially shared shingles: ``set_id`` and ``shared``, an array of each such
        ``shingle`` with its ``frequency``, which is consistent across sets.
    """
    spark = docs.sparkSession
    texts = docs.select(*text_key_columns(), "text")
    profile = scratch.keep(
        texts.mapInArrow(partial(_profile_shingles, width), from_arrow_schema(_CENSUS))
    )
    doc_sets = profile.where("size IS NOT NULL").drop("shingle", "seen")
    hot_counts = (
        profile.where("seen IS NOT NULL")
        .groupBy("shingle")
        .agg(F.sum("seen").alias("seen"))
        .where(F.col("seen") >= HOT_COUNT)
        .orderBy(F.desc("seen"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    hot = spark.sparkContext.broadcast(
        hot_counts.to_pandas().set_index("shingle")["seen"]
    )

    total_shingles = doc_sets.agg(F.sum("size")).first()[0] or 0
    tasks = max(
        shuffle_partitions(spark), math.ceil(total_shingles / SHINGLES_PER_TASK)
    )
    shared_shingles = (
        docs.select("text")
        .mapInArrow(
            partial(_partition_shingles, width, tasks, hot),
            "task int, set_ids array<long>, lengths array<int>, shingles array<long>",
        )
        .repartitionById(tasks, "task")
        .mapInArrow(
            partial(_count_shared_shingles, hot),
            "set_id long, shingle long, frequency long",
        )
        .groupBy("set_id")
        .agg(F.collect_set(F.struct("shingle", "frequency")).alias("shared"))
    )
    return doc_sets, shared_shingles


def _build_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text, their offsets, and each set's id."""
    words = TokenizedTexts(texts, NON_SPACE)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that shingles never cross texts and short texts still fill one shingle.
    padded = np.insert(words.fingerprints(), np.repeat(words.bounds[1:], width - 1), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        hashes *= arrays.GOLDEN_RATIO_64
        hashes += padded[i : i + len(hashes)]

    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    offsets = arrays.lengths_to_bounds(counts)
    text_starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    shingles = arrays.mix64(
        hashes[np.repeat(text_starts, counts) + arrays.places(offsets)]
    )
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    unique_idx = arrays.run_bounds(shingles, arrays.element_row_indices(offsets))[:-1]
    shingles = shingles[unique_idx].view(np.int64)
    offsets = np.searchsorted(unique_idx, offsets)
    return shingles, offsets, arrays.row_sums(shingles, offsets)


def _profile_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield two kinds of rows: each document's set, and counts of shingles frequent in a slice."""
    for batch in batches:
        for part in arrays.text_slices(batch["text"], _SLICE_BYTES):
            shingles, offsets, set_ids = _build_shingle_sets(batch["text"][part], width)
            ids = {name: batch[name][part] for name in ("doc_id", "content")}
            yield arrays.sparse_batch(
                _CENSUS, **ids, set_id=set_ids, size=np.diff(offsets)
            )
            values, counts = np.unique(shingles, return_counts=True)
            frequent = counts >= _REPEATS_IN_SLICE
            yield arrays.sparse_batch(
                _CENSUS, shingle=values[frequent], seen=counts[frequent]
            )


def _partition_shingles(
    width: int, tasks: int, hot: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles across tasks, packed into one row per slice and task.

    Hot shingles need no counting, so they are partitioned by a salted set hash to avoid skew.
    """
    for batch in batches:
        for part in arrays.text_slices(batch["text"], _SLICE_BYTES):
            shingles, offsets, set_ids = _build_shingle_sets(batch["text"][part], width)
            is_first = np.repeat(~pd.Index(set_ids).duplicated(), np.diff(offsets))
            shingles = shingles[is_first]
            parent_ids = np.repeat(set_ids, np.diff(offsets))[is_first]
            is_hot = hot.value.index.get_indexer(shingles) >= 0
            task = (
                np.where(is_hot, parent_ids ^ set_ids.sum(), shingles).view(np.uint64)
                % tasks
            )
            order = np.argsort(task.astype(np.min_scalar_type(tasks)), kind="stable")
            task = task[order]
            parent_ids = parent_ids[order]
            shingles = shingles[order]

            task_offsets = arrays.run_bounds(task)
            set_offsets = arrays.run_bounds(task, parent_ids)
            sets_by_task = np.searchsorted(set_offsets, task_offsets)
            yield pa.record_batch(
                {
                    "task": task[task_offsets[:-1]].astype(np.int32),
                    "set_ids": arrays.list_array(
                        parent_ids[set_offsets[:-1]], sets_by_task
                    ),
                    "lengths": arrays.list_array(
                        np.diff(set_offsets).astype(np.int32), sets_by_task
                    ),
                    "shingles": arrays.list_array(shingles, task_offsets),
                }
            )


def _count_shared_shingles(
    hot: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the sets that contain each shingle, and emit only shingles found in multiple sets."""
    flattened = [
        [column.flatten().to_numpy() for column in batch.columns[1:]]
        for batch in batches
    ]
    if not flattened:
        return
    set_ids, lengths, shingles = map(np.concatenate, zip(*flattened))
    postings = pd.DataFrame(
        {"set_id": np.repeat(set_ids, lengths), "shingle": shingles}
    )
    is_hot = hot.value.index.get_indexer(shingles) >= 0
    postings = postings[
        postings.duplicated("shingle", keep=False) | is_hot
    ].drop_duplicates()
    set_counts = postings.groupby("shingle", sort=False)["set_id"].transform("size")
    postings["frequency"] = (
        postings["shingle"].map(hot.value).fillna(set_counts).astype(np.int64)
    )
    yield pa.RecordBatch.from_pandas(
        postings[postings["frequency"] > 1], preserve_index=False
    )
