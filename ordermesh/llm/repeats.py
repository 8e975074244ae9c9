"""Exact substring deduplication against earlier documents, using a log-structured suffix index.

Documents arrive in batches. A batch gets a suffix array, which is merge-scanned against each stored
level and then becomes a level itself. Two levels with the same batch count merge into one, as in a
binary counter, so ``n`` batches leave at most ``log2(n) + 1`` levels and each entry is rewritten
at most that many times (Bentley and Saxe, "Decomposable searching problems", 1980).

All arrays are partitioned into the same shards. Only the new batch is shuffled: a task holds one
shard of it, and streams that shard's file in each level from shared storage.

Entries are sharded by anchor, unless the anchor is *hot*: found in so many different contexts, such
as at the ends of a common line, that it would skew its shard. Hot anchors are sharded by window
instead. The index tracks them, and redistributes an anchor's stored entries when it becomes hot.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermesh.frames import union_all
from ordermesh.llm import arrays
from ordermesh.llm.columns import let, text_key_columns, text_or_empty, unpack_row
from ordermesh.llm.suffix_arrays import (
    SPAN_DTYPE,
    SuffixArrays,
    distinct,
    merge_streams,
)
from ordermesh.llm.task_files import AtomicFile, open_input
from ordermesh.operators.joins import join_aggregate, shuffle_partitions
from ordermesh.sources.files import Folder, PrivateFolder
from ordermesh.sources.scratch import Scratch

# Target bytes of a batch's text per shard. A task needs about 25 times that in memory.
SHARD_BYTES = 6 << 20

_PIECES_PER_BLOCK = 20
_CHUNK_ENTRIES = 1 << 17
# Sampling interval for counting anchors. Sampling can only miss anchors that are borderline hot.
_RECORDS_PER_SAMPLE = 32
_MIN_HOT_SAMPLES = 4
# Number of hot-anchor records expanded into individual windows at a time.
_HOT_RECORDS = 1 << 13
_BLOCK_SCHEMA = "shard int, records binary, spans binary"
_CODEC = "zstd"


class SuffixIndex:
    """An index of the windows of all added batches, stored under ``root``. Single writer only.

    An existing index keeps the ``shards`` and ``window`` it was created with. Choose about one
    shard per ``SHARD_BYTES`` of a batch's text.

    Attributes:
        levels: the folder and batch count of each level, oldest and largest first.
        hot: the hashes of the hot anchors. A batch adds at most two per shard.
    """

    def __init__(
        self, spark: SparkSession, root: str, shards: int, window: int = 50
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, root)
        state = {"shards": shards, "window": window, "levels": {}}
        if state_files := self._folder.glob("state-*.json"):
            state = json.loads(self._folder.read_text(state_files[-1]))
        self._shards = state["shards"]
        self._arrays = SuffixArrays(state["window"])
        self.levels: dict[str, int] = state["levels"]
        self.hot: set[int] = set(state.get("hot", []))
        self._made_here: dict[str, PrivateFolder] = {}

    def search(self, batch: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the spans that also occur in the index or in a smaller ``doc_id`` of the batch."""
        return scratch.keep(self._spans(batch, self._hot_with(batch), [], None))

    def add(self, batch: DataFrame, scratch: Scratch) -> DataFrame:
        """Like ``search``, but also index the batch. On failure, the index is left unchanged."""
        levels = dict(self.levels)
        compacted = []
        n_batches = 1
        while n_batches in levels.values():
            compacted.append(levels.popitem()[0])
            n_batches *= 2
        level = PrivateFolder(self._spark, self._folder.root, "level")
        hot_anchors = self._hot_with(batch)
        spans = scratch.keep(self._spans(batch, hot_anchors, compacted, level.root))

        name = level.root.rpartition("/")[2]
        levels[name], self._made_here[name] = n_batches, level
        state = {
            "shards": self._shards,
            "window": self._arrays.window,
            "levels": levels,
        }
        state["hot"] = sorted(hot_anchors)
        self._folder.publish(
            f"state-{sum(levels.values()):08d}.json", json.dumps(state).encode()
        )
        self.levels, self.hot = levels, hot_anchors
        for superseded in self._made_here.keys() & compacted:
            self._made_here.pop(superseded).remove()
        return spans

    def _hot_with(self, batch: DataFrame) -> set[int]:
        """Return the known hot anchors plus any with over half a shard's records in this batch."""
        indexer = _BatchIndexer(self._arrays, self._shards)
        samples = _select_texts(batch).mapInArrow(
            indexer.sample, "anchor long, samples long"
        )
        with Scratch(self._spark) as scratch:
            samples = scratch.keep(samples)
            total = samples.agg(F.sum("samples")).first()[0] or 0
            limit = max(_MIN_HOT_SAMPLES, total / self._shards / 2)
            counts = samples.groupBy("anchor").agg(F.sum("samples").alias("samples"))
            return self.hot | {
                row.anchor for row in counts.filter(counts.samples > limit).collect()
            }

    def _spans(
        self,
        batch: DataFrame,
        hot_anchors: set[int],
        compacted: list[str],
        target: str | None,
    ) -> DataFrame:
        searched, compacted = (
            [*map(self._folder.url, names)] for names in (self.levels, compacted)
        )
        indexer = _BatchIndexer(
            self._arrays, self._shards, sorted(hot_anchors), searched, compacted, target
        )
        blocks = _select_texts(batch).mapInArrow(indexer.deal, _BLOCK_SCHEMA)
        if searched and hot_anchors > self.hot:
            newly_hot = self._spark.createDataFrame(
                pa.table({"anchor": sorted(hot_anchors - self.hot)})
            )
            by_shard = newly_hot.groupBy(
                F.pmod("anchor", F.lit(self._shards)).alias("shard")
            )
            by_shard = by_shard.agg(F.collect_list("anchor").alias("anchors"))
            by_shard = by_shard.repartition(
                min(len(hot_anchors - self.hot), self._shards), "shard"
            )
            blocks = blocks.union(
                by_shard.mapInArrow(indexer.deal_again, _BLOCK_SCHEMA)
            )
        shuffled = blocks.repartitionById(self._shards, "shard")
        return shuffled.mapInArrow(
            indexer.match, "doc_id long, content long, start int, end int"
        )


def _select_texts(batch: DataFrame) -> DataFrame:
    return batch.filter("doc_id IS NOT NULL").select(*text_key_columns(), "text")


def remove_repeats(
    docs: DataFrame, scratch: Scratch, window: int = 50, n_batches: int = 4
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, with null treated as empty. Matches never cross documents and
    are found in the original input. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. The columns of ``remove_spans`` are added,
    overwriting any of the same name. Empty input gives empty output.

    Args:
        n_batches: the number of id ranges to split the corpus into. More batches need less shuffle
            space at a time; the result is the same.
    """
    spark = docs.sparkSession
    doc_id = F.col("doc_id")
    fractions = [i / n_batches for i in range(1, n_batches + 1)]
    quantiles, total_bytes = docs.agg(
        F.percentile_approx(doc_id, fractions), F.sum(F.octet_length("text"))
    ).first()
    shards = max(
        shuffle_partitions(spark),
        math.ceil((total_bytes or 0) / n_batches / SHARD_BYTES),
    )
    cutoff_filters = [
        doc_id <= cutoff for cutoff in sorted(set((quantiles or [])[:-1]))
    ]
    *earlier, last = (
        docs.filter(~processed & included)
        for processed, included in pairwise(
            [F.lit(False), *cutoff_filters, F.lit(True)]
        )
    )
    with Scratch(spark) as index_scratch:
        index = SuffixIndex(spark, index_scratch.new_url(), shards, window)
        spans = [index.add(batch, scratch) for batch in earlier] + [
            index.search(last, scratch)
        ]
    return remove_spans(docs, union_all(spans))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans found by a ``SuffixIndex`` from each document's text.

    Returns:
        ``docs`` with ``removed``, the merged spans as ``start`` and ``end`` byte offsets, and
        ``kept``, the remaining bytes. ``kept`` is binary because a span may end mid-character.
    """
    doc_window = Window.partitionBy("doc_id", "content").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "content", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id", "content")
        .agg(F.sort_array(F.collect_list("span")).alias("runs"))
    )
    removed = F.coalesce("runs", F.array())

    def concat_gaps(data: Column) -> Column:
        gaps = F.zip_with(
            F.array_prepend(removed["end"], 0),
            F.array_append(removed["start"], F.length(data)),
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(gaps, "").cast("binary")

    remaining_bytes = let(text_or_empty("row.text").cast("binary"), concat_gaps)
    keyed_df = docs.select(*text_key_columns(), F.struct("*").alias("row"))
    keyed_df = join_aggregate(keyed_df, merged_spans, ["doc_id", "content"], "left")
    return unpack_row(keyed_df, removed=removed, kept=remaining_bytes)


@dataclass(frozen=True)
class _BatchIndexer:
    """The map-side and reduce-side task functions for indexing one batch."""

    arrays: SuffixArrays
    shards: int
    hot: Sequence[int] = ()
    searched: Sequence[str] = ()
    absorbed: Sequence[str] = ()
    target: str | None = None

    def sample(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count anchors in an evenly spaced sample of the records that ``deal`` would shuffle."""
        for records, _ in self._index(batches):
            keys = self.arrays.anchor_keys(records["entry"][::_RECORDS_PER_SAMPLE])
            yield pa.record_batch(
                list(np.unique(keys, return_counts=True)), ["anchor", "samples"]
            )

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index a few megabytes of text at a time and partition it into one block per shard."""
        hot_anchors = np.array(self.hot, np.int64)
        for records, spans in self._index(batches):
            keys = self.arrays.anchor_keys(records["entry"])
            is_hot = np.isin(keys, hot_anchors)
            yield from self._by_window(records[is_hot])
            yield self._parcels(records, np.flatnonzero(~is_hot), keys, spans)

    def deal_again(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repartition by window the entries each ``shard`` stores for newly hot ``anchors``."""
        sources = (source for batch in batches for source in batch.to_pylist())
        for source, level in product(sources, self.searched):
            for entries in self._read(level, source["shard"]):
                hot_entries = entries[
                    np.isin(self.arrays.anchor_keys(entries), source["anchors"])
                ]
                yield from self._by_window(self.arrays.as_earliest(hot_entries))

    def _index(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield suffix arrays and the spans of local duplicates, whose records skip the shuffle."""
        pieces = (
            piece
            for batch in batches
            for piece in self.arrays.build(
                *arrays.pack_texts(batch["text"]),
                batch["doc_id"].to_numpy(),
                batch["content"].to_numpy(),
            )
        )
        for group in batched(pieces, _PIECES_PER_BLOCK):
            yield self.arrays.settle_copies(self.arrays.merge(group))

    def _by_window(self, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(records), _HOT_RECORDS):
            windows = self.arrays.single_windows(records[start : start + _HOT_RECORDS])
            windows, spans = self.arrays.settle_copies(windows)
            keys = self.arrays.entry_keys(windows["entry"])
            yield self._parcels(windows, np.arange(len(windows)), keys, spans)

    def _parcels(
        self,
        records: np.ndarray,
        indices: np.ndarray,
        keys: np.ndarray,
        spans: np.ndarray,
    ) -> pa.RecordBatch:
        """Shard the records at ``indices`` by key. Spans pass through, split across the blocks."""
        shard = (keys[indices] % self.shards).astype(np.min_scalar_type(self.shards))
        order = np.argsort(shard, kind="stable")
        offsets = arrays.run_bounds(shard[order])
        blocks = np.split(indices[order], offsets[1:-1])
        return pa.record_batch(
            {
                "shard": pa.array(
                    shard[order[offsets[:-1]]].tolist() or [0], pa.int32()
                ),
                "records": [_compress_records(records.take(block)) for block in blocks],
                "spans": [
                    part.tobytes() for part in np.array_split(spans, len(blocks))
                ],
            }
        )

    def match(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in self._match(TaskContext.get().partitionId(), batches):
            yield pa.record_batch({name: spans[name] for name in SPAN_DTYPE.names})

    def _match(
        self, shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[np.ndarray]:
        records, pending = np.empty(0, self.arrays.record), []
        for batch in batches:
            yield np.frombuffer(b"".join(batch["spans"].to_pylist()), SPAN_DTYPE)
            pending += [
                _decompress_records(block, records.dtype)
                for block in batch["records"].to_pylist()
            ]
            if sum(map(len, pending)) > max(len(records), 2 * _CHUNK_ENTRIES):
                records, spans = self.arrays.settle_copies(
                    self.arrays.merge([records, *pending])
                )
                pending = []
                yield spans
        records, spans = self.arrays.settle_copies(
            self.arrays.merge([records, *pending])
        )
        pending.clear()
        yield spans
        yield self.arrays.scan(records)
        for level in self.searched:
            yield from self.arrays.merge_scan(records, self._read(level, shard))

        if self.target:
            new_stream = iter([distinct(records["entry"])] if len(records) else [])
            stored_streams = (self._read(level, shard) for level in self.absorbed)
            self._write(shard, reduce(merge_streams, stored_streams, new_stream))

    def _read(self, level: str, shard: int) -> Iterator[np.ndarray]:
        with open_input(f"{level}/{shard}.{_CODEC}", _CODEC) as stream:
            while chunk := stream.read(_CHUNK_ENTRIES * self.arrays.entry.itemsize):
                yield np.frombuffer(chunk, self.arrays.entry)

    def _write(self, shard: int, chunks: Iterable[np.ndarray]) -> None:
        with AtomicFile(self.target, _CODEC) as writer:
            for entries in chunks:
                writer.write(entries.tobytes())
            writer.publish(f"{shard}.{_CODEC}")


def _compress_records(records: np.ndarray) -> bytes:
    """Compress records in columnar layout, to about half the size Spark's shuffle codec gives."""
    fields = b"".join(records[name].tobytes() for name in records.dtype.names)
    return len(records).to_bytes(4) + pa.compress(fields, _CODEC, asbytes=True)


def _decompress_records(block: bytes, record_dtype: np.dtype) -> np.ndarray:
    records = np.empty(int.from_bytes(block[:4]), record_dtype)
    fields = pa.decompress(block[4:], records.nbytes, _CODEC)
    for name, (field_dtype, offset) in record_dtype.fields.items():
        records[name] = np.frombuffer(
            fields, field_dtype, len(records), offset * len(records)
        )
    return records
