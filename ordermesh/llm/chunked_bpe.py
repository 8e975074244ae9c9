"""Byte-level BPE encoding in overlapping chunks, to parallelize long texts across tasks.

Each chunk is pre-tokenized independently, so its first pre-tokens may be wrong. Once two chunks
start a pre-token at the same byte of their overlap, they agree from there on. That byte is their
aligned boundary (the ``*_seam`` columns): the earlier chunk encodes up to it, and the later one
from it. Chunks that cannot be aligned, because a pre-token extends past the overlap, are merged and
pre-tokenized again.

A text that fits in one chunk needs no alignment and is encoded by the task that reads it.
"""

import base64
import uuid
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ordermesh.frames import union_all
from ordermesh.llm import arrays
from ordermesh.llm.columns import constant_array, text_or_empty, with_fields
from ordermesh.llm.ranks import Ranks
from ordermesh.operators.joins import join_aggregate
from ordermesh.sources.scratch import Scratch

CHUNK_BYTES = 32_768
OVERLAP_BYTES = 256

# The start offsets of a chunk's last pre-tokens can change depending on the text that follows.
_UNRELIABLE_STARTS = 2
_CODEC = "zstd"
_CHUNK_COLUMNS = ["digest", "offset", "size"]
# A bitmap of the bytes that start a pre-token, plus the start offsets in the chunk's two overlaps.
_SPLIT_TYPE = pa.struct(
    {"starts": pa.binary(), "head": pa.list_(pa.int32()), "tail": pa.list_(pa.int32())}
)


def encode(
    docs: DataFrame,
    ranks: Ranks,
    scratch: Scratch,
    chunk_bytes: int = CHUNK_BYTES,
    overlap: int = OVERLAP_BYTES,
) -> DataFrame:
    """Add the token ``ids`` of each full text to ``docs``, replacing any existing ``ids`` column.

    The result matches encoding each text in one pass, regardless of chunking. There are no special
    tokens. Null or empty texts get an empty array, every row is returned once, and empty input
    gives empty output. Only multi-chunk texts are shuffled, and they are deduplicated before
    encoding. A very long text is still a single row in both the input and the output.

    Args:
        chunk_bytes: the stride between the start offsets of consecutive chunks.
        overlap: the number of bytes a chunk shares with the next one.
    """
    if not 0 < overlap <= chunk_bytes:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    ranks_bc = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode_slice(texts: pa.Array) -> pa.Array:
        packed = arrays.pack_texts(texts)
        return ranks_bc.value.encode(*packed, ranks_bc.value.splitter.starts(*packed))

    @F.arrow_udf("array<int>")
    def encode_short_texts(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(encode_slice, texts)

    is_short = F.octet_length(text_or_empty()) <= chunk_bytes + overlap
    short_df = with_fields(
        docs.where(is_short), F.struct(encode_short_texts("text").alias("ids"))
    )

    chunks = align_chunks(
        chunk_texts(docs.where(~is_short), chunk_bytes, overlap),
        ranks_bc,
        overlap,
        scratch,
    )
    join_key = f"digest_{uuid.uuid4().hex}"
    keyed_df = docs.where(~is_short).drop("ids").withColumn(join_key, _text_digest())
    long_df = join_aggregate(
        keyed_df, _encode_chunks(chunks, ranks_bc).toDF(join_key, "ids"), join_key
    ).drop(join_key)
    return short_df.union(
        with_fields(
            long_df, F.struct(_concat_compressed_ids(F.col("ids")).alias("ids"))
        )
    )


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any existing one.

    Invalid UTF-8 is not repaired, so ids that end mid-character produce a partial character.
    Unknown and null ids are skipped, and a null array decodes to null.
    """
    return encoded_df.withColumn("decoded", _concat_pieces(F.col("ids"), ranks.tokens))


def to_token_bytes(ids: Column, ranks: Ranks) -> Column:
    """Serialize in-vocabulary token ids as little-endian uint32, the format trainers read."""
    return _concat_pieces(
        ids, [token_id.to_bytes(4, "little") for token_id in range(len(ranks.tokens))]
    )


def chunk_texts(docs: DataFrame, chunk_bytes: int, overlap: int) -> DataFrame:
    """Split each distinct text into chunks with the text's ``digest``, ``offset`` and ``data``."""
    data = F.col("data")
    offsets = F.sequence(F.lit(0), F.length(data) - overlap - 1, F.lit(chunk_bytes))
    chunks = F.transform(
        offsets, lambda start: F.substring(data, start + 1, chunk_bytes + overlap)
    )
    return (
        docs.select(
            _text_digest().alias("digest"), F.col("text").cast("binary").alias("data")
        )
        .select("digest", F.posexplode(chunks).alias("number", "data"))
        .select("digest", (F.col("number") * chunk_bytes).alias("offset"), "data")
        .distinct()
    )


def align_chunks(
    chunks: DataFrame, ranks_bc: Broadcast, overlap: int, scratch: Scratch
) -> DataFrame:
    """Pre-tokenize ``chunk_texts`` output and add the aligned byte range, ``first`` to ``last``.

    Finding the boundaries shuffles only the offsets in the overlaps. If merged chunks still fail to
    align, they are merged with all later chunks of their text, so at most three passes are needed.
    """
    split_dfs, aligned_dfs = [], []
    for attempt in count():
        split_dfs.append(scratch.keep(_pretokenize_chunks(chunks, ranks_bc, overlap)))
        overlaps_df = union_all(
            [*aligned_dfs, split_dfs[-1].select(*_CHUNK_COLUMNS, "head", "tail")]
        )
        bounds_df = scratch.keep(
            _find_chunk_boundaries(overlaps_df, fuse_rest=attempt > 0)
        )
        # The boundary table grows with the corpus, so avoid a broadcast join even when it is small.
        joined_df = (
            union_all(split_dfs)
            .drop("head", "tail")
            .join(bounds_df.hint("merge"), _CHUNK_COLUMNS)
        )
        if bounds_df.where("loose").isEmpty():
            last = F.col("size") - F.coalesce(overlap - F.col("tail_seam"), F.lit(0))
            return joined_df.withColumns(
                {"first": F.coalesce("head_seam", F.lit(0)), "last": last}
            )
        aligned_dfs = [bounds_df.where("NOT loose").select(*overlaps_df.columns)]
        chunks = _merge_unaligned_chunks(joined_df.where("loose"), overlap)


def _pretokenize_chunks(
    chunks: DataFrame, ranks_bc: Broadcast, overlap: int
) -> DataFrame:
    def pretokenize_slice(texts: pa.Array) -> pa.Array:
        data, bounds = arrays.pack_texts(texts)
        rows = []
        for starts in np.split(
            ranks_bc.value.splitter.starts(data, bounds), bounds[1:-1]
        ):
            head = np.flatnonzero(starts[:overlap])
            tail = np.flatnonzero(starts[-overlap:])
            rows.append(
                (np.packbits(starts).tobytes(), head, tail[:-_UNRELIABLE_STARTS])
            )
        return pa.array(rows, _SPLIT_TYPE)

    @F.arrow_udf(from_arrow_type(_SPLIT_TYPE))
    def pretokenize(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(pretokenize_slice, texts)

    return with_fields(chunks.withColumn("size", F.length("data")), pretokenize("data"))


def _find_chunk_boundaries(overlaps_df: DataFrame, fuse_rest: bool) -> DataFrame:
    """Find each chunk's boundaries, and flag it ``loose`` if it must be merged with its ``run``."""
    window = _chunk_order_window()
    head_boundary = F.array_min(F.array_intersect(F.lag("tail").over(window), "head"))
    is_unaligned = F.isnull("head_seam") & (F.col("offset") > 0)
    is_next_unaligned = F.lead("torn", default=False).over(window)
    return (
        overlaps_df.withColumn("head_seam", head_boundary)
        .withColumn(
            "torn", F.max(is_unaligned).over(window) if fuse_rest else is_unaligned
        )
        .withColumns(
            {
                "tail_seam": F.lead("head_seam").over(window),
                "run": F.count_if(~F.col("torn")).over(window),
                "torn_ahead": is_next_unaligned,
                "loose": F.col("torn") | is_next_unaligned,
            }
        )
    )


def _merge_unaligned_chunks(unaligned_df: DataFrame, overlap: int) -> DataFrame:
    trimmed_size = F.col("size") - F.col("torn_ahead").cast("int") * overlap
    parts = _collect_by_offset(F.substring("data", 1, trimmed_size)).cast(
        "array<string>"
    )
    return (
        unaligned_df.groupBy("digest", "run")
        .agg(
            F.min("offset").alias("offset"),
            F.array_join(parts, "").cast("binary").alias("data"),
        )
        .drop("run")
    )


def _encode_chunks(chunks: DataFrame, ranks_bc: Broadcast) -> DataFrame:
    """Encode each chunk's aligned byte range and collect the compressed ids per ``digest``.

    Spark's shuffle codec compresses token ids poorly, so they are compressed here.
    """

    def encode_slice(*columns: pa.Array) -> pa.Array:
        segments, starts = [], []
        for data, bitmap, first, last in zip(
            *(column.to_pylist() for column in columns)
        ):
            segments.append(data[first:last])
            starts.append(np.unpackbits(np.frombuffer(bitmap, np.uint8))[first:last])
        bounds = arrays.lengths_to_bounds([len(segment) for segment in segments])
        encoded = ranks_bc.value.encode(
            b"".join(segments), bounds, np.concatenate(starts)
        )
        return pa.array(
            [_compress_ids(ids.values.to_numpy()) for ids in encoded], pa.binary()
        )

    @F.arrow_udf("binary")
    def encode_batch(
        data: pa.Array, starts: pa.Array, first: pa.Array, last: pa.Array
    ) -> pa.Array:
        return arrays.map_slices(encode_slice, data, starts, first, last)

    encoded_df = chunks.withColumn(
        "parcel", encode_batch("data", "starts", "first", "last")
    )
    return encoded_df.groupBy("digest").agg(_collect_by_offset(F.col("parcel")))


def _compress_ids(ids: np.ndarray) -> bytes:
    return ids.nbytes.to_bytes(8) + pa.compress(ids.tobytes(), _CODEC, asbytes=True)


def _concat_compressed_ids(blobs: Column) -> Column:
    def decompress(blob: bytes) -> bytes:
        return pa.decompress(blob[8:], int.from_bytes(blob[:8]), _CODEC, asbytes=True)

    @F.arrow_udf("array<int>")
    def concat_ids(batch: pa.Array) -> pa.Array:
        rows = [
            np.frombuffer(b"".join(map(decompress, row)), np.int32)
            for row in batch.to_pylist()
        ]
        return pa.array(rows, pa.list_(pa.int32()))

    return concat_ids(blobs)


def _concat_pieces(ids: Column, pieces: list[bytes]) -> Column:
    """Concatenate the pieces for ``ids``. Casts between binary and string preserve all bytes."""
    base64_pieces = [base64.b64encode(piece).decode() for piece in pieces]
    lookup = constant_array(base64_pieces, "binary").cast("array<string>")
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(lookup, token_id)), ""
    ).cast("binary")


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _chunk_order_window() -> WindowSpec:
    return Window.partitionBy("digest").orderBy("offset")


def _collect_by_offset(value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct("offset", value.alias("value"))))[
        "value"
    ]
