"""Write web pages to WARC archives that are byte-for-byte reproducible across runs.

An archive is a directory::

    00003-00000-5be1....warc.gz    shard 3, its first file, the prefix of that file's SHA-256
    manifest/                      one JSON line per file

Files and the manifest are written to temporary paths and then renamed. The archive is committed
once its manifest exists, and readers open only the files that it lists.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermesh.llm import warc_records
from ordermesh.llm.arrays import SLICE_BYTES
from ordermesh.llm.columns import text_or_empty
from ordermesh.llm.task_files import AtomicFile, open_input
from ordermesh.operators.joins import join_aggregate, shuffle_partitions
from ordermesh.sources.files import Folder, PrivateFolder
from ordermesh.sources.scratch import Scratch

_MANIFEST = "manifest"
_SAMPLES_PER_SHARD = 32
_HEADER_BYTES = 500

_FILE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_archive(
    pages: DataFrame,
    root: str,
    scratch: Scratch,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 10**9,
    shard_bytes: int = 8 * 10**9,
    min_shards: int = 24,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Records are sorted across files by ascending ``page_id``, nulls last. Payloads are deduplicated:
    the first occurrence is a response, and the rest, including duplicate rows, are revisits of it.
    Null html becomes an empty payload, a missing url becomes ``about:blank``, and other columns are
    ignored. Empty input produces an archive with no files. A committed archive is left unchanged.

    Args:
        date: the capture time of all records.
        file_bytes: the maximum compressed file size, exceeded only by single-record files.
        shard_bytes: the approximate number of uncompressed bytes written per task.
        min_shards: the number of key ranges that a small input is split into.
        min_revisit_bytes: payloads below this size are always written in full.
    """
    spark = pages.sparkSession
    folder = Folder(spark, root)
    if folder.exists(_MANIFEST):
        return read_manifest(spark, root)

    records = _with_record_key(pages)
    index = scratch.keep(
        records.select("key", "digest", F.octet_length("payload").alias("size"))
    )
    num_shards, shard_col = _key_ranges(index, shard_bytes, min_shards)
    # Each marker row sorts just before its record, which avoids shuffling the payloads twice.
    duplicate_markers = _find_duplicate_payloads(
        index.where(F.col("size") >= min_revisit_bytes)
    )
    manifest = (
        records.drop("digest")
        .unionByName(duplicate_markers, allowMissingColumns=True)
        .withColumn("shard", shard_col)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("key", F.isnull("original"))
        .mapInArrow(
            partial(_write_shards, folder.root, date, file_bytes),
            from_arrow_schema(_FILE_SCHEMA),
        )
    )
    staging_dir = PrivateFolder(spark, folder.root, "draft")
    try:
        manifest.write.json(staging_dir.root)
        folder.move(staging_dir.root.rpartition("/")[2], _MANIFEST)
    finally:
        staging_dir.remove()
    return read_manifest(spark, root)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per ``file``, with its ``shard``, ``records``, ``bytes`` and ``sha256``."""
    return spark.read.schema(from_arrow_schema(_FILE_SCHEMA)).json(
        f"{root}/{_MANIFEST}"
    )


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read one row per record, validating record digests and each file against the manifest.

    A revisit has a null ``payload``; its ``original_id`` is the ``record_id`` of its response.
    """
    manifest = read_manifest(spark, root).repartition(shuffle_partitions(spark), "file")
    return manifest.mapInArrow(
        partial(_read_files, Folder(spark, root).root),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _with_record_key(pages: DataFrame) -> DataFrame:
    """Add a string ``key`` that sorts in page id order and is shared only by duplicate rows."""
    page_id = F.col("page_id").cast("long")
    payload = text_or_empty("html").cast("binary")
    records = pages.select(page_id.alias("page_id"), "url", payload.alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256))
    unsigned_id = F.lpad(F.hex(page_id.bitwiseXOR(-(2**63))), 16, "0")
    content_hash = F.md5(F.concat("digest", text_or_empty("url")))
    return records.withColumn(
        "key", F.concat(F.coalesce(unsigned_id, F.lit("none")), content_hash)
    )


def _find_duplicate_payloads(index: DataFrame) -> DataFrame:
    """For every ``key`` whose payload occurs more than once, the key of its ``original``."""
    originals = (
        index.groupBy("digest")
        .agg(F.min("key").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return join_aggregate(index, originals, "digest").select("key", "original")


def _key_ranges(
    index: DataFrame, shard_bytes: int, min_shards: int
) -> tuple[int, Column]:
    """Split keys into ranges of similar size; return the shard count and a shard id column.

    Spark's built-in range partitioning picks different boundaries on every run. Here records are
    sampled deterministically by key hash, weighted by size, at a few dozen keys per shard.
    """
    weight = F.col("size").cast("long") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(weight)).first()[0] or 1
    num_shards = max(min_shards, math.ceil(total_bytes / shard_bytes))
    sample_interval = math.ceil(total_bytes / (num_shards * _SAMPLES_PER_SHARD))
    sampled = index.where(
        F.pmod(F.xxhash64("key"), F.lit(sample_interval)) < weight
    ).select("key")
    keys = sorted(row.key for row in sampled.distinct().collect())
    boundaries = np.unique(
        [keys[len(keys) * i // num_shards] for i in range(1, num_shards) if keys]
    )

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries.astype(str), keys.to_pylist()), pa.int32()
        )

    return len(boundaries) + 1, assign_shard("key")


def _write_shards(
    root: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        files = _write_rolling_files(
            root, shard, date, file_bytes, _serialize_records(shard_rows, date)
        )
        yield pa.RecordBatch.from_pylist(list(files), _FILE_SCHEMA)


def _serialize_records(rows: Iterator[dict], date: str) -> Iterator[bytes]:
    """Yield compressed records from sorted page and marker rows, numbering duplicate rows from 0."""
    for key, key_rows in groupby(rows, itemgetter("key")):
        original, copy_numbers = None, count()
        for row in key_rows:
            if row["original"]:
                original = f"{row['original']}/0"
                continue
            name = f"{key}/{next(copy_numbers)}"
            page = row["page_id"], row["url"], row["payload"]
            refers_to = None if original == name else original
            yield warc_records.page_record(name, date, *page, refers_to)


def _write_rolling_files(
    root: str, shard: int, date: str, file_bytes: int, members: Iterator[bytes]
) -> Iterator[dict]:
    """Write files that roll over at ``file_bytes``, yielding a manifest entry for each."""
    member = next(members, None)
    file_numbers = count()
    while member:
        stem = f"{shard:05d}-{next(file_numbers):05d}"
        warcinfo = warc_records.info_record(stem, date)
        digest = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        num_records = 0
        with AtomicFile(root) as output_file:
            output_file.write(warcinfo)
            while member and (num_records == 0 or size + len(member) <= file_bytes):
                output_file.write(member)
                digest.update(member)
                size, num_records, member = (
                    size + len(member),
                    num_records + 1,
                    next(members, None),
                )
            sha256 = digest.hexdigest()
            name = f"{stem}-{sha256[:16]}.warc.gz"
            output_file.publish(name)
        yield {
            "file": name,
            "shard": shard,
            "records": num_records,
            "bytes": size,
            "sha256": sha256,
        }


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        for row in _read_file_rows(root, manifest_entry):
            rows.append(row)
            size += _HEADER_BYTES + len(row["payload"] or b"")
            if size >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


class _HashingReader:
    """Stream wrapper that computes the SHA-256 of the bytes read."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        self.digest.update(data)
        return data


def _read_file_rows(root: str, manifest_entry: dict) -> Iterator[dict]:
    name = manifest_entry["file"]
    expected_count = manifest_entry["records"]
    actual_count = 0
    with open_input(f"{root}/{name}") as stream:
        reader = _HashingReader(stream)
        for headers, payload in warc_records.read_records(reader):
            actual_count += 1
            yield {
                "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
                "url": headers["WARC-Target-URI"],
                "record_type": headers["WARC-Type"],
                "record_id": headers["WARC-Record-ID"],
                "original_id": headers.get("WARC-Refers-To"),
                "payload": payload if headers["WARC-Type"] == "response" else None,
                "file": name,
            }
    if actual_count != expected_count:
        raise warc_records.DamagedArchiveError(
            f"{name} holds {actual_count} of {expected_count} records"
        )
    if reader.digest.hexdigest() != manifest_entry["sha256"]:
        raise warc_records.DamagedArchiveError(
            f"{name} is not the file that the manifest lists"
        )
