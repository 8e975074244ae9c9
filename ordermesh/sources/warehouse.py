"""A directory of Parquet tables that jobs update in named, atomic batches.

Spark commits one write at a time, but a load spans twelve tables. So each write goes to a new
folder, named after its batch number, and the batch is committed once a manifest lists them all::

    orders/write=1-3f9c.../part-*.parquet
    edges/write=2-77ab.../rel_type=attends/part-*.parquet
    _manifests/00000002.json     the committed batches, and each table's schema and folders

Readers use the latest manifest and so never see a partially written batch. A batch never overwrites
or deletes files, so a DataFrame stays valid when its table is replaced. ``unused_folders`` and
``old_manifests`` list what a retention job may delete. Only one job may write at a time.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ordermesh.errors import ConcurrentWriteError
from ordermesh.frames import conform_to_schema, empty_dataframe, union_all
from ordermesh.session import run_concurrently
from ordermesh.sources.files import CommonFolder, Folder
from ordermesh.sources.scratch import create_scratch_folder

_MANIFEST = "_manifests/{:08d}.json"
_ALL_MANIFESTS = "_manifests/*.json"


@dataclass
class _TableMetadata:
    schema: dict
    partition_by: str | None = None
    compression: str | None = None
    # Data folders and external datasets (read in place), each mapped to the batch that added it.
    folders: dict[str, str] = field(default_factory=dict)
    links: dict[str, str] = field(default_factory=dict)
    # Partition values moved here from another table, including those with no rows.
    received: list = field(default_factory=list)
    # Additional Parquet writer options.
    options: dict[str, str] = field(default_factory=dict)

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema)

    def added_by(self, batch_id: str) -> Self:
        def filter_by_batch(paths: dict[str, str]) -> dict[str, str]:
            return {path: owner for path, owner in paths.items() if owner == batch_id}

        return replace(
            self,
            folders=filter_by_batch(self.folders),
            links=filter_by_batch(self.links),
        )

    def with_partitions(self, values: Iterable[object]) -> Self:
        selected = set(map(str, values))
        folders = {
            path: owner
            for path, owner in self.folders.items()
            if _parse_partition_value(path) in selected
        }
        return replace(self, folders=folders, links={})


@dataclass
class _Manifest:
    batches: list[str] = field(default_factory=list)
    tables: dict[str, _TableMetadata] = field(default_factory=dict)
    # Folders moved by the latest batch, mapping source path to target path.
    moves: dict[str, str] = field(default_factory=dict)
    # The number of batches before the warehouse was last cleared, and the tables dropped so far.
    forgotten: int = 0
    dropped: list[str] = field(default_factory=list)

    @classmethod
    def parse(cls, text: str) -> Self:
        fields = json.loads(text)
        tables = {
            name: _TableMetadata(**table) for name, table in fields["tables"].items()
        }
        return cls(**fields | {"tables": tables})


class Warehouse(Mapping[str, DataFrame]):
    """The tables under ``root`` by name, as of when this instance was opened or last committed."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = CommonFolder(spark, root)
        self.root = self._folder.root
        self._manifest = _Manifest()
        if manifests := self._folder.glob(_ALL_MANIFESTS):
            self._manifest = _Manifest.parse(self._folder.read_text(manifests[-1]))

    @classmethod
    def in_shared_folder(cls, spark: SparkSession, purpose: str) -> Self:
        """A new, empty warehouse under ``spark.checkpoint.dir``."""
        return cls(spark, create_scratch_folder(spark, purpose).root)

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(table)

    def __contains__(self, table: object) -> bool:
        return table in self._manifest.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._manifest.tables)

    def __len__(self) -> int:
        return len(self._manifest.tables)

    @property
    def batches(self) -> tuple[str, ...]:
        """The ids of the batches committed since the warehouse was last cleared, oldest first."""
        return tuple(self._manifest.batches[self._manifest.forgotten :])

    def stream_folder(self, name: str) -> str:
        """Return a stream's checkpoint location, which changes when the warehouse is cleared."""
        generation = f"-{self._manifest.forgotten}" if self._manifest.forgotten else ""
        return self._folder.url(f"_streams{generation}/{name}")

    def partitions_moved_to(self, table: str) -> list:
        """Return the partition values that ``Batch.move_partitions`` has moved to a table."""
        return list(self._manifest.tables[table].received) if table in self else []

    def partition_column(self, table: str) -> str | None:
        return self._manifest.tables[table].partition_by

    def partitions(self, table: str) -> dict[str, set[str]]:
        """Map each partition value, as a string, to the ids of the batches that wrote its files."""
        batches_by_partition = defaultdict(set)
        if table in self:
            for folder, owner in self._manifest.tables[table].folders.items():
                batches_by_partition[_parse_partition_value(folder)].add(owner)
        return dict(batches_by_partition)

    def batches_of(self, table: str) -> list[str]:
        """Return the batches that make up a table, oldest first; empty if it does not exist."""
        metadata = self._manifest.tables.get(table)
        owners = (
            set((metadata.folders | metadata.links).values()) if metadata else set()
        )
        return [batch_id for batch_id in self.batches if batch_id in owners]

    def read(self, table: str, batch_id: str | None = None) -> DataFrame:
        """Read a table with its declared schema, optionally only the rows added by one batch."""
        metadata = self._manifest.tables[table]
        return self._scan(metadata if batch_id is None else metadata.added_by(batch_id))

    def read_partitions(self, table: str, values: Iterable[object]) -> DataFrame:
        """Read the given partitions of a table without listing the files of the others."""
        return self._scan(self._manifest.tables[table].with_partitions(values))

    def read_with_batch_ids(self, table: str) -> DataFrame:
        """Read a table with an extra ``batch_id`` column naming the batch that added each row."""
        return self._scan(self._manifest.tables[table], with_batch_ids=True)

    def batch(self, batch_id: str) -> "Batch":
        """Begin a batch. Use it in a ``with`` block, which commits unless it raises."""
        self._finish_moves()
        return Batch(self, batch_id)

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders: superseded, orphaned, or still being written."""
        tables = dict.fromkeys([*self, *self._manifest.dropped])
        return [
            self._folder.url(folder)
            for table in tables
            for folder in self._unused(table)
        ]

    def discard_own_unused(self, table: str) -> None:
        """Delete a table's unused folders that were written through this instance.

        DataFrames that still reference those folders can no longer be read.
        """
        for folder in self._unused(table):
            self._folder.remove_if_own(folder)

    def old_manifests(self) -> list[str]:
        """List the manifests superseded by the latest one. Delete them in the order returned."""
        return [
            self._folder.url(path) for path in self._folder.glob(_ALL_MANIFESTS)[:-1]
        ]

    def _unused(self, table: str) -> Iterator[str]:
        metadata = self._manifest.tables.get(table)
        used = self._manifest.moves.keys() | (metadata.folders if metadata else ())
        used_parents = {folder.rpartition("/")[0] for folder in used}
        for write_dir in self._folder.glob(f"{table}/write=*"):
            paths = (
                self._folder.glob(f"{write_dir}/*=*")
                if write_dir in used_parents
                else [write_dir]
            )
            yield from (path for path in paths if path not in used)

    def _scan(
        self, metadata: _TableMetadata, with_batch_ids: bool = False
    ) -> DataFrame:
        dfs = []
        for path, owner in metadata.links.items():
            linked_df = self.spark.read.schema(metadata.struct).parquet(path)
            dfs.append(
                linked_df.withColumn("batch_id", F.lit(owner))
                if with_batch_ids
                else linked_df
            )
        for base_path, folders in self._located(metadata).items():
            reader = self.spark.read.option("basePath", self._folder.url(base_path))
            managed_df = reader.schema(metadata.struct).parquet(
                *map(self._folder.url, folders)
            )
            if with_batch_ids:
                batch_number = F.substring_index("write", "-", 1).cast("int")
                batch_id = F.element_at(F.lit(self._manifest.batches), batch_number)
                managed_df = managed_df.withColumn("batch_id", batch_id)
            dfs.append(managed_df)
        schema = (
            metadata.struct.add("batch_id", StringType())
            if with_batch_ids
            else metadata.struct
        )
        if not dfs:
            return empty_dataframe(self.spark, schema)
        return union_all(df.selectExpr(*schema.names) for df in dfs)

    def _located(self, metadata: _TableMetadata) -> dict[str, list[str]]:
        """Group a table's folders by base path, using the source path for unfinished moves."""
        sources = {target: source for source, target in self._manifest.moves.items()}
        folders_by_base = defaultdict(list)
        for folder in metadata.folders:
            if folder in sources and self._folder.exists(sources[folder]):
                folder = sources[folder]
            folders_by_base[folder.partition("/write=")[0]].append(folder)
        return folders_by_base

    def _publish(self, manifest: _Manifest) -> None:
        path = _MANIFEST.format(len(manifest.batches))
        conflict = ConcurrentWriteError(f"{self.root} has changed; open it again")
        if self._is_left_behind():
            raise conflict
        try:
            self._folder.publish(path, json.dumps(asdict(manifest)).encode())
        except FileExistsError as exc:
            raise conflict from exc
        self._manifest = manifest
        self._finish_moves()

    def _is_left_behind(self) -> bool:
        """Detect a stale snapshot, whose next manifest name may be free only due to retention."""
        if version := len(self._manifest.batches):
            return not self._folder.exists(_MANIFEST.format(version))
        return bool(self._folder.glob(_ALL_MANIFESTS))

    def _finish_moves(self) -> None:
        """Apply the latest batch's pending folder moves, including any left by an interruption."""
        for source, target in self._manifest.moves.items():
            if self._folder.exists(source):
                self._folder.move(source, target)


class Batch:
    """Changes to multiple tables that are committed atomically.

    The methods only stage changes; ``commit`` runs the writes concurrently. Committing under an
    id that is already committed is a no-op, so any job can be rerun safely.
    """

    def __init__(self, warehouse: Warehouse, batch_id: str) -> None:
        self.warehouse = warehouse
        self.id = batch_id
        self._folder = warehouse._folder
        self._manifest = replace(deepcopy(warehouse._manifest), moves={})
        self._manifest.batches.append(batch_id)
        self._tables = self._manifest.tables
        self._writes: list[Callable[[], None]] = []

    def clear(self) -> None:
        """Drop all tables and reset the batch history and stream checkpoints."""
        self._manifest.forgotten = len(self._manifest.batches) - 1
        self.drop(*self._tables)

    def drop(self, *tables: str) -> None:
        """Drop tables from the warehouse. Their files remain and are reported as unused."""
        self._manifest.dropped = sorted({*self._manifest.dropped, *tables})
        for table in tables:
            del self._tables[table]

    def declare(
        self,
        table: str,
        schema: StructType,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
        compression: str | None = None,
    ) -> None:
        """Create an empty table with the given schema if it does not exist."""
        metadata = _TableMetadata(
            schema.jsonValue(), partition_by, compression, options=dict(options or {})
        )
        self._tables.setdefault(table, metadata)

    def append(self, table: str, df: DataFrame, compression: str | None = None) -> None:
        """Append rows to a table, creating it if needed. Uses the table's codec by default.

        Raises:
            SchemaMismatchError: if the columns or types of ``df`` differ from the table's.
        """
        self.declare(table, df.schema)
        conformed_df = conform_to_schema(df, self._tables[table].struct, table)
        self._writes.append(partial(self._write, table, conformed_df, compression))

    def link(self, table: str, path: str) -> None:
        """Register an external Parquet dataset, which must be immutable, as part of a table."""
        self._tables[table].links[Folder(self.warehouse.spark, path).root] = self.id

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        compression: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Create or replace a table. Later appends reuse its partitioning and write options."""
        schema = df.schema.jsonValue()
        self._tables[table] = _TableMetadata(
            schema, partition_by, compression, options=dict(options or {})
        )
        self.append(table, df)

    def rewrite(self, table: str, compression: str) -> None:
        """Rewrite a table with another codec, which also compacts its small files."""
        metadata = self._tables[table]
        self.replace(
            table,
            self.warehouse[table],
            metadata.partition_by,
            compression,
            metadata.options,
        )

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        values: Iterable[object],
        compression: str | None = None,
    ) -> None:
        """Replace the given partitions with ``df``, leaving all other files untouched."""
        self._detach(table, values)
        self.append(table, df, compression)

    def move_partitions(
        self, source: str, target: str, values: Collection[object]
    ) -> None:
        """Move partitions to another table by renaming their folders, without reading any rows."""
        metadata = self._tables[source]
        self.declare(
            target,
            metadata.struct,
            metadata.partition_by,
            metadata.options,
            metadata.compression,
        )
        self._tables[target].received = sorted(
            {*self._tables[target].received, *values}
        )
        for folder, owner in self._detach(source, values).items():
            target_folder = target + folder.removeprefix(source)
            self._tables[target].folders[target_folder] = owner
            self._manifest.moves[folder] = target_folder

    def flush(self) -> None:
        """Run the pending writes. Their rows are not visible to readers until ``commit``."""
        run_concurrently(self.warehouse.spark, self._writes)
        self._writes = []

    def preview(self, table: str) -> DataFrame:
        """Flush, then read a table with its uncommitted changes so it can be validated."""
        self.flush()
        return self.warehouse._scan(self._tables[table])

    def commit(self) -> None:
        """Run the remaining writes and make the whole batch visible."""
        if self.id not in self.warehouse.batches:
            self.flush()
            self.warehouse._publish(self._manifest)

    def __contains__(self, table: object) -> bool:
        return table in self._tables

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *_exc_info: object
    ) -> None:
        if exc_type is None:
            self.commit()

    def _detach(self, table: str, values: Iterable[object]) -> dict[str, str]:
        metadata = self._tables[table]
        return {
            path: metadata.folders.pop(path)
            for path in metadata.with_partitions(values).folders
        }

    def _write(self, table: str, df: DataFrame, compression: str | None) -> None:
        metadata = self._tables[table]
        folder = (
            f"{table}/{self._folder.draw_name(f'write={len(self._manifest.batches)}')}"
        )
        df.write.options(**metadata.options).parquet(
            self._folder.url(folder),
            partitionBy=metadata.partition_by,
            compression=compression or metadata.compression,
        )
        new_folders = (
            self._folder.glob(f"{folder}/*=*") if metadata.partition_by else [folder]
        )
        metadata.folders.update(dict.fromkeys(new_folders, self.id))


def _parse_partition_value(partition_folder: str) -> str:
    return partition_folder.rpartition("=")[2]
