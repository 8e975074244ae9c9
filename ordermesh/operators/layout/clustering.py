"""Range clustering, table extracts and recompression.

Parquet stores min/max statistics for each column per row group. When a table is sorted by a column,
a filter on that column skips all but the few row groups that can match.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.functions.rules import any_of
from ordermesh.model.graph import Graph
from ordermesh.sources.graph_store import node_table
from ordermesh.sources.warehouse import Warehouse

# The lookup property for each node label.
LOOKUP_PROPERTIES = {
    "student": "first_name",
    "lecturer": "last_name",
    "course": "name",
    "programme": "name",
    "faculty": "name",
}

_ROWS_PER_FILE = 4_000_000
_MIN_FILES = 8
# For longer IN lists, Parquet compares only the list's min and max with the page statistics.
_SHORT_LIST = 10
# Above this many values, evaluating a chain of short IN lists on every row is too expensive.
MAX_LOOKUP_VALUES = 200


def choose_file_count(row_count: int, at_least: int = _MIN_FILES) -> int:
    """Choose the number of output files so that each is a reasonable size for one task."""
    return max(at_least, math.ceil(row_count / _ROWS_PER_FILE))


def cluster_by_range(
    df: DataFrame, order: Sequence[str], files: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` by ``order``, with one partition per output file.

    End ``order`` with a unique column so that a skewed value spans several files instead of
    overloading one task. If ``files`` is omitted, Spark chooses the count from the data size.
    """
    partitioned = (
        df.repartitionByRange(files, *order) if files else df.repartitionByRange(*order)
    )
    return partitioned.sortWithinPartitions(*order)


def isin_with_pruning(column: str, values: Collection[object]) -> Column:
    """Build an ``isin`` filter that skips the pages between values in data sorted by ``column``."""
    if not _SHORT_LIST < len(values) <= MAX_LOOKUP_VALUES:
        return F.col(column).isin(list(values))
    return any_of(
        [F.col(column).isin(*chunk) for chunk in batched(sorted(values), _SHORT_LIST)]
    )


def store_extract(
    warehouse: Warehouse,
    batch_id: str,
    table: str,
    df: DataFrame,
    *,
    where: Column | None = None,
    columns: Sequence[str] = (),
    order: Sequence[str] = (),
    files: int | None = None,
) -> None:
    """Overwrite ``table`` with ``df``, optionally filtered, projected and sorted."""
    if where is not None:
        df = df.filter(where)
    if columns:
        df = df.select(*columns)
    if order:
        df = cluster_by_range(df, order, files)
    with warehouse.batch(batch_id) as batch:
        batch.replace(table, df)


def recompress(
    warehouse: Warehouse, batch_id: str, table: str, codec: str = "zstd"
) -> None:
    """Rewrite a whole table with another codec. Readers see the old files until the commit."""
    with warehouse.batch(batch_id) as batch:
        batch.rewrite(table, codec)


def cluster_nodes(
    warehouse: Warehouse,
    batch_id: str,
    graph: Graph,
    lookup_properties: Mapping[str, str] = LOOKUP_PROPERTIES,
) -> None:
    """Store the node tables of the given labels, each sorted by its lookup property."""
    with warehouse.batch(batch_id) as batch:
        for label, sort_key in lookup_properties.items():
            batch.replace(
                node_table(label),
                cluster_by_range(graph.nodes[label], [sort_key, "node_id"]),
            )
