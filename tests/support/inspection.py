"""Helpers for inspecting a DataFrame's physical plan and underlying files."""

from collections.abc import Iterator
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def executed_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_shuffled_scans(frame: DataFrame) -> list[str]:
    """Execute the DataFrame and return the paths of scans that feed an Exchange before any join."""
    scan_paths, ancestors = [], []
    for line in executed_plan(frame).splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        ancestors = [(level, name) for level, name in ancestors if level < depth]
        if "FileScan" in node:
            if ancestors and "Exchange" in ancestors[-1][1]:
                scan_paths.append(node.partition("Location:")[2].partition("]")[0])
        elif "Join" in node or "Exchange" in node:
            ancestors.append((depth, node))
    return scan_paths


def count_scanned_rows(frame: DataFrame, path_substring: str = "") -> int:
    """Execute the DataFrame and count the rows read from matching paths after data skipping."""
    return sum(
        _get_metric(scan, "numOutputRows")
        for scan in _find_plan_nodes(frame, "FileSourceScanExec")
        if path_substring in scan.relation().location().rootPaths().head().toString()
    )


def shuffled_rows(frame: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    shuffles = _find_plan_nodes(frame, "ShuffleExchangeExec")
    return sum(_get_metric(shuffle, "shuffleRecordsWritten") for shuffle in shuffles)


def _find_plan_nodes(frame: DataFrame, operator: str) -> Iterator:
    frame.collect()
    stack = [frame._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type, children = node.getClass().getSimpleName(), node.children()
        if node_type == operator:
            yield node
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        stack += [children.apply(i) for i in range(children.size())]


def _get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()


def local_path(url: str) -> Path:
    return Path(unquote(urlparse(url).path))


def files_of(frame: DataFrame) -> set[Path]:
    return set(map(local_path, frame.inputFiles()))


def get_compression_codecs(frame: DataFrame) -> set[str]:
    return {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in files_of(frame)
    }


def list_parquet_files(url: str) -> set[Path]:
    return set(local_path(url).rglob("*.parquet"))


def read_rows_per_file(frame: DataFrame, *columns: str) -> list[list[tuple]]:
    """Read the given columns from each of the DataFrame's input files, preserving row order."""
    tables = (pq.ParquetFile(path).read(columns) for path in files_of(frame))
    return [[tuple(row.values()) for row in table.to_pylist()] for table in tables]


def inject_task_failure(frame: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails any task that processes a row."""
    return frame.filter(F.raise_error(F.lit("failure made up for the test")).isNull())
