"""Multi-column clustering along a Hilbert curve.

A lexicographic sort enables file skipping only on the leading column. A Hilbert curve traverses a
grid over all the columns through adjacent cells, so each file, a contiguous curve segment, covers a
narrow range of every column. With two columns and n files, a value of either column appears in
about sqrt(n) files. See Hamilton, "Compact Hilbert indices", 2006.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.operators.layout.clustering import cluster_by_range, choose_file_count

# With more columns, each file spans nearly the full value range of every column.
MAX_COLUMNS = 4

_MAX_BITS = 12
_SAMPLES_PER_RANK = 32


def cluster_by_hilbert_curve(
    df: DataFrame, columns: Sequence[str], unique_key: str, files: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` by Hilbert index, with one partition per output file.

    Row contents are unchanged. The grid uses each column's quantiles, so outliers and skew do not
    distort it. Nulls sort first. If ``files`` is omitted, it is derived from the row count.

    Args:
        columns: up to ``MAX_COLUMNS`` clustering columns of any orderable type.
        unique_key: a unique tiebreaker column, so that a dense cell can span several files.
    """
    if not 0 < len(columns) <= MAX_COLUMNS:
        raise ValueError(f"a curve runs through 1 to {MAX_COLUMNS} columns")
    row_count = df.count()
    files = files or choose_file_count(row_count)
    bits = min(_MAX_BITS, math.ceil(math.log2(files) / len(columns)) + 3)
    axes = [f"curve_axis_{i}" for i in range(len(columns))]

    indexed = df
    for column, axis, boundaries in zip(
        columns, axes, _quantiles(df, columns, 1 << bits, row_count)
    ):
        indexed = _with_quantile_rank(indexed, column, axis, boundaries)
    indexed = with_hilbert_index(indexed, axes, bits, "curve_position")
    return cluster_by_range(
        indexed, ["curve_position", *columns, unique_key], files
    ).select(*df.columns)


def with_hilbert_index(
    df: DataFrame, axes: Sequence[str], bits: int, column: str
) -> DataFrame:
    """Add ``column`` with the zero-based Hilbert index of the coordinates in ``axes``.

    Each coordinate has ``bits`` bits, processed from the most significant down. Each bit position
    selects a corner of the current hypercube, and a state transition table gives that corner's
    visit order and the next state (the curve's orientation within it).
    """
    num_corners = 1 << len(axes)
    transitions = _build_state_transitions(len(axes))
    num_states = len(transitions) // num_corners
    lookup_table = F.lit(
        [
            visit_order * num_states + next_state
            for visit_order, next_state in transitions
        ]
    )
    # The column packs two values as: partial index * num_states + current state.
    df = df.withColumn(column, F.lit(0).cast("long"))
    state = F.col(column) % num_states
    for bit in reversed(range(bits)):
        corner = sum(
            F.bit_get(axis, F.lit(bit)) * (1 << i) for i, axis in enumerate(axes)
        )
        transition = F.get(lookup_table, (state * num_corners + corner).cast("int"))
        df = df.withColumn(column, (F.col(column) - state) * num_corners + transition)
    return df.withColumn(column, F.expr(f"{column} DIV {num_states}"))


def _build_state_transitions(dimensions: int) -> list[tuple[int, int]]:
    """Build the table that maps each (state, corner) to (visit order, next state).

    A state encodes the corner where the curve enters a hypercube and the axis along which it
    crosses it. In the canonical orientation, corners are visited in Gray code order.
    """
    corners = range(1 << dimensions)
    gray_codes = [i ^ i >> 1 for i in corners]

    def rotate_left(corner: int, shift: int) -> int:
        doubled = corner << dimensions | corner
        return doubled >> -shift % dimensions & corners[-1]

    transitions = []
    for entry, axis, corner in product(corners, range(dimensions), corners):
        visit_order = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
        entry_index = max(visit_order - 1, 0) & ~1
        direction = (
            (entry_index + 1 ^ entry_index + 2).bit_length() - 1 if visit_order else 0
        )
        next_entry = entry ^ rotate_left(gray_codes[entry_index], axis + 1)
        transitions.append(
            (visit_order, next_entry * dimensions + (axis + direction + 1) % dimensions)
        )
    return transitions


def _quantiles(
    df: DataFrame, columns: Sequence[str], num_ranks: int, row_count: int
) -> list[list]:
    """Estimate each rank's lower boundary per column. The sample size scales with ``num_ranks``."""
    fraction = min(1.0, num_ranks * _SAMPLES_PER_RANK / max(row_count, 1))
    sample = df.select(*columns).sample(fraction, seed=0)
    sorted_samples = sample.agg(
        *(F.sort_array(F.collect_list(column)) for column in columns)
    ).first()
    return [
        values and [values[len(values) * i // num_ranks] for i in range(num_ranks)]
        for values in sorted_samples
    ]


def _with_quantile_rank(
    df: DataFrame, column: str, rank_column: str, boundaries: list
) -> DataFrame:
    """Add the index of the last boundary at or below ``column``, found by binary search."""
    df = df.withColumn(rank_column, F.lit(0))
    boundary_array = F.lit(boundaries)
    step = len(boundaries) // 2
    while step:
        in_upper_half = (
            F.col(column) >= F.get(boundary_array, F.col(rank_column) + step)
        ).eqNullSafe(True)
        df = df.withColumn(
            rank_column, F.col(rank_column) + in_upper_half.cast("int") * step
        )
        step //= 2
    return df
