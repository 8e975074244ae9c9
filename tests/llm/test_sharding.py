import numpy as np
import pyarrow.parquet as pq
import pytest

from ordermesh.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.hashes import mix
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    assert_rows,
    edge_case_rows,
)
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.positions(indices)
    assert sorted(positions) == list(indices)
    assert list(permutation.numbers(positions)) == list(indices)


def test_permutation_handles_a_trillion_rows_and_rejects_out_of_range_indices():
    permutation = FeistelPermutation(10**12)
    indices = np.array([0, 5, 10**12 - 1])
    assert list(permutation.numbers(permutation.positions(indices))) == list(indices)
    with pytest.raises(ValueError):
        permutation.positions(np.array([10**12]))


def test_positions_are_uncorrelated_with_indices_and_across_seeds():
    indices = np.arange(10_000)
    permutations = [
        FeistelPermutation(len(indices), seed).positions(indices) for seed in (0, 1)
    ]
    assert np.abs(np.corrcoef([indices, *permutations]) - np.eye(3)).max() < 0.04


def reference_position(index, size, seed):
    radix = 1
    while radix * radix < size:
        radix *= 2
    while True:
        left, right = divmod(index, radix)
        for round_number in range(1, 9):
            left, right = (
                right,
                left ^ mix(right ^ mix(mix(seed) + round_number)) % radix,
            )
        if (index := left * radix + right) < size:
            return index


def test_shard_and_slot_are_derived_from_id_rank(docs_of, scratch):
    sharded_df = assign_shards(
        docs_of((3 * n, "same") for n in reversed(range(100))), 7, scratch, seed=5
    )
    positions = [reference_position(index, 100, 5) for index in range(100)]
    expected = [
        (3 * n, position % 7, position // 7) for n, position in enumerate(positions)
    ]
    assert collect_sorted_rows(sharded_df, "doc_id", "shard", "slot") == expected


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(
    docs_of, scratch
):
    rows = edge_case_rows() + [(1, "hot")] * 20
    sharded_df = assign_shards(
        docs_of(rows, [*CONFLICTING_COLUMNS, "slot"]), 5, scratch
    )
    assert_rows(sharded_df.select("doc_id", "text"), rows)
    assert_rows(
        sharded_df.select("slot", "shard"), [divmod(n, 5) for n in range(len(rows))]
    )
    assert_extra_columns_preserved(sharded_df)
    rerun_df = assign_shards(
        docs_of(rows[::-1], CONFLICTING_COLUMNS, partitions=1), 5, scratch
    )
    assert_rows(rerun_df, collect_sorted_rows(sharded_df))


def test_empty_input_returns_no_rows(docs_of, scratch):
    assert assign_shards(docs_of([]), 4, scratch).collect() == []


def test_written_shards_are_in_slot_order(docs_of, scratch, tmp_path):
    write_shards(
        assign_shards(docs_of((n, "t") for n in range(90)), 3, scratch),
        f"{tmp_path}/out",
    )
    files = sorted(tmp_path.glob("out/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == [*range(30)]
