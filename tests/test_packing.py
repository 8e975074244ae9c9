"""IDs of any format round-trip through a packed shuffle unchanged. All IDs are synthetic."""

import pytest

from ordermesh.operators.packing import join_packed, shuffle_packed
from tests.support.compare import collect_sorted_rows
from tests.support.made_up import uid

UUID = uid("Ada")
IDS = [
    UUID,
    UUID,
    UUID.upper(),
    f"{UUID}\n",
    UUID.replace("-", ""),
    "x" * 16,
    "\0ż",
    "",
    None,
]


def test_only_canonical_uuids_are_packed_to_16_bytes(spark):
    df = spark.createDataFrame(zip(IDS), "id string")
    lengths = []

    def shuffle(packed_df):
        lengths.extend(row.id and len(row.id) for row in packed_df.collect())
        return packed_df.repartition(2)

    assert collect_sorted_rows(shuffle_packed(df, shuffle)) == collect_sorted_rows(df)
    assert [length == 16 for length in lengths] == [value == UUID for value in IDS]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_packed_join_matches_plain_join(spark, configure, how):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_df = spark.createDataFrame(
        zip(IDS, reversed(IDS)), "order_id string, id string"
    )
    right_df = spark.createDataFrame(
        zip(IDS[::2], IDS), "order_id string, city_id string"
    )
    actual_df = join_packed(left_df, right_df, ["order_id"], how)
    expected_df = left_df.join(right_df, "order_id", how)
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)
