import datetime as dt
from itertools import pairwise
from statistics import mean

import pytest

from ordermesh.model.orders import TABLES
from ordermesh.operators.layout.curves import (
    cluster_by_hilbert_curve,
    with_hilbert_index,
)
from ordermesh.sources.inputs import read_dataset
from tests.support.compare import collect_sorted_rows
from tests.support.inspection import read_rows_per_file, count_scanned_rows
from tests.support.made_up import DAY, make_dataframe, order


@pytest.mark.parametrize("dimensions", [1, 2, 3, 4])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions):
    axes = [f"x{n}" for n in range(dimensions)]
    cells_df = spark.range(8**dimensions).selectExpr(
        *(f"int(id DIV {8**n} % 8) AS {axis}" for n, axis in enumerate(axes))
    )
    ordered_cells = collect_sorted_rows(
        with_hilbert_index(cells_df, axes, 3, "position"), "position", *axes
    )
    assert [position for position, *_ in ordered_cells] == list(range(8**dimensions))
    for (_, *coords), (_, *next_coords) in pairwise(ordered_cells):
        assert sum(abs(a - b) for a, b in zip(coords, next_coords, strict=True)) == 1


def test_clustering_enables_data_skipping_by_date_and_customer(
    spark, large_sample, scratch
):
    orders_df = read_dataset(spark, large_sample, "order_headers")
    clustered_df = scratch.keep(
        cluster_by_hilbert_curve(
            orders_df, ["order_date", "customer_id"], "id", files=64
        )
    )
    rows_per_file = read_rows_per_file(clustered_df, "order_date", "customer_id")
    total_rows = sum(map(len, rows_per_file))
    assert (
        total_rows == orders_df.count()
        and max(map(len, rows_per_file)) < 2 * total_rows / 64
    )

    for column_index in (0, 1):
        values_per_file = [
            [row[column_index] for row in rows] for rows in rows_per_file
        ]
        file_bounds = [(min(values), max(values)) for values in values_per_file]
        matching_file_counts = [
            sum(low <= values[0] <= high for low, high in file_bounds)
            for values in values_per_file
        ]
        assert mean(matching_file_counts) < 64 / 4

    month_filter = clustered_df.order_date.between(
        dt.date(2024, 12, 1), dt.date(2024, 12, 31)
    )
    for predicate in (month_filter, clustered_df.customer_id == rows_per_file[0][0][1]):
        assert 0 < count_scanned_rows(clustered_df.filter(predicate)) < total_rows / 3


def test_null_and_constant_columns_do_not_skew_file_sizes(spark, scratch):
    orders_df = make_dataframe(
        spark, [order(n, DAY) for n in range(400)], TABLES["orders"].schema.toNullable()
    )
    clustered_df = scratch.keep(
        cluster_by_hilbert_curve(orders_df, ["ship_date", "customer_id"], "id", files=4)
    )
    assert collect_sorted_rows(clustered_df) == collect_sorted_rows(orders_df)
    assert max(map(len, read_rows_per_file(clustered_df, "id"))) < 200


def test_clustering_rejects_invalid_column_count(spark):
    with pytest.raises(ValueError, match="1 to 4"):
        cluster_by_hilbert_curve(spark.range(1), [], "id")
