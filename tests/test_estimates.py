"""Validate sketch estimates against exact results and ML models against held-out data."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermesh.operators.learning import book_suggestions, exam_risk, profit
from ordermesh.plans import estimates
from ordermesh.plans.shared_sql import COURSES_TAKEN_CTE, GEOGRAPHY_CTE
from ordermesh.sources.inputs import read_graph, read_order_tables
from tests.support.compare import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.support.inspection import executed_plan
from tests.support.made_up import edges, nodes, order, make_minimal_store, uid


@pytest.fixture(params=["large_sample", "messy_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_last_column_is_near(df, expected_rows: list[tuple]) -> None:
    expected = {row[:-1]: row[-1] for row in expected_rows}
    actual = {row[:-1]: row[-1] for row in collect_sorted_rows(df)}
    assert actual.keys() == expected.keys() and df.count() == len(expected_rows)
    assert all(
        actual[key] >= 1 and abs(actual[key] - n) <= 1 + 0.04 * n
        for key, n in expected.items()
    )


def test_approx_distinct_buyers_is_within_tolerance(spark, folder):
    exact_counts_sql = f"""
        WITH {GEOGRAPHY_CTE}
        SELECT country_id, sub_category_id, count(*), count(DISTINCT customer_id)
        FROM order_products JOIN products p ON p.id = product_id
        JOIN order_headers o ON o.id = order_id JOIN places USING (city_id)
        GROUP BY CUBE (country_id, sub_category_id)"""
    result_df = estimates.approx_distinct_buyers(spark, folder)
    assert_last_column_is_near(result_df, fetch_sql_rows(folder, exact_counts_sql))


def test_approx_lecturer_reach_is_within_tolerance(spark, folder):
    exact_counts_sql = f"""
        WITH {COURSES_TAKEN_CTE}
        SELECT src, count(DISTINCT dst), count(DISTINCT student_id) AS students
        FROM graph_edges LEFT JOIN courses_taken ON course_id = dst
        WHERE rel_type = 'teaches' GROUP BY src HAVING students > 0"""
    result_df = estimates.approx_lecturer_reach(spark, folder)
    assert_last_column_is_near(result_df, fetch_sql_rows(folder, exact_counts_sql))


def test_approx_quantiles_are_order_values_within_rank_tolerance(spark, folder):
    order_values_sql = """
        SELECT segment, order_year, list(total ORDER BY total) FROM (
            SELECT o.id, s.name AS segment, year(order_date) AS order_year,
                   round(sum(sales), 2) AS total
            FROM order_products JOIN order_headers o ON o.id = order_id
            JOIN customers c ON c.id = customer_id JOIN order_lookups s ON s.id = segment_id
            WHERE sales IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL"""
    sorted_values = {
        (segment, year): values
        for segment, year, values in fetch_sql_rows(folder, order_values_sql)
    }
    actual = collect_sorted_rows(estimates.approx_order_value_quantiles(spark, folder))
    assert len(actual) == len(sorted_values)
    for segment, year, n, *quantiles in actual:
        values = sorted_values[segment, year]
        assert n == len(values) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert any(abs(rank - q * n) <= 1 + 0.001 * n for rank in ranks)


def test_profit_model_halves_error_of_global_margin_baseline(spark, large_sample):
    lines_sql = """
        SELECT l.id, sales, profit, profit IS NOT NULL AND order_date < DATE '2025-01-01'
        FROM order_products l JOIN order_headers o ON o.id = order_id WHERE sales IS NOT NULL"""
    rows = fetch_sql_rows(large_sample, lines_sql)
    train_rows = [(sales, actual) for _, sales, actual, is_train in rows if is_train]
    margin = sum(actual for _, actual in train_rows) / sum(
        sales for sales, _ in train_rows
    )
    holdout_sales = {
        line_id: sales for line_id, sales, _, is_train in rows if not is_train
    }

    predictions = collect_sorted_rows(
        estimates.learn_missing_profit(spark, large_sample)
    )
    assert [line_id for line_id, *_ in predictions] == sorted(holdout_sales)
    assert all(math.isfinite(predicted) for *_, predicted in predictions)
    labeled_rows = [row for row in predictions if row[1] is not None]
    model_error = sum(abs(actual - predicted) for _, actual, predicted in labeled_rows)
    assert model_error < 0.5 * sum(
        abs(actual - margin * holdout_sales[line_id])
        for line_id, actual, _ in labeled_rows
    )


def test_holdout_profits_do_not_leak_into_predictions(spark, messy_folder, scratch):
    split_date = dt.date(2025, 1, 1)
    tables = dict(read_order_tables(spark, messy_folder))
    baseline = collect_sorted_rows(
        profit.estimate_profits(tables, split_date, scratch).drop("profit")
    )
    holdout_ids = [
        row.id
        for row in tables["orders"].filter(F.col("order_date") >= split_date).collect()
    ]
    perturbed_profit = F.when(F.col("order_id").isin(holdout_ids), 1e6).otherwise(
        F.col("profit")
    )
    tables["order_products"] = tables["order_products"].withColumn(
        "profit", perturbed_profit
    )
    assert_same_rows(
        profit.estimate_profits(tables, split_date, scratch).drop("profit"), baseline
    )


def test_predicted_profit_is_zero_without_training_data(spark, folder_of):
    predictions_df = estimates.learn_missing_profit(
        spark, folder_of(**make_minimal_store())
    )
    assert collect_sorted_rows(predictions_df) == [(uid("stored line"), 2.0, 0.0)]


def test_customer_clusters_are_compact_with_correct_rfm_features(spark, large_sample):
    rfm_sql = """
        SELECT customer_id, DATE '2025-10-01' - max(order_date), count(DISTINCT o.id),
               round(coalesce(sum(sales), 0), 2)
        FROM order_headers o LEFT JOIN order_products ON order_id = o.id
        WHERE order_date < DATE '2025-10-01' GROUP BY ALL"""
    result_df = estimates.learn_customer_clusters(spark, large_sample)
    assert_same_rows(result_df.drop("cluster"), fetch_sql_rows(large_sample, rfm_sql))

    result_array = np.array(collect_sorted_rows(result_df.drop("customer_id")))
    log_features = np.log1p(result_array[:, :3].clip(0))
    clusters = result_array[:, 3].astype(int)
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [scaled_features[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() > 0.97
    assert ((scaled_features - centroids[clusters]) ** 2).sum() < 0.35 * (
        scaled_features**2
    ).sum()


def test_customers_with_identical_features_share_one_cluster(spark, folder_of):
    orders = [order(n, dt.date(2025, 1, 1), customer_id=uid(n)) for n in range(3)]
    result_df = estimates.learn_customer_clusters(
        spark, folder_of(order_headers=orders)
    )
    assert collect_sorted_rows(result_df, "sales", "cluster") == [(0.0, 0)] * 3


def test_fail_probabilities_meet_auc_and_calibration_thresholds(spark, large_sample):
    holdout_sql = """
        SELECT e.src, e.dst, g.grade_value < 3
        FROM graph_edges e JOIN graph_nodes g ON g.node_id = e.dst
        JOIN graph_edges f ON f.src = e.dst JOIN graph_nodes x ON x.node_id = f.dst
        WHERE e.rel_type = 'earned' AND f.rel_type = 'for_exam' AND g.grade_value IS NOT NULL
        GROUP BY ALL HAVING min(x.exam_date) >= DATE '2025-06-24'"""
    result_df = estimates.learn_failing_grades(spark, large_sample)
    assert_same_rows(
        result_df.drop("fail_probability"), fetch_sql_rows(large_sample, holdout_sql)
    )

    failed, probs = map(
        np.array,
        zip(*collect_sorted_rows(result_df, "failed", "fail_probability"), strict=True),
    )
    assert ((probs >= 0) & (probs <= 1)).all()
    roc_auc = (np.sign(probs[failed][:, None] - probs[~failed]).mean() + 1) / 2
    assert roc_auc > 0.82
    assert abs(probs.mean() - failed.mean()) < 0.03


def test_holdout_grades_do_not_leak_into_predictions(spark, sample, scratch):
    split_date = dt.date(2025, 6, 24)
    graph = read_graph(spark, sample)
    baseline = collect_sorted_rows(
        exam_risk.predict_fail_probabilities(graph, split_date, scratch).drop("failed")
    )
    is_holdout = F.col("node_id").isin([grade_id for _, grade_id, _ in baseline])
    grades_df = graph.nodes["grade"].withColumn(
        "grade_value", F.when(is_holdout, 2.0).otherwise(F.col("grade_value"))
    )
    perturbed_graph = replace(graph, nodes={**graph.nodes, "grade": grades_df})
    actual = collect_sorted_rows(
        exam_risk.predict_fail_probabilities(perturbed_graph, split_date, scratch).drop(
            "failed"
        )
    )
    assert [prob for *_, prob in actual] == pytest.approx(
        [prob for *_, prob in baseline], abs=1e-6
    )


def test_fail_probability_is_one_half_without_training_data(graph_of, scratch):
    exam_date = dt.date(2025, 6, 25)
    graph = graph_of(
        nodes("student", 1)
        + nodes("grade", 2, grade_value=2.0)
        + nodes("exam", 3, exam_date=exam_date),
        edges("earned", (1, 2)) + edges("for_exam", (2, 3)),
    )
    assert collect_sorted_rows(
        exam_risk.predict_fail_probabilities(graph, exam_date, scratch)
    ) == [(1, 2, True, 0.5)]


def read_loans(input_dir: str, dataset: str) -> set[tuple[int, int]]:
    return set(
        fetch_sql_rows(
            input_dir, f"SELECT src, dst FROM {dataset} WHERE rel_type = 'borrowed'"
        )
    )


def assert_full_lists_of_unread_books(
    suggestions: list[tuple], loans: set[tuple]
) -> None:
    books = {book for _, book in loans}
    suggestions_by_student = defaultdict(list)
    for student, rank, book, score in suggestions:
        assert book in books and (student, book) not in loans and math.isfinite(score)
        suggestions_by_student[student].append((rank, book, score))
    loan_counts = Counter(student for student, _ in loans)
    assert suggestions_by_student.keys() <= loan_counts.keys()
    for student, loan_count in loan_counts.items():
        expected_count = min(10, len(books) - loan_count)
        assert [rank for rank, *_ in suggestions_by_student[student]] == list(
            range(1, expected_count + 1)
        )
        assert (
            len({book for _, book, _ in suggestions_by_student[student]})
            == expected_count
        )
        scores = [score for *_, score in suggestions_by_student[student]]
        assert scores == sorted(scores, reverse=True)


def test_suggestions_outperform_popularity_baseline_on_holdout_loans(
    spark, large_sample
):
    loans, holdout_loans = (
        read_loans(large_sample, name) for name in ("graph_edges", "graph_edge_feed")
    )
    suggestions = collect_sorted_rows(
        estimates.learn_book_recommendations(spark, large_sample)
    )
    assert_full_lists_of_unread_books(suggestions, loans)

    popular_books = [
        book for book, _ in Counter(book for _, book in loans).most_common(100)
    ]
    popularity_baseline = {
        pair
        for student in {student for student, _ in loans}
        for pair in [
            (student, book) for book in popular_books if (student, book) not in loans
        ][:10]
    }
    hits = {(student, book) for student, _, book, _ in suggestions} & holdout_loans
    assert len(hits) > 2 * len(popularity_baseline & holdout_loans)


def test_suggestions_are_complete_for_dense_and_disjoint_histories(graph_of, scratch):
    partial_catalog_loans = [(1, book) for book in range(400)]
    full_catalog_loans = [(2, book) for book in range(403)]
    loans = [*partial_catalog_loans, *full_catalog_loans, (3, 402), (3, 402)]
    suggestions_df = book_suggestions.suggest_books(
        graph_of(edges("borrowed", *loans)), scratch
    )
    assert_full_lists_of_unread_books(collect_sorted_rows(suggestions_df), set(loans))

    disjoint_loans = {(student, 100 + student) for student in range(15)}
    suggestions_df = book_suggestions.suggest_books(
        graph_of(edges("borrowed", *disjoint_loans)), scratch
    )
    assert_full_lists_of_unread_books(
        collect_sorted_rows(suggestions_df), disjoint_loans
    )


def test_suggestions_match_brute_force_cooccurrence_scores(graph_of, scratch):
    rng = random.Random(3)
    sample_sizes = [50, 51, 200, 300, *(rng.randint(0, 6) for _ in range(80))]
    histories = [{0, *rng.sample(range(400), size)} for size in sample_sizes]
    reader_counts = Counter(book for history in histories for book in history)
    cooccurrences = Counter(
        (a, b) for history in histories for a in history for b in history
    )

    def compute_score(history: set[int], book: int) -> float:
        scale = book_suggestions.SCORE_UNITS
        prior = book_suggestions.PRIOR_READERS
        return (
            sum(
                int(cooccurrences[a, book] / (reader_counts[a] + prior) * scale)
                for a in history
            )
            / scale
        )

    expected = []
    for student, history in enumerate(histories):
        ranked = sorted(
            (-compute_score(history, b), -reader_counts[b], b)
            for b in reader_counts.keys() - history
        )
        expected += [
            (student, rank, b, -neg_score)
            for rank, (neg_score, _, b) in enumerate(ranked[:10], 1)
        ]
    loans = [
        (student, book) for student, history in enumerate(histories) for book in history
    ]
    suggestions_df = book_suggestions.suggest_books(
        graph_of(edges("borrowed", *loans)), scratch
    )
    assert collect_sorted_rows(suggestions_df) == expected


def test_suggestion_shuffle_partitions_scale_with_entry_count(
    graph_of, scratch, watch_writes, monkeypatch
):
    monkeypatch.setattr(book_suggestions, "ENTRIES_PER_TASK", 50, raising=False)
    loans = {(0, book) for book in range(40)} | {(1, book) for book in range(20, 60)}
    plans = watch_writes(executed_plan)
    suggestions_df = book_suggestions.suggest_books(
        graph_of(edges("borrowed", *loans)), scratch
    )
    assert_full_lists_of_unread_books(collect_sorted_rows(suggestions_df), loans)

    def get_max_shuffle_partitions(key: str) -> int:
        exchange_pattern = rf"hashpartitioning\({key}#\w+, book_id#\w+, (\d+)\)"
        return max(map(int, re.findall(exchange_pattern, "".join(plans))), default=0)

    assert get_max_shuffle_partitions("student_id") >= len(loans) * 32 / 50
    assert get_max_shuffle_partitions("read") >= 13 * 40 / 50
