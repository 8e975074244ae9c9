import datetime as dt
import uuid

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermesh.frames import literal_dataframe
from ordermesh.functions.dates import YEARLY_RANGES, DateRanges, Period, utc_month
from ordermesh.functions.draws import uniform
from ordermesh.functions.keys import stable_uuid
from ordermesh.functions.names import name_matches
from ordermesh.functions.numbers import rounded_mean
from ordermesh.functions.rules import first_matching_rule
from ordermesh.plans.order_listings import inspection_lots
from tests.support.compare import collect_sorted_rows

days = st.dates(dt.date(2000, 1, 1), dt.date(2050, 1, 1))


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    ("name", "matches"),
    [
        ("ŁĄKA DOLNA  ", True),
        (" Łąka Dolna", False),
        ("Łąka  Dolna", False),
        ("Laka Dolna", False),
        ("Łąka Dolna\t", False),
    ],
)
def test_name_matches_ignores_only_case_and_trailing_spaces(spark, name, matches):
    assert evaluate(spark, name_matches(F.lit(name), "Łąka Dolna")) == (matches,)


def test_stable_uuids_are_valid_deterministic_and_unambiguous(spark):
    keys = [("t", "a:b", "c"), ("t", "a", "b:c"), ("u", "a", "b:c"), ("t", "a:b", "c")]
    ids = evaluate(
        spark,
        *(stable_uuid(namespace, *map(F.lit, parts)) for namespace, *parts in keys),
    )
    assert ids[0] == ids[3] and len(set(ids)) == 3
    assert all(
        str(uuid.UUID(value)) == value and uuid.UUID(value).version == 3
        for value in ids
    )


def test_rounded_mean_rounds_every_possible_mean_half_up(spark):
    counts_df = spark.range(1, 241).toDF("n")
    totals_df = counts_df.selectExpr("n", "explode(sequence(4 * n, 10 * n)) AS halves")
    expected = F.expr("(100 * halves + n) div (2 * n) / 100")
    assert totals_df.filter(
        rounded_mean(F.col("halves") / 2, "n") != expected
    ).isEmpty()


def test_first_matching_rule_skips_null_condition(spark):
    rules = {
        "unknown": F.lit(None).cast("boolean"),
        "second": F.lit(True),
        "third": F.lit(True),
    }
    assert evaluate(spark, first_matching_rule(rules)) == ("second",)


def test_uniform_is_uncorrelated_across_salts_and_seeds(spark):
    baseline, other_salt, other_seed = (
        uniform(seed, salt, "id") for seed, salt in [(1, "a"), (1, "b"), (2, "a")]
    )
    correlations_df = spark.range(40_000).agg(
        F.corr(baseline, other_salt), F.corr(baseline, other_seed)
    )
    assert all(abs(correlation) < 0.025 for correlation in correlations_df.first())


def test_inspection_draws_are_uniform_and_deterministic(spark, sample):
    rows = collect_sorted_rows(inspection_lots(spark, sample))
    assert rows == collect_sorted_rows(inspection_lots(spark, sample))
    draws = sorted(draw for _, draw in rows)
    assert draws[0] >= 0 and draws[-1] < 1
    assert max(abs(draw - rank / len(draws)) for rank, draw in enumerate(draws)) < 0.03


@given(days)
def test_month_of_returns_half_open_calendar_month(day):
    month = Period.month_of(day)
    assert month.start <= day < month.end
    assert month.start.day == month.end.day == 1
    assert 28 <= (month.end - month.start).days <= 31


def test_utc_month_ignores_session_time_zone(spark):
    month_end = dt.datetime(2025, 10, 31, 23, 59, 59, 999_999, tzinfo=dt.UTC)
    assert evaluate(spark, utc_month(F.lit(month_end))) == (dt.date(2025, 10, 1),)


def test_range_id_treats_lower_bound_as_inclusive(spark):
    dates = ["2019-12-31", "2020-01-01", "2025-10-12", "2031-01-01", "2040-01-01"]
    df = literal_dataframe(spark, [(date,) for date in dates], "day date")
    assert collect_sorted_rows(df.select(YEARLY_RANGES.range_id("day"))) == [
        (1,),
        (2,),
        (7,),
        (13,),
        (13,),
    ]


@given(days | st.sampled_from(YEARLY_RANGES.boundaries), st.integers(1, 3000))
def test_touched_by_returns_exactly_the_overlapping_ranges(end, num_days):
    period = Period(end - dt.timedelta(num_days), end)
    overlapping_ids = [
        range_id
        for range_id, lower, upper in YEARLY_RANGES.bounds()
        if (lower or dt.date.min) < period.end and period.start < (upper or dt.date.max)
    ]
    assert list(YEARLY_RANGES.touched_by(period)) == overlapping_ids


def test_ending_by_returns_only_ranges_entirely_before_cutoff():
    assert list(YEARLY_RANGES.ending_by(dt.date(2022, 1, 1))) == [1, 2, 3]
    assert list(YEARLY_RANGES.ending_by(dt.date(2021, 12, 31))) == [1, 2]
    assert 13 not in YEARLY_RANGES.ending_by(dt.date.max)


def test_date_ranges_reject_unsorted_boundaries():
    with pytest.raises(ValueError, match="ascending"):
        DateRanges((dt.date(2021, 1, 1), dt.date(2020, 1, 1)))
