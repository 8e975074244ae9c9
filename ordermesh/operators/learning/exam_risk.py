"""Predict the probability of failing an exam.

A grade is modelled as the global mean plus a course effect (ease) and a student effect (ability).
Both effects are means shrunk towards 0 when data is sparse, and default to 0 for an unseen course
or student. A logistic regression converts them into a probability.
"""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.model.graph import PASS_MARK, Graph
from ordermesh.operators.joins import join_aggregate
from ordermesh.sources.scratch import Scratch

# Shrinkage strength: each effect is averaged with this many zero-residual pseudo-observations.
COURSE_PRIOR_GRADES = 2
STUDENT_PRIOR_GRADES = 1


def dated_grades(graph: Graph) -> DataFrame:
    """Return distinct (``student_id``, ``grade_id``) pairs with a grade value and ``exam_date``.

    A grade linked to multiple exams uses the earliest exam date.
    """
    exam_dates = (
        graph.hop("for_exam")
        .join(graph.properties("exam", "exam_date"), "exam_id")
        .groupBy("grade_id")
        .agg(F.min("exam_date").alias("exam_date"))
    )
    grades = exam_dates.join(
        graph.properties("grade", "grade_value"), "grade_id"
    ).dropna()
    samples = join_aggregate(graph.hop("earned").distinct(), grades, "grade_id")
    return samples.withColumn("failed", F.col("grade_value") < PASS_MARK)


def predict_fail_probabilities(
    graph: Graph, train_before: dt.date, scratch: Scratch
) -> DataFrame:
    """Train on grades dated before ``train_before`` and predict ``fail_probability`` for the rest.

    ``failed`` is returned for evaluation; held-out grade values do not leak into predictions.
    """
    samples = scratch.keep(
        dated_grades(graph).withColumn("known", F.col("exam_date") < train_before)
    )
    train_count, fail_count, global_mean = (
        samples.filter("known")
        .agg(F.count("*"), F.count_if("failed"), F.avg("grade_value"))
        .first()
    )
    output_columns = ["student_id", "grade_id", "failed"]
    if fail_count in (0, train_count):
        base_rate = F.lit((fail_count + 1) / (train_count + 2))
        return samples.filter("NOT known").select(
            *output_columns, base_rate.alias("fail_probability")
        )

    features_df = _with_student_ability(
        scratch.keep(_with_course_ease(samples, global_mean, graph)), global_mean
    )
    features = array_to_vector(F.array("ease", "ability"))
    # Training makes many passes over the input, so pre-aggregate samples into a weighted histogram.
    histogram = scratch.keep(
        features_df.filter("known")
        .groupBy(
            F.round("ease", 2).alias("ease"),
            F.round("ability", 2).alias("ability"),
            F.col("failed").cast("double").alias("label"),
        )
        .count()
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4)
    model = regression.fit(histogram.withColumn("features", features))
    scored = model.transform(
        features_df.filter("NOT known").withColumn("features", features)
    )
    return scored.select(
        *output_columns, vector_to_array("probability")[1].alias("fail_probability")
    )


def _with_course_ease(
    samples: DataFrame, global_mean: float, graph: Graph
) -> DataFrame:
    """Add ``ease``: the smoothed offset of the courses' training grades from the global mean."""
    grade_courses = (
        graph.hop("for_exam")
        .join(graph.hop("exam_of").distinct(), "exam_id")
        .select("grade_id", "course_id")
        .distinct()
    )
    residual_sum = F.sum(F.col("grade_value") - global_mean)
    ease_by_course = (
        samples.filter("known")
        .join(grade_courses, "grade_id")
        .groupBy("course_id")
        .agg((residual_sum / (F.count("*") + COURSE_PRIOR_GRADES)).alias("ease"))
    )
    ease_by_grade = (
        join_aggregate(grade_courses, ease_by_course, "course_id")
        .groupBy("grade_id")
        .agg(F.avg("ease").alias("ease"))
    )
    return join_aggregate(samples, ease_by_grade, "grade_id", "left").fillna(
        {"ease": 0.0}
    )


def _with_student_ability(samples: DataFrame, global_mean: float) -> DataFrame:
    """Add ``ability``: the smoothed leave-one-out mean residual of the student's training grades.

    Excluding a sample's own grade avoids target leakage that would make the model overconfident.
    """
    residual = F.when(
        F.col("known"), F.col("grade_value") - global_mean - F.col("ease")
    ).otherwise(0.0)
    student_totals = samples.groupBy("student_id").agg(
        F.sum(residual).alias("surplus"), F.count_if("known").alias("grades")
    )
    other_grade_count = F.col("grades") - F.col("known").cast("int")
    return join_aggregate(samples, student_totals, "student_id").withColumn(
        "ability",
        (F.col("surplus") - residual) / (other_grade_count + STUDENT_PRIOR_GRADES),
    )
