"""Test operators on small synthetic datasets against hand-computed or brute-force results."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from radiolake.functions.ages import parse_age
from radiolake.functions.labels import parse_labels
from radiolake.functions.metrics import apply_threshold
from radiolake.operators import (
    cleaning,
    cohorts,
    curves,
    decisions,
    history,
    labels,
    ordering,
    profiling,
    skew,
)
from radiolake.plans.metadata.cleaning import multi_hot_labels
from radiolake.plans.metadata.cohorts import resolve_cohort_files
from radiolake.sources.archive import SCHEMAS
from radiolake.sources.tables import read_results
from tests.support import slow
from tests.support.archives import timestamp_at
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def studies(spark):
    rows = [
        ("a01", "Pneumonia", 1, 18, "M"),
        ("a02", "Edema|Pneumonia", 1, 20, "M"),
        ("a03", "Edema|Pneumonia", 2, 25, "F"),
        ("a04", "Pneumonia|Edema", 3, 26, "F"),
        ("a05", "No Finding", 414, 50, "M"),
        ("a06", "Effusion|Infiltration", 4, 90, "F"),
        ("a07", "Pneumonia_Old", 5, 98, None),
        ("a08", "Pneumonia", 6, 17, "F"),
        ("a09", "Infiltration", 7, 120, "M"),
        ("a10", None, 8, 414, "M"),
        ("a11", "Atelectasis", 9, None, "F"),
    ]
    schema = "image_id string, finding_labels string, patient_id bigint, age int, gender string"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        (1, 0.9),
        (0, 0.8),
        (1, 0.6),
        (0, 0.6),
        (1, 0.35),
        (0, 0.32),
        (0, 0.2),
        (0, 0.1),
    ]
    return spark.createDataFrame(
        [*rows, (1, math.nan), (None, 0.5)], "label int, score double"
    )


def collect_image_numbers(df) -> list[int]:
    return sorted(int(row.image_id[1:]) for row in df.collect())


def test_parse_age(spark):
    cases = [
        ("058Y", 58, 58),
        ("100Y", 100, 100),
        ("61", 61, 61),
        ("011M", 0, 1199),
        ("240M", 20, 24099),
        ("001D", 0, 199),
        ("000D", 0, 99),
        ("000Y", 0, None),
        ("abcM", None, None),
        (None, None, None),
    ]
    raw_df = spark.createDataFrame([case[:1] for case in cases], "text string")
    parsed_df = raw_df.withColumns(
        {"years": parse_age("text"), "marked": parse_age("text", sentinel=True)}
    )
    assert_same_rows(parsed_df, cases)


def test_parse_labels_supports_custom_separator(spark):
    assert spark.range(1).select(parse_labels(F.lit("b.a..b"), ".")).first()[0] == [
        "b",
        "a",
    ]


def test_positive_prediction_requires_score_strictly_above_threshold(spark):
    scores_df = spark.createDataFrame(
        [(0.35,), (0.36,), (math.nan,), (None,)], "score double"
    )
    predictions_df = scores_df.select(apply_threshold("score", 0.35))
    assert [prediction for (prediction,) in predictions_df.collect()] == [
        0,
        1,
        None,
        None,
    ]


def test_project_rejects_unknown_columns(studies):
    assert (
        cleaning.project(studies, drop=["age", "gender"]).columns == studies.columns[:3]
    )
    with pytest.raises(ValueError, match="Age"):
        cleaning.project(studies, drop=["Age"])


def test_filter_range(studies):
    assert collect_image_numbers(cleaning.filter_range(studies)) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        11,
    ]
    assert collect_image_numbers(
        cleaning.filter_range(studies, lo=None, keep_null=False)
    ) == list(range(1, 9))


def test_nullify_outliers(studies):
    cleaned_df = cleaning.nullify_outliers(studies)
    assert collect_image_numbers(
        cleaned_df.filter("age is null or patient_id is null")
    ) == [9, 10, 11]
    cleaned_ids_df = cleaning.nullify_outliers(studies, also=["patient_id"])
    assert collect_image_numbers(cleaned_ids_df.filter("patient_id is null")) == [5]
    assert cleaned_ids_df.count() == 11


def test_collect_bounded_raises_above_row_limit(studies):
    with pytest.raises(ValueError, match="at most 10 images"):
        cleaning.collect_bounded(studies, 10, "images")


def test_shape_range_and_counts(studies):
    assert_same_rows(profiling.table_shape(studies), [(11, studies.columns)])
    assert_same_rows(profiling.column_range(studies, "age"), [(17, 414)])
    assert_same_rows(profiling.value_counts(studies, "gender"), [("F", 5), ("M", 5)])


def test_histogram_without_groups(studies):
    counts = [3, 1, 0, 0, 1, 0, 0, 0, 0, 2]
    expected = [
        (n, 18.0 + 8 * n, 26.0 + 8 * n, count) for n, count in enumerate(counts)
    ]
    assert_same_rows(
        profiling.histogram(cleaning.filter_range(studies), "age"), expected
    )


def test_histogram_keeps_null_group_and_expands_zero_width_range(studies):
    histogram_df = profiling.histogram(
        studies, "age", bins=2, weight="patient_id", by=["gender"]
    )
    assert_same_rows(
        histogram_df.filter("gender is null"),
        [(None, 0, 97.5, 98.0, 0), (None, 1, 98.0, 98.5, 5)],
    )


def test_multi_hot_supports_token_and_substring_matching(studies):
    for match_mode, expected in (
        ("token", [1, 2, 3, 4, 8]),
        ("substring", [1, 2, 3, 4, 7, 8]),
    ):
        encoded_df = labels.multi_hot(studies, ["Edema", "Pneumonia"], match_mode)
        assert collect_image_numbers(encoded_df.filter("flags[1] = 1")) == expected
        assert encoded_df.filter("image_id = 'a10'").first().flags == [0, 0]


def test_saved_vocabulary_maps_flag_indices_to_labels(spark, awkward_archive, output):
    rows = collect_rows(multi_hot_labels(spark, awkward_archive, output.path))
    vocabulary = dict(read_results(output / "vocabulary").collect())
    for row in rows:
        decoded_labels = {vocabulary[i] for i in np.flatnonzero(row["flags"])}
        assert decoded_labels == slow.labels(row["finding_labels"])


def test_cohorts(studies):
    assert collect_image_numbers(
        cohorts.filter_cohort(studies, "Pneumonia", present=False)
    ) == [5, 6, 7, 9, 10, 11]
    members_df = cohorts.contrast_cohorts(cleaning.filter_range(studies)).select(
        "cohort", "image_id"
    )
    contrast_rows = [
        ("Effusion", "a06"),
        ("Infiltration", "a06"),
        ("Atelectasis", "a11"),
    ]
    assert_same_rows(
        members_df, [*(("Pneumonia", f"a0{n}") for n in (1, 2, 3, 4)), *contrast_rows]
    )
    assert_same_rows(
        cohorts.cohort_examples(members_df, n=1, offset=2), [("Pneumonia", "a03", 3)]
    )


def test_missing_files_are_reported_before_job_fails(spark, awkward_archive, output):
    with pytest.raises(FileNotFoundError, match="images have no file"):
        resolve_cohort_files(spark, awkward_archive, output.path, on_missing="error")
    available_ids = {path.split("/")[2] for path in slow.scans(awkward_archive)}
    missing = [
        member
        for member in slow.cohort_members(awkward_archive)
        if member[1] not in available_ids
    ]
    assert_same_rows(read_results(output / "missing_files"), missing)


def test_score_curve_and_metrics_match_known_values(scores):
    curve_df = curves.score_curve(scores)
    expected = [
        (0.9, 1, 0),
        (0.8, 1, 1),
        (0.6, 2, 2),
        (0.35, 3, 2),
        (0.32, 3, 3),
        (0.2, 3, 4),
        (0.1, 3, 5),
    ]
    assert_same_rows(curve_df.select("threshold", "tp", "fp"), expected)
    assert_same_rows(
        curves.operating_point(curve_df, 0.35),
        [(8, 3, 23 / 30, 0.7, 0.35, 0.6, 1.0, 0.75)],
    )
    assert_same_rows(
        decisions.confusion_counts(scores, [0.35]), [(0.35, 2, 2, 1, 3, 2 / 3, 0.6)]
    )
    assert_same_rows(
        decisions.loss_and_accuracy(scores), [(8, 2, 0.613238, 0.625)], tolerance=1e-6
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert evaluator.evaluate(scores.dropna()) == pytest.approx(23 / 30)


def test_best_f1_distinguishes_values_beyond_double_precision(spark):
    size = 10**12
    points = [
        (0.9, 1, size, size - 1, 2 * size),
        (0.1, 1, size + 1, size + 2, 2 * size),
    ]
    higher, lower = (
        Fraction(tp, tp + fp + positives) for _, _, tp, fp, positives in points
    )
    assert higher > lower and float(higher) == float(lower)
    schema = "threshold double, pos bigint, tp bigint, fp bigint, positives bigint"
    assert (
        curves.best_f1_point(spark.createDataFrame(points, schema)).first().threshold
        == 0.9
    )


def test_early_stopping_and_best_checkpoints(spark):
    losses = [0.60, 0.54, 0.54, 0.58, 0.57, 0.59, 0.61, 0.56, 0.55, 0.50]
    rows = [
        (1, n, timestamp_at(n), None, None, loss, None)
        for n, loss in enumerate(losses, start=1)
    ]
    logs_df = spark.createDataFrame(rows, SCHEMAS["epoch_logs"])
    assert_same_rows(history.early_stop(logs_df), [(1, 9, 2, 0.54, 1)])
    assert_same_rows(history.early_stop(logs_df, patience=8), [(1, None, 10, 0.5, 0)])
    expected = [(1, 1, 0.6, 1, False), (1, 2, 0.54, 2, False), (1, 10, 0.5, 3, True)]
    assert_same_rows(history.best_checkpoints(logs_df), expected)


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_on_skewed_groups_match_brute_force(
    spark, monkeypatch, descending
):
    monkeypatch.setattr(skew, "MIN_LARGE_ROWS", 100)
    rng = random.Random(0)
    rows = [
        (rng.choice([None, None, "a", str(n % 9)]), n, rng.randint(-99, 99))
        for n in range(1_500)
    ]
    df = spark.createDataFrame(rows, "key string, place int, value int")
    slice_id = ordering.slice_large_groups(df, ["key"], "place")
    assert df.select(slice_id).distinct().count() > 10

    expected = []
    for key in {row[0] for row in rows}:
        group = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: row[1],
            reverse=descending,
        )
        values = [row[2] for row in group]
        for row_number, row in enumerate(group, start=1):
            expected.append(
                (
                    *row,
                    sum(values[:row_number]),
                    sum(values),
                    min(values[:row_number]),
                    min(values),
                )
            )
    aggregates = {
        "added": ordering.running_sum("value"),
        "least": ordering.running_min("value"),
    }
    assert_same_rows(
        ordering.with_running_aggregates(
            df, ["key"], ["place"], slice_id, descending, **aggregates
        ),
        expected,
    )
