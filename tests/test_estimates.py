"""Test sketches, bootstrap intervals and calibration against exact or simulated values."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from radiolake.operators import sketches
from radiolake.operators.calibration import calibrate
from radiolake.plans.evaluation import curves
from radiolake.plans.metadata.distributions import approx_patients_per_label
from radiolake.sources.archive import Archive
from radiolake.sources.tables import read_results
from tests.support import slow
from tests.support.archives import timestamp_at, write_archive
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows


def test_approx_patients_per_label(spark, archive):
    patients = defaultdict(set)
    for study in slow.studies(archive).values():
        for label in slow.labels(study["finding_labels"]):
            patients[label] |= {study["patient_id"]} - {None}
    estimates = dict(approx_patients_per_label(spark, archive).collect())
    assert estimates == pytest.approx(
        {k: len(v) for k, v in patients.items()}, rel=0.05, abs=2
    )


def test_merged_sketches_count_overlapping_patients_once(spark):
    def build_sketches(start, stop):
        patients_df = (
            spark.range(start, stop)
            .toDF("patient_id")
            .withColumn("finding_labels", F.lit("Edema"))
        )
        return sketches.patient_sketches(patients_df)

    sketches_df = build_sketches(0, 300_000).union(build_sketches(200_000, 500_000))
    assert all(len(row.sketch) <= 2**14 + 64 for row in sketches_df.collect())
    assert sketches.estimate_patients(sketches_df).first().patients == pytest.approx(
        500_000, rel=0.03
    )


def test_approx_score_quantiles(spark, archive):
    rows = collect_by_key(
        curves.approx_score_quantiles(spark, archive), "run_id", "label", "percentile"
    )
    for run_id, (y_true, scores) in slow.load_scores_by_run(archive).items():
        for label in set(y_true):
            label_scores = np.sort(scores[y_true == label])
            for percentile in (5, 25, 50, 75, 95):
                row = rows.pop((run_id, label, percentile))
                ranks = np.flatnonzero(label_scores == row["score"]) + 1
                assert row["n"] == len(label_scores)
                expected_rank = math.ceil(len(label_scores) * percentile / 100)
                assert min(abs(ranks - expected_rank)) <= len(label_scores) / 100 + 1
    assert not rows


def test_approx_roc_auc(spark, archive):
    rows = collect_by_key(curves.approx_roc_auc(spark, archive), "run_id")
    runs = slow.load_scores_by_run(archive)
    assert rows.keys() == runs.keys()
    for run_id, (y_true, scores) in runs.items():
        assert (rows[run_id]["n"], rows[run_id]["positives"]) == (
            len(y_true),
            y_true.sum(),
        )
        assert rows[run_id]["roc_auc"] == pytest.approx(
            slow.pairwise_auc(y_true, scores), abs=0.006
        )


def metrics(positives, negatives):
    sorted_negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(sorted_negatives, positives) + np.searchsorted(
        sorted_negatives, positives, "right"
    )
    tp = np.sum(positives > 0.35)
    fp = np.sum(negatives > 0.35)
    return doubled_ranks.mean() / (2 * len(negatives)), 2 * tp / (
        tp + fp + len(positives)
    )


def check_intervals(spark, archive):
    rows = collect_by_key(
        curves.bootstrap_metric_intervals(spark, archive), "run_id", "metric"
    )
    rng = np.random.default_rng(5)
    for run_id, (y_true, scores) in slow.load_scores_by_run(archive).items():
        class_scores = scores[y_true == 1], scores[y_true == 0]
        if all(map(len, class_scores)):
            replicates = [
                metrics(*(rng.choice(c, len(c)) for c in class_scores))
                for _ in range(2_000)
            ]
            for metric, exact, values in zip(
                ("roc_auc", "f1"), metrics(*class_scores), zip(*replicates)
            ):
                row = rows.pop((run_id, metric))
                bounds = np.quantile(
                    values, [0.005, 0.06, 0.94, 0.995], method="inverted_cdf"
                )
                assert row["estimate"] == pytest.approx(exact, abs=1e-12)
                assert bounds[0] - 1e-12 <= row["low"] <= bounds[1] + 1e-12
                assert bounds[2] - 1e-12 <= row["high"] <= bounds[3] + 1e-12
    assert not rows


def test_bootstrap_intervals_match_row_resampling(spark, archive):
    check_intervals(spark, archive)


def test_bootstrap_intervals_for_large_and_imbalanced_runs(spark, tmp_path):
    rng = np.random.default_rng(3)
    run_specs = [
        (4_000, 4_000, 1.0),
        (3_000, 3_000, 6.0),
        (3, 8_000, 1.0),
        (5_000, 70, -2.0),
    ]
    predictions = [
        (run_id, None, label, 1 / (1 + math.exp(-margin)), timestamp_at())
        for run_id, (num_positives, num_negatives, separation) in enumerate(run_specs)
        for label, size in ((1, num_positives), (0, num_negatives))
        for margin in rng.normal(separation * (label - 0.5), 1, size)
    ]
    check_intervals(spark, write_archive(tmp_path, predictions=predictions))


def test_bootstrap_intervals_are_deterministic(spark, awkward_archive, configure):
    expected = collect_rows(curves.bootstrap_metric_intervals(spark, awkward_archive))
    configure("spark.sql.shuffle.partitions", 13)
    assert_same_rows(
        curves.bootstrap_metric_intervals(spark, awkward_archive), expected, 0
    )


def test_calibration_converges_to_minimum_loss(spark, archive, output):
    rows = collect_by_key(
        curves.calibrate_scores(spark, archive, output.path), "run_id"
    )
    for run_id, (y_true, scores) in slow.load_scores_by_run(archive).items():
        scores = scores.clip(1e-7, 1 - 1e-7)
        if len(set(y_true)) == 2 and len(set(scores)) > 1:
            row = rows.pop(run_id)
            logits = np.log(scores / (1 - scores))
            num_positives = y_true.sum()
            targets = np.where(
                y_true,
                (num_positives + 1) / (num_positives + 2),
                1 / (len(y_true) - num_positives + 2),
            )
            margin = row["slope"] * logits + row["intercept"]
            errors = 1 / (1 + np.exp(-margin)) - targets
            gradient = errors.mean(), np.mean(
                errors * (logits - logits.mean()) / logits.std()
            )
            assert row["n"] == len(y_true)
            assert gradient == pytest.approx((0, 0), abs=1e-9)
            assert row["loss"] == pytest.approx(
                np.mean(np.logaddexp(0, margin) - targets * margin), 1e-8
            )
    assert not rows
    assert read_results(output / "calibrations").filter("not converged").isEmpty()


def test_distributed_calibration_matches_single_task_calibration(
    spark, awkward_archive, monkeypatch
):
    monkeypatch.setattr("radiolake.operators.calibration.LARGE_GROUPS_PER_PASS", 4)
    scores_df = Archive(spark, awkward_archive).read("predictions")
    expected = collect_rows(calibrate(scores_df, ["run_id"]))
    assert_same_rows(
        calibrate(scores_df, ["run_id"], task_rows=25), expected, tolerance=1e-7
    )
