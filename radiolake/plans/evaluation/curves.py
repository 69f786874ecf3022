"""Threshold curves and derived metrics for every run with logged predictions."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.operators import calibration, curves, decisions, sketches
from radiolake.operators.bootstrap import bootstrap_intervals
from radiolake.operators.comparison import compare_paired
from radiolake.operators.history import RUN_KEY
from radiolake.operators.skew import skew_join
from radiolake.plans.populations import latest_scores
from radiolake.protocol import DEFAULT_SEED, VALIDATION_THRESHOLD
from radiolake.sources.archive import Archive
from radiolake.sources.locations import resolve_output_folder
from radiolake.sources.tables import (
    materialize,
    write_results,
    write_tables_concurrently,
)

_log = logging.getLogger(__name__)


def roc_points(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each run's ROC curve, with one point per distinct score."""
    points = curves.roc_curve(_load_score_curve(spark, archive_dir))
    return points.select(*RUN_KEY, "threshold", "tp", "fp", "tpr", "fpr")


def precision_recall_f1_points(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each run's precision, recall and F1 at every distinct score."""
    points = curves.f1_curve(_load_score_curve(spark, archive_dir))
    return points.select(*RUN_KEY, "threshold", "precision", "recall", "f1")


def best_f1_threshold(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the threshold that maximizes F1 for each run."""
    return curves.best_f1_point(_load_score_curve(spark, archive_dir), RUN_KEY)


def model_evaluation_report(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    threshold: float = VALIDATION_THRESHOLD,
) -> DataFrame:
    """Report per-run ROC AUC, average precision, and precision, recall and F1 near ``threshold``.

    Writes ``report``, the underlying ``curve_points`` and per-run counts of ``unusable_rows``.
    """
    archive = Archive(spark, archive_dir)
    archive.check("predictions")
    output = resolve_output_folder(spark, output_dir, "model_evaluation_report")
    predictions = archive.read("predictions")
    written_tables = write_tables_concurrently(
        output,
        curve_points=curves.f1_curve(
            curves.roc_curve(curves.score_curve(predictions, RUN_KEY))
        ),
        unusable_rows=decisions.loss_and_accuracy(predictions, RUN_KEY).select(
            *RUN_KEY, "skipped"
        ),
    )
    report = curves.operating_point(written_tables["curve_points"], threshold, RUN_KEY)
    return write_results(report, output / "report")


def bootstrap_metric_intervals(
    spark: SparkSession,
    archive_dir: str,
    threshold: float = VALIDATION_THRESHOLD,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each run's holdout ROC AUC and F1."""
    return bootstrap_intervals(
        _load_score_curve(spark, archive_dir), threshold, RUN_KEY, seed=seed
    )


def compare_runs_paired(
    spark: SparkSession, archive_dir: str, threshold: float = VALIDATION_THRESHOLD
) -> DataFrame:
    """Compare each run against the baseline, which is the run that scored the most images.

    The comparison is paired on images that both runs scored with the same label. It reports the
    ROC AUC difference, its standard error, and the predictions that only one run gets right.
    """
    scores = materialize(latest_scores(Archive(spark, archive_dir)), "scores")
    run_counts = scores.groupBy(*RUN_KEY).count()
    largest_run = run_counts.orderBy(F.desc("count"), *RUN_KEY).first()
    baseline_run = F.lit(largest_run and largest_run.run_id).cast("bigint")
    is_baseline = F.col("run_id") == baseline_run
    baseline = scores.filter(is_baseline).select(
        "image_id",
        F.col("label").alias("baseline_label"),
        F.col("score").alias("baseline"),
    )
    joined = skew_join(scores.filter(~is_baseline), baseline, "image_id")
    pairs = materialize(
        joined.filter(F.col("label") == F.col("baseline_label")), "pairs"
    )
    other_runs = run_counts.filter(~is_baseline).select(
        *RUN_KEY, baseline_run.alias("baseline_run")
    )
    comparison = other_runs.join(
        compare_paired(pairs, threshold, RUN_KEY), list(RUN_KEY), "left"
    )
    return comparison.fillna(0, ["n", "positives", "gained", "lost"])


def calibrate_scores(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a sigmoid per run that calibrates scores to probabilities at the observed prevalence.

    Writes ``calibrations``, and lists any fits that did not converge in ``unconverged_runs``.
    """
    fits = calibration.calibrate(
        Archive(spark, archive_dir).read("predictions"), RUN_KEY
    )
    output = resolve_output_folder(spark, output_dir, "calibrate_scores")
    saved_fits = write_results(fits, output / "calibrations")
    unconverged = write_results(
        saved_fits.filter(~F.col("converged")), output / "unconverged_runs"
    )
    if not unconverged.isEmpty():
        _log.warning("the calibration of %d runs did not converge", unconverged.count())
    return saved_fits.drop("converged")


def approx_score_quantiles(
    spark: SparkSession,
    archive_dir: str,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Return approximate score percentiles per run and class, to help choose a threshold."""
    predictions = Archive(spark, archive_dir).read("predictions")
    return sketches.approx_score_quantiles(predictions, percentiles, RUN_KEY)


def approx_roc_auc(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Approximate each run's ROC AUC to within 0.01 without sorting the scores."""
    return sketches.approx_roc_auc(
        Archive(spark, archive_dir).read("predictions"), RUN_KEY
    )


def _load_score_curve(spark: SparkSession, archive_dir: str) -> DataFrame:
    return curves.score_curve(Archive(spark, archive_dir).read("predictions"), RUN_KEY)
