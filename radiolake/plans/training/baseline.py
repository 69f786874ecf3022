"""A single sigmoid unit on the stored features: the baseline that a deeper head has to beat.

The features are the archive's ``image_features``, unless ``features_dir`` names the table that
``extract_features`` wrote.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.functions.metrics import apply_threshold, cross_entropy
from radiolake.operators import curves, logistic
from radiolake.operators.sampling import assign_folds
from radiolake.operators.scoring import BroadcastLayers, feature_score
from radiolake.plans.populations import labelled_images
from radiolake.protocol import DEFAULT_SEED, VALIDATION_THRESHOLD
from radiolake.sources.archive import Archive
from radiolake.sources.features import FeatureVectors, load_feature_vectors
from radiolake.sources.locations import resolve_output_folder
from radiolake.sources.models import Model, load_model, save_model
from radiolake.sources.tables import cached, materialize, write_results

PENALTY = 0.01
CANDIDATE_PENALTIES = (0.001, 0.01, 0.1, 1.0)

_log = logging.getLogger(__name__)


def fit_logistic_head(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    penalty: float = PENALTY,
    features_dir: str | None = None,
) -> DataFrame:
    """Fit a logistic regression on all labelled feature vectors and score them.

    Writes ``model``, with the convergence status in its notes. If only one class is present, no
    model is written and the scores are null.
    """
    archive = Archive(spark, archive_dir)
    vectors = load_feature_vectors(archive, features_dir)
    examples = materialize(_build_examples(archive, vectors), "examples")
    model = _fit_model(examples, vectors.width, penalty)
    if model:
        save_model(
            model,
            resolve_output_folder(spark, output_dir, "fit_logistic_head") / "model",
        )
    score = _score_column(spark, model) if model else F.lit(None).cast("double")
    return examples.select("image_id", "label", score.alias("score"))


def model_save_and_reload(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Score every complete feature vector before and after a save/load round trip of ``model``."""
    archive = Archive(spark, archive_dir)
    vectors = load_feature_vectors(archive, features_dir)
    with cached(_build_examples(archive, vectors)) as examples:
        fitted_model = _fit_model(examples, vectors.width, PENALTY)
    if fitted_model is None:
        raise ValueError("a classifier needs images both with and without pneumonia")
    model_dir = (
        resolve_output_folder(spark, output_dir, "model_save_and_reload") / "model"
    )
    save_model(fitted_model, model_dir)
    loaded_model = load_model(model_dir)
    scored = vectors.rows.select(
        "image_id",
        _score_column(spark, fitted_model).alias("fitted_score"),
        _score_column(spark, loaded_model).alias("score"),
        F.lit(loaded_model.threshold).alias("threshold"),
    )
    return scored.withColumn("predicted", apply_threshold("score", F.col("threshold")))


def cross_validate_head(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    penalties: Sequence[float] = CANDIDATE_PENALTIES,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
    features_dir: str | None = None,
) -> DataFrame:
    """Cross-validate each penalty on held-out patients and return its loss and mean ROC AUC.

    The penalty with the lowest loss is flagged as ``chosen``. Writes ``held_out_scores``, with
    each image's fold and its score for every penalty.
    """
    archive = Archive(spark, archive_dir)
    vectors = load_feature_vectors(archive, features_dir)
    examples = _build_examples(archive, vectors, "patient_id")
    output = resolve_output_folder(spark, output_dir, "cross_validate_head")
    with cached(assign_folds(examples, folds, seed=seed)) as cv_examples:
        fits = _log_fits(
            logistic.fit_logistic(cv_examples, vectors.width, penalties, folds)
        )
        scores = logistic.held_out_scores(cv_examples, fits, penalties)
        scores = write_results(scores, output / "held_out_scores")
    return _compare_penalties(scores)


def _compare_penalties(scores: DataFrame) -> DataFrame:
    losses = scores.groupBy("penalty").agg(
        F.count("score").alias("n"),
        F.count_if(F.isnotnull("score") & (F.col("label") == 1)).alias("positives"),
        F.avg(cross_entropy()).alias("loss"),
    )
    fold_keys = ["penalty", "fold"]
    fold_aucs = (
        curves.score_curve(scores, fold_keys).groupBy(*fold_keys).agg(curves.roc_auc())
    )
    mean_aucs = fold_aucs.groupBy("penalty").agg(F.avg("roc_auc").alias("roc_auc"))
    best_penalty = (
        losses.orderBy(F.asc_nulls_last("loss"), F.desc("penalty"))
        .limit(1)
        .select("penalty")
    )
    metrics = losses.join(mean_aucs, "penalty", "left")
    return metrics.withColumn(
        "chosen", F.isnotnull("loss") & (F.col("penalty") == best_penalty.scalar())
    )


def _build_examples(
    archive: Archive, vectors: FeatureVectors, *columns: str
) -> DataFrame:
    return vectors.rows.join(labelled_images(archive, *columns), "image_id")


def _fit_model(examples: DataFrame, num_features: int, penalty: float) -> Model | None:
    fits = _log_fits(logistic.fit_logistic(examples, num_features, [penalty]))
    if not fits:
        _log.warning("nothing was fitted, because the images don't show both classes")
        return None
    (fit,) = fits
    notes = {"penalty": penalty, "objective": fit.objective, "converged": fit.converged}
    return Model(
        [fit.as_layer()], "features", VALIDATION_THRESHOLD, (num_features,), notes
    )


def _log_fits(fits: list[logistic.LogisticFit]) -> list[logistic.LogisticFit]:
    for fit in fits:
        if fit.converged:
            _log.info(
                "the fit with penalty %g converged at %g", fit.penalty, fit.objective
            )
        else:
            _log.warning("the fit with penalty %g did not converge", fit.penalty)
    return fits


def _score_column(spark: SparkSession, model: Model) -> Column:
    return feature_score(BroadcastLayers(spark, model.layers))
