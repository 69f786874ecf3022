"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiolake.functions.draws import uniform
from radiolake.llm.batches import map_texts
from radiolake.llm.documents import (
    MAX_BROADCAST_ROWS,
    bounded_sample,
    pack_rows,
    prefilter_by_bitmap,
    with_struct_fields,
)
from radiolake.llm.expressions import record, utf8_bytes
from radiolake.llm.kernels import convnet
from radiolake.sources.tables import materialize

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the classifier.

    The training set is bounded: at most ``max_texts_per_class`` untruncated texts are randomly
    sampled per class, then the longest are dropped until the class totals at most
    ``max_bytes_per_class``.
    """

    max_texts_per_class: int = 4_000
    max_bytes_per_class: int = 2**24
    design: convnet.NetworkConfig = convnet.NetworkConfig()
    seed: int = 0


def screen_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    calibration_fraction: float = 0.15,
) -> DataFrame:
    """Train and calibrate a classifier, then score and flag each document.

    Returns ``doc_id``, ``lang``, ``score``, ``threshold`` and ``rejected``.

    ``labels`` has ``doc_id`` and ``toxic``. A random ``calibration_fraction`` of the labelled
    documents is held out to set the thresholds, and the network is trained on a sample of the
    rest. The score depends only on the text; the language only selects the rejection threshold.

    The output has one row per input row, including duplicate rows and duplicate or null ids, so
    empty input gives empty output. Long texts are not truncated, null text is scored as an empty
    string, and a null language forms its own group. Other columns are ignored. Without labels,
    no document is rejected.
    """
    scored = _score_and_flag(
        docs.select("doc_id", "lang", "text"), labels, config, calibration_fraction
    )
    return scored.select("row.doc_id", "row.lang", "score", "threshold", "rejected")


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    calibration_fraction: float = 0.15,
) -> DataFrame:
    """Return the rows that ``screen_toxicity`` accepts, unchanged. Scoring needs no shuffle."""
    scored = _score_and_flag(docs, labels, config, calibration_fraction)
    return scored.filter(~F.col("rejected")).select("row.*")


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> convnet.Network:
    """Train the classifier in a single task on a bounded, deduplicated sample of labelled texts.

    Labels other than 0 and 1, or without a matching document, are ignored. Conflicting labels
    resolve to 1. Raises ``ValueError`` if every sampled text of a class exceeds the byte limit.
    """
    sample_key = uniform(config.seed, "sample", "doc_id")
    matched_labels = _clean_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    labelled = materialize(matched_labels, "labelled")
    clean, toxic = (
        bounded_sample(
            labelled.filter(F.col("toxic") == label),
            config.max_texts_per_class,
            sample_key,
        )
        for label in (0, 1)
    )
    texts = docs.select("doc_id", utf8_bytes("text").alias("text"))
    sampled_texts = texts.join(F.broadcast(clean.union(toxic)), "doc_id")
    sample_window = Window.partitionBy("toxic").orderBy("draw", "text")
    length_window = Window.partitionBy("toxic").orderBy(F.length("text"), "place")
    within_limit = (
        F.sum(F.length("text")).over(length_window) <= config.max_bytes_per_class
    )
    sample = (
        sampled_texts.groupBy("toxic", "text")
        .agg(F.min("draw").alias("draw"))
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= config.max_texts_per_class)
        .select("toxic", "place", F.when(within_limit, F.col("text")).alias("text"))
    )

    def fit(rows: list[tuple[int, int, bytes]]) -> convnet.Network:
        classes = np.array([label for label, _, _ in rows], np.int64)
        return convnet.fit(
            [text for _, _, text in rows], classes, config.design, config.seed
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            tuple(row.values()) for batch in batches for row in batch.to_pylist()
        )
        train_rows = [row for row in rows if row[2] is not None]
        buffer = io.BytesIO()
        if {row[0] for row in train_rows} == {row[0] for row in rows}:
            np.savez(buffer, **fit(train_rows)._asdict())
        yield pa.record_batch({"weights": [buffer.getvalue()]})

    fitted = sample.repartition(1).mapInArrow(fit_partition, "weights binary").collect()
    if fitted and not fitted[0].weights:
        raise ValueError(
            "every drawn text of one class is longer than max_bytes_per_class"
        )
    return (
        convnet.Network(**np.load(io.BytesIO(fitted[0].weights))) if fitted else fit([])
    )


def score_texts(docs: DataFrame, network: convnet.Network) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full text, without a shuffle. Null is scored as empty."""
    score = map_texts(partial(convnet.predict, network), "double", "text")
    return with_struct_fields(docs, record(score=score))


def calibrate(
    scores: DataFrame, labels: DataFrame, min_per_class: int = 20
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that maximises F1 over all labelled scores.

    Thresholds are searched in steps of 0.01, with ties broken by distance from the default.
    Languages with fewer than ``min_per_class`` labels in either class are omitted.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    labelled = (
        scores.groupBy("doc_id", "lang", score_bin)
        .count()
        .join(_clean_labels(labels), "doc_id")
    )
    histogram = labelled.groupBy("lang", "toxic", "step").agg(
        F.sum("count").alias("count")
    )
    cutoffs = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    toxic = F.col("toxic")
    rejected = (F.col("step") >= F.col("cut")).cast("int")
    confusion_counts = (
        histogram.withColumn("cut", cutoffs)
        .groupBy("lang", "cut")
        .agg(
            F.sum(F.col("count") * toxic).alias("toxic"),
            F.sum(F.col("count") * (1 - toxic)).alias("clean"),
            F.sum(F.col("count") * rejected).alias("rejected"),
            F.sum(F.col("count") * rejected * toxic).alias("caught"),
        )
        .filter(F.least("toxic", "clean") >= max(min_per_class, 1))
    )
    threshold = F.col("cut") / _THRESHOLD_STEPS
    f1 = 2 * F.col("caught") / (F.col("toxic") + F.col("rejected"))
    sort_key = F.struct(-f1, F.abs(threshold - DEFAULT_THRESHOLD), threshold)
    return confusion_counts.groupBy("lang").agg(
        F.min_by(threshold, sort_key).alias("threshold")
    )


def _score_and_flag(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig,
    calibration_fraction: float,
) -> DataFrame:
    """Return the ``pack_rows`` output with ``score``, ``threshold`` and ``rejected`` added."""
    valid_labels = _clean_labels(labels)
    is_holdout = uniform(config.seed, "calibration", "doc_id") < calibration_fraction
    network = fit_classifier(docs, valid_labels.filter(~is_holdout), config)
    holdout = valid_labels.filter(is_holdout)
    texts = prefilter_by_bitmap(
        docs.select("doc_id", "lang", "text"), holdout, "doc_id"
    )
    # Hash the language to get a null-safe join key.
    lang_key = F.xxhash64("lang")
    calibrated = calibrate(score_texts(texts, network), holdout).withColumn(
        "language", lang_key
    )
    thresholds = materialize(calibrated.select("language", "threshold"), "thresholds")
    if thresholds.count() <= MAX_BROADCAST_ROWS:
        thresholds = F.broadcast(thresholds)
    return (
        score_texts(pack_rows(docs, text=F.col("text"), language=lang_key), network)
        .join(thresholds, "language", "left")
        .withColumn("threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)))
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
    )


def _clean_labels(labels: DataFrame) -> DataFrame:
    typed = labels.select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int"))
    valid = typed.filter(F.isnotnull("doc_id") & F.col("toxic").isin(0, 1))
    return valid.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
