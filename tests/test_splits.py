"""Tests for the exact sizes, randomness and reproducibility of samples, splits and batches."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark import TaskContext
from pyspark.sql import functions as F

from radiolake.operators import sampling
from radiolake.plans.training import batches, splits
from radiolake.sources.tables import read_results
from tests.support import slow
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows


def make_labelled_df(spark, num_rows, positives):
    return spark.range(num_rows).select(
        F.format_string("%06d.png", "id").alias("image_id"),
        (F.col("id") < positives).cast("int").alias("label"),
    )


def expected_training_quotas(labels) -> Counter:
    class_counts = Counter(labels)
    train_size = 4 * class_counts.total() // 5
    (negatives, negative_remainder), (positives, positive_remainder) = (
        divmod(train_size * class_counts[label], class_counts.total())
        for label in (0, 1)
    )
    quotas = Counter({0: negatives, 1: positives})
    quotas[int(positive_remainder > negative_remainder)] += (
        train_size - negatives - positives
    )
    return quotas


def count_labels_in_split(rows, split, column="label") -> Counter:
    return Counter(row[column] for row in rows if row["split"] == split)


@settings(database=None)
@given(st.integers(0, 300), st.integers(1, 300))
def test_quotas_use_largest_remainder_method(negatives, positives):
    quotas = sampling.training_quotas({0: negatives, 1: positives}, 0.2)
    assert Counter(quotas) == expected_training_quotas(
        [0] * negatives + [1] * positives
    )


def test_stratified_split(spark, archive):
    labels = {
        image_id: study["label"] for image_id, study in slow.studies(archive).items()
    }
    rows = collect_by_key(splits.stratified_split(spark, archive), "image_id")
    assert {image_id: row["label"] for image_id, row in rows.items()} == labels
    train_counts = count_labels_in_split(rows.values(), "train")
    assert train_counts == expected_training_quotas(labels.values())
    assert train_counts + count_labels_in_split(rows.values(), "validation") == Counter(
        labels.values()
    )


def test_balanced_splits_downsample_stratified_split(spark, archive, output):
    stratified = collect_by_key(splits.stratified_split(spark, archive), "image_id")
    rows = collect_by_key(
        splits.balanced_splits(spark, archive, output.path), "image_id"
    )
    assert rows.keys() == stratified.keys()
    assert all(
        row["split"] in (stratified[key]["split"], "unused")
        for key, row in rows.items()
    )
    for split, ratio in (("train", 1), ("validation", 4)):
        positives = count_labels_in_split(stratified.values(), split)[1]
        assert count_labels_in_split(rows.values(), split) == {
            1: positives,
            0: ratio * positives,
        }
        expected = [
            (key, row["label"]) for key, row in rows.items() if row["split"] == split
        ]
        assert_same_rows(read_results(output / split), expected)


def test_balanced_split_counts_for_100_rows(spark):
    counts_df = (
        sampling.balanced_splits(make_labelled_df(spark, 100, 10))
        .groupBy("split", "label")
        .count()
    )
    expected = [
        ("train", 1, 8),
        ("train", 0, 8),
        ("validation", 1, 2),
        ("validation", 0, 8),
    ]
    assert_same_rows(counts_df, [*expected, ("unused", 0, 74)])


@pytest.mark.parametrize(
    ("positives", "message"),
    [
        (30, "validation set needs 24 but has only 14"),
        (60, "training set needs 48 but has only 32"),
    ],
)
def test_balanced_splits_raise_on_too_few_negatives(spark, positives, message):
    with pytest.raises(ValueError, match=message):
        sampling.balanced_splits(make_labelled_df(spark, 100, positives))


@pytest.mark.parametrize("size", [0, 1, 7])
def test_all_rows_are_unused_without_positives(spark, size):
    splits_df = sampling.balanced_splits(make_labelled_df(spark, size, 0))
    assert [row["split"] for row in collect_rows(splits_df)] == ["unused"] * size


def test_patient_grouped_split(spark, archive):
    rows = collect_by_key(splits.patient_grouped_split(spark, archive), "image_id")
    groups = defaultdict(list)
    assert rows.keys() == slow.studies(archive).keys()
    for image_id, row in rows.items():
        groups[image_id if row["patient_id"] is None else row["patient_id"]].append(row)
    for members in groups.values():
        assert len({row["split"] for row in members}) == 1
        assert {row["group_label"] for row in members} == {
            max(row["label"] for row in members)
        }
    first_rows = [members[0] for members in groups.values()]
    quotas = expected_training_quotas(row["group_label"] for row in first_rows)
    assert count_labels_in_split(first_rows, "train", "group_label") == quotas


def test_patient_overlap_and_profile_match_balanced_splits(spark, archive):
    studies = slow.studies(archive)
    rows = [
        studies[r["image_id"]] | r
        for r in collect_rows(splits.balanced_splits(spark, archive))
    ]
    counts_by_patient = defaultdict(Counter)
    for row in rows:
        counts_by_patient[row["patient_id"]][row["split"]] += 1
    overlap = [
        (
            patient_id,
            n.total(),
            n["train"],
            n["validation"],
            n["train"] * n["validation"] > 0,
        )
        for patient_id, n in counts_by_patient.items()
        if patient_id is not None
    ]
    assert_same_rows(splits.split_patient_overlap(spark, archive), overlap)

    profile = []
    for split in ("train", "validation"):
        split_rows = [row for row in rows if row["split"] == split]
        genders = Counter(
            row["gender"] for row in split_rows if row["gender"] is not None
        )
        ages = [
            row["age"]
            for row in split_rows
            if row["age"] is not None and row["age"] <= 100
        ]
        counts, edges = np.histogram(10 * np.array(ages))
        profile += [(split, "total", "images", len(split_rows), None, None)]
        profile += [(split, "gender", *entry, None, None) for entry in genders.items()]
        profile += [
            (split, "age", str(b), counts[b], *edges[b : b + 2] / 10) for b in range(10)
        ]
    assert_same_rows(splits.split_profile(spark, archive), profile)


def test_random_sample(spark, archive):
    studies = slow.studies(archive)
    sample = collect_by_key(splits.random_study_sample(spark, archive), "image_id")
    assert len(sample) == 5
    assert all(
        row.items() <= studies[image_id].items() for image_id, row in sample.items()
    )
    assert sample != collect_by_key(
        splits.random_study_sample(spark, archive, seed=1), "image_id"
    )
    assert splits.random_study_sample(spark, archive, n=10**6).count() == len(studies)


def test_large_and_small_sample_strategies_select_same_rows(spark, monkeypatch):
    df = make_labelled_df(spark, 1_000, 0)
    expected = collect_rows(sampling.sample_rows(df, 300))
    monkeypatch.setattr(sampling, "MAX_TOP_ROWS", 10)
    assert_same_rows(sampling.sample_rows(df, 300), expected)


def test_case_control_sample(spark, archive):
    positives = sum(study["label"] for study in slow.studies(archive).values())
    rows = collect_by_key(
        splits.case_control_sample(spark, archive, ratio=3), "image_id"
    ).values()
    assert Counter(row["label"] for row in rows) == {1: positives, 0: 3 * positives}


def test_epoch_batches_are_independent_permutations(spark, archive):
    image_ids = sorted(slow.studies(archive))
    rows = collect_by_key(splits.epoch_batches(spark, archive), "epoch", "image_id")
    assert len(rows) == 10 * len(image_ids) and all(
        0 <= row["slot"] < 32 for row in rows.values()
    )
    positions = [
        [
            32 * rows[epoch, key]["batch_id"] + rows[epoch, key]["slot"]
            for key in image_ids
        ]
        for epoch in range(1, 11)
    ]
    assert all(sorted(order) == list(range(len(image_ids))) for order in positions)
    correlation = np.corrcoef([*positions, range(len(image_ids))])
    assert_allclose(correlation, np.eye(11), atol=4.5 / len(image_ids) ** 0.5)


@pytest.mark.parametrize(
    "choose",
    [
        lambda df: sampling.sample_rows(df, 50),
        lambda df: sampling.balanced_splits(df),
        lambda df: sampling.grouped_split(
            df.withColumn("patient_id", F.crc32("image_id") % 300)
        ),
        lambda df: sampling.assign_batches(df.withColumn("epoch", F.lit(1)), 32),
    ],
    ids=["sample", "balanced", "grouped", "batches"],
)
def test_sampling_is_independent_of_order_and_partitioning(
    spark, configure, monkeypatch, choose
):
    df = make_labelled_df(spark, 2_000, 150)
    expected = collect_rows(choose(df))
    configure("spark.sql.shuffle.partitions", 37)
    monkeypatch.setattr(sampling, "MIN_LARGE_ROWS", 0)
    assert_same_rows(choose(df.repartition(5).sortWithinPartitions(F.rand())), expected)


def test_splits_are_deterministic_across_task_retries(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MIN_LARGE_ROWS", 0)

    def fail_first_attempts(record_batches):
        yield from record_batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 2 == 0
        ):
            raise OSError("made-up loss of an executor")

    df = make_labelled_df(spark, 2_000, 150)
    flaky_df = df.mapInArrow(fail_first_attempts, df.schema)
    assert_same_rows(
        sampling.balanced_splits(flaky_df), collect_rows(sampling.balanced_splits(df))
    )


def test_split_assignment_is_uniform_across_id_ranges(spark):
    negatives_df = sampling.balanced_splits(
        make_labelled_df(spark, 44_000, 4_000)
    ).filter("label = 0")
    bucket_counts_df = negatives_df.groupBy(
        F.substring("image_id", 1, 3), "split"
    ).count()
    expected = {"train": 80, "validation": 80, "unused": 840}
    chi_square_terms = [
        (n - expected[split]) ** 2 / expected[split]
        for _, split, n in bucket_counts_df.collect()
    ]
    assert len(chi_square_terms) == 120 and 40 < sum(chi_square_terms) < 130


@pytest.mark.parametrize(
    ("job", "split", "size"),
    [
        (batches.training_batches, "train", 32),
        (batches.validation_batches, "validation", 256),
    ],
)
def test_model_input_batches(spark, archive, output, job, split, size):
    split_rows = collect_by_key(
        splits.balanced_splits(spark, archive).filter(F.col("split") == split),
        "image_id",
    )
    images = slow.load_grey_images(archive)
    rows = collect_by_key(job(spark, archive, output.path), "image_id")
    assert rows.keys() == split_rows.keys() & images.keys()
    unusable = collect_by_key(read_results(output / "unusable_images"), "image_id")
    assert unusable.keys() == split_rows.keys() - images.keys()
    assert sorted(row["batch_id"] for row in rows.values()) == [
        n // size for n in range(len(rows))
    ]

    tensors = collect_by_key(read_results(output / "tensors"), "image_id")
    for image_id, row in rows.items():
        resized = slow.resize_nearest(images[image_id])
        grey = (
            slow.apply_augmentation(resized, row) if split == "train" else resized / 255
        )
        assert row["label"] == split_rows[image_id]["label"]
        assert_allclose(
            [row["tensor_mean"], row["corner_mean"]],
            [grey.mean(), grey[:112, :112].mean()],
        )
        assert_allclose(
            np.frombuffer(tensors[image_id]["data"], "<f4"), grey.repeat(3), atol=1e-7
        )


def test_augmentations_and_batches_differ_between_epochs(spark, awkward_archive):
    first, second = (
        collect_by_key(
            batches.training_batches(spark, awkward_archive, epoch=epoch), "image_id"
        )
        for epoch in (1, 2)
    )
    assert all(
        first[image_id]["rotation"] != second[image_id]["rotation"]
        for image_id in first
    )
    assert any(
        first[image_id]["batch_id"] != second[image_id]["batch_id"]
        for image_id in first
    )
