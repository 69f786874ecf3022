"""Scalability tests for query plans: scans, shuffles and partition skew."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from radiolake.catalog import JOBS
from radiolake.operators import curves, intensity, lookups, sampling, transforms
from radiolake.operators.ordering import shuffle_order
from radiolake.operators.scoring import BroadcastLayers, score_images
from radiolake.operators.screening import Screener
from radiolake.operators.skew import skew_join
from radiolake.plans.inference.models import screening_model
from radiolake.plans.populations import sample_cohorts
from radiolake.sources.archive import Archive
from radiolake.sources.dicom import get_latest_files
from radiolake.sources.scans import measure_image_files
from radiolake.sources.tables import materialize
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def plan_of(capsys, configure):
    """Disable automatic broadcast joins and return a function that captures a formatted plan."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def get_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def shuffled_columns(plan: str) -> set[str]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def largest_task_share(df) -> float:
    sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas()["task"].value_counts()
    )
    return sizes.max() / sizes.sum()


@pytest.mark.parametrize(
    "name",
    [
        "age_histogram_by_label",
        "approx_roc_auc",
        "best_f1_threshold",
        "early_stop",
        "epoch_batches",
        "label_cooccurrence",
        "patient_grouped_split",
        "sample_representativeness",
        "split_profile",
        "subgroup_performance",
    ],
)
def test_tabular_queries_avoid_python_udfs_and_cross_joins(
    spark, awkward_archive, plan_of, name
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", plan_of(JOBS[name](spark, awkward_archive))
    )


@pytest.mark.parametrize(
    "name", ["reconcile_files", "cohort_examples", "resolve_cohort_files"]
)
def test_file_lookups_prune_content_column(spark, awkward_archive, plan_of, name):
    assert "content" not in plan_of(JOBS[name](spark, awkward_archive))


@pytest.mark.parametrize(
    "name", ["cohort_histogram", "dicom_eligibility", "intensity_classifier_holdout"]
)
def test_pixels_are_reduced_before_any_shuffle(
    spark, awkward_archive, plan_of, monkeypatch, name
):
    monkeypatch.setattr("radiolake.sources.archive.SMALLEST_SPLIT_BYTES", 512)
    shuffled = shuffled_columns(plan_of(JOBS[name](spark, awkward_archive)))
    assert shuffled and not shuffled & {"content", "data"}


def test_measure_image_files_does_not_shuffle_content(spark, awkward_archive, plan_of):
    archive = Archive(spark, awkward_archive)
    measured_df = measure_image_files(
        sample_cohorts(archive), archive.read("png_files"), intensity.image_mode
    )
    assert not shuffled_columns(plan_of(measured_df)) & {"content", "data"}


@pytest.mark.parametrize("bitmap_words, scans", [(100, 1), (4, 2)])
def test_get_latest_files_scans_content_once_when_bitmap_fits(
    spark, plan_of, monkeypatch, bitmap_words, scans
):
    monkeypatch.setattr(lookups, "BITMAP_WORDS", bitmap_words)
    files_df = spark.range(500, numPartitions=3).selectExpr(
        "string(nullif(id % 150, 0)) as path",
        "timestamp_seconds(nullif(id, 499)) as sent_at",
        "binary(string(id)) as content",
    )
    latest_df = get_latest_files(materialize(files_df.union(files_df), "deliveries"))
    plan = plan_of(latest_df)
    assert len(re.findall(r"ReadSchema: .*content", plan)) == scans
    assert ("content" in shuffled_columns(plan)) == (scans == 2)
    assert latest_df.columns == files_df.columns
    assert sorted(int(row["content"]) for row in collect_rows(latest_df)) == list(
        range(349, 499)
    )


def test_files_are_decoded_and_measured_in_one_arrow_pass(
    spark, awkward_archive, plan_of
):
    archive = Archive(spark, awkward_archive)
    model = screening_model(spark, awkward_archive)
    network = BroadcastLayers(spark, model.layers)
    score = partial(score_images, network=network, score=transforms.validation_levels())
    results = [
        measure_image_files(sample_cohorts(archive), archive.read("png_files"), measure)
        for measure in (intensity.level_counts, score)
    ]
    results.append(Screener(spark, model).screen(archive.read("dicom_files")))
    assert [plan_of(result).count(") MapInArrow") for result in results] == [1, 1, 1]


def test_batch_join_shuffles_pixels_once_and_returns_batch_order(spark, plan_of):
    image_id = F.col("id").cast("string")
    images_df = spark.range(100).select(
        image_id.alias("image_id"),
        F.lit(1).alias("epoch"),
        image_id.cast("binary").alias("data"),
    )
    batches_df = sampling.assign_batches(
        images_df.drop("data").where("image_id != '7'"), 8
    )
    joined_df = sampling.join_batch_contents(batches_df, images_df)
    assert len(re.findall(r"\) Exchange\nInput .*\bdata#", plan_of(joined_df))) == 1
    rows = joined_df.collect()
    assert [8 * row.batch_id + row.slot for row in rows] == list(range(99))
    assert all(row.data == row.image_id.encode() for row in rows)


def test_chained_transforms_run_in_one_stage(spark, awkward_archive, plan_of):
    preprocess = transforms.training_input(
        transforms.random_augmentation_params(epoch=1)
    )
    plan = plan_of(
        Archive(spark, awkward_archive).read("rasters").transform(preprocess)
    )
    assert plan.count(") MapInArrow") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["worst_errors", "top_combinations_by_label", "history_series"]
)
def test_limits_per_group_apply_before_the_shuffle(
    spark, awkward_archive, plan_of, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(JOBS[name](spark, awkward_archive))
    )


def test_score_curve_avoids_skew_with_hot_run_and_narrow_score_range(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    row_id = F.col("id")
    scores_df = spark.range(120_000).select(
        F.when(row_id % 2 == 0, 0).otherwise(row_id % 1_000).alias("run_id"),
        (row_id % 3 == 0).cast("int").alias("label"),
        F.when(row_id < 2, 1.0).otherwise(0.5 + row_id * 1e-13).alias("score"),
    )
    assert largest_task_share(curves.score_curve(scores_df, ["run_id"])) < 0.15


def test_shuffle_order_avoids_skew_with_two_classes(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    df = spark.range(50_000).withColumn("label", (F.col("id") % 20 == 0).cast("int"))
    assert largest_task_share(shuffle_order(df, ["id"], 0, "test", by=["label"])) < 0.15


def test_skew_join_keeps_hot_key_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) as key"
    )
    lookup_df = spark.range(900).selectExpr("id as key", "id + 1 as value")
    joined_df = skew_join(df, lookup_df, "key")
    assert largest_task_share(joined_df) < 0.15
    expected = collect_rows(df.join(lookup_df, "key").groupBy("key", "value").count())
    assert_same_rows(joined_df.groupBy("key", "value").count(), expected)
