"""Test Bloom filter guarantees: no false negatives, target false positive rate and bounded size."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from radiolake.operators import lookups
from radiolake.operators.bloom import key_filter
from radiolake.sources.tables import materialize
from tests.support.compare import collect_by_key


def names(spark, start: int, end: int):
    return spark.range(start, end).select(
        F.format_string("%08d.png", "id").alias("image_id")
    )


@pytest.mark.parametrize(
    ("keys", "rate"), [(20_000, 0.001), (200_000, 0.001), (200_000, 0.05)]
)
def test_false_positive_rate_matches_target(spark, keys, rate):
    bloom_filter = key_filter(names(spark, 0, keys), pass_rate=rate)
    assert bloom_filter.passing(names(spark, 0, keys)).count() == keys
    measured_rate = (
        bloom_filter.passing(names(spark, keys, keys + 500_000)).count() / 500_000
    )
    assert bloom_filter.pass_rate <= rate and measured_rate == pytest.approx(
        rate, rel=0.2
    )
    assert 64 * bloom_filter.words.count() <= bloom_filter.size_in_bytes < 2 * keys


def test_overloaded_filter_stays_bounded_without_false_negatives(spark):
    df = names(spark, 0, 2_000)
    keys_df = names(spark, 100, 340)
    bloom_filter = key_filter(keys_df, max_words=32)
    matched = collect_by_key(bloom_filter.passing(df), "image_id").keys()
    unmatched = collect_by_key(bloom_filter.held_back(df), "image_id").keys()
    assert bloom_filter.size_in_bytes == 256 and bloom_filter.pass_rate > 0.01
    assert (
        collect_by_key(keys_df, "image_id").keys() < matched
        and len(matched) < 240 + 100
    )
    assert len(matched | unmatched) == len(matched) + len(unmatched) == 2_000


def test_null_keys_match_and_empty_filter_rejects_all_rows(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "image_id string")
    assert key_filter(df.filter("image_id is null")).passing(df).count() == 2
    assert key_filter(df.limit(0)).held_back(df).count() == 3


def test_materialized_filter_matches_same_rows_without_rescanning_keys(spark):
    df = names(spark, 0, 2_000)
    keys_df = materialize(names(spark, 100, 340), "keys")
    bloom_filter = key_filter(keys_df)
    matched_df = bloom_filter.stored().passing(df)
    assert collect_by_key(matched_df, "image_id") == collect_by_key(
        bloom_filter.passing(df), "image_id"
    )
    assert matched_df.inputFiles() and set(matched_df.inputFiles()).isdisjoint(
        keys_df.inputFiles()
    )


def test_prefilter_falls_back_to_exact_join_when_over_capacity(
    spark, monkeypatch, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(lookups, "key_filter", partial(key_filter, max_words=8))
    filtered_df = lookups.bloom_prefilter(names(spark, 0, 2_000), names(spark, 0, 500))
    filtered_df.explain()
    assert "Broadcast" not in capsys.readouterr().out and filtered_df.count() == 500
