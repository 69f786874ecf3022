"""Test occlusion maps and the drift report against a reference implementation of the network."""

from collections import defaultdict
from datetime import timedelta
from unittest.mock import patch

import numpy as np
import pytest

from radiolake.kernels import network
from radiolake.operators import occlusion, skew, transforms
from radiolake.operators.arrow import PIXEL_SCHEMA
from radiolake.operators.drift import compare_with_baseline
from radiolake.operators.scoring import BroadcastLayers
from radiolake.plans.inference import monitoring
from radiolake.plans.inference.models import screening_model
from radiolake.sources.tables import read_results
from tests.support import slow
from tests.support.compare import assert_same_rows, collect_by_key


def eligible_inputs(archive: str) -> dict[str, tuple]:
    """Return the sent timestamp and model input for each eligible file, keyed by path."""
    return {
        path: (
            row["sent_at"],
            slow.resize_bilinear(slow.z_scores(row["record"][3][:, :, 0])),
        )
        for path, row in slow.get_latest_deliveries(archive).items()
        if not slow.reject_reasons(row["record"])
    }


def expected_drift_row(sample, baseline) -> tuple:
    """Build a drift report row, computing the Wasserstein distance from the empirical CDFs."""
    edges = np.union1d(sample, baseline)
    sample_cdf, baseline_cdf = (
        np.searchsorted(np.sort(x), edges, "right") / len(x) for x in (sample, baseline)
    )
    distance = float(np.abs(sample_cdf - baseline_cdf)[:-1] @ np.diff(edges))
    return (
        len(sample),
        np.mean(sample),
        len(baseline),
        np.mean(baseline),
        np.std(baseline),
        distance,
    )


def test_each_tile_is_occluded_independently(spark, awkward_archive, output):
    rows = collect_by_key(
        monitoring.explain_screening_verdicts(spark, awkward_archive, output.path),
        "path",
    )
    inputs = eligible_inputs(awkward_archive)
    assert (
        rows.keys()
        == inputs.keys()
        == collect_by_key(read_results(output / "maps"), "path").keys()
    )
    for path, (_, image) in inputs.items():
        row, occluded_scores = rows[path], []
        for top, left in np.ndindex(7, 7):
            occluded = image.copy()
            occluded[32 * top : 32 * top + 32, 32 * left : 32 * left + 32] = 0
            occluded_scores.append(slow.predict_probability(awkward_archive, occluded))
        assert row["score"] == pytest.approx(
            slow.predict_probability(awkward_archive, image)
        )
        assert row["verdict"] == ("positive" if row["score"] > 0.32 else "negative")
        assert row["hidden_scores"] == pytest.approx(occluded_scores)
        assert row["top_tile"] == np.argmin(row["hidden_scores"])
    quarantined = collect_by_key(read_results(output / "set_aside"), "path")
    assert (
        quarantined.keys()
        == slow.get_latest_deliveries(awkward_archive).keys() - inputs.keys()
    )


def test_occluding_49_tiles_costs_less_than_15_forward_passes(spark, awkward_archive):
    broadcast_layers = BroadcastLayers(
        spark, screening_model(spark, awkward_archive).layers
    )
    with patch.object(
        occlusion, "predict_images", wraps=occlusion.predict_images
    ) as predict_spy:
        occlusion.occlusion_maps(
            spark.createDataFrame([], PIXEL_SCHEMA),
            broadcast_layers,
            transforms.to_greyscale(),
        )
    _, make_predictor, _ = predict_spy.call_args.args

    def count_multiplications(predict) -> int:
        with patch.object(
            network, "receptive_fields", wraps=network.receptive_fields
        ) as fields_spy:
            predict(np.ones((2, 224, 224, 1)))
        calls = (call.args for call in fields_spy.call_args_list)
        return sum(layer.weights.size * values[..., 0].size for layer, values in calls)

    assert count_multiplications(make_predictor()) < 15 * count_multiplications(
        broadcast_layers.grey_predictor()
    )


def test_weekly_drift_uses_readable_studies_as_baseline(
    spark, archive, output, configure
):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    backbone = [
        layer for layer in slow.network(archive) if layer["section"] == "backbone"
    ]
    num_channels = [layer["outputs"] for layer in backbone if layer["kind"] == "conv"][
        -1
    ]

    def compute_measures(image: np.ndarray) -> list[float]:
        channel_means = (
            slow.run_layers(backbone, image).reshape(-1, num_channels).mean(axis=0)
        )
        return [slow.predict_probability(archive, image), *channel_means]

    images = slow.load_grey_images(archive)
    studies = slow.studies(archive)
    measures_by_week = defaultdict(list)
    usable_images = [images[image_id] for image_id in studies if image_id in images]
    baseline = np.array(
        [
            compute_measures(slow.resize_bilinear(slow.z_scores(pixels)))
            for pixels in usable_images
        ]
    )
    for sent_at, image in eligible_inputs(archive).values():
        measures_by_week[sent_at.date() - timedelta(sent_at.weekday())].append(
            compute_measures(image)
        )
    expected = [
        (week, name, *expected_drift_row(np.array(values)[:, i], baseline[:, i]))
        for week, values in measures_by_week.items()
        for i, name in enumerate(
            ["score", *(f"channel_{channel}" for channel in range(num_channels))]
        )
    ]
    assert_same_rows(
        monitoring.screening_drift_report(spark, archive, output.path), expected, 1e-7
    )
    assert read_results(output / "unusable_images").count() == len(studies) - len(
        usable_images
    )
    assert read_results(output / "report").count() == len(expected) > 0


def test_drift_distance_handles_ties_skewed_groups_and_missing_baseline(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_LARGE_ROWS", 100)
    rng = np.random.default_rng(0)
    baseline = np.append(rng.normal(size=2_000).round(3), np.zeros(1_000))
    groups = {
        "same": baseline,
        "shifted": baseline + 0.25,
        "wider": rng.normal(scale=3, size=777).round(1),
        "below": np.array([-9.0, -9.0]),
        "single": np.array([0.0]),
    }
    rows = [
        (name, "m", value)
        for name, values in groups.items()
        for value in values.tolist()
    ]
    samples_df = spark.createDataFrame(
        [*rows, ("same", "other", 1.0)], ["week", "measure", "value"]
    )
    baseline_df = samples_df.filter("week = 'same' and measure = 'm'").drop("week")
    expected = [
        (name, "m", *expected_drift_row(values, baseline))
        for name, values in groups.items()
    ]
    assert [row[-1] for row in expected[:2]] == pytest.approx([0, 0.25])
    assert_same_rows(compare_with_baseline(samples_df, baseline_df, "week"), expected)
