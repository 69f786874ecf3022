"""Check job results and output tables against hand-computed values for a small synthetic archive."""

import pytest

from radiolake.catalog import JOBS
from radiolake.kernels.newton import minimize
from radiolake.operators import calibration, sampling
from radiolake.sources.tables import read_results
from tests.support.archives import timestamp_at, make_raster_row, write_archive
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    archive = write_archive(
        tmp_path_factory.mktemp("tiny"),
        studies=[
            ("a.png", "Pneumonia|Edema", 0, 1, 30, "F", "PA"),
            ("a.png", "Pneumonia|Edema", 0, 1, 30, "F", "PA"),
            ("b.png", "Edema", 1, 1, 35, "F", "AP"),
            ("c.png", None, 5, 1, None, None, "AP"),
            ("d.png", "Pneumonia", 0, 2, 110, "M", None),
            ("e.png", "Mass", 0, 3, 17, "M", "PA"),
            ("f.png", "Mass", 0, 4, 120, "M", "PA"),
        ],
        sample_studies=[
            ("a.png", "Pneumonia|Edema", 0, 1, "030Y", "F", "PA"),
            ("b.png", "Edema", 1, 1, "035Y", "F", "AP"),
            ("g.png", "Edema", 0, 5, "011M", "M", "AP"),
        ],
        png_files=[
            ("images_2/x/a.png",),
            ("images_1/x/a.png",),
            ("images_1/x/z.png",),
            ("notes",),
        ],
        rasters=[
            make_raster_row("a.png", [[20, 100], [100, 228]]),
            make_raster_row("b.png", [[50, 250]]),
        ],
        predictions=[
            (1, "a.png", 1, 0.9, timestamp_at(0)),
            (1, "b.png", 0, 0.6, timestamp_at(0)),
            (1, "b.png", 0, 0.8, timestamp_at(1)),
            (1, "c.png", 0, 0.35, timestamp_at(0)),
            (1, "d.png", 1, 0.35, timestamp_at(0)),
            (1, "e.png", 1, 0.1, timestamp_at(0)),
            (1, "f.png", None, 0.5, timestamp_at(0)),
            (2, "a.png", 1, 0.7, timestamp_at(0)),
            (2, "b.png", 0, 0.2, timestamp_at(0)),
            (2, "c.png", 0, 0.4, timestamp_at(0)),
            (2, "d.png", 1, 0.6, timestamp_at(0)),
            (2, "e.png", 0, 0.1, timestamp_at(0)),
        ],
    )
    return lambda name, *args, **kwargs: JOBS[name](spark, archive, *args, **kwargs)


EXPECTED = {
    "age_filter_funnel": [
        *(("full", 0, 7, 0), ("full", 1, 6, 1), ("full", 2, 5, 1), ("full", 3, 4, 1)),
        *(
            ("sample", 0, 3, 0),
            ("sample", 1, 3, 0),
            ("sample", 2, 3, 0),
            ("sample", 3, 2, 1),
        ),
    ],
    "demographics_by_label": [
        ("Edema", "gender", "F", 2, 1.0),
        ("Edema", "view", "AP", 1, 0.5),
        ("Edema", "view", "PA", 1, 0.5),
        ("Pneumonia", "gender", "F", 1, 0.5),
        ("Pneumonia", "gender", "M", 1, 0.5),
        ("Pneumonia", "view", "PA", 1, 1.0),
    ],
    "pneumonia_prevalence": [
        ("all", "all", 4, 2, 0.5),
        ("age_band", "30", 2, 1, 0.5),
        ("age_band", "110", 1, 1, 1.0),
        ("gender", "F", 2, 1, 0.5),
        ("gender", "M", 1, 1, 1.0),
        ("view", "AP", 2, 0, 0.0),
        ("view", "PA", 1, 1, 1.0),
    ],
    "sample_representativeness": [
        ("age_band", "30", 2, 2, 0.5, 1.0, 2.0),
        ("age_band", "110", 1, 0, 0.25, 0.0, 0.0),
        ("gender", "F", 2, 2, 0.5, 1.0, 2.0),
        ("gender", "M", 1, 0, 0.25, 0.0, 0.0),
        ("view", "AP", 2, 1, 0.5, 0.5, 1.0),
        ("view", "PA", 1, 1, 0.25, 0.5, 2.0),
        ("label", "Edema", 2, 2, 0.5, 1.0, 2.0),
        ("label", "Pneumonia", 2, 1, 0.5, 0.5, 1.0),
    ],
    "worst_errors": [
        (1, "false_positive", 1, "b.png", 0.8),
        (1, "false_negative", 1, "e.png", 0.1),
        (1, "false_negative", 2, "d.png", 0.35),
        (2, "false_positive", 1, "c.png", 0.4),
    ],
    # Patient 1's follow-up sequence is a -> b -> c, and c has no findings.
    "follow_up_transitions": [
        ("Pneumonia", "Edema", 1, 1, 1.0),
        ("Edema", "Edema", 1, 1, 0.5),
    ],
    # Image e is excluded because its label differs between runs. For a to d, DeLong placements
    # differ by 0 and 3/4 (positives) and 1/2 and 1/4 (negatives): variance = 9/32 / 2 + 1/32 / 2.
    "compare_runs_paired": [(2, 1, 4, 2, 1.0, 0.625, (5 / 32) ** 0.5, 2, 1)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(run, name):
    assert_same_rows(run(name), EXPECTED[name])


def test_cohort_histogram(run):
    histogram_df = run("cohort_histogram")
    assert histogram_df.count() == 2 * 256
    assert_same_rows(
        histogram_df.filter("n > 0"),
        [
            ("Pneumonia", 0, 100.0, 100.5, 2),
            ("Pneumonia", 255, 227.5, 228.0, 1),
            ("Edema", 128, 50.0, 50 + 1 / 256, 1),
        ],
    )


def test_training_manifest(run, output):
    assert_same_rows(
        run("training_manifest", output.path),
        [
            (
                "a.png",
                "images_1/x/a.png",
                1,
                0,
                30,
                "F",
                "PA",
                ["Edema", "Pneumonia"],
                "Positive",
            ),
            ("b.png", None, 1, 1, 35, "F", "AP", ["Edema"], "Negative"),
            ("c.png", None, 1, 5, None, None, "AP", [], "Negative"),
            ("d.png", None, 2, 0, None, "M", None, ["Pneumonia"], "Positive"),
            ("e.png", None, 3, 0, 17, "M", "PA", ["Mass"], "Negative"),
            ("f.png", None, 4, 0, None, "M", "PA", ["Mass"], "Negative"),
        ],
    )
    flags = [
        row.flags
        for row in read_results(output / "manifest").orderBy("image_id").collect()
    ]
    assert flags == [[1, 0, 1], [1, 0, 0], [0, 0, 0], [0, 0, 1], [0, 1, 0], [0, 1, 0]]
    vocabulary = list(enumerate(["Edema", "Mass", "Pneumonia"]))
    assert_same_rows(read_results(output / "vocabulary"), vocabulary)
    assert_same_rows(read_results(output / "reconciliation"), [(7, 6, 2, 1, 5, 1, 1)])


def test_exploration_report(run, output):
    report_df = run("metadata_exploration_report", output.path)
    assert_same_rows(
        report_df.filter("source = 'sample'").drop("source"),
        [
            ("total", "images", 2, None, None),
            *(
                ("age", str(i), int(i in (0, 9)), 30 + i / 2, 30.5 + i / 2)
                for i in range(10)
            ),
            ("gender", "F", 2, None, None),
            ("view", "AP", 1, None, None),
            ("view", "PA", 1, None, None),
            ("label", "Edema", 2, None, None),
            ("label", "Mass", 0, None, None),
            ("label", "Pneumonia", 1, None, None),
            ("combination", "Pneumonia|Edema", 1, None, None),
        ],
    )
    assert read_results(output / "report").count() == report_df.count() == 18 + 20
    common_rows = [("a.png", [1, 0, 1]), ("b.png", [1, 0, 0])]
    full_only_rows = [("c.png", [0, 0, 0]), ("d.png", [0, 0, 1])]
    expected_flags = {
        "sample_adults": common_rows,
        "full_adults": common_rows + full_only_rows,
    }
    for table, expected in expected_flags.items():
        output_df = read_results(output / table)
        assert "original_width" not in output_df.columns
        assert_same_rows(output_df.select("image_id", "flags"), expected)


def test_evaluation_reports_unusable_row_counts(run, output):
    run("model_evaluation_report", output.path)
    assert_same_rows(read_results(output / "unusable_rows"), [(1, 1), (2, 0)])
    assert read_results(output / "curve_points").count() == 5 + 5


def test_calibration_reports_unconverged_runs(run, output, monkeypatch):
    monkeypatch.setattr(
        calibration, "minimize", lambda objective, x0: minimize(objective, x0, 1)
    )
    run("calibrate_scores", output.path)
    assert (1,) in read_results(output / "unconverged_runs").select("run_id").collect()


def test_driver_collect_limits_are_configurable(spark, run):
    with pytest.raises(ValueError, match="at most 2 labels"):
        run("multi_hot_labels", max_flags=2)
    with pytest.raises(ValueError, match="at most 2 classes"):
        sampling.stratified_split(spark.range(3), "id", key="id", max_classes=2)
