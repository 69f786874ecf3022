"""Tests that jobs without a SQL definition handle empty input tables."""

import pytest

from radiolake.catalog import JOBS
from tests.support.archives import write_archive
from tests.support.compare import assert_same_rows
from tests.test_sql_definitions import SQL_DEFINED_JOBS

JOBS_REQUIRING_DATA = {
    "finetune_last_convolution",
    "fit_dense_head",
    "model_save_and_reload",
    "train_pneumonia_classifier",
}
ZERO_TOTALS = {
    "split_profile": [
        (name, "total", "images", 0, None, None) for name in ("train", "validation")
    ]
}
IMPORT_JOBS = {"import_files", "import_rasters", "import_run"}
OTHER_JOBS = sorted(
    JOBS.keys() - {*SQL_DEFINED_JOBS, *JOBS_REQUIRING_DATA, *IMPORT_JOBS}
)


@pytest.fixture(scope="module")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", OTHER_JOBS)
def test_empty_input_yields_no_rows_or_zero_totals(spark, empty_archive, name):
    assert_same_rows(JOBS[name](spark, empty_archive), ZERO_TOTALS.get(name, []))


@pytest.mark.parametrize("name", sorted(JOBS_REQUIRING_DATA))
def test_training_raises_descriptive_error_on_empty_input(spark, empty_archive, name):
    with pytest.raises(ValueError, match="needs"):
        JOBS[name](spark, empty_archive)
