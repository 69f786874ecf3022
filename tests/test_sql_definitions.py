"""Check each query that has a SQL definition against the result of running that SQL in DuckDB."""

from pathlib import Path

import pytest

from radiolake import plans
from radiolake.catalog import JOBS
from tests.support.archives import write_archive
from tests.support.compare import assert_same_rows, run_sql

SQL_DEFINED_JOBS = sorted(
    path.stem for path in Path(plans.__file__).parent.glob("*/*.sql")
)
SLICED_JOBS = [
    "best_checkpoints",
    "best_f1_threshold",
    "compare_runs_paired",
    "early_stop",
    "follow_up_transitions",
    "label_vocabulary",
    "model_evaluation_report",
    "performance_by_finding",
    "roc_points",
    "subgroup_performance",
]


def check(spark, job_name: str, archive: str) -> None:
    query = JOBS[job_name]
    assert_same_rows(
        query(spark, archive), run_sql(plans.sql_definition(query), archive)
    )


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_query_matches_sql_definition(spark, archive, name):
    check(spark, name, archive)


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_query_matches_sql_definition_on_empty_tables(spark, tmp_path, name):
    check(spark, name, write_archive(tmp_path))
