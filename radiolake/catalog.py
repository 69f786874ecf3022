"""Registry of the batch queries and jobs that run on an archive, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from radiolake.plans.evaluation import curves, decisions, history
from radiolake.plans.inference import monitoring, scoring, screening
from radiolake.plans.ingest import exports, images, loose_files, runs
from radiolake.plans.metadata import cleaning, cohorts, distributions, report
from radiolake.plans.pixels import classifier, levels, pictures, preparation
from radiolake.plans.training import baseline, batches, networks, splits

_MODULES = (
    *(loose_files, runs, exports, images),
    *(cleaning, distributions, cohorts, report),
    *(preparation, levels, classifier, pictures),
    *(splits, batches, baseline, networks),
    *(scoring, screening, monitoring),
    *(curves, decisions, history),
)

# A job is any public function in these modules whose first parameters are (spark, archive_dir).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "archive_dir"]
}
