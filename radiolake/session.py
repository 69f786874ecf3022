"""Spark session setup and helpers for parallelism and concurrent jobs."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs in a named scheduler pool share the cluster with the rest, which still run in FIFO order.
    "spark.scheduler.mode": "FAIR",
    # Keep streaming state on disk, and checkpoint only the changes from each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "radiolake",
    master: str | None = None,
    config: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_DEFAULTS | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a shuffle stage needs to fully use the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def concurrent_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits ``action(*args)`` to a thread pool; await all jobs on exit."""
    with ThreadPoolExecutor() as pool:

        def submit(action: Callable, *args) -> Future:
            return pool.submit(inheritable_thread_target(spark)(action), *args)

        yield submit
