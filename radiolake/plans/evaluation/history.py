"""Training history queries over the epoch logs."""

from pyspark.sql import DataFrame, SparkSession

from radiolake.operators import history
from radiolake.protocol import EARLY_STOPPING_PATIENCE
from radiolake.sources.archive import Archive


def history_series(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each run's training and validation loss and accuracy by epoch, for plotting."""
    return history.history_series(Archive(spark, archive_dir).read("epoch_logs"))


def best_checkpoints(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the epochs where each run's validation loss hit a new minimum, and the best one."""
    return history.best_checkpoints(Archive(spark, archive_dir).read("epoch_logs"))


def early_stop(
    spark: SparkSession, archive_dir: str, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Simulate early stopping and return each run's stop epoch, best epoch and epochs saved."""
    return history.early_stop(Archive(spark, archive_dir).read("epoch_logs"), patience)
