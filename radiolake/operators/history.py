"""Learning curves, checkpoints and early stopping over the epoch logs of many runs.

An epoch *improves* if its ``val_loss`` is finite and below every earlier finite loss in its run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake.functions.metrics import is_finite
from radiolake.operators.ordering import (
    RunningAggregate,
    with_running_aggregates,
    latest_per_key,
    running_count,
    running_min,
    slice_large_groups,
)
from radiolake.protocol import EARLY_STOPPING_PATIENCE

RUN_KEY = ("run_id",)
# Maps each learning curve name to its source column in the logs.
SERIES = {
    "train_loss": "loss",
    "val_loss": "val_loss",
    "train_acc": "binary_accuracy",
    "val_acc": "val_binary_accuracy",
}


def latest_epoch_entries(logs: DataFrame) -> DataFrame:
    """Keep the latest entry per run and epoch, since a restarted run logs duplicate epochs."""
    return latest_per_key(logs, [*RUN_KEY, "epoch"], ["logged_at"])


def history_series(logs: DataFrame) -> DataFrame:
    """Unpivot to one ``(metric, value)`` row per epoch and curve; non-finite values become null."""
    values = [
        F.when(is_finite(column), F.col(column)).alias(name)
        for name, column in SERIES.items()
    ]
    entries = latest_epoch_entries(logs).select(*RUN_KEY, "epoch", *values)
    return entries.unpivot([*RUN_KEY, "epoch"], list(SERIES), "metric", "value")


def best_checkpoints(logs: DataFrame) -> DataFrame:
    """Return improving epochs numbered by ``checkpoint_no``; ``is_best`` flags each run's last."""
    slices = slice_large_groups(logs, RUN_KEY, "epoch")
    epochs = with_running_aggregates(
        latest_epoch_entries(logs), RUN_KEY, ["epoch"], slices, best=_running_best()
    )
    is_improvement = F.col("best.epoch") == F.col("epoch")
    checkpoints = epochs.filter(is_improvement).select(*RUN_KEY, "epoch", "val_loss")
    numbered = with_running_aggregates(
        checkpoints, RUN_KEY, ["epoch"], slices, number=running_count()
    )
    return numbered.select(
        *checkpoints.columns,
        F.col("number").cast("int").alias("checkpoint_no"),
        (F.col("number") == F.col("number_total")).alias("is_best"),
    )


def early_stop(logs: DataFrame, patience: int = EARLY_STOPPING_PATIENCE) -> DataFrame:
    """Find each run's stop and best epochs, allowing ``patience`` non-improving logged epochs."""
    slices = slice_large_groups(logs, RUN_KEY, "epoch")
    entries = latest_epoch_entries(logs)
    if slices is not None:
        # Input already partitioned by run would keep all slices of a long run in one task.
        entries = entries.repartition(*RUN_KEY, "epoch")
    epochs = with_running_aggregates(
        entries, RUN_KEY, ["epoch"], slices, place=running_count()
    )
    epochs = with_running_aggregates(
        epochs, RUN_KEY, ["epoch"], slices, best=_running_best("place")
    )
    epochs_since_best = F.col("place") - F.zeroifnull("best.place")
    runs = epochs.groupBy(*RUN_KEY).agg(
        F.min(
            F.when(epochs_since_best >= patience, F.struct("epoch", "place", "best"))
        ).alias("stop"),
        F.min("best").alias("overall"),
        F.count("*").alias("logged"),
    )
    best = F.when(F.col("stop").isNull(), F.col("overall")).otherwise(
        F.col("stop.best")
    )
    return runs.select(
        *RUN_KEY,
        F.col("stop.epoch").alias("stop_epoch"),
        best["epoch"].alias("best_epoch"),
        best["val_loss"].alias("best_val_loss"),
        F.zeroifnull(F.col("logged") - F.col("stop.place"))
        .cast("int")
        .alias("epochs_after_stop"),
    )


def _running_best(*extra_columns: str) -> RunningAggregate:
    """Return a running aggregate of the lowest finite loss and the first epoch to reach it."""
    return running_min(
        F.when(is_finite("val_loss"), F.struct("val_loss", "epoch", *extra_columns))
    )
