"""Streaming jobs that monitor the predictions and epoch logs of training runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake.functions.dates import to_utc_date
from radiolake.functions.metrics import is_valid_prediction
from radiolake.operators.decisions import CONFUSION_COLUMNS, confusion_cells
from radiolake.operators.history import RUN_KEY, early_stop
from radiolake.protocol import EARLY_STOPPING_PATIENCE, VALIDATION_THRESHOLD
from radiolake.sources.incremental import SumTable, UpsertTable, commit_together
from radiolake.sources.tables import cached
from radiolake.streaming.feeds import StreamRun
from radiolake.streaming.state import select_inserts, build_changelog


def confusion_stream(
    predictions: DataFrame, run: StreamRun, threshold: float = VALIDATION_THRESHOLD
) -> DataFrame:
    """Maintain ``daily_counts`` and return the confusion matrix and mean score per run and UTC day."""
    settings = {"threshold": threshold}
    daily_counts = SumTable(
        run.output / "daily_counts", [*RUN_KEY, "day"], settings=settings
    )
    agg_exprs = [
        *confusion_cells(threshold),
        F.count("*").alias("n"),
        F.sum("score").alias("score_sum"),
    ]
    valid_predictions = predictions.filter(is_valid_prediction()).withColumn(
        "day", to_utc_date("scored_at")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        daily_counts.commit(batch.groupBy(*RUN_KEY, "day").agg(*agg_exprs), batch_id)

    run.consume(valid_predictions, process_batch)
    mean_score = (F.col("score_sum") / F.col("n")).alias("mean_score")
    return daily_counts.read().select(*RUN_KEY, "day", *CONFUSION_COLUMNS, mean_score)


def early_stop_stream(
    logs: DataFrame, run: StreamRun, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Maintain each run's best epoch and early stopping epoch, if any, in ``run_states``.

    A late or relogged epoch can change or invalidate the stopping epoch, so the current
    ``entries`` are retained and used to recompute every run affected by a micro-batch.
    """
    entries = UpsertTable(
        run.output / "entries", [*RUN_KEY, "epoch"], ["logged_at"], sorted_by="run_id"
    )
    run_states = UpsertTable(
        run.output / "run_states", RUN_KEY, ["batch"], settings={"patience": patience}
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # All downstream windows and aggregations are keyed by run, so they reuse this one shuffle.
        with cached(
            batch.filter(F.col("sign") >= 0).repartition(*RUN_KEY)
        ) as current_logs:
            updates = early_stop(current_logs, patience).withColumn(
                "batch", F.lit(batch_id).cast("long")
            )
            commit_together(
                batch_id, {entries: select_inserts(current_logs), run_states: updates}
            )

    losses = logs.select(*RUN_KEY, "epoch", "logged_at", "val_loss")
    run.consume(
        build_changelog(losses, RUN_KEY, ["logged_at"], within=["epoch"]), process_batch
    )
    return run_states.read().select(
        *RUN_KEY, "stop_epoch", "best_epoch", "best_val_loss"
    )
