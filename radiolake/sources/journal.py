"""Persistent epoch history and checkpoints for a training run."""

import uuid
from dataclasses import replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from radiolake.sources.locations import Location
from radiolake.sources.models import (
    Model,
    has_model,
    load_model,
    to_parquet_bytes,
    save_model,
)
from radiolake.sources.tables import write_parquet


class Epoch(NamedTuple):
    """Metrics for one epoch. Field names match the columns of the archive's epoch logs."""

    epoch: int
    loss: float
    binary_accuracy: float
    val_loss: float
    val_binary_accuracy: float


class Checkpoint(NamedTuple):
    """The model, metrics and optimiser ``state`` needed to resume a run after an epoch."""

    model: Model
    metrics: Epoch
    state: DataFrame


class TrainingJournal:
    """Stores a run's ``history`` (one Parquet file per epoch) and ``checkpoints`` in a folder.

    ``identity`` identifies the run's data and settings, which prevents a different run from
    resuming from these checkpoints.
    """

    def __init__(self, folder: Location, identity: str):
        self._history = folder / "history"
        self._checkpoints = folder / "checkpoints"
        self._identity = identity

    def has_logged(self, epoch: int) -> bool:
        return (self._history / f"epoch-{epoch:04d}.parquet").exists()

    def log(self, metrics: Epoch) -> None:
        """Append an epoch to the history, skipping it if an earlier attempt already logged it."""
        if not self.has_logged(metrics.epoch):
            content = to_parquet_bytes(pa.Table.from_pylist([metrics._asdict()]))
            self._history.add_file(f"epoch-{metrics.epoch:04d}.parquet", content)

    def save_checkpoint(self, checkpoint: Checkpoint) -> None:
        """Write the optimiser state, then the model, which marks the checkpoint as complete."""
        model, metrics, state = checkpoint
        folder = (
            self._checkpoints / f"epoch-{metrics.epoch:04d}-loss-{metrics.val_loss:.4f}"
        )
        state_name = f"state-{uuid.uuid4().hex}"
        write_parquet(state, folder / state_name)
        notes = {
            "identity": self._identity,
            "metrics": metrics._asdict(),
            "state": state_name,
        }
        save_model(replace(model, notes=notes), folder)

    def latest_checkpoint(self) -> Checkpoint | None:
        """Load the latest complete checkpoint, if any. The latest is also the best."""
        for name in reversed(self._checkpoints.names()):
            if has_model(folder := self._checkpoints / name):
                model = load_model(folder)
                if model.notes["identity"] != self._identity:
                    raise ValueError(
                        f"{self._checkpoints.path} belongs to a run with other data or settings"
                    )
                state = folder.spark.read.parquet((folder / model.notes["state"]).path)
                return Checkpoint(model, Epoch(**model.notes["metrics"]), state)
        return None
