"""Data-parallel training of a network's final layers, with checkpointing and early stopping.

Each epoch randomly repartitions the examples into fixed-size shards and processes them in rounds
of one shard per worker. Within a round, the workers start from the same weights and moments and
take mini-batch Adam steps, and the results are averaged (Stich, 2019). More examples mean more
rounds, so the number of sequential steps grows with the data while task size stays bounded.
Sharding, batch order and dropout are determined by the settings alone, so task retries, resumed
runs and different cluster sizes all produce the same model, up to floating-point rounding.

Weights and moments stay on the cluster in a persisted ``parameters`` table that is replaced after
each round. The driver collects a few metrics per round, and the weights only for checkpoints.
While the workers train, the rest of the cluster shards the next epoch's examples. Training
examples are written partitioned by round and shard, and validation examples are written once,
partitioned by shard, for the workers to read.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake import protocol
from radiolake.functions.draws import seeded_hash
from radiolake.kernels.descent import AdamState, train_on_batches
from radiolake.kernels.network import Layer, forward
from radiolake.operators import parameters
from radiolake.operators.arrow import to_matrix, sum_over_batches
from radiolake.operators.decisions import loss_and_accuracy
from radiolake.operators.parameters import ParameterState
from radiolake.session import concurrent_jobs
from radiolake.sources.journal import Checkpoint, Epoch, TrainingJournal
from radiolake.sources.locations import Location, scratch_folder
from radiolake.sources.models import Model, compute_model_checksum
from radiolake.sources.tables import read_parquet, write_parquet

# Minimum mini-batches per worker. With fewer, transferring the weights would dominate the run time.
MIN_STEPS_PER_WORKER = 16
# The default learning rate scales linearly up to this many workers, then with the square root.
LINEAR_RATE_WORKERS = 32
# Above this many workers, the default block momentum rises from 0 towards MAX_BLOCK_MOMENTUM.
PLAIN_AVERAGE_WORKERS = 8
MAX_BLOCK_MOMENTUM = 0.9
# Each task writes one file per shard. Repartition first if files would have fewer rows than this.
MIN_EXAMPLES_PER_FILE = 64

_SCORE_SCHEMA = "label int, score double"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for the head architecture, the optimiser and the training schedule.

    Up to ``workers`` tasks each take about ``steps_per_round`` steps between parameter averaging.
    Increasing either reduces the rounds per epoch. More workers also mean fewer sequential steps,
    so unless ``learning_rate`` is set, it scales with the number of active workers (Goyal et al.,
    2017). So does ``block_momentum``, the fraction of a round's update carried into the next.
    """

    hidden_units: Sequence[int] = protocol.HIDDEN_UNITS
    dropout: float = protocol.DROPOUT
    learning_rate: float | None = None
    batch_size: int = protocol.TRAINING_BATCH_SIZE
    epochs: int = protocol.MAX_EPOCHS
    patience: int = protocol.EARLY_STOPPING_PATIENCE
    seed: int = protocol.DEFAULT_SEED
    workers: int = 8
    steps_per_round: int = 128
    block_momentum: float | None = None

    def __post_init__(self) -> None:
        if not 0 <= (self.block_momentum or 0) < 1:
            raise ValueError("block_momentum must be at least 0 and under 1")

    def workers_for(self, size: int) -> int:
        """Return the number of workers to use for ``size`` examples."""
        return max(
            1, min(self.workers, size // (MIN_STEPS_PER_WORKER * self.batch_size))
        )

    def rate_for(self, workers: int) -> float:
        """Return the learning rate for the given number of workers."""
        if self.learning_rate is not None:
            return self.learning_rate
        return protocol.LEARNING_RATE * min(
            workers, math.sqrt(LINEAR_RATE_WORKERS * workers)
        )

    def momentum_for(self, workers: int) -> float:
        """Return the block momentum for the given number of workers.

        The default scales the effective step size with the square root of the worker count.
        """
        if self.block_momentum is not None:
            return self.block_momentum
        return min(
            max(1 - math.sqrt(PLAIN_AVERAGE_WORKERS / workers), 0.0), MAX_BLOCK_MOMENTUM
        )

    def last_epoch(self, best_epoch: int) -> int:
        """Return the epoch at which training stops if none improves on ``best_epoch``."""
        return min(self.epochs, best_epoch + self.patience)


class Examples(NamedTuple):
    """Training and validation data with the columns ``image_id``, ``label`` and ``features``.

    ``features`` is a flattened array of ``shape``. ``for_epoch`` returns the ``size`` rows of
    ``training``, augmented for the given epoch. ``identity`` is a fingerprint that changes with the
    membership, labels or content of either split.

    If ``in_worker`` is set, ``for_epoch`` may return a more compact representation than features.
    Rows are sharded in that form, and ``in_worker(epoch, rows)`` adds the features on the workers.
    """

    training: DataFrame
    for_epoch: Callable[[int], DataFrame]
    validation: DataFrame
    shape: tuple[int, ...]
    size: int
    identity: str
    in_worker: Callable[[int, DataFrame], DataFrame] | None = None


def fit_classifier(
    base_model: Model,
    num_unfrozen: int,
    examples: Examples,
    folder: Location,
    settings: TrainingSettings,
) -> tuple[Model, Epoch]:
    """Train a new dense head and fine-tune the last ``num_unfrozen`` layers of ``base_model``.

    ``examples`` holds the output of the frozen layers. If ``folder`` has checkpoints from the same
    run, training resumes from the latest. Returns the model and metrics reloaded from the best
    checkpoint.
    """
    # Exclude epochs and patience from the fingerprint so that a finished run can be extended.
    hyperparams = replace(
        settings, epochs=0, patience=0, hidden_units=tuple(settings.hidden_units)
    )
    fingerprint = f"{examples.identity} {examples.shape} {compute_model_checksum(base_model.layers, base_model.graph)} {hyperparams}"
    journal = TrainingJournal(folder, fingerprint)
    frozen = list(base_model.layers[: len(base_model.layers) - num_unfrozen])

    with (
        scratch_folder(folder.spark, "epochs") as scratch_dir,
        _epoch_trainer(examples, settings, scratch_dir) as train,
        concurrent_jobs(folder.spark) as submit,
    ):
        workers = settings.workers_for(examples.size)
        val_df = _write_by_shard(
            examples.validation, workers, scratch_dir / "validation"
        )
        if not examples.size or val_df.isEmpty():
            raise ValueError(
                "training needs at least one training and one validation image"
            )
        if checkpoint := journal.latest_checkpoint():
            model, best, blocks = checkpoint
            state = ParameterState(
                parameters.strip_weights(model.layers[len(frozen) :]), blocks
            )
            journal.log(best)
            _log.info("resuming from the checkpoint of epoch %d", best.epoch)
            if journal.has_logged(settings.last_epoch(best.epoch)):
                return model, best
        else:
            layers = _with_new_head(
                base_model.layers[len(frozen) :], examples, settings
            )
            state = parameters.store_initial_parameters(
                layers, scratch_dir / "untrained"
            )
            best = Epoch(0, math.nan, math.nan, math.inf, math.nan)

        epoch, future = best.epoch, None
        while epoch < (last_epoch := settings.last_epoch(best.epoch)):
            epoch += 1
            state, *train_metrics = (
                future.result() if future else train(state, epoch, last_epoch)
            )
            # If the next epoch is certain to run, overlap it with validation and checkpointing.
            future = (
                submit(train, state, epoch + 1, last_epoch)
                if epoch < last_epoch
                else None
            )
            metrics = Epoch(
                epoch,
                *train_metrics,
                *_validate(val_df, examples.shape, state, workers),
            )
            if metrics.val_loss < best.val_loss:
                model = replace(
                    base_model, layers=[*frozen, *parameters.collect_layers(state)]
                )
                journal.save_checkpoint(Checkpoint(model, metrics, state.blocks))
                best = metrics
            journal.log(metrics)
            _log.info(
                "epoch %d: loss %.4f, accuracy %.3f; in validation %.4f, %.3f", *metrics
            )
    if not best.epoch:
        raise ValueError("no epoch reached a finite validation loss")
    best_checkpoint = journal.latest_checkpoint()
    return best_checkpoint.model, best_checkpoint.metrics


def deal_rounds(
    examples: DataFrame,
    size: int,
    epoch: int,
    settings: TrainingSettings,
    folder: Location,
) -> list[DataFrame]:
    """Write an epoch's ``size`` examples to a new ``folder``, partitioned by round and shard.

    Returns one DataFrame per round, with the random sort key in ``draw``.
    """
    workers = settings.workers_for(size)
    num_rounds = math.ceil(
        size / (workers * settings.steps_per_round * settings.batch_size)
    )
    shard_hash = seeded_hash(settings.seed, f"shards:{epoch}", "image_id")
    if "features" in examples.columns:
        examples = examples.select("image_id", "label", "features")
    sharded_df = examples.withColumns(
        {"draw": shard_hash, "shard": F.pmod(shard_hash, workers).cast("int")}
    )
    if num_rounds == 1:
        write_parquet(sharded_df, folder, ["shard"])
        return [read_parquet(folder, sharded_df.schema)]
    round_hash = seeded_hash(settings.seed, f"rounds:{epoch}", "image_id")
    rounds_df = sharded_df.withColumn("round", F.pmod(round_hash, num_rounds))
    if (
        size
        < MIN_EXAMPLES_PER_FILE * examples.rdd.getNumPartitions() * num_rounds * workers
    ):
        rounds_df = rounds_df.repartition("round", "shard")
    write_parquet(rounds_df, folder, ["round", "shard"])
    partition_dirs = (name for name in folder.names() if name.startswith("round="))
    return [read_parquet(folder / name, sharded_df.schema) for name in partition_dirs]


def train_epoch(
    rounds: Sequence[DataFrame],
    shape: tuple[int, ...],
    size: int,
    state: ParameterState,
    epoch: int,
    settings: TrainingSettings,
    folder: Location,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[ParameterState, float, float]:
    """Train one epoch on ``deal_rounds`` output and return the new state, mean loss and accuracy.

    The final state is written to the new ``folder``, and all intermediate output is deleted.
    If the rows were sharded without features, ``prepare`` adds them in the worker tasks.
    """
    totals = np.zeros(len(parameters.TOTAL_COLUMNS))
    workers = settings.workers_for(size)
    with ExitStack() as temp_dirs:
        for round_num, rows in enumerate(rounds, start=1):
            # Delete the previous round's state as soon as this round's has been written.
            with temp_dirs.pop_all():
                output_dir = folder
                if round_num < len(rounds):
                    output_dir = temp_dirs.enter_context(
                        scratch_folder(folder.spark, "state")
                    )
                round_key = [epoch, round_num]
                updates_df = _fit_shards(
                    rows, shape, state, round_key, workers, settings, prepare
                )
                state = parameters.apply_momentum_update(
                    state, updates_df, settings.momentum_for(workers), output_dir
                )
            totals += state.blocks.select(*parameters.TOTAL_COLUMNS).first()
    num_examples, total_loss, num_correct = totals.tolist()
    return state, total_loss / num_examples, num_correct / num_examples


@contextmanager
def _epoch_trainer(
    examples: Examples, settings: TrainingSettings, states: Location
) -> Iterator[
    Callable[[ParameterState, int, int], tuple[ParameterState, float, float]]
]:
    """Yield a function that trains one epoch while sharding the next, if any, in the background.

    An epoch's shards are deleted when it finishes, so at most two epochs are stored at a time.
    """
    spark = states.spark
    shape = examples.shape
    size = examples.size

    def write_shards(epoch: int, folder: Location) -> list[DataFrame]:
        # Use a separate scheduler pool so that this large job doesn't block the training rounds.
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", "examples")
        return deal_rounds(examples.for_epoch(epoch), size, epoch, settings, folder)

    with ExitStack() as cleanup_stack, concurrent_jobs(spark) as submit:

        @cache
        def prefetch_shards(epoch: int) -> tuple[ExitStack, Future]:
            epoch_stack = cleanup_stack.enter_context(ExitStack())
            return epoch_stack, submit(
                write_shards,
                epoch,
                epoch_stack.enter_context(scratch_folder(spark, "rounds")),
            )

        def train(
            state: ParameterState, epoch: int, last_epoch: int
        ) -> tuple[ParameterState, float, float]:
            epoch_stack, rounds_future = prefetch_shards(epoch)
            with epoch_stack:
                rounds = rounds_future.result()
                output_dir = states / f"epoch-{epoch}"
                if epoch < last_epoch:
                    prefetch_shards(epoch + 1)
                prepare = examples.in_worker and partial(examples.in_worker, epoch)
                return train_epoch(
                    rounds, shape, size, state, epoch, settings, output_dir, prepare
                )

        yield train


def _fit_shards(
    rows: DataFrame,
    shape: tuple[int, ...],
    state: ParameterState,
    round_key: list[int],
    workers: int,
    settings: TrainingSettings,
    prepare: Callable[[DataFrame], DataFrame] | None,
) -> DataFrame:
    """Train each worker on one shard of ``rows`` and return every worker's parameter blocks."""

    def fit_shard(
        shard: int,
        layers: list[Layer],
        moments: AdamState,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trained, steps, *metric_sums = train_on_batches(
            layers,
            moments,
            _iter_mini_batches(batches, shape, settings.batch_size),
            settings.rate_for(workers),
            settings.dropout,
            np.random.default_rng([settings.seed, *round_key, shard]),
        )
        totals = dict(zip(parameters.TOTAL_COLUMNS, map(float, metric_sums)))
        return parameters.to_update_blocks(
            trained, steps, **totals, shard=np.int32(shard)
        )

    sort_cols = ["draw", "image_id"]
    schema = parameters.UPDATE_SCHEMA
    return parameters.map_shards(
        rows,
        workers,
        sort_cols,
        state,
        fit_shard,
        schema,
        with_moments=True,
        prepare=prepare,
    )


def _with_new_head(
    unfrozen_layers: Sequence[Layer], examples: Examples, settings: TrainingSettings
) -> list[Layer]:
    """Return ``unfrozen_layers`` plus a fitted normalisation and a Glorot-initialised head."""
    layers = [*unfrozen_layers, Layer("flatten", "head", "flatten")]
    shape = examples.shape
    feature_layers = tuple(layers)
    input_dim = forward(feature_layers, np.zeros((1, *shape))).size

    def accumulate_moments(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        values = forward(
            feature_layers, to_matrix(batch[0]).reshape(-1, *shape)
        ).astype(np.float64)
        acc += values.sum(axis=0), np.square(values).sum(axis=0)

    features_df = examples.training.select("features")
    mean, mean_sq = (
        sum_over_batches(features_df, accumulate_moments, (2, input_dim))
        / examples.size
    )
    std = math.sqrt(max(np.mean(mean_sq - mean**2), 0.0)) or 1.0
    scale = np.full((1, input_dim), 1 / std, np.float32)
    shift = np.float32(-mean / std)
    layers.append(Layer("normalize", "head", "normalize", weights=scale, bias=shift))

    rng = np.random.default_rng(settings.seed)
    for layer_num, units in enumerate([*settings.hidden_units, 1], start=1):
        is_hidden = layer_num <= len(settings.hidden_units)
        limit = math.sqrt(6 / (input_dim + units))
        weights = rng.uniform(-limit, limit, (input_dim, units)).astype(np.float32)
        if is_hidden:
            layers.append(Layer(f"dropout_{layer_num}", "head", "dropout"))
        activation = "relu" if is_hidden else "sigmoid"
        bias = np.zeros(units, np.float32)
        layers.append(
            Layer(f"dense_{layer_num}", "head", "dense", 0, activation, weights, bias)
        )
        input_dim = units
    return layers


def _write_by_shard(examples: DataFrame, workers: int, folder: Location) -> DataFrame:
    shard = F.pmod(F.xxhash64("image_id"), workers).cast("int").alias("shard")
    sharded_df = examples.select(
        "image_id", F.col("label").cast("int"), "features", shard
    )
    write_parquet(sharded_df, folder, ["shard"])
    return read_parquet(folder, sharded_df.schema)


def _validate(
    rows: DataFrame, shape: tuple[int, ...], state: ParameterState, workers: int
) -> tuple[float, float]:
    """Return the validation loss and accuracy, or NaN for both if any score is NaN."""

    def score_shard(
        shard: int,
        layers: list[Layer],
        moments: None,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = to_matrix(batch["features"]).reshape(-1, *shape).astype(np.float64)
            yield pa.record_batch(
                {"label": batch["label"], "score": forward(layers, inputs)[:, 0]}
            )

    scores_df = parameters.map_shards(
        rows, workers, ["image_id"], state, score_shard, _SCORE_SCHEMA
    )
    (metrics,) = loss_and_accuracy(scores_df).collect()
    return (math.nan, math.nan) if metrics.skipped else (metrics.loss, metrics.accuracy)


def _iter_mini_batches(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, ...], batch_size: int
):
    row_iters = (
        zip(batch["label"].to_numpy(), to_matrix(batch["features"]))
        for batch in batches
    )
    for mini_batch in batched(chain.from_iterable(row_iters), batch_size):
        labels, features = zip(*mini_batch)
        yield np.reshape(features, (-1, *shape)), np.array(labels)
