"""Model weights and optimiser state stored as a table, with one row per parameter block.

Each task reads the stored blocks along with its stored shard of examples and emits updated blocks.
The only shuffle sends all updates for a block to one task, which averages them incrementally.
Averaging is therefore distributed, its memory use is independent of the number of workers, and no
weights need to pass through the driver. Updates are losslessly compressed for the shuffle.

Averaging over more workers reduces variance but doesn't increase the step size. With block momentum
(Chen and Huo, 2016), the averaging task therefore extrapolates from the previous mean through the
new one.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake.kernels.descent import (
    AdamState,
    unflatten_parameters,
    flatten_parameters,
)
from radiolake.kernels.network import Layer
from radiolake.session import get_target_parallelism
from radiolake.sources.locations import Location
from radiolake.sources.models import MAX_MODEL_BYTES
from radiolake.sources.tables import read_parquet, write_parquet

BLOCK_PARAMETERS = 2**17
# Training metrics reported with each update: example count, summed loss and correct predictions.
TOTAL_COLUMNS = ("examples", "loss", "correct")
_AVERAGE_SCHEMA = (
    "block int, steps double, weights binary, moments binary, "
    "examples double, loss double, correct double"
)
UPDATE_SCHEMA = f"{_AVERAGE_SCHEMA}, shard int"

_FLOAT_DTYPE = np.dtype("<f4")
# Length in bytes of the header that stores a compressed payload's uncompressed size.
_SIZE_BYTES = 4
# With block momentum, the column that holds the workers' mean weights before extrapolation.
_MEAN = "mean"

ShardFunction = Callable[
    [int, list[Layer], AdamState | None, Iterator[pa.RecordBatch]],
    Iterable[pa.RecordBatch],
]


class ParameterState(NamedTuple):
    """A stored table of parameter ``blocks``, and the layers with shape-only trainable weights."""

    outline: Sequence[Layer]
    blocks: DataFrame


def strip_weights(layers: Sequence[Layer]) -> list[Layer]:
    """Return the layers with trainable weights replaced by zero-byte arrays of the same shape."""

    def strip_layer(layer: Layer) -> Layer:
        weights, bias = (
            np.empty(array.shape, []) for array in (layer.weights, layer.bias)
        )
        return layer._replace(weights=weights, bias=bias)

    return [strip_layer(layer) if layer.learns else layer for layer in layers]


def store_initial_parameters(
    layers: Sequence[Layer], folder: Location
) -> ParameterState:
    """Write the layers' weights and a zero-initialised optimiser state to a new folder."""
    vector = flatten_parameters(layers)
    if vector.nbytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"weights of {vector.nbytes} bytes are too large to give to every worker"
        )
    blocks = enumerate(_split_into_blocks(np.pad(vector[None], [(0, 2), (0, 0)])))
    rows = pa.Table.from_batches(
        _block_row(number, 0, block[0], block[1:]) for number, block in blocks
    )
    return _write_parameters(
        strip_weights(layers), folder.spark.createDataFrame(rows), folder
    )


def collect_layers(parameters: ParameterState) -> list[Layer]:
    """Collect the current weights to the driver and rebuild the layers."""
    rows = parameters.blocks.select("block", "weights").toArrow().sort_by("block")
    return unflatten_parameters(
        parameters.outline, np.concatenate(list(map(_decode_block, rows["weights"])))
    )


def to_update_blocks(
    state: np.ndarray, steps: float, **others
) -> Iterator[pa.RecordBatch]:
    """Yield one compressed update per block, with ``others`` as extra columns.

    ``state`` holds the weights in its first row and the two Adam moments in the next two.
    """
    for number, block in enumerate(_split_into_blocks(state)):
        yield _row(number, steps, _compress(block[0]), _compress(block[1:]), **others)


def map_shards(
    rows: DataFrame,
    shards: int,
    order: Sequence[str],
    parameters: ParameterState,
    function: ShardFunction,
    returns: str,
    with_moments: bool = False,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run ``function(shard, layers, moments, batches)`` in one task per non-empty ``shard``.

    Shards are numbered from 0, and their rows arrive sorted by ``order``. There is no shuffle, so
    ``rows`` should be stored partitioned by shard. ``prepare`` is a row-wise transformation applied
    first, in the same task; it must pass other columns and rows of nulls through.
    """
    blocks = parameters.blocks.select(
        "block", "steps", "weights", *["moments"] * with_moments
    )
    layer_specs = parameters.outline
    block_columns = blocks.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_batches = []
        for batch in batches:
            num_blocks = len(batch) - batch["block"].null_count
            block_batches.append(batch[:num_blocks])
            if num_blocks < len(batch):
                state = _assemble_layers(
                    layer_specs, pa.Table.from_batches(block_batches)
                )
                block_batches.clear()
                remaining = chain([batch[num_blocks:]], batches)
                data_batches = (
                    data_batch.drop_columns(block_columns) for data_batch in remaining
                )
                yield from function(
                    batch["shard"][num_blocks].as_py(), *state, data_batches
                )

    combined = blocks.unionByName(rows, allowMissingColumns=True)
    shard = F.col("shard")
    shard_dfs = (
        combined.filter(F.isnull(shard) | (shard == n)).coalesce(1)
        for n in range(shards)
    )
    # Spark collapses a union of single-partition inputs into one partition; an empty scan stops it.
    partitioned = reduce(
        lambda left, right: left.union(right), shard_dfs, combined.filter(shard < 0)
    )
    blocks_first = partitioned.sortWithinPartitions(F.asc_nulls_last("block"), *order)
    return (prepare(blocks_first) if prepare else blocks_first).mapInArrow(
        process_partition, returns
    )


def average_updates(
    updates: DataFrame, layer_specs: Sequence[Layer], folder: Location
) -> ParameterState:
    """Store each block's mean update, weighted by example count, with summed ``TOTAL_COLUMNS``."""
    averaged = _partition_by_block(updates, layer_specs).mapInArrow(
        _average_blocks, _AVERAGE_SCHEMA
    )
    return _write_parameters(layer_specs, averaged, folder)


def apply_momentum_update(
    state: ParameterState, updates: DataFrame, momentum: float, folder: Location
) -> ParameterState:
    """Average a round's updates and store ``mean + momentum * (mean - previous_mean)``.

    This is Nesterov momentum with the round's mean change as the gradient. The previous mean is
    stored alongside the weights, so checkpoints include it. It is sent to the averaging tasks but
    not to the training workers.
    """
    if not momentum:
        return average_updates(updates, state.outline, folder)
    previous_mean = F.col(_MEAN if _MEAN in state.blocks.columns else "weights").alias(
        "weights"
    )
    versions = updates.unionByName(
        state.blocks.select("block", previous_mean), allowMissingColumns=True
    )
    process_partition = partial(_apply_block_momentum, momentum)
    schema = f"{_AVERAGE_SCHEMA}, {_MEAN} binary"
    updated = _partition_by_block(versions, state.outline).mapInArrow(
        process_partition, schema
    )
    return _write_parameters(state.outline, updated, folder)


def _partition_by_block(versions: DataFrame, layer_specs: Sequence[Layer]) -> DataFrame:
    """Repartition by block, sorting each block's versions by shard with the null shard first."""
    num_parameters = sum(
        layer.weights.size + layer.bias.size for layer in layer_specs if layer.learns
    )
    num_partitions = min(
        math.ceil(num_parameters / BLOCK_PARAMETERS),
        get_target_parallelism(versions.sparkSession),
    )
    return versions.repartitionById(num_partitions, "block").sortWithinPartitions(
        "block", "shard"
    )


def _write_parameters(
    layer_specs: Sequence[Layer], blocks: DataFrame, folder: Location
) -> ParameterState:
    write_parquet(blocks, folder)
    return ParameterState(layer_specs, read_parquet(folder, blocks.schema))


def _assemble_layers(
    layer_specs: Sequence[Layer], blocks: pa.Table
) -> tuple[list[Layer], AdamState | None]:
    layers = unflatten_parameters(
        layer_specs, np.concatenate(list(map(_decode_block, blocks["weights"])))
    )
    if "moments" not in blocks.column_names:
        return layers, None
    moments = np.hstack(
        [_decode_block(block).reshape(2, -1) for block in blocks["moments"]]
    )
    return layers, AdamState(moments, blocks["steps"][0].as_py())


def _average_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, updates in _group_by_block(batches):
        *means, totals = _weighted_mean(updates)
        yield _block_row(block.as_py(), *means, **totals)


def _apply_block_momentum(
    momentum: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, versions in _group_by_block(batches):
        _, _, previous_mean, *_ = next(versions)
        steps, mean, moments, totals = _weighted_mean(versions)
        extrapolated = mean + momentum * (mean - _decode_block(previous_mean))
        mean_bytes = mean.astype(_FLOAT_DTYPE).tobytes()
        yield _block_row(
            block.as_py(), steps, extrapolated, moments, **totals, **{_MEAN: mean_bytes}
        )


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, Iterator[tuple]]]:
    return groupby(
        chain.from_iterable(zip(*batch.columns) for batch in batches), itemgetter(0)
    )


def _weighted_mean(
    updates: Iterator[tuple],
) -> tuple[float, np.ndarray, np.ndarray, dict[str, float]]:
    """Return a block's weighted mean steps, weights and moments, and summed ``TOTAL_COLUMNS``."""
    totals, means = np.zeros(len(TOTAL_COLUMNS)), [0.0, 0.0, 0.0]
    for _, steps, weights, moments, *metrics, _ in updates:
        totals += [value.as_py() for value in metrics]
        example_fraction = metrics[0].as_py() / float(totals[0])
        values = steps.as_py(), _decompress(weights), _decompress(moments)
        means = [
            mean + (value - mean) * example_fraction
            for mean, value in zip(means, values)
        ]
    return *means, dict(zip(TOTAL_COLUMNS, totals))


def _split_into_blocks(state: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(state, range(BLOCK_PARAMETERS, state.shape[1], BLOCK_PARAMETERS))


def _block_row(
    number: int, steps: float, weights: np.ndarray, moments: np.ndarray, **others
) -> pa.RecordBatch:
    weights, moments = (
        array.astype(_FLOAT_DTYPE, copy=False).tobytes() for array in (weights, moments)
    )
    return _row(number, steps, weights, moments, **others)


def _row(
    number: int, steps: float, weights: bytes, moments: bytes, **others
) -> pa.RecordBatch:
    row = {
        "block": np.int32(number),
        "steps": float(steps),
        "weights": weights,
        "moments": moments,
    }
    return pa.record_batch({name: [value] for name, value in (row | others).items()})


def _decode_block(block: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(block.as_buffer(), _FLOAT_DTYPE)


def _compress(values: np.ndarray) -> bytes:
    """Compress floats with zstd, splitting them into byte planes so the exponents compress well."""
    planes = (
        np.ascontiguousarray(values, _FLOAT_DTYPE)
        .view(np.uint8)
        .reshape(-1, _FLOAT_DTYPE.itemsize)
        .T
    )
    return planes.size.to_bytes(_SIZE_BYTES) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def _decompress(update: pa.BinaryScalar) -> np.ndarray:
    payload = update.as_buffer()
    decompressed = pa.decompress(
        payload[_SIZE_BYTES:], int.from_bytes(payload[:_SIZE_BYTES]), "zstd"
    )
    planes = np.frombuffer(decompressed, np.uint8).reshape(_FLOAT_DTYPE.itemsize, -1)
    return np.stack(planes, axis=1).view(_FLOAT_DTYPE).ravel()
