"""Forward pass of a sequential network on a (batch, height, width, channels) mini-batch."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from radiolake.protocol import MAX_PIXEL_VALUE, INPUT_CHANNELS

LAYER_KINDS = ("pool", "conv", "flatten", "normalize", "dropout", "dense")
ACTIVATIONS = ("none", "relu", "sigmoid")
# Images are processed in blocks to limit intermediate arrays to roughly this many elements.
_WORKING_VALUES = 2**18


class Layer(NamedTuple):
    """A network layer. ``weights`` has one row per input and one column per output.

    A ``normalize`` layer has a single row and applies a fixed scale and shift to each feature.
    """

    name: str
    section: str
    kind: str
    size: int = 0
    activation: str = "none"
    weights: np.ndarray | None = None
    bias: np.ndarray | None = None

    @property
    def learns(self) -> bool:
        return self.kind in ("conv", "dense")


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflowing on large inputs."""
    return np.exp(-np.logaddexp(0, -values))


def forward(layers: Sequence[Layer], values: np.ndarray) -> np.ndarray:
    """Run a forward pass in inference mode, with dropout disabled."""
    blocks = split_into_blocks(values, max_im2col_size(layers, values.shape))
    for index, block in enumerate(blocks):
        for layer in layers:
            block = apply_layer(layer, block)
        blocks[index] = block
    return np.concatenate(blocks)


def apply_layer(layer: Layer, values: np.ndarray) -> np.ndarray:
    """Apply one layer. Conv and dense layers use float32 for float32 input, otherwise float64."""
    if layer.kind == "pool":
        values = _max_pool(values, layer.size)
    elif layer.kind == "flatten":
        values = values.reshape(len(values), -1)
    elif layer.kind == "normalize":
        values = values * layer.weights + layer.bias
    elif layer.learns:
        dtype = np.float32 if values.dtype == np.float32 else np.float64
        patches = receptive_fields(layer, values.astype(dtype, copy=False))
        outputs = layer.weights.astype(dtype, copy=False).T @ patches
        outputs += layer.bias[:, None]
        values = outputs.T.reshape(*values.shape[:-1], -1)
    if layer.activation == "relu":
        return np.maximum(values, 0, out=values if layer.learns else None)
    return sigmoid(values) if layer.activation == "sigmoid" else values


def receptive_fields(layer: Layer, values: np.ndarray) -> np.ndarray:
    """Return the im2col matrix, with one column of layer inputs per output position."""
    if layer.kind == "dense":
        return values.T
    # Use a channels-first layout so that copies run along contiguous image rows.
    batch_size, height, width, channels = values.shape
    pad = layer.size // 2
    padded = np.zeros(
        (channels, batch_size, height + 2 * pad, width + 2 * pad), values.dtype
    )
    padded[..., pad : pad + height, pad : pad + width] = values.transpose(3, 0, 1, 2)
    windows = sliding_window_view(padded, (layer.size, layer.size), axis=(2, 3))
    return windows.transpose(4, 5, 0, 1, 2, 3).reshape(len(layer.weights), -1)


def forward_grey(layers: Sequence[Layer], images: np.ndarray) -> np.ndarray:
    """Run ``forward`` on greyscale images, avoiding the ``to_network_input`` copy if possible."""
    return forward(*optimize_for_grayscale(layers, images))


def optimize_for_grayscale(
    layers: Sequence[Layer], images: np.ndarray
) -> tuple[Sequence[Layer], np.ndarray]:
    """Return equivalent layers and inputs that are cheaper to evaluate on greyscale images.

    Max pooling only selects pixels and all channels are identical, so the images can stay
    single-channel and unscaled up to the first convolution. Its weights are summed over the
    channels and rescaled instead.
    """
    pools = list(
        takewhile(
            lambda layer: layer.kind == "pool" and layer.activation == "none", layers
        )
    )
    rest = list(layers[len(pools) :])
    if not rest or rest[0].kind != "conv":
        return layers, to_network_input(images)
    channel_weights = rest[0].weights.reshape(-1, INPUT_CHANNELS, len(rest[0].bias))
    rest[0] = rest[0]._replace(
        weights=channel_weights.sum(axis=1, dtype=np.float64)
        / _get_scale_divisor(images)
    )
    return pools + rest, images


def to_network_input(images: np.ndarray) -> np.ndarray:
    """Replicate greyscale images across three channels, dividing integer pixel values by 255."""
    return np.concatenate(
        [images / _get_scale_divisor(images)] * INPUT_CHANNELS, axis=-1
    )


def split_into_blocks(items: np.ndarray, values_per_item: int) -> list[np.ndarray]:
    """Split items into consecutive blocks sized to fit the ``_WORKING_VALUES`` budget."""
    block_size = max(1, _WORKING_VALUES // values_per_item)
    return np.split(items, range(block_size, len(items), block_size))


def max_im2col_size(layers: Sequence[Layer], shape: tuple[int, ...]) -> int:
    """Return the largest per-image element count of any layer's ``receptive_fields`` matrix."""
    positions, max_size = math.prod(shape[1:-1]), 1
    for layer in layers:
        if layer.kind == "pool":
            positions //= layer.size**2
        elif layer.learns:
            max_size = max(
                max_size,
                len(layer.weights) * (positions if layer.kind == "conv" else 1),
            )
    return max_size


def _get_scale_divisor(images: np.ndarray) -> int:
    return 1 if images.dtype.kind == "f" else MAX_PIXEL_VALUE


def _max_pool(values: np.ndarray, size: int) -> np.ndarray:
    height, width = (length - length % size for length in values.shape[1:3])
    rows = reduce(np.maximum, (values[:, offset:height:size] for offset in range(size)))
    return reduce(np.maximum, (rows[:, :, offset:width:size] for offset in range(size)))
