"""Incremental forward passes for occlusion analysis, masking one image tile at a time.

Convolution and pooling have local receptive fields, so occluding a tile changes only one box of
each layer's output. Only those boxes are recomputed; the rest is reused from the unoccluded image.
"""

from collections.abc import Iterator, Sequence
from itertools import product, takewhile
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from radiolake.kernels.network import (
    Layer,
    apply_layer,
    split_into_blocks,
    max_im2col_size,
)


class _Boxes(NamedTuple):
    """One bounding box per tile: their (top, left) corners and a shared (height, width)."""

    corners: np.ndarray
    size: np.ndarray


class _InputWindows(NamedTuple):
    """The input window a layer reads for each tile, and the changed box's offset within it."""

    windows: np.ndarray
    corners: np.ndarray
    offsets: np.ndarray

    def around(
        self, values: np.ndarray, image_ids: np.ndarray, tile_ids: np.ndarray
    ) -> np.ndarray:
        """Return the window for each (image, tile) pair, patched with the changed ``values``."""
        patches = self.windows[image_ids, *self.corners[tile_ids].T]
        _sliding_windows(patches, values.shape[1:3])[
            np.arange(len(patches)), *self.offsets[tile_ids].T
        ] = values
        return patches


def forward_occluded(
    layers: Sequence[Layer], images: np.ndarray, tile_size: int
) -> list[np.ndarray]:
    """Return the ``forward`` output with each square tile zeroed in turn, in row-major order."""
    corners = np.array(
        list(product(*(range(0, length, tile_size) for length in images.shape[1:3])))
    )
    sizes = np.minimum(tile_size, images.shape[1:3] - corners)
    outputs = [[] for _ in corners]
    for size in np.unique(sizes, axis=0):
        tile_ids = np.flatnonzero((sizes == size).all(axis=1))
        for block in split_into_blocks(images, max_im2col_size(layers, images.shape)):
            for tile_id, output in zip(
                tile_ids,
                _iter_occluded_outputs(layers, block, _Boxes(corners[tile_ids], size)),
            ):
                outputs[tile_id].append(output)
    return [np.concatenate(blocks) for blocks in outputs]


def _iter_occluded_outputs(
    layers: Sequence[Layer], images: np.ndarray, tiles: _Boxes
) -> Iterator[np.ndarray]:
    """Yield the network's output for the images with each tile occluded in turn."""
    spatial_layers = list(
        takewhile(lambda layer: layer.kind not in ("flatten", "dense"), layers)
    )
    baseline = images
    changed_boxes = tiles
    steps = []
    peak_size = tiles.size.prod() * images.shape[3]
    for layer in spatial_layers:
        input_boxes, output_boxes = _get_affected_boxes(
            layer, changed_boxes, np.array(baseline.shape[1:3])
        )
        shape = (1, *input_boxes.size, baseline.shape[3])
        peak_size = max(peak_size, np.prod(shape), max_im2col_size([layer], shape))
        output = apply_layer(layer, baseline)
        steps.append(
            (layer, _get_input_windows(layer, baseline, input_boxes, changed_boxes))
        )
        baseline, changed_boxes = output, output_boxes

    for block in split_into_blocks(
        np.arange(len(tiles.corners)), peak_size * len(images)
    ):
        pairs = np.tile(np.arange(len(images)), len(block)), block.repeat(len(images))
        values = np.zeros(
            (len(block) * len(images), *tiles.size, images.shape[3]), images.dtype
        )
        for layer, input_windows in steps:
            values = input_windows.around(values, *pairs) if input_windows else values
            values = (_convolve_valid if layer.kind == "conv" else apply_layer)(
                layer, values
            )
        for tile_id, patches in zip(
            block, values.reshape(len(block), len(images), *values.shape[1:])
        ):
            # Occluding an all-zero tile is a no-op, so keep the baseline to avoid rounding drift.
            is_nonzero = _crop_box(images, tiles, tile_id).any(axis=(1, 2, 3))
            output = baseline.copy()
            _crop_box(output, changed_boxes, tile_id)[is_nonzero] = patches[is_nonzero]
            for layer in layers[len(spatial_layers) :]:
                output = apply_layer(layer, output)
            yield output


def _get_affected_boxes(
    layer: Layer, changed_boxes: _Boxes, shape: np.ndarray
) -> tuple[_Boxes, _Boxes]:
    """Return the padded-input boxes a layer must reread and the output boxes it must recompute."""
    padding = _get_padding(layer)
    stride = layer.size if layer.kind == "pool" else 1
    first = (changed_boxes.corners - padding) // stride
    last = (changed_boxes.corners + changed_boxes.size - 1 + padding) // stride
    size = np.minimum((last - first).max(axis=0) + 1, shape // stride)
    # Shift border boxes inwards instead of shrinking them, so all boxes can be stacked.
    corners = np.clip(first, 0, shape // stride - size)
    input_boxes = _Boxes(corners * stride, size * stride + shape % stride + 2 * padding)
    return input_boxes, _Boxes(corners, size)


def _get_input_windows(
    layer: Layer, baseline: np.ndarray, input_boxes: _Boxes, changed_boxes: _Boxes
) -> _InputWindows | None:
    """Return the layer's input windows, or None if it reads only the changed boxes."""
    if np.array_equal(input_boxes.size, changed_boxes.size):
        return None
    padding = _get_padding(layer)
    padded = np.pad(baseline, [(0, 0), (padding, padding), (padding, padding), (0, 0)])
    offsets = changed_boxes.corners + padding - input_boxes.corners
    return _InputWindows(
        _sliding_windows(padded, input_boxes.size), input_boxes.corners, offsets
    )


def _convolve_valid(layer: Layer, boxes: np.ndarray) -> np.ndarray:
    """Apply an unpadded convolution as a dense layer over each receptive field (im2col)."""
    # There are many small boxes, so copy along the batch axis instead of along their rows.
    planes = np.ascontiguousarray(boxes.transpose(3, 1, 2, 0))
    windows = sliding_window_view(planes, (layer.size, layer.size), axis=(1, 2))
    receptive_fields = windows.transpose(4, 5, 0, 1, 2, 3).reshape(
        len(layer.weights), -1
    )
    outputs = apply_layer(layer._replace(kind="dense"), receptive_fields.T)
    return outputs.reshape(*windows.shape[1:4], -1).transpose(2, 0, 1, 3)


def _get_padding(layer: Layer) -> int:
    return layer.size // 2 if layer.kind == "conv" else 0


def _crop_box(images: np.ndarray, boxes: _Boxes, tile_id: int) -> np.ndarray:
    (top, left), (height, width) = boxes.corners[tile_id].tolist(), boxes.size.tolist()
    return images[:, top : top + height, left : left + width]


def _sliding_windows(images: np.ndarray, size: Sequence[int]) -> np.ndarray:
    """Return a writeable view of all windows of the given size, indexed by (image, top, left)."""
    windows = sliding_window_view(images, size, axis=(1, 2), writeable=True)
    return windows.transpose(0, 1, 2, 4, 5, 3)
