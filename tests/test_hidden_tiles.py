"""Test tile occlusion scores against a full forward pass on a masked copy of the image."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from radiolake.kernels import network
from radiolake.kernels.network import Layer, optimize_for_grayscale, forward_grey
from radiolake.kernels.tiles import forward_occluded


def random_network(backbone_spec: str, height: int, width: int) -> list[Layer]:
    """Build random layers from ``kind:size`` specs, plus a dense head for the given image size."""
    rng = np.random.default_rng(0)
    layers = []
    channels = 3

    def make_trainable_layer(
        kind: str, size: int, activation: str, fan_in: int, fan_out: int
    ) -> Layer:
        weights = rng.normal(size=(fan_in, fan_out)) / math.sqrt(fan_in)
        return Layer(kind, "any", kind, size, activation, weights, rng.random(fan_out))

    for layer_spec in backbone_spec.split():
        kind, size = layer_spec.split(":")[0], int(layer_spec.split(":")[1])
        if kind == "conv":
            layers.append(
                make_trainable_layer(
                    kind, size, "relu", size * size * channels, channels := 4
                )
            )
        elif kind == "normalize":
            layers.append(make_trainable_layer(kind, size, "none", 1, channels))
        else:
            layers.append(Layer(kind, "any", kind, size))
    num_features = forward_grey(layers, np.zeros((1, height, width, 1))).size
    head = [
        make_trainable_layer("dense", 0, "relu", num_features, 5),
        make_trainable_layer("dense", 0, "sigmoid", 5, 1),
    ]
    return [*layers, Layer("flatten", "any", "flatten"), *head]


@pytest.mark.parametrize("side", [1, 4, 7, 100])
@pytest.mark.parametrize(
    "dtype, working_values", [("float64", 2**18), ("uint8", 2**10)]
)
@pytest.mark.parametrize(
    "backbone",
    [
        "pool:2 conv:3 pool:2 conv:3 pool:2",
        "conv:5 conv:1 dropout:0 pool:3 normalize:0 conv:3",
        "normalize:0 conv:3 pool:5",
        "pool:3 pool:2",
        "",
    ],
)
def test_forward_occluded_matches_full_pass_on_masked_images(
    monkeypatch, backbone, dtype, working_values, side
):
    monkeypatch.setattr(network, "_WORKING_VALUES", working_values)
    images = np.random.default_rng(1).integers(-3, 4, (3, 16, 23, 1)).astype(dtype)
    images.flags.writeable = False
    layers = random_network(backbone, 16, 23)
    expected = []
    for top in range(0, 16, side):
        for left in range(0, 23, side):
            occluded = images.copy()
            occluded[:, top : top + side, left : left + side] = 0
            expected.append(forward_grey(layers, occluded))
    assert_allclose(
        forward_occluded(*optimize_for_grayscale(layers, images), side),
        expected,
        rtol=1e-12,
    )


def test_occluding_all_zero_tiles_preserves_exact_score():
    images = np.random.default_rng(1).normal(size=(3, 21, 21, 1))
    images[0, :7], images[2] = 0, 0
    layers = random_network("conv:3 conv:3 pool:3 conv:3", 21, 21)
    occluded_scores = np.hstack(
        forward_occluded(*optimize_for_grayscale(layers, images), 7)
    )
    is_unchanged = occluded_scores == forward_grey(layers, images)
    assert_array_equal(
        is_unchanged, [[True] * 3 + [False] * 6, [False] * 9, [True] * 9]
    )
