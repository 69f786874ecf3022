"""Occlusion sensitivity maps: score images with each tile masked (Zeiler and Fergus, 2014)."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake.kernels.network import optimize_for_grayscale
from radiolake.kernels.tiles import forward_occluded
from radiolake.operators.arrow import Images
from radiolake.operators.scoring import (
    Predictor,
    BroadcastLayers,
    predict_images,
    probability_predictor_factory,
)
from radiolake.operators.transforms import Transform

TILE_SIDE = 32


def occlusion_maps(
    images: Images,
    network: BroadcastLayers,
    prepare: Transform,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Replace the pixel columns with ``score``, ``hidden_scores`` and ``top_tile``; no shuffle.

    The preprocessed image is split into square tiles, indexed from 0 in row-major order; tiles on
    the right and bottom edges may be smaller. ``hidden_scores`` holds the probability with each
    tile in turn set to 0, the mean of a standardised image. ``top_tile`` is the index of the tile
    whose occlusion gives the lowest score, with ties going to the first.
    """
    if tile_side < 1:
        raise ValueError("tile_side must be at least 1")
    make_predictor = probability_predictor_factory(network)
    scored = predict_images(
        images,
        lambda: partial(
            _score_original_and_occluded, network, make_predictor(), tile_side
        ),
        {"score": prepare},
    )
    occluded_scores = F.slice("score", 2, F.size("score"))
    top_tile = (
        F.array_position(occluded_scores, F.array_min(occluded_scores)) - 1
    ).cast("int")
    return scored.withColumns(
        {
            "score": F.get("score", 0),
            "hidden_scores": occluded_scores,
            "top_tile": top_tile,
        }
    )


def _score_original_and_occluded(
    network: BroadcastLayers, predict: Predictor, side: int, images: np.ndarray
) -> np.ndarray:
    """Return one row per image: the original score, then one score per occluded tile."""
    scores = [predict(images)]
    if network.has_graph:
        # A graph's receptive fields are unknown, so each tile needs a full forward pass.
        scores += _predict_occluded(predict, images, side)
    else:
        scores += forward_occluded(*optimize_for_grayscale(network.get(), images), side)
    return np.column_stack([batch_scores.ravel() for batch_scores in scores])


def _predict_occluded(
    predict: Predictor, images: np.ndarray, side: int
) -> list[np.ndarray]:
    """Score the images with each tile occluded, masking one tile at a time in place."""
    scores = []
    for top in range(0, images.shape[1], side):
        for left in range(0, images.shape[2], side):
            tile = images[:, top : top + side, left : left + side]
            original = tile.copy()
            tile[...] = 0
            scores.append(predict(images))
            tile[...] = original
    return scores
