"""Tests that Arrow stages keep results aligned with input rows when rebatching within a task."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from radiolake.kernels.network import Layer, forward, forward_grey
from radiolake.operators import arrow
from radiolake.sources import scans
from tests.support.compare import assert_same_rows
from tests.support.encoders import encode_png


def test_batch_is_flushed_at_size_threshold():
    batches = arrow.batched_by_size(["ab", "", "c", "defg", "h"], len, 3)
    assert list(batches) == [["ab", "", "c"], ["defg"], ["h"]]


def test_decoded_rows_stay_aligned_across_batch_boundaries(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 41)
    monkeypatch.setattr(arrow, "_CONVERTED_ROWS", 7)
    monkeypatch.setattr(arrow, "RESULT_BATCH_BYTES", 150)
    monkeypatch.setattr(scans, "DECODED_BYTES", 400)
    rng = np.random.default_rng(0)
    files = []
    expected = []
    for i in range(120):
        shape = (*rng.integers(1, 9, 2).tolist(), (1, 3, 4)[i % 3])
        pixels = rng.integers(0, 256, shape, np.uint8)
        path = "x" * i
        content = encode_png(pixels, rng.integers(0, 5, 2).tolist())
        if i % 11 < 3:
            # These files are intentionally truncated.
            files.append((path, content[:-1]))
            expected.append((path, *[None] * 5, "truncated"))
        else:
            files.append((path, content))
            expected.append((path, *shape, "uint8", pixels.tobytes(), None))
    files_df = spark.createDataFrame(files, "path string, content binary").coalesce(1)
    assert_same_rows(scans.decode_png(files_df), expected)


@pytest.mark.parametrize("dtype", ["uint8", "uint16", "int16", "float64"])
@pytest.mark.parametrize("names", ["conv pool", "pool conv", "squashing conv", "pool"])
def test_forward_grey_matches_three_channel_forward(dtype, names):
    rng = np.random.default_rng(0)
    layers_by_name = {
        "conv": Layer(
            "conv", "backbone", "conv", 3, "relu", rng.random((27, 2)), np.ones(2)
        ),
        "pool": Layer("pool", "backbone", "pool", 2),
        "squashing": Layer("squashing", "backbone", "pool", 2, "sigmoid"),
    }
    layers = [layers_by_name[name] for name in names.split()]
    images = rng.integers(-500, 500, (3, 6, 8, 1)).astype(dtype)
    rgb_images = images.repeat(3, axis=3) / (1 if dtype == "float64" else 255)
    assert_allclose(
        forward_grey(layers, images), forward(layers, rgb_images), rtol=1e-10
    )
