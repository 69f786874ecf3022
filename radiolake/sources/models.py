"""Saved models: ``model_layers.parquet`` with one row per layer, and ``model.json`` beside it.

A network exported from another framework lies beside them as ``model.onnx``. The settings file is
written last and records a digest of the others, so a folder from an interrupted or partial copy
is refused instead of scoring with the wrong weights.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from radiolake.kernels.network import ACTIVATIONS, LAYER_KINDS, Layer
from radiolake.protocol import INPUT_CHANNELS, INPUT_SIZE
from radiolake.sources.locations import Location
from radiolake.sources.tables import get_next_version, list_versions

LAYERS_FILE = "model_layers.parquet"
GRAPH_FILE = "model.onnx"
SETTINGS_FILE = "model.json"
MAX_MODEL_BYTES = 512 * 2**20


class IncompleteModelError(ValueError):
    """Raised when a saved model is missing or fails checksum validation."""


@dataclass(frozen=True)
class Model:
    """A network with its preprocessing settings and decision threshold.

    ``preparation`` names an image preprocessing method, or is ``features`` for unscaled stored
    vectors. An ONNX ``graph`` runs before the ``layers``, as a frozen backbone or the full network.
    """

    layers: Sequence[Layer]
    preparation: str
    threshold: float
    input_shape: Sequence[int] = (INPUT_SIZE, INPUT_SIZE, INPUT_CHANNELS)
    notes: dict = field(default_factory=dict)
    graph: bytes = field(default=b"", repr=False)

    def without_head(self) -> Self:
        """Return a backbone-only copy of the model for feature extraction."""
        return replace(self, layers=get_backbone_layers(self.layers), notes={})


def save_model(model: Model, folder: Location) -> None:
    """Save the model as a new version under ``folder``."""
    settings = {
        "preparation": model.preparation,
        "threshold": model.threshold,
        "input_shape": list(model.input_shape),
        "notes": model.notes,
        "digest": compute_model_checksum(model.layers, model.graph),
    }
    version_folder = get_next_version(folder)
    if model.graph:
        version_folder.add_file(GRAPH_FILE, model.graph)
    if model.layers:
        version_folder.add_file(
            LAYERS_FILE, to_parquet_bytes(_layers_to_table(model.layers))
        )
    version_folder.add_file(SETTINGS_FILE, json.dumps(settings, indent=2).encode())


def has_model(folder: Location) -> bool:
    """Return whether ``folder`` contains a completed model save."""
    return _find_latest_saved_model(folder) is not None


def load_model(folder: Location) -> Model:
    """Load the model from ``folder`` or its latest complete version.

    Raises ``IncompleteModelError`` if the model is missing or its checksum doesn't match.
    """
    model_folder = _find_latest_saved_model(folder)
    if model_folder is None:
        raise IncompleteModelError(f"{folder.path} doesn't hold a {SETTINGS_FILE}")
    settings = json.loads((model_folder / SETTINGS_FILE).read_text())
    layers = (
        read_layers(model_folder / LAYERS_FILE)
        if (model_folder / LAYERS_FILE).exists()
        else []
    )
    graph = (
        read_graph(model_folder / GRAPH_FILE)
        if (model_folder / GRAPH_FILE).exists()
        else b""
    )
    if settings.pop("digest", None) != compute_model_checksum(layers, graph):
        raise IncompleteModelError(
            f"the weights in {model_folder.path} are missing, or are not the ones that were saved"
        )
    return Model(layers, graph=graph, **settings)


def read_graph(file: Location) -> bytes:
    """Read an ONNX file with embedded weights."""
    _check_size(file)
    return file.read_bytes()


def read_layers(table: Location) -> list[Layer]:
    """Read layer definitions and weights from a Parquet table, in forward-pass order."""
    _check_size(table)
    arrow_table = table.spark.read.parquet(table.path).toArrow().sort_by("layer_no")
    layers = []
    for index, row in enumerate(
        arrow_table.drop_columns(["weights", "bias"]).to_pylist()
    ):
        layer = Layer(
            row["layer_name"],
            row["section"],
            row["kind"],
            row["size"],
            row["activation"],
        )
        if layer.kind not in LAYER_KINDS or layer.activation not in ACTIVATIONS:
            raise ValueError(
                f"layer {layer.name} is unsupported: {layer.kind}, {layer.activation}"
            )
        weights, bias = (
            arrow_table[name][index].values.to_numpy() for name in ("weights", "bias")
        )
        if len(weights):
            layer = layer._replace(
                weights=weights.reshape(-1, row["outputs"]), bias=bias
            )
        layers.append(layer)
    return layers


def get_backbone_layers(layers: Sequence[Layer]) -> list[Layer]:
    """Return the backbone (feature extraction) layers."""
    return [layer for layer in layers if layer.section == "backbone"]


def compute_model_checksum(layers: Sequence[Layer], graph: bytes = b"") -> str:
    """Compute a SHA-256 checksum of the architecture and weights."""
    checksum = hashlib.sha256(graph)
    for *layer_config, weights, bias in layers:
        checksum.update(json.dumps(layer_config).encode())
        if weights is not None:
            checksum.update(np.concatenate([weights.ravel(), bias], dtype="<f4"))
    return checksum.hexdigest()


def to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialize a small Arrow table to Parquet bytes."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer, use_dictionary=False)
    return buffer.getvalue().to_pybytes()


def _check_size(location: Location) -> None:
    if (size := location.size()) > MAX_MODEL_BYTES:
        raise ValueError(
            f"{location.path} has {size} bytes, more than a shared model may have"
        )


def _find_latest_saved_model(folder: Location) -> Location | None:
    candidates = (folder, *list_versions(folder))
    return next((path for path in candidates if (path / SETTINGS_FILE).exists()), None)


def _layers_to_table(layers: Sequence[Layer]) -> pa.Table:
    dtype = np.result_type(
        *(layer.weights for layer in layers if layer.weights is not None)
    )
    rows = []
    for layer_no, layer in enumerate(layers, start=1):
        weights = np.empty((0, 0)) if layer.weights is None else layer.weights
        fan_in, fan_out = weights.shape
        inputs_by_kind = {
            "conv": fan_in // max(layer.size, 1) ** 2,
            "normalize": fan_out,
        }
        rows.append(
            {
                "layer_name": layer.name,
                "layer_no": layer_no,
                "section": layer.section,
                "kind": layer.kind,
                "size": np.int32(layer.size),
                "inputs": np.int32(inputs_by_kind.get(layer.kind, fan_in)),
                "outputs": np.int32(fan_out),
                "activation": layer.activation,
                "weights": weights.astype(dtype).ravel(),
                "bias": np.asarray(() if layer.bias is None else layer.bias, dtype),
            }
        )
    return pa.Table.from_pylist(rows)
