"""Batch model inference on DataFrames. Preprocessing and inference share one shuffle-free stage."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.kernels.graph import OnnxRunner
from radiolake.kernels.network import Layer, forward, forward_grey, to_network_input
from radiolake.operators.arrow import Images, to_matrix, map_image_stream
from radiolake.operators.transforms import Transform
from radiolake.sources.models import MAX_MODEL_BYTES

PREDICTION_BATCH_SIZE = 8
SIGMOID_OUTPUT_ERROR = "to give scores, a network must end in a single sigmoid unit"

Predictor = Callable[[np.ndarray], np.ndarray]


class BroadcastLayers:
    """Network layers that are checked against the size limit and broadcast to the executors.

    If an ONNX ``graph`` is given, it runs on the images first and its output feeds the layers.
    """

    def __init__(
        self, spark: SparkSession, layers: Sequence[Layer], graph: bytes = b""
    ):
        weights = (layer.weights for layer in layers if layer.weights is not None)
        if (
            size := len(graph) + sum(matrix.nbytes for matrix in weights)
        ) > MAX_MODEL_BYTES:
            raise ValueError(
                f"weights of {size} bytes are too large to broadcast; "
                "load them inside the tasks with predict_images"
            )
        self.has_graph = bool(graph)
        self.lacks_output_unit = any(
            last.activation != "sigmoid" or np.size(last.bias) != 1
            for last in layers[-1:]
        )
        self._broadcast = spark.sparkContext.broadcast(
            (graph, [tuple(layer) for layer in layers])
        )

    def get(self) -> list[Layer]:
        _, layers = self._broadcast.value
        return [Layer(*fields) for fields in layers]

    def grey_predictor(self) -> Predictor:
        """Return a predictor for greyscale images, treating them as ``to_network_input`` does."""
        (graph, _), layers = self._broadcast.value, self.get()
        if not graph:
            return partial(forward_grey, layers)
        task_context = TaskContext.get()
        run_graph = OnnxRunner(
            graph, threads=task_context.cpus() if task_context else 1
        )
        return lambda images: forward(layers, run_graph(to_network_input(images)))

    def close(self) -> None:
        """Destroy the broadcast variable. Query plans that reference it can no longer run."""
        self._broadcast.destroy()


def predict_images(
    images: Images,
    make_predictor: Callable[[], Predictor],
    outputs: dict[str, Transform],
    value_type: str = "double",
    batch_size: int = PREDICTION_BATCH_SIZE,
) -> DataFrame:
    """Replace the pixel columns with one flat prediction array per entry in ``outputs``.

    ``make_predictor`` is called once per task and may initialise any inference runtime. The
    predictor receives a batch of images, preprocessed by the entry's transform, and returns one
    prediction per image. Rows without pixels get null predictions.
    """
    arguments, preprocessors = [], []
    for transform in outputs.values():
        arg_slice = slice(len(arguments), len(arguments) + len(transform.arguments))
        preprocessors.append((transform.function, arg_slice))
        arguments.extend(transform.arguments)
    dtype = {"float": np.float32, "double": np.float64}[value_type]

    def predict_batch(predict: Predictor, batch: Sequence[tuple]) -> list[tuple | None]:
        valid_rows = [(pixels, args) for pixels, args in batch if pixels is not None]
        columns = []
        for preprocess, arg_slice in preprocessors if valid_rows else ():
            inputs = np.stack(
                [preprocess(pixels, *args[arg_slice]) for pixels, args in valid_rows]
            )
            columns.append(predict(inputs).reshape(len(inputs), -1).astype(dtype))
        results = zip(*columns)
        return [None if pixels is None else next(results) for pixels, _ in batch]

    def predict_partition(
        predict: Predictor, rows: Iterator[tuple]
    ) -> Iterator[tuple | None]:
        for batch in batched(rows, batch_size):
            yield from predict_batch(predict, batch)

    output_schema = ", ".join(f"{name} array<{value_type}>" for name in outputs)
    return map_image_stream(
        images,
        lambda: partial(predict_partition, make_predictor()),
        output_schema,
        arguments,
    )


def extract_features(
    images: Images, backbone: BroadcastLayers, transform: Transform
) -> DataFrame:
    """Replace the pixel columns with ``features``, the backbone output in row-major order."""
    return predict_images(
        images, backbone.grey_predictor, {"features": transform}, "float"
    )


def score_images(
    images: Images, network: BroadcastLayers, **scores: Transform
) -> DataFrame:
    """Replace the pixel columns with one predicted probability column per named transform."""
    predictions_df = predict_images(
        images, probability_predictor_factory(network), scores
    )
    return predictions_df.withColumns({name: F.get(name, 0) for name in scores})


def probability_predictor_factory(network: BroadcastLayers) -> Callable[[], Predictor]:
    """Return a ``predict_images`` factory whose predictors give one valid probability per image."""
    if network.lacks_output_unit:
        raise ValueError(SIGMOID_OUTPUT_ERROR)
    return lambda: partial(_predict_probabilities, network.grey_predictor())


def feature_score(
    head: BroadcastLayers,
    shape: Sequence[int] = (-1,),
    features: str | Column = "features",
) -> Column:
    """Return the head's predicted probability for each vector in ``features``.

    Vectors are reshaped to ``shape`` and must have no missing values.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        layers = head.get()
        for vectors in batches:
            inputs = to_matrix(vectors).reshape(len(vectors), *shape).astype(np.float64)
            yield pa.array(forward(layers, inputs)[:, 0])

    return score(features)


def _predict_probabilities(predict: Predictor, images: np.ndarray) -> np.ndarray:
    """Run ``predict`` and check that it returns one probability per image.

    An ONNX graph's output can only be validated at run time.
    """
    scores = predict(images)
    if scores.size != len(images) or np.any((scores < 0) | (scores > 1)):
        raise ValueError(SIGMOID_OUTPUT_ERROR)
    return scores
