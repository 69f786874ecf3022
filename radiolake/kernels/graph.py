"""Mini-batch inference with ONNX Runtime."""

import numpy as np

from radiolake.protocol import INPUT_CHANNELS

# ONNX Runtime execution providers, in order of preference.
PROVIDERS = ("CUDAExecutionProvider", "CPUExecutionProvider")


class OnnxRunner:
    """Run an ONNX graph on a (batch, height, width, channels) array and return its first output.

    The graph may be channels-first or channels-last, with a dynamic batch size or a fixed one of 1.
    """

    def __init__(self, graph: bytes, threads: int = 1):
        try:
            import onnxruntime
        except ImportError as error:
            raise ImportError(
                "an ONNX model needs onnxruntime on every machine"
            ) from error

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = threads
        providers = [
            name for name in PROVIDERS if name in onnxruntime.get_available_providers()
        ]
        self._session = onnxruntime.InferenceSession(graph, options, providers)
        inputs = self._session.get_inputs()
        if len(inputs) != 1 or len(inputs[0].shape) != 4:
            raise ValueError("the graph must have one input, a stack of colour images")
        (self._input,) = inputs

    def __call__(self, images: np.ndarray) -> np.ndarray:
        if self._input.shape[1] == INPUT_CHANNELS:
            images = images.transpose(0, 3, 1, 2)
        images = np.ascontiguousarray(images, np.float32)
        batches = images[:, None] if self._input.shape[0] == 1 else [images]
        outputs = [
            self._session.run(None, {self._input.name: batch})[0] for batch in batches
        ]
        return np.concatenate(outputs, dtype=np.float64)
