"""Small synthetic ONNX graphs, encoded with the protobuf field numbers from the ONNX spec."""

from collections.abc import Sequence

import numpy as np

FLOAT, INTEGERS = 1, 7
IR_VERSION, OPERATOR_SET = 8, 13

# A step describes one node: (operator type, constant inputs, integer-list attributes).
Step = tuple[str, Sequence[np.ndarray], dict[str, Sequence[int]]]

TO_CHANNELS_FIRST = ("Transpose", [], {"perm": (0, 3, 1, 2)})
TO_CHANNELS_LAST = ("Transpose", [], {"perm": (0, 2, 3, 1)})


def export_onnx(
    layers: Sequence[dict], channels_first: bool = False, batch: int | str = "n"
) -> bytes:
    """Serialize ``model_layers`` rows to ONNX, simulating an export from another framework."""
    steps = [] if channels_first else [TO_CHANNELS_FIRST]
    for layer in layers:
        steps += _layer_to_steps(layer)
        if layer["activation"] != "none":
            steps.append((layer["activation"].title(), [], {}))
    if layers[-1]["section"] == "backbone" and not channels_first:
        steps.append(TO_CHANNELS_LAST)
    return _encode_model(
        steps, (batch, 3, 224, 224) if channels_first else (batch, 224, 224, 3)
    )


def _layer_to_steps(layer: dict) -> list[Step]:
    weights = np.array(layer["weights"])
    bias = np.array(layer["bias"])
    size = layer["size"]
    match layer["kind"]:
        case "pool":
            return [
                ("MaxPool", [], {"kernel_shape": (size, size), "strides": (size, size)})
            ]
        case "conv":
            kernels = weights.reshape(size, size, -1, len(bias)).transpose(3, 2, 0, 1)
            return [("Conv", [kernels, bias], {"pads": [size // 2] * 4})]
        case "flatten":
            return [TO_CHANNELS_LAST, ("Flatten", [], {})]
        case "dense":
            return [("Gemm", [weights.reshape(-1, len(bias)), bias], {})]
    return []


def _encode_model(steps: Sequence[Step], input_shape: Sequence[int | str]) -> bytes:
    nodes, initializers = [], []
    for step_index, (op_type, arrays, attributes) in enumerate(steps):
        names = [f"constant_{step_index}_{i}" for i in range(len(arrays))]
        initializers += [
            _encode_message(
                {1: array.shape, 2: FLOAT, 8: name, 9: array.astype("<f4").tobytes()}
            )
            for name, array in zip(names, arrays)
        ]
        encoded_attrs = [
            _encode_message({1: name, 8: value, 20: INTEGERS})
            for name, value in attributes.items()
        ]
        inputs = [f"value_{step_index}", *names]
        output = f"value_{step_index + 1}"
        nodes.append(
            _encode_message({1: inputs, 2: output, 4: op_type, 5: encoded_attrs})
        )

    dims = [
        _encode_message({2 if isinstance(dim, str) else 1: dim}) for dim in input_shape
    ]
    input_info = _encode_value_info(
        "value_0", {1: FLOAT, 2: _encode_message({1: dims})}
    )
    output_info = _encode_value_info(f"value_{len(steps)}", {1: FLOAT})
    graph = _encode_message(
        {1: nodes, 2: "made up", 5: initializers, 11: input_info, 12: output_info}
    )
    return _encode_message(
        {1: IR_VERSION, 7: graph, 8: _encode_message({2: OPERATOR_SET})}
    )


def _encode_value_info(name: str, tensor_type: dict) -> bytes:
    return _encode_message(
        {1: name, 2: _encode_message({1: _encode_message(tensor_type)})}
    )


def _encode_message(fields: dict) -> bytes:
    """Encode a protobuf message from ints, strings, bytes or lists of them, by field number."""
    parts = []
    for field_number, values in fields.items():
        for value in values if isinstance(values, list | tuple) else [values]:
            if isinstance(value, int):
                parts += [_encode_varint(field_number << 3), _encode_varint(value)]
            else:
                payload = value.encode() if isinstance(value, str) else value
                parts += [
                    _encode_varint(field_number << 3 | 2),
                    _encode_varint(len(payload)),
                    payload,
                ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
