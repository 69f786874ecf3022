"""Mini-batch gradient descent on binary cross-entropy within one shard of the training set."""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from radiolake.kernels.network import Layer, apply_layer, receptive_fields
from radiolake.protocol import SCORE_EPSILON

# Adam hyperparameters: beta1, beta2 and epsilon (Kingma and Ba, 2015).
FIRST_DECAY = 0.9
SECOND_DECAY = 0.999
STABILISER = 1e-7

# Update parameters in blocks of this size so that they stay in the CPU cache.
_ADAM_BLOCK_SIZE = 2**15


class AdamState(NamedTuple):
    """Adam optimiser state: decayed ``sums`` of gradients and squared gradients over ``steps``."""

    sums: np.ndarray
    steps: float


def init_adam_state(layers: Sequence[Layer]) -> AdamState:
    """Return a zero-initialised optimiser state."""
    return AdamState(np.zeros((2, len(flatten_parameters(layers))), np.float32), 0)


def flatten_parameters(layers: Sequence[Layer]) -> np.ndarray:
    """Concatenate all trainable weights and biases into one float32 vector."""
    trainable = (layer for layer in layers if layer.learns)
    arrays = [
        param.ravel() for layer in trainable for param in (layer.weights, layer.bias)
    ]
    return np.concatenate(arrays, dtype=np.float32)


def unflatten_parameters(layers: Sequence[Layer], params: np.ndarray) -> list[Layer]:
    """Rebuild the layers with their trainable weights and biases as views into ``params``."""
    new_layers = []
    for layer in layers:
        if layer.learns:
            offsets = [layer.weights.size, layer.weights.size + layer.bias.size]
            weights, bias, params = np.split(params, offsets)
            layer = layer._replace(
                weights=weights.reshape(layer.weights.shape), bias=bias
            )
        new_layers.append(layer)
    return new_layers


def train_on_batches(
    layers: Sequence[Layer],
    adam_state: AdamState,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rate: float,
    dropout: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, float, int, float, int]:
    """Take one Adam step per ``(inputs, labels)`` batch.

    Returns the updated parameter vector stacked on the two moment sums, the cumulative step count,
    the number of examples, their total loss and the number of correct predictions.
    """
    state = np.vstack([flatten_parameters(layers), adam_state.sums])
    step = adam_state.steps
    (params, grad_sum, grad_sq_sum), grad = state, np.zeros_like(state[0])
    layers, layer_grads = unflatten_parameters(layers, params), unflatten_parameters(
        layers, grad
    )
    num_examples, total_loss, num_correct = 0, 0.0, 0
    for inputs, labels in batches:
        step += 1
        scores = backpropagate(layers, layer_grads, inputs, labels, dropout, rng)
        likelihood = np.where(labels == 1, scores, 1 - scores.astype(np.float64))
        num_examples += len(labels)
        total_loss -= float(np.log(np.maximum(likelihood, SCORE_EPSILON)).sum())
        num_correct += int(np.count_nonzero((scores > 0.5) == labels))

        for start in range(0, len(params), _ADAM_BLOCK_SIZE):
            block = slice(start, start + _ADAM_BLOCK_SIZE)
            moments = grad_sum[block], grad_sq_sum[block]
            params[block] -= _adam_step(grad[block], *moments, step, learning_rate)
    return state, step, num_examples, total_loss, num_correct


def backpropagate(
    layers: Sequence[Layer],
    layer_grads: Sequence[Layer],
    inputs: np.ndarray,
    labels: np.ndarray,
    dropout: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Write the gradient of the mean batch loss into ``layer_grads`` and return the scores.

    The last layer must be a single sigmoid unit, and only the first layer may be a convolution.
    """
    activations, masks = [inputs], {}
    for index, layer in enumerate(layers):
        if layer.kind == "dropout":
            keep_mask = rng.random(activations[-1].shape, np.float32) >= dropout
            masks[index] = keep_mask.astype(inputs.dtype) / (1 - dropout)
            activations.append(activations[-1] * masks[index])
        else:
            activations.append(apply_layer(layer, activations[-1]))

    scores = activations[-1][:, 0]
    grad = ((scores - labels) / len(labels)).astype(inputs.dtype)[:, None]
    for index, layer in reversed(list(enumerate(layers))):
        layer_input = activations[index]
        layer_output = activations[index + 1]
        if layer.activation == "relu":
            grad = grad * (layer_output > 0)
        if layer.learns:
            grad = grad.reshape(-1, len(layer.bias))
            np.matmul(
                receptive_fields(layer, layer_input),
                grad,
                out=layer_grads[index].weights,
            )
            grad.sum(axis=0, out=layer_grads[index].bias)
            if index:
                grad = (layer.weights @ grad.T).T
        elif layer.kind == "normalize":
            grad = grad * layer.weights
        elif layer.kind == "dropout":
            grad = grad * masks[index]
        elif layer.kind == "pool":
            grad = _max_pool_backward(layer_input, layer_output, grad, layer.size)
        else:
            grad = grad.reshape(layer_input.shape)
    return scores


def _adam_step(
    grad: np.ndarray,
    grad_sum: np.ndarray,
    grad_sq_sum: np.ndarray,
    step: float,
    lr: float,
) -> np.ndarray:
    """Update both moments in place and return the parameter update, overwriting ``grad``."""
    grad_sum *= FIRST_DECAY
    grad_sum += grad
    grad_sq_sum *= SECOND_DECAY
    grad_sq_sum += np.square(grad, out=grad)

    # The moments are unnormalised decayed sums; bias correction is folded into the step size.
    mean_correction = (1 - FIRST_DECAY**step) / (1 - FIRST_DECAY)
    rms_correction = math.sqrt((1 - SECOND_DECAY**step) / (1 - SECOND_DECAY))
    update = np.sqrt(grad_sq_sum, out=grad)
    update += STABILISER * rms_correction
    np.divide(grad_sum, update, out=update)
    update *= lr * rms_correction / mean_correction
    return update


def _max_pool_backward(
    inputs: np.ndarray, outputs: np.ndarray, grad: np.ndarray, size: int
):
    """Route each output gradient to the first maximal input in its pooling window."""
    input_grad = np.zeros_like(inputs)
    height = outputs.shape[1] * size
    width = outputs.shape[2] * size
    for row, column in np.ndindex(size, size):
        strided_slice = np.s_[:, row:height:size, column:width:size]
        input_grad[strided_slice] = grad * (inputs[strided_slice] == outputs)
        grad = grad - input_grad[strided_slice]
    return input_grad
