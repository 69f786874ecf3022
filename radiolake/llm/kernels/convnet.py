"""A small convolutional text classifier (Kim, 2014) over hashed word embeddings."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from radiolake.llm.kernels.words import (
    PUNCTUATION_TABLE,
    mix64,
    concat_ranges,
    split_words,
)

# A word's embedding is the sum of the rows for the full word and for its prefixes of these byte
# lengths, so inflected forms share learned weights. Row 0 is reserved for padding and stays zero.
_STEM_LENGTHS = (4, 5, 6)
_PADDING = 0
# Long texts are convolved in blocks of this many words.
_BLOCK_WORDS = 2**14


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture and training hyperparameters. The default network uses at most 36 MiB."""

    buckets: int = 2**20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    epochs: int = 3
    min_steps: int = 300
    batch_size: int = 32
    rate: float = 0.02
    embedding_rate: float = 0.005


class Network(NamedTuple):
    """Model weights. ``row_of`` maps each hash bucket to its row in ``embeddings``.

    ``kernels[tap, filter]`` holds the weights for the word at offset ``tap`` in the window. Taps
    beyond a filter's width are zero.
    """

    row_of: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def predict(network: Network, texts: Sequence[bytes]) -> np.ndarray:
    """Return the probability of label 1 for each text."""
    buckets, text_offsets = _encode(texts, len(network.row_of), len(network.kernels))
    return _forward(network, network.row_of.take(buckets), text_offsets)[0]


def fit(
    texts: Sequence[bytes], labels: np.ndarray, design: NetworkConfig, seed: int
) -> Network:
    """Train a network by minimising cross-entropy with mini-batch gradient descent.

    With fewer than two classes, training is skipped and the network predicts the smoothed positive
    rate for every text. That rate is below 0.5 if there are no labels.
    """
    random = np.random.default_rng(seed)
    num_taps = max(design.widths)
    encoded_texts = [_encode([text], design.buckets, num_taps)[0] for text in texts]
    tap_mask = (
        np.arange(num_taps)[:, None] < np.repeat(design.widths, design.filters)
    )[..., None]
    network = _init_network(design, tap_mask, random)
    num_positives = int(labels.sum())
    network.output_bias[:] = np.log(
        (num_positives + 0.5) / (len(labels) - num_positives + 1)
    )
    if num_positives in (0, len(labels)):
        network.output[:] = 0
        return _compact_embeddings(network)

    network.embeddings[:, 0] = _compute_label_association(
        encoded_texts, labels, design.buckets
    )
    dense_weights = network.kernels, network.biases, network.output, network.output_bias
    second_moments = [np.zeros_like(weights) for weights in dense_weights]
    num_steps = max(design.min_steps, design.epochs * len(texts) // design.batch_size)
    num_epochs = -(-num_steps * design.batch_size // len(texts))
    order = np.concatenate([random.permutation(len(texts)) for _ in range(num_epochs)])
    for step in range(num_steps):
        batch = order[step * design.batch_size : (step + 1) * design.batch_size]
        rows = np.concatenate([encoded_texts[i] for i in batch], axis=1)
        text_offsets = np.cumsum([0, *(encoded_texts[i].shape[1] for i in batch)])
        gradients, used_rows, row_gradients = _backward(
            network, rows, text_offsets, labels[batch]
        )
        lr_decay = 1 - step / num_steps
        for weights, second_moment, gradient in zip(
            dense_weights, second_moments, gradients
        ):
            second_moment += (gradient**2 - second_moment) / min(step + 1, 100)
            weights -= (
                design.rate * lr_decay * gradient / (np.sqrt(second_moment) + 1e-6)
            )
        network.kernels[:] *= tap_mask
        np.subtract.at(
            network.embeddings,
            used_rows,
            design.embedding_rate * lr_decay * row_gradients,
        )
        network.embeddings[_PADDING] = 0
    return _compact_embeddings(network)


def _compact_embeddings(network: Network) -> Network:
    """Return an equivalent network in which all-zero embeddings share the padding row."""
    retained_rows = np.append(_PADDING, np.flatnonzero(network.embeddings.any(axis=1)))
    bucket_to_row = np.zeros_like(network.row_of)
    bucket_to_row[retained_rows] = np.arange(len(retained_rows))
    return network._replace(
        row_of=bucket_to_row, embeddings=network.embeddings[retained_rows]
    )


def _encode(
    texts: Sequence[bytes], buckets: int, num_taps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a column of hash buckets per word, and the column offsets of the texts.

    Each text is followed by ``num_taps`` columns of padding.
    """
    words = split_words(texts, PUNCTUATION_TABLE)
    prefixes = words.heads()
    stem_hashes = [
        mix64(prefixes << (64 - 8 * length) | length) for length in _STEM_LENGTHS
    ]
    hashes = np.stack([words.hashes(), *stem_hashes])
    text_offsets = words.bounds + num_taps * np.arange(len(words.bounds))
    rows = np.full((len(hashes), text_offsets[-1]), _PADDING, np.int32)
    rows[:, concat_ranges(text_offsets[:-1], words.counts())] = (
        (hashes >> 32) * (buckets - 1) >> 32
    ) + 1
    return rows, text_offsets


def _forward(
    network: Network, rows: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each text's probability, max-pooled activations and argmax word positions."""
    num_taps, num_filters, _ = network.kernels.shape
    maxima = np.full((len(text_offsets) - 1, num_filters), -np.inf, np.float32)
    max_positions = np.zeros(maxima.shape, np.int64)
    filter_indices = np.arange(num_filters)
    for text_idx, (text_start, text_end) in enumerate(pairwise(text_offsets.tolist())):
        for start in range(text_start, text_end - num_taps + 1, _BLOCK_WORDS):
            size = min(_BLOCK_WORDS, text_end - num_taps + 1 - start)
            vectors = network.embeddings.take(
                rows[:, start : start + size + num_taps - 1], 0
            ).sum(0)
            feature_maps = sum(
                kernel @ vectors[tap : tap + size].T
                for tap, kernel in enumerate(network.kernels)
            )
            block_argmax = feature_maps.argmax(axis=1)
            block_max = feature_maps[filter_indices, block_argmax]
            np.copyto(
                max_positions[text_idx],
                start + block_argmax,
                where=block_max > maxima[text_idx],
            )
            np.maximum(maxima[text_idx], block_max, out=maxima[text_idx])
    pooled = np.maximum(maxima + network.biases, 0)
    logits = (pooled.astype(np.float64) * network.output).sum(
        axis=1
    ) + network.output_bias
    return 0.5 + 0.5 * np.tanh(logits / 2), pooled, max_positions


def _backward(
    network: Network, rows: np.ndarray, text_offsets: np.ndarray, labels: np.ndarray
) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
    """Compute gradients of the summed loss for the dense weights and the embedding rows in use.

    Max pooling propagates the gradient only to the window with each filter's maximum activation.
    """
    probabilities, pooled, max_positions = _forward(network, rows, text_offsets)
    errors = (probabilities - labels).astype(np.float32)
    conv_grads = errors[:, None] * network.output * (pooled > 0)
    used_rows = rows[
        :, max_positions[:, None, :] + np.arange(len(network.kernels))[:, None]
    ]
    windows = network.embeddings[used_rows].sum(0)
    scale = conv_grads[:, None, :, None]
    dense_grads = (
        (scale * windows).sum(0),
        conv_grads.sum(0),
        errors @ pooled,
        errors.sum(keepdims=True),
    )
    return dense_grads, used_rows, scale * network.kernels


def _init_network(
    design: NetworkConfig, tap_mask: np.ndarray, random: np.random.Generator
) -> Network:
    """Initialise small random weights, biasing each filter to the first embedding dimension."""
    num_taps, num_filters, _ = tap_mask.shape
    kernels = random.normal(0, 0.1, (num_taps, num_filters, design.dimensions))
    kernels[0, :, 0] += 0.3
    return Network(
        row_of=np.arange(design.buckets, dtype=np.int32),
        embeddings=np.zeros((design.buckets, design.dimensions), np.float32),
        kernels=(kernels * tap_mask).astype(np.float32),
        biases=np.zeros(num_filters, np.float32),
        output=random.normal(0.1, 0.1, num_filters).astype(np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def _compute_label_association(
    encoded_texts: Sequence[np.ndarray], labels: np.ndarray, buckets: int
) -> np.ndarray:
    """Score each embedding row's association with label 1, to initialise the embeddings.

    With random initialisation, max pooling would overfit to arbitrary rare words in each text.
    The score uses the row's positive rate in excess of the base rate, shrunk for rare rows.
    """
    doc_counts = np.zeros((2, buckets), np.float32)
    for rows, label in zip(encoded_texts, labels):
        doc_counts[label, rows.ravel()] += 1
    total = doc_counts.sum(axis=0)
    base_rate = labels.mean()
    excess = (doc_counts[1] - base_rate * total) / (1 - base_rate)
    return np.maximum(excess / (total + 5), 0) ** 2
