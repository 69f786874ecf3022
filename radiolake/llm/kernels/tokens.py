"""Byte-level alignment of the tokens that two tokenizers produce for the same text.

Common tokenizers never merge across a space that follows a word, so texts are split into
*segments* at those spaces. Each distinct segment is encoded and aligned once, and a text's
alignment is the concatenation of its segments' alignments.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from radiolake.llm.kernels.words import concat_ranges

# Characters a tokenizer may treat as whitespace. U+180E was whitespace in older Unicode versions.
WHITESPACE_BYTES = tuple(
    chr(code).encode()
    for code in range(0x3001)
    if chr(code).isspace() or code == 0x180E
)

_ENCODE_BATCH_BYTES = 2**17


class TokenizerAdapter(NamedTuple):
    """A tokenizer's batch encoder for space-prefixed strings, and the bytes of each token id."""

    encode: Callable[[list[str]], list[list[int]]]
    spellings: pa.Array


class TextAlignment(NamedTuple):
    """One text's token and group counts, ``groups`` (as ``a1,a2|b1;a3|b2,b3``) and ``links``.

    A link is a pair of tokens that overlap by at least one byte, encoded as
    ``id_a * vocab_size_b + id_b``.
    """

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: bytes = b""
    links: np.ndarray = np.empty(0, np.int64)


def align(
    a: TokenizerAdapter, b: TokenizerAdapter, texts: Sequence[bytes], use_segments: bool
) -> Iterator[TextAlignment]:
    """Yield the token alignment of each UTF-8 text, with a space prepended.

    The alignment is empty if the text is empty or does not round-trip through both tokenizers.
    """
    segments, text_offsets = _split_segments(texts, use_segments)
    dict_encoded = segments.dictionary_encode()
    distinct = dict_encoded.dictionary
    segment_ids = dict_encoded.indices.to_numpy()
    batch_ids = np.cumsum(pc.binary_length(distinct).to_numpy()) // _ENCODE_BATCH_BYTES
    batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    results = [
        _align_segments(a, b, distinct[start:end])
        for start, end in pairwise([*batch_starts, len(distinct)])
    ]
    counts, groups, links = zip(*results)
    counts = np.concatenate(counts)
    groups = pa.concat_arrays(groups)
    links = np.concatenate(links)
    link_offsets = np.cumsum(counts[:, 3]) - counts[:, 3]

    for text, (start, end) in zip(texts, pairwise(text_offsets.tolist())):
        text_segments = segment_ids[start:end]
        text_counts = counts.take(text_segments, axis=0)
        if not text or not text_counts.all():
            yield TextAlignment()
            continue
        text_groups = (
            _join_runs(groups.take(text_segments), [len(text_segments)], ";")[0]
            .as_buffer()
            .to_pybytes()
        )
        text_links = links.take(
            concat_ranges(link_offsets.take(text_segments), text_counts[:, 3])
        )
        yield TextAlignment(
            *text_counts.sum(axis=0)[:3].tolist(), text_groups, text_links
        )


def _split_segments(
    texts: Sequence[bytes], use_segments: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return all segments, each with its leading space, and each text's offset into them."""
    data = np.frombuffer(b" ".join([b"", *texts]), np.uint8)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    is_start = np.zeros(len(data) + 1, bool)
    is_start[text_starts] = True
    if use_segments:
        is_whitespace_suffix = np.zeros((256, 256), bool)
        for whitespace in WHITESPACE_BYTES:
            is_whitespace_suffix[..., *whitespace[-2:]] = True
        spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
        follows_word = ~is_whitespace_suffix[data[spaces - 2], data[spaces - 1]]
        is_start[spaces[follows_word & ~is_start[spaces + 1]]] = True
    starts = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers)
    return segments, np.searchsorted(starts, text_starts)


def _align_segments(
    a: TokenizerAdapter, b: TokenizerAdapter, segments: pa.Array
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return per-segment counts, per-segment serialized groups and a flat array of all links.

    The count columns are A tokens, B tokens, groups and links.
    """
    strings = segments.to_pylist()
    segment_bytes = segments.cast(pa.binary())
    encoded, is_lossless = [], np.ones(len(segments), bool)
    for tokenizer in (a, b):
        tokens = pa.array(tokenizer.encode(strings), pa.list_(pa.int64()))
        decoded = _join_runs(
            tokenizer.spellings.take(tokens.values), tokens.offsets[1:], ""
        )
        is_lossless &= pc.equal(decoded, segment_bytes).to_numpy(zero_copy_only=False)
        encoded.append(tokens)

    ids_a, ids_b = (tokens.filter(is_lossless).flatten() for tokens in encoded)
    ends_a = np.cumsum(pc.binary_length(a.spellings.take(ids_a)).to_numpy())
    ends_b = np.cumsum(pc.binary_length(b.spellings.take(ids_b)).to_numpy())
    # At every token boundary, link the A and B tokens that contain the preceding byte.
    ends = np.flatnonzero(np.bincount(np.append(ends_a, ends_b)))
    idx_a = np.searchsorted(ends_a, ends)
    idx_b = np.searchsorted(ends_b, ends)
    links = ids_a.to_numpy()[idx_a] * len(b.spellings) + ids_b.to_numpy()[idx_b]

    is_group_end = ends_a[idx_a] == ends_b[idx_b]
    id_lists = [
        _join_runs(ids.cast(pa.large_string()), idx[is_group_end] + 1, ",")
        for ids, idx in ((ids_a, idx_a), (ids_b, idx_b))
    ]
    groups = pc.binary_join_element_wise(*id_lists, pa.scalar("|", pa.large_string()))
    segment_ends = np.cumsum(pc.binary_length(segment_bytes).to_numpy() * is_lossless)
    cum_counts = [
        np.searchsorted(offsets, segment_ends, "right")
        for offsets in (ends_a, ends_b, ends[is_group_end], ends)
    ]
    counts = np.diff(np.column_stack(cum_counts), axis=0, prepend=0)
    return counts, _join_runs(groups, cum_counts[2], ";"), links


def _join_runs(values: pa.Array, ends: Sequence[int], separator: str) -> pa.Array:
    """Split ``values`` into runs at the ``ends`` offsets and join each run with ``separator``."""
    runs = pa.LargeListArray.from_arrays(np.append(0, ends).astype(np.int64), values)
    return pc.binary_join(runs, pa.scalar(separator, values.type))
