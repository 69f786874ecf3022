"""Grey-level statistics for a single image, computed on its first channel."""

from fractions import Fraction

import numpy as np

Mask = tuple[int, int] | None


def count_levels(
    pixels: np.ndarray, mask: Mask = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct levels strictly between the mask bounds, with pixel counts."""
    grey = pixels[:, :, 0].astype(np.intp, casting="safe").ravel()
    min_level = grey.min()
    counts = np.bincount(grey - min_level)
    levels = np.flatnonzero(counts) + min_level
    if mask is not None:
        levels = levels[(levels > mask[0]) & (levels < mask[1])]
    return levels, counts[levels - min_level]


def mode(levels: np.ndarray, counts: np.ndarray) -> int | None:
    """Return the most frequent level, breaking ties in favour of the smallest."""
    return int(levels[counts.argmax()]) if len(levels) else None


def bin_levels(
    levels: np.ndarray, counts: np.ndarray, bins: int
) -> tuple[float, float, np.ndarray]:
    """Return the start, span and counts of an equal-width histogram from min to max level."""
    start = int(levels[0])
    span = int(levels[-1] - levels[0])
    if span:
        bin_indices = np.minimum((levels - start) * bins // span, bins - 1)
    else:
        start = start - 0.5
        span = 1
        bin_indices = [bins // 2]
    return (
        float(start),
        float(span),
        np.bincount(bin_indices, counts, bins).astype(np.int64),
    )


def otsu(levels: np.ndarray, counts: np.ndarray) -> tuple[int | None, float | None]:
    """Return the Otsu threshold and the fraction of pixels above it.

    The threshold is the level that maximises between-class variance (Otsu, 1979).
    """
    if len(levels) < 2:
        return None, None
    cum_counts = np.cumsum(counts)
    cum_sums = np.cumsum(counts * levels)
    bg_counts = cum_counts[:-1]
    fg_counts = cum_counts[-1] - cum_counts[:-1]
    bg_sums = cum_sums[:-1]
    fg_sums = cum_sums[-1] - cum_sums[:-1]
    variance = (fg_sums / fg_counts - bg_sums / bg_counts) ** 2 * bg_counts * fg_counts

    def compute_exact_variance(index: int) -> Fraction:
        bg_count = int(bg_counts[index])
        fg_count = int(fg_counts[index])
        scaled_mean_diff = (
            int(fg_sums[index]) * bg_count - int(bg_sums[index]) * fg_count
        )
        return Fraction(scaled_mean_diff * scaled_mean_diff, bg_count * fg_count)

    # Floating point can't distinguish ties from near ties, so compare the top candidates exactly.
    best = max(
        np.flatnonzero(variance >= variance.max() * (1 - 1e-9)),
        key=compute_exact_variance,
    )
    return int(levels[best]), float(fg_counts[best] / cum_counts[-1])
