"""PCA whitening of embeddings, using an exact covariance derived from variances alone.

Vectors are quantized to an integer grid and deduplicated, so heavily duplicated documents don't
bias the result. Spark computes exact integer sums of squared centred values for each dimension
and each pairwise sum of dimensions. The polarisation identity,

    2 cov(a, b) = var(a + b) - var(a) - var(b),

then gives all covariances without cancellation error and independently of partitioning. Only
these totals, one per pair of dimensions, are collected to the driver for eigendecomposition.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.llm.documents import pack_rows, unpack_rows
from radiolake.operators.arrow import to_matrix, sum_over_batches
from radiolake.sources.tables import materialize

# The covariance matrix is decomposed on the driver and takes 128 MiB at this size.
MAX_DIMENSIONS = 4_096

_DECIMAL_PRECISION = 38
_DECIMAL_TYPE = f"decimal({_DECIMAL_PRECISION}, 0)"
_VALUES_PER_BATCH = 2**16
_WHITENED_SCHEMA = f"struct<deviation: {_DECIMAL_TYPE}, whitened: array<double>>"


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes each vector element ``c`` to the integer ``floor(scale * c) + offset``.

    Elements more than ``max_steps`` steps from zero are out of range. With the defaults, sums of
    squares stay exact for a hundred billion vectors.
    """

    scale: float = 64
    offset: int = 1_000_000
    max_steps: int = 2**42

    def holds(self, vector: Column) -> Column:
        """Check that a vector is non-empty and has no null, NaN or out-of-range elements."""
        in_range = F.forall(vector, lambda x: F.abs(self._steps(x)) <= self.max_steps)
        return in_range & (F.size(vector) > 0)

    def snap(self, vector: Column) -> Column:
        """Quantize a vector to integers. The vector must satisfy ``holds``."""
        return F.transform(vector, lambda x: F.floor(self._steps(x)) + self.offset)

    def _steps(self, element: Column) -> Column:
        return element.cast("double") * self.scale


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` distinct vectors with per-dimension ``sums``.

    ``variances`` holds the top eigenvalues in descending order. The columns of ``components`` are
    their unit eigenvectors, signed so that the largest-magnitude element is positive.
    Zero-variance directions are excluded.
    """

    grid: QuantizationGrid
    count: int
    sums: tuple[int, ...]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Project quantized vectors, one per row, into the whitened space."""
        centre, remainders = _integer_mean(self.count, self.sums)
        centred = vectors - centre - remainders / self.count
        return centred @ (self.components / np.sqrt(self.variances))


def distinct_vectors(
    df: DataFrame,
    column: str = "embedding",
    grid: QuantizationGrid = QuantizationGrid(),
) -> DataFrame:
    """Quantize, deduplicate and materialize vectors as column ``x`` for ``fit_whitening``.

    Vectors that fail ``grid.holds`` are dropped, as are those whose length differs from the most
    common length among the distinct vectors. Ties go to the greater length.
    """
    quantized = df.filter(grid.holds(F.col(column))).select(
        grid.snap(F.col(column)).alias("x")
    )
    vectors = materialize(quantized.distinct(), "distinct-vectors")
    length_counts = vectors.groupBy(F.size("x").alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
    if most_common and most_common.length > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors may have {MAX_DIMENSIONS} dimensions, not {most_common.length}"
        )
    return vectors.filter(F.size("x") == most_common.length) if most_common else vectors


def fit_whitening(
    vectors: DataFrame,
    max_components: int = 16,
    grid: QuantizationGrid = QuantizationGrid(),
) -> WhiteningModel:
    """Fit up to ``max_components`` principal components on the output of ``distinct_vectors``.

    Uses the population covariance (divisor n). Low-rank input gives fewer components, and fewer
    than two vectors give none. Eigenvectors of tied eigenvalues are arbitrary but deterministic.
    """
    elements = vectors.select(F.posexplode("x").alias("dimension", "value"))
    by_dimension = elements.groupBy("dimension").agg(
        F.count("*"), F.sum(elements.value.cast(_DECIMAL_TYPE))
    )
    totals = sorted(by_dimension.collect())
    if not totals:
        return WhiteningModel(grid, 0, (), np.empty(0), np.empty((0, 0)), 0.0)
    count = totals[0][1]
    sums = tuple(int(total) for _, _, total in totals)
    covariance = polarised_covariance(vectors, count, sums)
    variances, eigenvectors = (array[..., ::-1] for array in np.linalg.eigh(covariance))
    tolerance = variances[0] * len(variances) * np.finfo(float).eps
    top_k = np.arange(min(max_components, np.count_nonzero(variances > tolerance)))
    signs = np.sign(eigenvectors[np.abs(eigenvectors[:, top_k]).argmax(axis=0), top_k])
    trace = float(np.trace(covariance))
    return WhiteningModel(
        grid, count, sums, variances[top_k], eigenvectors[:, top_k] * signs, trace
    )


def polarised_covariance(
    vectors: DataFrame, count: int, sums: tuple[int, ...]
) -> np.ndarray:
    """Compute the covariance of ``count`` vectors with known ``sums``, rounding each entry once."""
    centre, remainders = _integer_mean(count, sums)
    partial_sums = vectors.mapInArrow(
        partial(_sum_squares, centre), f"pair int, squares {_DECIMAL_TYPE}"
    )
    totals = (
        partial_sums.groupBy("pair").agg(F.sum("squares").alias("squares")).toArrow()
    )
    squares = np.array(
        list(map(int, totals.sort_by("pair")["squares"].to_pylist())), object
    )

    # The sums of squares are centred on the floor of the mean. Recentring on the exact mean gives
    # the variances scaled by count**2, which are still integers.
    i, j = np.triu_indices(len(sums))
    is_diagonal = i == j
    shifts = np.where(is_diagonal, remainders[i], remainders[i] + remainders[j])
    scaled_vars = count * squares - shifts.astype(object) ** 2
    diagonal = scaled_vars[is_diagonal]
    scaled_cov = np.where(
        is_diagonal, 2 * scaled_vars, scaled_vars - diagonal[i] - diagonal[j]
    )
    covariance = np.empty((len(sums), len(sums)))
    covariance[i, j] = covariance[j, i] = scaled_cov / (2 * count**2)
    return covariance


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened`` (one value per component) and ``deviation`` columns without a shuffle.

    ``deviation`` is the squared distance from the mean scaled by ``count**2``. It is an exact
    integer for ranking outliers, or null if it exceeds 38 digits.

    Rows are dropped if their vector fails ``grid.holds`` or its length doesn't match the model.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with the
    output names are overwritten.
    """
    vector, grid = F.col(column), model.grid
    valid_df = df.filter(grid.holds(vector) & (F.size(vector) == len(model.sums)))

    @F.arrow_udf(_WHITENED_SCHEMA)
    def whiten_batch(quantized: pa.Array) -> pa.Array:
        vectors = to_matrix(quantized)
        projected = model.project(vectors)
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projected.shape[1]
        whitened = pa.ListArray.from_arrays(offsets, projected.ravel())
        deviations = _to_decimal_array(_scaled_squared_distances(model, vectors))
        return pa.StructArray.from_arrays(
            [deviations, whitened], ["deviation", "whitened"]
        )

    return unpack_rows(pack_rows(valid_df, x=grid.snap(vector)), whiten_batch("x"))


def identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity."""
    n_components = len(model.variances)
    if not n_components or not (count := vectors.count()):
        return 0.0

    def add_values(total: np.ndarray, batch: pa.RecordBatch) -> None:
        total += model.project(to_matrix(batch["x"])).sum(axis=0)

    def add_products(total: np.ndarray, batch: pa.RecordBatch) -> None:
        centred = model.project(to_matrix(batch["x"])) - mean
        total += centred.T @ centred

    mean = sum_over_batches(vectors, add_values, (n_components,)) / count
    covariance = (
        sum_over_batches(vectors, add_products, (n_components, n_components)) / count
    )
    return float(np.abs(covariance - np.eye(n_components)).max())


def _integer_mean(count: int, sums: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Return the floor of the mean and the division remainder for each dimension."""
    return tuple(np.array([divmod(total, count) for total in sums], np.int64).T)


def _sum_squares(
    centre: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sums of squares per dimension and pairwise sum, in upper-triangle order."""
    n_dims, totals = len(centre), None
    block_size = max(_VALUES_PER_BATCH // n_dims, 1)
    for batch in batches:
        centred = to_matrix(batch["x"]) - centre
        centred = _widen_if_overflow(
            centred, 4 * int(np.abs(centred).max()) ** 2 * len(centred)
        )
        squares = np.zeros((n_dims, n_dims), centred.dtype)
        for start in range(0, len(centred), block_size):
            block = centred[start : start + block_size].T.copy()
            for dimension, values in enumerate(block):
                pair_sums = block[dimension:] + values
                pair_sums[0] = values
                squares[dimension, dimension:] += (pair_sums * pair_sums).sum(axis=1)
        batch_totals = squares[np.triu_indices(n_dims)].astype(object)
        totals = batch_totals if totals is None else totals + batch_totals
    if totals is not None:
        pair_ids = np.arange(len(totals), dtype=np.int32)
        yield pa.record_batch({"pair": pair_ids, "squares": _to_decimal_array(totals)})


def _scaled_squared_distances(model: WhiteningModel, vectors: np.ndarray) -> np.ndarray:
    """Sum ``(count * x - sums)**2`` per row, in expanded form to keep intermediates small."""
    count = model.count
    centre, remainders = _integer_mean(count, model.sums)
    max_abs = int(np.abs(vectors - centre).max())
    centred = _widen_if_overflow(
        vectors - centre, max_abs * max(max_abs, count) * len(centre)
    )
    squares = (centred * centred).sum(axis=1)
    products = (centred * remainders).sum(axis=1)
    constant = sum(remainder**2 for remainder in remainders.tolist())
    return (
        count**2 * squares.astype(object)
        - 2 * count * products.astype(object)
        + constant
    )


def _widen_if_overflow(values: np.ndarray, max_result: int) -> np.ndarray:
    """Cast to arbitrary-precision Python integers if ``max_result`` would overflow int64."""
    return values if max_result < 2**63 else values.astype(object)


def _to_decimal_array(values: np.ndarray) -> pa.Array:
    limit = 10**_DECIMAL_PRECISION
    decimals = [Decimal(value) if value < limit else None for value in values]
    return pa.array(decimals, pa.decimal128(_DECIMAL_PRECISION))
