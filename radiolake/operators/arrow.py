"""Arrow stages that apply NumPy functions to the rows, groups or batches of a DataFrame."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from radiolake.kernels.pixels import unpack_pixels
from radiolake.session import get_target_parallelism

# Image storage schema. Pixel data is row-major, channels-last and little-endian.
PIXEL_SCHEMA = "height int, width int, channels int, dtype string, data binary"
PIXEL_COLUMNS = ("height", "width", "channels", "dtype", "data")

# Target output batch size, since results can be far larger than their inputs.
RESULT_BATCH_BYTES = 2**22

# Number of input rows converted to Python objects at a time.
_CONVERTED_ROWS = 256

RowStream = Callable[[Iterator[tuple]], Iterable[tuple | None]]


class EncodedImages(NamedTuple):
    """Encoded image files, used in place of an image DataFrame and decoded by the consuming stage.

    ``decode`` maps a stream of ``content`` values to pairs of pixels (or None) and ``header``
    column values. Decoding lazily keeps full-resolution pixels inside the Python worker.
    """

    files: DataFrame
    decode: Callable[
        [Iterator[bytes | None]], Iterable[tuple[np.ndarray | None, tuple]]
    ]
    header: str


Images = DataFrame | EncodedImages


def map_row_stream(
    rows: DataFrame,
    inputs: Sequence[str | Column],
    func_factory: Callable[[], RowStream],
    result_schema: str,
) -> DataFrame:
    """Replace the columns named in ``inputs`` with those declared in ``result_schema``.

    ``func_factory`` is called once per task. The function it returns must yield one result per
    input tuple, with None for an all-null row, and may read ahead to process rows in batches.
    Other columns pass through without conversion.
    """
    input_names = {name for name in inputs if isinstance(name, str)}
    passthrough_fields = [
        field for field in rows.schema if field.name not in input_names
    ]
    schema = StructType(passthrough_fields + StructType.fromDDL(result_schema).fields)
    arrow_schema = to_arrow_schema(schema)
    n_passthrough = len(passthrough_fields)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _retain_freed_memory()
        func = func_factory()
        for batch in batches:
            offset = 0
            results = func(_columns_to_tuples(batch.columns[n_passthrough:]))
            for result_cols in _results_to_columns(
                results, arrow_schema.types[n_passthrough:]
            ):
                passthrough_cols = batch.slice(offset, len(result_cols[0])).columns[
                    :n_passthrough
                ]
                offset += len(result_cols[0])
                yield pa.RecordBatch.from_arrays(
                    passthrough_cols + result_cols, schema=arrow_schema
                )

    input_cols = [
        col if isinstance(col, str) else col.alias(f"_argument_{i}")
        for i, col in enumerate(inputs)
    ]
    return rows.select(
        *[field.name for field in passthrough_fields], *input_cols
    ).mapInArrow(map_partition, schema)


def map_image_stream(
    images: Images,
    func_factory: Callable[[], RowStream],
    result_schema: str,
    arguments: Sequence[Column] = (),
) -> DataFrame:
    """Apply ``map_row_stream`` to ``(pixels, arguments)`` pairs, where pixels may be None."""
    if not isinstance(images, EncodedImages):

        def map_decoded(
            func: RowStream, rows: Iterator[tuple]
        ) -> Iterable[tuple | None]:
            return func(_unpack_image_and_arguments(*row) for row in rows)

        inputs = [*PIXEL_COLUMNS, *arguments]
        return map_row_stream(
            images, inputs, lambda: partial(map_decoded, func_factory()), result_schema
        )

    files, decode, header_schema = images
    null_row = (None,) * len(StructType.fromDDL(result_schema))

    def map_encoded(func: RowStream, rows: Iterator[tuple]) -> Iterator[tuple]:
        arg_queue, header_queue = deque(), deque()
        contents = _buffer_passthrough(((row[0], row[1:]) for row in rows), arg_queue)
        decoded = _buffer_passthrough(decode(contents), header_queue)
        for result in func((pixels, arg_queue.popleft()) for pixels in decoded):
            yield *(result or null_row), *header_queue.popleft()

    inputs = ["content", *arguments]
    result_schema = f"{result_schema}, {header_schema}"
    return map_row_stream(
        files, inputs, lambda: partial(map_encoded, func_factory()), result_schema
    )


def map_images(
    images: Images,
    func: Callable[..., tuple],
    result_schema: str,
    arguments: Sequence[Column] = (),
) -> DataFrame:
    """Replace the pixel columns with ``func(pixels, *arguments)``, or nulls for missing pixels."""

    def map_rows(rows: Iterator[tuple]) -> Iterator[tuple | None]:
        return (
            None if pixels is None else func(pixels, *values) for pixels, values in rows
        )

    return map_image_stream(images, lambda: map_rows, result_schema, arguments)


def map_groups(
    rows: DataFrame,
    by: Sequence[str],
    func: Callable[[pa.Table], list[tuple]],
    result_schema: str,
) -> DataFrame:
    """Apply ``func`` to each group and return its result rows prefixed with the grouping keys.

    Each group is loaded into memory, so the caller must bound the group size.
    """
    schema = StructType(
        [rows.schema[name] for name in by] + StructType.fromDDL(result_schema).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        key_values = [value.as_py() for value in key]
        results = [
            dict(zip(arrow_schema.names, (*key_values, *row))) for row in func(group)
        ]
        return pa.Table.from_pylist(results, arrow_schema)

    # Small groups can still be expensive, so fix the partition count to prevent AQE coalescing.
    repartitioned = rows.repartition(get_target_parallelism(rows.sparkSession), *by)
    return repartitioned.groupBy(*by).applyInArrow(apply_to_group, schema)


def sum_over_batches(
    rows: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Accumulate all batches into an array of the given ``shape`` using ``add_batch``.

    Each task updates one running total in place, and Spark sums those totals element-wise.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            add_batch(total, batch)
        indices = np.flatnonzero(total)
        yield pa.record_batch({"entry": indices, "value": total.ravel()[indices]})

    partial_sums = rows.mapInArrow(sum_partition, "entry bigint, value double")
    indices, values = partial_sums.groupBy("entry").sum("value").toArrow().columns
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = values.to_numpy()
    return total


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def batched_by_size(
    items: Iterable, size_of: Callable[..., int], limit: int
) -> Iterator[list]:
    """Batch consecutive items, flushing each batch once its total size reaches ``limit``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _unpack_image_and_arguments(
    height: int, width: int, channels: int, dtype: str, data: bytes | None, *values
) -> tuple[np.ndarray | None, tuple]:
    return (
        None if data is None else unpack_pixels(height, width, channels, dtype, data)
    ), values


def _buffer_passthrough(pairs: Iterable[tuple], queue: deque) -> Iterator:
    """Yield the first item of each pair and enqueue the second, so consumers can read ahead."""
    for item, passthrough in pairs:
        queue.append(passthrough)
        yield item


def _retain_freed_memory() -> None:
    """Make the allocator reuse temporary array memory across images, which halves warp time.

    glibc returns freed memory to the OS unless a larger block, of up to 32 MiB, has already been
    allocated and freed (see mallopt(3)). This block is never accessed, so it costs nothing.
    """
    np.empty(30 * 2**20, np.uint8)


def _columns_to_tuples(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), _CONVERTED_ROWS):
        yield from zip(
            *(column.slice(start, _CONVERTED_ROWS).to_pylist() for column in columns)
        )


def _results_to_columns(
    results: Iterable[tuple | None], types: Sequence[pa.DataType]
) -> Iterator[list[pa.Array]]:
    """Batch result rows by size and yield each batch as a list of Arrow columns."""
    element_bytes = {
        i: data_type.value_type.byte_width if pa.types.is_list(data_type) else 1
        for i, data_type in enumerate(types)
        if pa.types.is_list(data_type) or pa.types.is_binary(data_type)
    }

    def estimate_row_bytes(row: tuple) -> int:
        return sum(
            len(row[i]) * width
            for i, width in element_bytes.items()
            if row[i] is not None
        )

    rows = (result or (None,) * len(types) for result in results)
    for batch in batched_by_size(rows, estimate_row_bytes, RESULT_BATCH_BYTES):
        yield [
            pa.array(values, data_type) for values, data_type in zip(zip(*batch), types)
        ]
