"""Arrow UDF helpers that pass texts to a NumPy kernel in chunks of about a megabyte."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from radiolake.functions import ColumnOrName
from radiolake.llm.expressions import utf8_bytes

# Kernels allocate several arrays with one entry per word; at this size they fit in the CPU cache.
CHUNK_BYTES = 2**20


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices, grouping texts that start in the same ``CHUNK_BYTES`` block."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_texts(
    func: Callable[..., list], return_type: str, text: ColumnOrName, *args: ColumnOrName
) -> Column:
    """Apply ``func(texts, *args)`` as an Arrow UDF that returns a column of ``return_type``.

    ``func`` receives equal-length lists, with texts as UTF-8 bytes, and returns one value per text.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def run(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(
                func(*(column[rows].to_pylist() for column in columns)), arrow_type
            )
            for rows in iter_chunk_slices(columns[0])
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(run, data_type)(utf8_bytes(text), *args)
