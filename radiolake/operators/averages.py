"""Per-cohort mean images."""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from radiolake.kernels.geometry import resize_nearest
from radiolake.kernels.pixels import unpack_pixels
from radiolake.operators.arrow import PIXEL_COLUMNS, to_matrix, map_groups
from radiolake.protocol import INPUT_SIZE

_TOTALS_SCHEMA = "cohort string, row_no int, images bigint, sums array<bigint>, squares array<bigint>"


def mean_images(members: DataFrame, size: int = INPUT_SIZE) -> DataFrame:
    """Compute the ``images`` count and per-pixel ``mean`` and ``std`` by ``cohort`` and ``row_no``.

    ``members`` has integer pixels and ``cohorts``, an array of names from a small, known set.
    Greyscale images are resized to a square with nearest-neighbour interpolation. Each task
    pre-aggregates exact integer sums, so only one total per task and cohort is shuffled.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros((2, size, size), np.int64))
        image_counts = Counter()
        for row in (row for batch in batches for row in zip(*batch.columns)):
            cohorts, *pixel_fields = (value.as_py() for value in row)
            pixels = resize_nearest(unpack_pixels(*pixel_fields), size, size)[
                :, :, 0
            ].astype(np.int64)
            for cohort in cohorts:
                totals[cohort][0] += pixels
                totals[cohort][1] += pixels * pixels
            image_counts.update(cohorts)
        for cohort, (sums, squares) in totals.items():
            yield pa.record_batch(
                {
                    "cohort": [cohort] * size,
                    "row_no": np.arange(size, dtype=np.int32),
                    "images": [image_counts[cohort]] * size,
                    "sums": list(sums),
                    "squares": list(squares),
                }
            )

    def compute_stats(group: pa.Table) -> list[tuple]:
        image_count = int(group["images"].to_numpy().sum())
        mean, mean_square = (
            to_matrix(group[name].combine_chunks()).sum(axis=0) / image_count
            for name in ("sums", "squares")
        )
        return [(image_count, mean, np.sqrt(np.maximum(mean_square - mean**2, 0)))]

    partial_sums = members.select("cohorts", *PIXEL_COLUMNS).mapInArrow(
        sum_partition, _TOTALS_SCHEMA
    )
    result_schema = "images bigint, mean array<double>, std array<double>"
    return map_groups(partial_sums, ["cohort", "row_no"], compute_stats, result_schema)
