"""Loading and validation of stored feature vectors from a pretrained network."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake.functions.metrics import is_finite
from radiolake.sources.archive import Archive
from radiolake.sources.locations import Location
from radiolake.sources.tables import read_results

FEATURE_DIM = 32


class FeatureVectors(NamedTuple):
    """A DataFrame of ``(image_id, features)`` and the dimension shared by its vectors."""

    rows: DataFrame
    width: int


def load_feature_vectors(
    archive: Archive, features_dir: str | None = None
) -> FeatureVectors:
    """Load valid vectors from an ``extract_features`` output table, or from the archive by default.

    An extracted table's dimension is its most common vector length, preferring the larger on ties.
    """
    if not features_dir:
        return FeatureVectors(
            select_valid_vectors(archive.read("image_features")), FEATURE_DIM
        )
    vectors = read_results(Location(archive.spark, str(features_dir)))
    feature_dim = infer_feature_dim(vectors, features_dir)
    return FeatureVectors(select_valid_vectors(vectors, feature_dim), feature_dim)


def infer_feature_dim(vectors: DataFrame, table_name: str = "the table") -> int:
    """Return the most common non-zero length of ``features``, preferring the larger on ties."""
    counts = vectors.groupBy(F.array_size("features").alias("width")).count()
    most_common = (
        counts.filter(F.col("width") > 0)
        .orderBy(F.desc("count"), F.desc("width"))
        .first()
    )
    if most_common is None:
        raise ValueError(f"{table_name} holds no vectors")
    return most_common.width


def select_valid_vectors(
    vectors: DataFrame, feature_dim: int = FEATURE_DIM
) -> DataFrame:
    """Keep vectors of exactly ``feature_dim`` finite values, deduplicated by ``image_id``."""
    is_valid = (F.size("features") == feature_dim) & F.forall("features", is_finite)
    return vectors.filter(is_valid).dropDuplicates(["image_id"])
