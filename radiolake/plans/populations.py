"""Base image datasets shared by multiple queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiolake.functions import ColumnOrName
from radiolake.functions.ages import parse_age
from radiolake.functions.labels import label_flag
from radiolake.functions.metrics import is_valid_prediction
from radiolake.operators.cleaning import deduplicate_images, filter_range, union_rows
from radiolake.operators.cohorts import contrast_cohorts
from radiolake.operators.ordering import latest_per_key
from radiolake.sources.archive import Archive
from radiolake.sources.exports import FULL, SAMPLE

# Per-image metadata columns, excluding acquisition geometry.
CLINICAL_COLUMNS = (
    "finding_labels",
    "follow_up",
    "patient_id",
    "age",
    "gender",
    "view_position",
)
# Report grouping attributes, mapped from display name to source column.
GENDER_AND_VIEW = {"gender": "gender", "view": "view_position"}


def read_sample_list(archive: Archive) -> DataFrame:
    """Read the sample metadata and add ``age`` in whole years."""
    return archive.read("sample_studies").withColumn("age", parse_age("age_text"))


def read_metadata_lists(archive: Archive) -> dict[str, DataFrame]:
    """Read the unfiltered full and sample metadata lists, keyed by source name."""
    return {FULL: archive.read("studies"), SAMPLE: read_sample_list(archive)}


def union_with_source(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending a ``source`` column with each table's name."""
    return union_rows(
        *(df.select(F.lit(name).alias("source"), "*") for name, df in tables.items())
    )


def distinct_adult_images(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return deduplicated images of adults and patients of unknown age."""
    return deduplicate_images(filter_range(df), *columns)


def labelled_images(archive: Archive, *columns: ColumnOrName) -> DataFrame:
    """Return the full list's deduplicated images, with ``label`` 1 for pneumonia and 0 otherwise."""
    return deduplicate_images(
        archive.read("studies"), *columns, label_flag().alias("label")
    )


def sample_cohorts(archive: Archive, controls: Sequence[str] = ()) -> DataFrame:
    """Return ``(cohort, image_id)`` pairs for the sample's adult pneumonia and contrast cohorts."""
    members = contrast_cohorts(
        filter_range(read_sample_list(archive)), controls=controls
    )
    return members.select("cohort", "image_id").distinct()


def latest_scores(archive: Archive) -> DataFrame:
    """Return the latest valid ``label`` and ``score`` per run and non-null ``image_id``.

    Ties are broken by highest score, then highest label.
    """
    scores = archive.read("predictions").filter(
        is_valid_prediction() & F.isnotnull("image_id")
    )
    latest = latest_per_key(
        scores, ["run_id", "image_id"], ["scored_at", "score", "label"]
    )
    return latest.drop("scored_at")
