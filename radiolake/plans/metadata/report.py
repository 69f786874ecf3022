"""Metadata exploration report job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.operators import labels
from radiolake.operators.cleaning import union_rows
from radiolake.operators.profiling import demographic_profile
from radiolake.plans.populations import (
    CLINICAL_COLUMNS,
    GENDER_AND_VIEW,
    distinct_adult_images,
    union_with_source,
    read_metadata_lists,
)
from radiolake.protocol import TARGET_LABEL
from radiolake.sources.archive import Archive
from radiolake.sources.exports import FULL
from radiolake.sources.locations import resolve_output_folder
from radiolake.sources.tables import write_results, write_tables_concurrently


def metadata_exploration_report(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    max_flags: int = labels.MAX_FLAGS,
) -> DataFrame:
    """Clean both metadata lists and profile adults by age, gender, view, label and label combination.

    Both lists use the full list's label vocabulary so that their counts are comparable. Writes
    ``full_adults`` and ``sample_adults`` with multi-hot labels, ``vocabulary`` and ``report``.
    """
    archive = Archive(spark, archive_dir)
    archive.check("studies", "sample_studies")
    output = resolve_output_folder(spark, output_dir, "metadata_exploration_report")
    metadata = read_metadata_lists(archive)
    vocabulary = labels.flag_vocabulary(metadata[FULL], max_flags)
    cleaned = {
        f"{source}_adults": labels.multi_hot(
            distinct_adult_images(df, *CLINICAL_COLUMNS), vocabulary
        )
        for source, df in metadata.items()
    }
    stored = write_tables_concurrently(
        output, vocabulary=labels.vocabulary_table(spark, vocabulary), **cleaned
    )

    images = union_with_source(
        {source: stored[f"{source}_adults"] for source in metadata}
    )
    source_labels = stored["vocabulary"].withColumn(
        "source", F.explode(F.lit(list(metadata)))
    )
    totals = labels.label_totals(images, source_labels, by=["source"])
    combinations = labels.top_label_combinations(images, TARGET_LABEL, by=["source"])
    report = union_rows(
        demographic_profile(images, "source", list(metadata), GENDER_AND_VIEW),
        _to_report_section(totals, "label", item="label"),
        _to_report_section(combinations, "combination", item="finding_labels"),
    )
    return write_results(report, output / "report")


def _to_report_section(counts: DataFrame, section: str, item: str) -> DataFrame:
    return counts.select(
        "source", F.lit(section).alias("section"), F.col(item).alias("item"), "n"
    )
