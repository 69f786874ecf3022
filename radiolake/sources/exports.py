"""Parsing of study metadata CSV exports in the full and sample layouts.

Fields are read by position because the full layout's header is unusable: commas split its two
bracketed names into four, and its last column has no name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.functions.ages import parse_age
from radiolake.functions.metrics import is_finite

# Schema of a CSV line. The sample layout stores age as text, and the full layout has an extra
# trailing field, which is dropped.
STUDY_FIELDS = {
    "image_id": "string",
    "finding_labels": "string",
    "follow_up": "int",
    "patient_id": "bigint",
    "age": "int",
    "gender": "string",
    "view_position": "string",
    "original_width": "int",
    "original_height": "int",
    "spacing_x": "double",
    "spacing_y": "double",
}
FULL, SAMPLE = "full", "sample"
FIELD_COUNTS = {FULL: 12, SAMPLE: 11}
STATUS_OK = "ok"
# When an image has several lines, the one that sorts last by these columns takes precedence.
LINE_ORDER_COLUMNS = ("exported_at", "path", "line_no")

# Required format per numeric type. A cast alone would accept whitespace, plus signs and exponents.
NUMBER_PATTERNS = {
    "int": r"\A-?[0-9]+\z",
    "bigint": r"\A-?[0-9]+\z",
    "double": r"\A-?[0-9]+(\.[0-9]+)?\z",
}
# Matches a quoted or quote-free field (RFC 4180) and its comma, directly after the previous match.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'


def parse_exports(files: DataFrame) -> DataFrame:
    """Apply ``parse_lines`` to the data lines in each file's ``content``, adding ``line_no``."""
    return parse_lines(_extract_data_lines(files)).drop("age_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(layout, line)`` rows, adding ``status``, the study fields and ``age_text``.

    ``status`` is the first failed check among ``field_count``, ``no_image`` and ``bad_number``, or
    ``ok`` if all pass. The fields are null unless it is ``ok``. Spark's CSV reader is too lenient
    for this: it repairs stray quotes and validates only the columns that a query selects.
    """
    raw_fields = {
        name: F.nullif(F.get("_fields", index), F.lit(""))
        for index, name in enumerate(STUDY_FIELDS)
    }
    numeric_cols = {
        name: dtype for name, dtype in STUDY_FIELDS.items() if dtype in NUMBER_PATTERNS
    }
    raw_df = (
        lines.withColumn("_fields", _split_csv_fields(F.col("line")))
        .withColumns(raw_fields)
        .withColumns(
            {
                f"_{name}": _parse_number(F.col(name), dtype)
                for name, dtype in numeric_cols.items()
            }
        )
    )

    is_sample = F.col("layout") == SAMPLE
    values = {
        name: F.col(f"_{name}" if name in numeric_cols else name)
        for name in STUDY_FIELDS
    }
    values["age"] = F.when(is_sample, parse_age("age")).otherwise(values["age"])
    values["age_text"] = F.col("age")
    malformed = {
        name: F.isnotnull(name) & F.isnull(f"_{name}") for name in numeric_cols
    }
    malformed["age"] &= ~is_sample

    expected_count = F.when(is_sample, FIELD_COUNTS[SAMPLE])
    expected_count = expected_count.when(F.col("layout") == FULL, FIELD_COUNTS[FULL])
    status = (
        F.when(~F.size("_fields").eqNullSafe(expected_count), "field_count")
        .when(F.isnull("image_id"), "no_image")
        .when(F.greatest(*malformed.values()), "bad_number")
        .otherwise(STATUS_OK)
    )
    is_ok = F.col("status") == STATUS_OK
    output_cols = [F.when(is_ok, value).alias(name) for name, value in values.items()]
    return raw_df.withColumn("status", status).select(
        *lines.columns, "status", *output_cols
    )


def select_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_exports``, without the raw line or status."""
    return parsed_df.filter(F.col("status") == STATUS_OK).drop("line", "status")


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_exports``, with their raw text and ``reason``."""
    rejected_df = parsed_df.filter(F.col("status") != STATUS_OK)
    return rejected_df.select(
        "path", "line_no", F.col("status").alias("reason"), "line"
    )


def _extract_data_lines(files: DataFrame) -> DataFrame:
    """Extract the non-empty lines after the header, rebalancing to avoid skew from large files."""
    metadata_cols = [name for name in files.columns if name != "content"]
    lines = files.select(
        *metadata_cols,
        F.posexplode(F.split("content", r"\r?\n")).alias("before", "line"),
    )
    return (
        lines.filter((F.col("before") > 0) & (F.col("line") != ""))
        .select(*metadata_cols, (F.col("before") + 1).alias("line_no"), "line")
        .hint("rebalance")
    )


def _split_csv_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return an empty array if its quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    raw_fields = F.regexp_extract_all(terminated_line, F.lit(_CSV_FIELD_PATTERN), 1)
    unquoted = F.transform(
        raw_fields, lambda field: F.regexp_replace(field, r'\A"|"("?)', "$1")
    )
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(F.regexp_replace(terminated_line, _CSV_FIELD_PATTERN, "") == "", unquoted)
        .otherwise(F.array())
    )


def _parse_number(text: Column, dtype: str) -> Column:
    """Cast a numeric field to ``dtype``, returning null if it is malformed or out of range."""
    value = text.try_cast(dtype)
    is_valid = text.rlike(NUMBER_PATTERNS[dtype])
    return F.when(is_valid & is_finite(value) if dtype == "double" else is_valid, value)
