"""Column expressions for texts and arrays. All use built-in functions and run in the JVM."""

import json
import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from radiolake.functions import ColumnOrName, as_column

# Matches any character except ASCII whitespace. A word is a run of these characters.
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"


def record(**fields: Column) -> Column:
    """Build a struct column from the given fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def nested_literal(value, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan with an associative function, in log2(n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, scan_step)

    return let(values, scan)


def match_spans(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Find the leftmost non-overlapping matches of a regex, which must not match the empty string.

    Each match is a struct of ``start``, ``end`` (exclusive) and ``match``. Offsets are in the units
    of ``length_fn``, which counts code points by default.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        spans = F.zip_with(
            matches,
            prefix_scan(lengths, operator.add),
            lambda match, end: record(
                start=end - length_fn(match), end=end, match=match
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), to_spans)


def word_count(text: ColumnOrName) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    n_words = F.regexp_count(text, F.lit(f"{NOT_WHITE_SPACE}+"))
    return F.coalesce(n_words, F.lit(0)).cast("bigint")


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def utf8_bytes(text: ColumnOrName) -> Column:
    """Encode a text as UTF-8 bytes, treating null as the empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit("")).cast("binary")


def digest(text: ColumnOrName) -> Column:
    """Return a text's SHA-256 truncated to 128 bits, for use as a shuffle key. Null stays null."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))
