"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Two lines are within a given edit distance if and only if they share a *deletion variant*: the
string left after dropping the inserted, deleted and substituted characters. Variants are hashed
into join keys, and each line is joined only to the earliest line with the same key, rather than to
all of them, before the edit distance is verified.

A line has two variants per character and edit, too many to shuffle for a whole corpus. Exact
duplicates are therefore removed first, and the deletion neighbourhood is searched from coarse to
fine: whole segments of a line are masked out, and only if the remainder matches another line does
the search continue within those segments, called the *core*. This pruning has no false negatives.
Uses only built-in Spark functions.
"""

from collections.abc import Mapping
from functools import reduce
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.llm.documents import (
    DOC_KEY_COLUMNS,
    pack_with_doc_key,
    prefilter_by_bitmap,
    unpack_rows,
)
from radiolake.llm.expressions import (
    NOT_WHITE_SPACE,
    nested_literal,
    digest,
    let,
    record,
)
from radiolake.operators.ordering import first_per_key
from radiolake.operators.skew import skew_join
from radiolake.sources.tables import materialize

_LINE_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "number"]
_MASKS_SCHEMA = "array<struct<parts: array<int>, shifts: array<int>>>"
# Each iteration shrinks a core by about this factor, until it is short enough to generate variants.
_NARROWING_FACTOR = 16
_SHORT_CORE = 32


def remove_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove from ``text`` each line within ``max_edits`` of any earlier line, even a removed one.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then by position. An edit inserts, deletes
    or substitutes one code point. Whitespace-only lines are treated as formatting and always kept.
    Adds ``n_lines``, ``removed_lines`` (zero-based line numbers) and ``n_removed_lines``. The cost
    of processing similar lines grows steeply with ``max_edits``.

    Every row is returned: a null text stays null and has no lines, and a text with all its lines
    removed becomes empty. Rows with the same id and text count as one document and get the same
    result. Different texts with the same id are ordered by hash, and null ids sort last. Long texts
    and lines are not truncated. Empty input returns no rows, and existing output columns are
    overwritten.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    rows = pack_with_doc_key(docs)
    texts = rows.select(*DOC_KEY_COLUMNS, "row.text")
    distinct_lines = materialize(
        _find_first_occurrences(texts, max_edits), "distinct-lines"
    )
    near_duplicates = _find_near_duplicates(
        _find_candidates(texts, distinct_lines), max_edits
    )
    retained_lines = (
        distinct_lines.select(*_LINE_KEY_COLUMNS, F.lit(False).alias("near"))
        .union(near_duplicates.select(*_LINE_KEY_COLUMNS, F.lit(True)))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.array_except(
                F.collect_list("number"),
                F.collect_list(F.when(F.col("near"), F.col("number"))),
            ).alias("kept")
        )
    )
    return unpack_rows(
        rows.join(retained_lines, DOC_KEY_COLUMNS, "left"),
        let(F.split("row.text", "\n"), _rebuild_text),
    )


def _find_first_occurrences(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the first occurrence of each distinct line, with its coarsest blocking ``keys``."""
    lines = texts.select(
        *DOC_KEY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("number", "core")
    )
    keys = [
        _apply_mask(mask, max_edits + 1, max_edits)[0]
        for mask in _generate_edit_masks(max_edits + 1, max_edits)
    ]
    summary = F.struct(
        *_LINE_KEY_COLUMNS, F.array_distinct(F.array(*keys)).alias("keys")
    )
    return (
        lines.filter(F.col("core").rlike(NOT_WHITE_SPACE))
        .withColumn("length", F.length("core"))
        .select(digest("core").alias("digest"), summary.alias("summary"))
        .groupBy("digest")
        .agg(F.min("summary").alias("first"))
        .select("first.*")
    )


def _find_candidates(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return ``place`` and ``line`` for distinct lines that share a blocking key with another."""
    key_collisions = _filter_duplicate_keys(
        distinct_lines.select(*_LINE_KEY_COLUMNS, F.explode("keys").alias("key"))
    )
    line_numbers_by_doc = key_collisions.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_set("number").alias("numbers")
    )
    candidate_positions = materialize(line_numbers_by_doc, "suspect-places")

    def select_candidate_lines(lines: Column) -> Column:
        return F.transform(
            "numbers", lambda number: record(number=number, line=lines[number])
        )

    candidate_docs = prefilter_by_bitmap(texts, candidate_positions, "doc").join(
        candidate_positions, DOC_KEY_COLUMNS
    )
    lines_by_doc = candidate_docs.select(
        *DOC_KEY_COLUMNS,
        let(F.split("text", "\n"), select_candidate_lines).alias("lines"),
    )
    # Deduplicate by document key so that duplicate rows are not compared pairwise.
    lines = first_per_key(lines_by_doc, DOC_KEY_COLUMNS, ["doc"]).select(
        *DOC_KEY_COLUMNS, F.inline("lines")
    )
    return materialize(
        lines.select(F.struct(*_LINE_KEY_COLUMNS).alias("place"), "line"),
        "suspect-lines",
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines that are within ``max_edits`` of an earlier line."""
    variants = _generate_deletion_variants(
        _extract_short_cores(candidates, max_edits), max_edits
    )
    shared_variants = materialize(_filter_duplicate_keys(variants), "shared-variants")
    earliest_per_key = shared_variants.groupBy(
        "key", F.col("deleted").alias("inserted")
    ).agg(F.min("place").alias("earlier"))
    within_max_edits = F.col("edits") + F.col("inserted") <= max_edits
    candidate_pairs = (
        shared_variants.join(earliest_per_key, "key")
        .filter(within_max_edits & (F.col("earlier") < F.col("place")))
        .select("place", "earlier")
        .distinct()
    )
    line_pairs = candidate_pairs.join(
        candidates.toDF("earlier", "other"), "earlier"
    ).join(candidates, "place")
    return line_pairs.filter(
        _is_within_edit_distance(F.col("line"), F.col("other"), max_edits)
    ).select("place.*")


def _filter_duplicate_keys(rows: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once. For other rows, only the key is shuffled."""
    duplicate_keys = materialize(
        rows.groupBy("key").count().filter(F.col("count") > 1), "shared-keys"
    )
    return skew_join(
        prefilter_by_bitmap(rows, duplicate_keys, "key"), duplicate_keys, "key", "count"
    ).drop("count")


def _extract_short_cores(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return each line's ``place`` with every short ``core`` outside which it matches another line.

    ``key`` is a hash of the text outside the core. For a pair of cores, the length of the shorter
    one determines whether they are narrowed further.
    """
    parts = max(_NARROWING_FACTOR // max(max_edits, 1), 2 * max_edits)
    length_threshold = _SHORT_CORE + 6 * max_edits
    mask = F.col("mask")
    context_hash, masked_text = _apply_mask(mask, parts, max_edits)
    levels = [
        candidates.toDF("place", "core").withColumn("key", F.lit(0).cast("bigint"))
    ]
    while not (
        long_cores := levels[-1].filter(F.length("core") > length_threshold)
    ).isEmpty():
        narrowed_cores = (
            long_cores.withColumn("length", F.length("core"))
            .withColumn(
                "mask",
                F.explode(
                    nested_literal(
                        _generate_edit_masks(parts, max_edits), _MASKS_SCHEMA
                    )
                ),
            )
            .filter(F.col("length") - mask["shifts"][max_edits] > length_threshold)
            .select(
                "place",
                F.xxhash64("key", context_hash).alias("key"),
                masked_text.alias("core"),
            )
        )
        levels.append(materialize(_filter_duplicate_keys(narrowed_cores), "cores"))
    return reduce(DataFrame.unionByName, levels).filter(
        F.length("core") <= length_threshold + max_edits
    )


def _generate_edit_masks(parts: int, max_edits: int) -> list[dict]:
    """Enumerate the ways to distribute edits over a string's equal segments without shortening it.

    Each mask lists the indices of the edited segments (``parts``) and the offsets of the unedited
    spans around them (``shifts``).
    """
    length_deltas = product(range(-max_edits, max_edits + 1), repeat=max_edits)
    valid_deltas = [
        deltas
        for deltas in length_deltas
        if sum(deltas) >= 0 and sum(map(abs, deltas)) <= max_edits
    ]
    return [
        {"parts": edited_parts, "shifts": list(accumulate(deltas, initial=0))}
        for edited_parts in combinations(range(parts), max_edits)
        for deltas in valid_deltas
    ]


def _apply_mask(
    mask: Mapping | Column, parts: int, max_edits: int
) -> tuple[Column, Column]:
    """Return a hash of the unmasked text in ``core``, and the masked segments joined by newlines."""
    shifts = mask["shifts"]
    edited_parts = [F.lit(mask["parts"][i]) for i in range(max_edits)]
    base_length = F.col("length") - shifts[max_edits]
    boundaries = [
        F.floor(base_length * ((part + side) / parts)).cast("int") + shifts[i + side]
        for i, part in enumerate(edited_parts)
        for side in (0, 1)
    ]
    segments = [
        F.substring("core", start + 1, end - start)
        for start, end in zip([F.lit(0), *boundaries], [*boundaries, F.col("length")])
    ]
    unmasked, masked = segments[::2], segments[1::2]
    newline_counts = [F.regexp_count(part, F.lit("\n")) for part in masked[1:]]
    return F.xxhash64(
        base_length, *edited_parts, *unmasked, *newline_counts
    ), F.concat_ws("\n", *masked)


def _generate_deletion_variants(cores: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per variant with ``place``, ``key`` and the ``edits`` and ``deleted`` counts.

    ``deleted`` is the number of edits that are deletions. A substituted character is dropped like
    a deleted one, but its position is hashed into the key.
    """
    rows = cores.withColumns({name: F.lit(0) for name in ("edits", "deleted", "next")})
    for _ in range(max_edits):
        # Two choices (substitute or delete) per remaining character, plus a final one to stop editing.
        choice = F.col("choice")
        stop_choice = 2 * F.length("core")
        position = F.shiftright(choice, 1)
        is_edit = choice < stop_choice
        is_deletion = choice % 2 == 1
        updated_key = F.when(
            is_edit & ~is_deletion, F.xxhash64("key", position)
        ).otherwise(F.col("key"))
        rows = (
            rows.withColumn(
                "choice", F.explode(F.sequence(2 * F.col("next"), stop_choice))
            )
            .filter(F.substring("core", position + 1, 1) != "\n")
            .select(
                "place",
                updated_key.alias("key"),
                F.overlay("core", F.lit(""), position + 1, 1).alias("core"),
                (F.col("edits") + is_edit.cast("int")).alias("edits"),
                (F.col("deleted") + is_deletion.cast("int")).alias("deleted"),
                position.alias("next"),
            )
        )
    return rows.select(
        "place", F.xxhash64("key", "core").alias("key"), "edits", "deleted"
    )


def _is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance is at most ``max_edits``.

    The common prefix and suffix are stripped first to keep the check cheap for long lines.
    """

    def find_common_length(slice_fn, max_length: Column) -> Column:
        def extend_match(acc: Column, exponent: Column) -> Column:
            probe_length = F.least(acc + F.pow(2, exponent).cast("int"), max_length)
            return F.when(
                slice_fn(left, probe_length) == slice_fn(right, probe_length),
                probe_length,
            ).otherwise(acc)

        return F.aggregate(
            F.sequence(F.floor(F.log2(max_length + 1)), F.lit(0)),
            F.lit(0),
            extend_match,
        )

    def check_distance(prefix_length: Column, suffix_length: Column) -> Column:
        common_length = prefix_length + suffix_length
        cores = [
            F.substring(line, prefix_length + 1, F.length(line) - common_length)
            for line in (left, right)
        ]
        return F.levenshtein(*cores, max_edits) >= 0

    def check_after_prefix(prefix_length: Column) -> Column:
        return let(
            find_common_length(F.right, min_length - prefix_length),
            lambda suffix_length: check_distance(prefix_length, suffix_length),
        )

    min_length = F.least(F.length(left), F.length(right))
    return let(find_common_length(F.left, min_length), check_after_prefix)


def _rebuild_text(lines: Column) -> Column:
    def build_result(removed_numbers: Column) -> Column:
        retained_lines = F.transform(
            F.array_except(line_numbers, removed_numbers), lambda number: lines[number]
        )
        return record(
            text=F.array_join(retained_lines, "\n"),
            n_lines=F.coalesce(F.array_size(lines), F.lit(0)),
            removed_lines=removed_numbers,
            n_removed_lines=F.size(removed_numbers),
        )

    line_numbers = F.transform(lines, lambda _, number: number)
    duplicate_or_blank_numbers = F.array_except(
        line_numbers, F.coalesce("kept", F.array())
    )
    removed_numbers = F.filter(
        duplicate_or_blank_numbers, lambda number: lines[number].rlike(NOT_WHITE_SPACE)
    )
    return let(F.coalesce(removed_numbers, F.array()), build_result)
