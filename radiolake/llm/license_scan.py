"""Detect licences and rights statements using prioritised pattern rules.

A keyword prefilter (one set lookup per word) selects the candidate rules for each text, so most
texts skip rule matching entirely. Uses only built-in Spark functions and requires no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.llm.documents import with_struct_fields
from radiolake.llm.expressions import (
    nested_literal,
    let,
    lower_ascii,
    match_spans,
    record,
    prefix_scan,
)
from radiolake.llm.license_rules import CONFIDENCE, RULES, EvidenceType, Rule

# All non-alphanumeric ASCII characters, assuming the text is already lower-cased.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_RULE_TABLE_SCHEMA = """array<struct<
    rule: int, label: string, priority: int, confidence: double, keywords: array<string>,
    pattern: string
>>"""


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan ``text`` for licences and add ``n_words``, ``detections``, ``licenses`` and ``score``.

    ``detections`` lists each rule's leftmost non-overlapping matches in text order, with the
    ``rule`` index, its ``label``, ``priority`` and ``confidence``, and the word offsets ``start``
    and ``end`` (exclusive). A detection is ``suppressed`` if a higher-priority detection overlaps
    it or one of equal priority contains it; for identical spans the earlier rule takes precedence.
    ``licenses`` holds the sorted distinct labels of the unsuppressed detections, and ``score``
    their highest confidence, or 0 if there are none.

    Rows are scanned independently, without truncation. Null and empty texts have no words and no
    detections. Empty input returns no rows, and existing output columns are overwritten.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rule_table = nested_literal(
        [_compile_rule(index, rule) for index, rule in enumerate(rules)],
        _RULE_TABLE_SCHEMA,
    )
    keywords = nested_literal(
        sorted({word for rule in rules for word in rule.keywords}), "array<string>"
    )

    def select_candidate_rules(matched_keywords: Column) -> Column:
        def is_present(word: Column) -> Column:
            return F.array_contains(matched_keywords, word)

        return F.filter(rule_table, lambda rule: F.forall(rule["keywords"], is_present))

    def build_result(words: Column) -> Column:
        candidate_rules = let(
            F.array_intersect(words, keywords), select_candidate_rules
        )
        detections = let(
            let(candidate_rules, lambda candidates: _detect_licenses(text, candidates)),
            _with_suppression,
        )
        return let(
            detections, lambda matches: _summarize_detections(F.size(words), matches)
        )

    # Unicode lower-casing is faster than ASCII-only lower-casing and can only add candidate rules.
    words = F.regexp_extract_all(F.lower(text), F.lit(f"[^{_SEPARATORS}]+"), 0)
    return with_struct_fields(docs, let(words, build_result))


def _compile_rule(index: int, rule: Rule) -> dict:
    phrase = f" (?:{rule.pattern})(?= )"
    pattern = f"(?={phrase})(?<= {rule.after}){phrase}" if rule.after else phrase
    return {
        "rule": index,
        "label": rule.label,
        "priority": int(rule.priority),
        "confidence": CONFIDENCE[rule.priority],
        "keywords": rule.keywords,
        "pattern": pattern.encode().lower().decode(),
    }


def _detect_licenses(text: Column, rules: Column) -> Column:
    """Return matches sorted by start, then longest span, highest priority and rule index."""

    def count_words(segment: Column) -> Column:
        return F.octet_length(segment) - F.octet_length(F.replace(segment, F.lit(" ")))

    def match_all_rules(normalised: Column) -> Column:
        def match_rule(rule: Column) -> Column:
            def to_sortable_detection(span: Column) -> Column:
                fields = {
                    name: rule[name]
                    for name in ("rule", "label", "priority", "confidence")
                }
                sort_key = F.array(span["start"], -span["end"], -rule["priority"])
                detection = record(**fields, start=span["start"], end=span["end"])
                return record(order=sort_key, found=detection)

            return F.transform(
                match_spans(normalised, rule["pattern"], count_words),
                to_sortable_detection,
            )

        return F.sort_array(F.flatten(F.transform(rules, match_rule)))["found"]

    padded = F.concat(F.lit(" "), lower_ascii(text), F.lit(" "))
    normalised = F.regexp_replace(padded, f"[{_SEPARATORS}]+", " ")
    return let(F.when(F.size(rules) > 0, normalised), match_all_rules)


def _with_suppression(detections: Column) -> Column:
    """Add ``suppressed`` using the running max end and min start at each priority threshold."""
    priorities = F.sequence(F.lit(0), F.lit(max(EvidenceType) + 1))

    def compute_running_bounds(
        field: str, combine, ordered_detections: Column
    ) -> Column:
        def scan_at_priority(min_priority: Column) -> Column:
            offsets = F.transform(
                ordered_detections,
                lambda x: F.when(x["priority"] >= min_priority, x[field]),
            )
            return prefix_scan(offsets, combine)

        return F.transform(priorities, scan_at_priority)

    def flag_detections(bounds: Column) -> Column:
        def flag_detection(detection: Column, index: Column) -> Column:
            priority = detection["priority"]
            reverse_index = F.size(detections) - index - 1
            conditions = (
                F.get(bounds["ends"][priority], index - 1) >= detection["end"],
                F.get(bounds["ends"][priority + 1], index - 1) > detection["start"],
                F.get(bounds["starts"][priority + 1], reverse_index - 1)
                < detection["end"],
            )
            return detection.withField(
                "suppressed", F.greatest(*conditions, F.lit(False))
            )

        return F.transform(detections, flag_detection)

    prefix_max_ends = compute_running_bounds("end", F.greatest, detections)
    suffix_min_starts = compute_running_bounds("start", F.least, F.reverse(detections))
    bounds = F.when(
        F.size(detections) > 1, record(ends=prefix_max_ends, starts=suffix_min_starts)
    )
    return let(bounds, flag_detections)


def _summarize_detections(n_words: Column, detections: Column) -> Column:
    unsuppressed = F.filter(detections, lambda detection: ~detection["suppressed"])
    return record(
        n_words=n_words.cast("bigint"),
        detections=detections,
        licenses=F.sort_array(F.array_distinct(unsuppressed["label"])),
        score=F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0)),
    )
