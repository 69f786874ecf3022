"""Detect credentials in text using regex rules and a token randomness score.

Two character-level Markov models are trained on labelled samples: one on random strings and one on
ordinary identifiers. A long token is flagged as a secret if it is much more likely under the first
model. Only built-in Spark functions are used, and the scan itself requires no shuffle.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiolake.functions.draws import uniform
from radiolake.llm.documents import bounded_sample, with_struct_fields
from radiolake.llm.expressions import (
    nested_literal,
    let,
    match_spans,
    record,
    prefix_scan,
)

ALPHABET = string.ascii_letters + string.digits + "+/_-"
RANDOM_KIND = "random"


class Rule(NamedTuple):
    """A regex rule for detecting secrets.

    Capture group ``group`` holds the secret and must end where the match ends. Secrets shorter
    than ``min_length`` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Common source code words, so the model learns identifiers even when the corpus is all prose.
CODE_WORDS = """
    abstract access account adapter address application array async attribute authentication backup
    batch buffer build builder button cache callback check checkpoint child class click client
    column command common component config connection content context controller convert copy count
    create current customer database debug default delete dependency directory display document
    download element empty enable engine entry environment error event example exception execute
    export factory field file filter format function generate get global graph group handler header
    helper http image implementation import include index initialize input instance interface
    internal item java job json key layout length library limit list listener load local logger
    manager mapping max memory message method model module name network next node null number
    object offset option order output package parameter parser path payment policy process product
    project property provider public query queue reader record register release remove render
    report repository request resource response result retry schema search security select server
    service session settings size source start state status storage stream string submit sync system
    table target template test text thread timeout transaction type update user util validate value
    version view window worker wrapper write
""".split()

_ALPHABET_PATTERN = "[A-Za-z0-9+/_-]"
_IDENTIFIER_WORD_PATTERN = "[a-z]{1,32}"
_WORDS_PER_IDENTIFIER = 3


class MarkovModels(NamedTuple):
    """Log P(random) - log P(ordinary) for each character bigram, in ``ALPHABET`` order."""

    log_ratios: list[float]


def scan_secrets(
    docs: DataFrame,
    models: MarkovModels,
    rules: Sequence[Rule] = RULES,
    min_length: int = 16,
    min_log_ratio: float = 0.5,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets`` (structs of ``kind``, ``start`` and ``end``) and the ``redacted`` text.

    Each rule yields its leftmost non-overlapping matches, excluding those that are too short. The
    models add the kind ``random``: runs of at least ``min_length`` ``ALPHABET`` characters whose
    per-character log-likelihood ratio exceeds ``min_log_ratio``, unless a rule's span covers them.
    Offsets are in code points with an exclusive end; spans are sorted by start, then by rule. A
    rule's span covers only the secret, or the full match (e.g. including an assignment's variable
    name) if ``whole_matches`` is set. ``redacted`` masks each character in a span with an asterisk.

    Rows are scanned independently and without truncation. Null and empty texts have no secrets and
    are unchanged. Empty input returns no rows. Existing output columns are overwritten.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rule_spans = [
        _find_rule_spans(text, rule, rank, whole_matches)
        for rank, rule in enumerate(rules)
    ]
    tokens = match_spans(text, F.lit(f"{_ALPHABET_PATTERN}{{{max(min_length, 2)},}}"))
    random_tokens = F.filter(
        tokens,
        lambda token: log_likelihood_ratio(token["match"], models) > min_log_ratio,
    )
    model_spans = F.transform(
        random_tokens,
        lambda t: _make_ranked_span(t["start"], len(rules), t["end"], RANDOM_KIND),
    )
    secrets = let(
        F.sort_array(F.concat(*rule_spans, model_spans)), _drop_covered_tokens
    )
    results = let(
        secrets, lambda spans: record(secrets=spans, redacted=_redact_secrets(spans))
    )
    return with_struct_fields(docs, results)


def log_likelihood_ratio(token: Column, models: MarkovModels) -> Column:
    """Return an ``ALPHABET`` token's random-to-ordinary log ratio, in nats per transition."""
    log_ratios = nested_literal(models.log_ratios, "array<double>")
    total = F.aggregate(
        _transition_indices(token), F.lit(0.0), lambda acc, idx: acc + log_ratios[idx]
    )
    return F.try_divide(total, F.length(token) - 1)


def fit_models(samples: DataFrame, smoothing: float = 0.5) -> MarkovModels:
    """Fit first-order models on ``token`` and the boolean label ``random``, with additive smoothing.

    Rows containing a null are ignored, and characters outside ``ALPHABET`` split a token. Only the
    bigram counts, which are bounded in number, are collected to the driver. With no samples, no
    token is classified as random.
    """
    bigram_array = F.regexp_extract_all(
        "token", F.lit(f"(?=({_ALPHABET_PATTERN}{{2}}))"), 1
    )
    bigrams = samples.select("random", F.explode(bigram_array).alias("pair"))
    count_rows = bigrams.groupBy("random", "pair").count().collect()
    counts = {(is_random, bigram): count for is_random, bigram, count in count_rows}

    def log_probs(is_random: bool, first: str) -> list[float]:
        smoothed = [
            counts.get((is_random, first + second), 0) + smoothing
            for second in ALPHABET
        ]
        return [math.log(count / sum(smoothed)) for count in smoothed]

    log_ratios = [
        random_logp - ordinary_logp
        for first in ALPHABET
        for random_logp, ordinary_logp in zip(
            log_probs(True, first), log_probs(False, first)
        )
    ]
    return MarkovModels(log_ratios)


def generate_training_samples(
    docs: DataFrame, size: int = 2_000, seed: int = 0
) -> DataFrame:
    """Generate labelled samples for ``fit_models`` using vocabulary from the corpus.

    Ordinary samples are phrases in common identifier styles: one from each of up to ``size``
    sampled texts, plus ``size`` from ``CODE_WORDS``. Random samples are ``size`` hashes in common
    key encodings.
    """

    def sample_words(vocabulary: Column) -> Column:
        hashes = (F.xxhash64("draw", F.lit(i)) for i in range(_WORDS_PER_IDENTIFIER))
        vocab_size = F.greatest(F.size(vocabulary), F.lit(1))
        return F.array(
            *(F.get(vocabulary, F.pmod(h, vocab_size).cast("int")) for h in hashes)
        )

    def label_tokens(df: DataFrame, tokens: list[Column], is_random: bool) -> DataFrame:
        token = F.explode(F.array(*tokens)).alias("token")
        return df.select(token, F.lit(is_random).alias("random"))

    draws = docs.sparkSession.range(size).select(
        uniform(seed, "samples", "id").alias("draw")
    )
    sampled_docs = bounded_sample(docs, size, uniform(seed, "texts", "doc_id", "text"))
    doc_words = F.regexp_extract_all(
        F.lower("text"), F.lit(_IDENTIFIER_WORD_PATTERN), 0
    )
    text_phrases = sampled_docs.select("draw", let(doc_words, sample_words))
    code_phrases = draws.withColumn(
        "words", sample_words(nested_literal(CODE_WORDS, "array<string>"))
    )
    key = F.sha2(F.col("draw").cast("string"), 256)
    ordinary_samples = label_tokens(
        code_phrases.union(text_phrases), _identifier_styles(key), is_random=False
    )
    return ordinary_samples.union(
        label_tokens(draws, _key_encodings(key), is_random=True)
    )


def _identifier_styles(key: Column) -> list[Column]:
    words = F.col("words")
    digits = F.crc32(key).cast("string")
    capitalised = F.transform(words, lambda word: F.initcap(word))
    return [
        *(F.array_join(words, separator) for separator in ("", "_", "-", "/")),
        F.array_join(capitalised, ""),
        F.array_join(capitalised, "-"),
        F.upper(F.array_join(words, "_")),
        F.upper(F.array_join(words, "")),
        F.concat_ws(
            "_", F.get(words, 0), F.regexp_replace(digits, "^(....)(..)", "$1-$2-")
        ),
        F.concat(digits, F.reverse(digits)),
    ]


def _key_encodings(key: Column) -> list[Column]:
    base64 = F.base64(F.unhex(key))
    alphanumeric = F.translate(base64, "+/=", "")
    url_safe = F.translate(base64, "+/", "-_")
    return [
        key,
        base64,
        url_safe,
        alphanumeric,
        F.lower(alphanumeric),
        F.upper(alphanumeric),
    ]


def _transition_indices(token: Column) -> Column:
    """Return each character bigram's index in the flattened transition table."""

    def encode_bigrams(codes: Column) -> Column:
        firsts, seconds = (F.slice(codes, start, F.size(codes) - 1) for start in (1, 2))
        return F.zip_with(
            firsts, seconds, lambda first, second: first * len(ALPHABET) + second
        )

    return let(
        F.transform(
            F.split(token, ""), lambda char: F.instr(F.lit(ALPHABET), char) - 1
        ),
        encode_bigrams,
    )


def _make_ranked_span(start: Column, rank: int, end: Column, kind: str) -> Column:
    return record(start=start, rank=F.lit(rank), end=end, kind=F.lit(kind))


def _find_rule_spans(
    text: Column, rule: Rule, rank: int, whole_matches: bool
) -> Column:
    def secret_length(match: Column) -> Column:
        return F.length(F.regexp_extract(match["match"], rule.pattern, rule.group))

    def to_span(match: Column) -> Column:
        start = match["start"] if whole_matches else match["end"] - secret_length(match)
        return _make_ranked_span(start, rank, match["end"], rule.kind)

    matches = match_spans(text, F.lit(rule.pattern))
    return F.transform(
        F.filter(matches, lambda match: secret_length(match) >= rule.min_length),
        to_span,
    )


def _max_preceding_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans before each span. Input must be sorted by start."""
    ends = F.slice(F.array_prepend(spans["end"], 0), 1, F.size(spans))
    return prefix_scan(ends, F.greatest)


def _drop_covered_tokens(spans: Column) -> Column:
    def null_if_covered(span: Column, max_prev_end: Column) -> Column:
        secret = record(kind=span["kind"], start=span["start"], end=span["end"])
        return F.when(
            (span["kind"] != RANDOM_KIND) | (span["end"] > max_prev_end), secret
        )

    return F.array_compact(
        F.zip_with(spans, _max_preceding_end(spans), null_if_covered)
    )


def _redact_secrets(secrets: Column) -> Column:
    def mask_text(characters: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            return F.array_join(F.slice(characters, start + 1, length), "")

        def mask_segment(secret: Column, max_prev_end: Column) -> Column:
            mask = F.repeat(
                F.lit("*"), secret["end"] - F.greatest(secret["start"], max_prev_end)
            )
            return F.concat(substring(max_prev_end, secret["start"]), mask)

        segments = F.zip_with(secrets, _max_preceding_end(secrets), mask_segment)
        return F.concat_ws(
            "", segments, substring(F.array_max(secrets["end"]), F.size(characters))
        )

    return F.when(F.size(secrets) > 0, let(F.split("text", ""), mask_text)).otherwise(
        F.col("text")
    )
