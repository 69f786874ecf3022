"""Reports that each run one operator, with its production settings, over a corpus directory.

The directory contains ``documents.parquet`` and, where needed, ``labels.parquet``,
``benchmark.parquet`` and ``embeddings.parquet``. Text reports return one row per document.
"""

import os
from collections.abc import Callable
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.llm import (
    alignment,
    decontamination,
    license_rules,
    license_scan,
    line_dedup,
    minhash,
    mixing,
    passages,
    quality,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    whitening,
)
from radiolake.llm.documents import read_table
from radiolake.llm.expressions import nested_literal, digest, utf8_bytes, word_count
from radiolake.llm.vocabularies import read_tokenizers
from radiolake.sources.archive import SMALLEST_SPLIT_BYTES
from radiolake.sources.locations import Location
from radiolake.sources.tables import materialize, repartition_if_few_files

HELD_OUT_FOLDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WHITENED_COMPONENTS = 16
TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line in the corpus."""
    return line_dedup.remove_repeated_lines(_read_texts(spark, corpus_dir))


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report secrets as ``kind:start:end``, with counts and a hash of the rule-based findings.

    Rule-based spans cover the full match, so an assignment's span starts at the variable name.
    """
    docs = _read_texts(spark, corpus_dir)
    models = secret_scan.fit_models(secret_scan.generate_training_samples(docs))
    rule_secrets = F.filter(
        "secrets", lambda secret: secret["kind"] != secret_scan.RANDOM_KIND
    )

    def count_by_kind(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return F.size(matches).cast("bigint").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    return secret_scan.scan_secrets(docs, models, whole_matches=True).select(
        "doc_id",
        *(count_by_kind(rule.kind) for rule in secret_scan.RULES),
        F.sha2(format_spans(rule_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def shard_assignment(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, co-locating identical texts.

    Null texts also form one group, and groups with the same longest line are linked.
    ``size`` and ``text_crc32`` let readers verify a shard's records. ``grown_shard`` is null
    because row-balanced sharding doesn't guarantee where a row goes when a shard is added.
    """
    records = read_table(spark, corpus_dir).select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("bigint") + 1).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.xxhash64("text").alias("group"),
        F.hex(digest(sharding.longest_line())).alias("line"),
    )
    records = materialize(records, "records")
    edges = sharding.build_edges_by_key(records, "line", "group")
    return sharding.assign_shards(records, edges, group="group").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix with source weights 1, 2, 3."""
    docs = read_table(spark, corpus_dir)
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    mixed = mixing.mix_sources(sizes, mixing.cyclic_weights(sizes), size="size")
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "pieces"
    )


def license_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each text's licenses and all matches of the three common phrases, even if suppressed."""
    common_rule_ids = [
        license_rules.RULES.index(rule) for rule in license_rules.COMMON_PHRASES
    ]
    base_matches = F.filter(
        "detections", lambda match: match["rule"].isin(common_rule_ids)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return license_scan.scan_licenses(_read_texts(spark, corpus_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(F.concat(base_matches["label"], "licenses")).alias("labels"),
        "score",
    )


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each text's hex SimHash and the minimum id in its component (Hamming distance <= 4)."""
    groups = simhash.near_duplicate_groups(_read_texts(spark, corpus_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each text's toxicity, holding out the labels of 20% of the documents from training.

    ``predicted`` thresholds the score at 0.5; ``rejected`` uses the per-language ``threshold``.
    """
    docs = read_table(spark, corpus_dir)
    screened = toxicity.screen_toxicity(docs, read_training_labels(spark, corpus_dir))
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return screened.select(
        "doc_id", _is_held_out(), "score", predicted, "threshold", "rejected"
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words of each text overlap benchmark 13-grams, and which items they match."""
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return decontamination.find_contamination(
        _read_texts(spark, corpus_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repetition_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report repetition metrics and whether each text passes the length and repetition filters."""
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    return quality.check_repetition(_read_texts(spark, corpus_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        failed.alias("base_failed"),
        (F.col("kept") & ~failed).alias("kept"),
        *("covered_fraction", "longest_repeat"),
    )


def deduplicated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus."""
    return passages.remove_repeated_passages(_read_texts(spark, corpus_dir))


def similar_text_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster texts that share 80% of their 4-word shingles and flag the ones to keep."""
    config = minhash.Matching(shingle_words=4)
    groups = minhash.find_near_duplicate_groups(_read_texts(spark, corpus_dir), config)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def whitened_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one row per valid embedding for each of the top 16 whitened components.

    A zero-variance component has null ``whitened`` and 0 ``explained``, and is excluded from
    ``identity_error``. ``deviation`` is null if it overflows 64 bits.
    """
    embeddings = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    vectors = whitening.distinct_vectors(embeddings)
    model = whitening.fit_whitening(vectors, WHITENED_COMPONENTS)
    variance_ratios = model.explained.tolist()
    variance_ratios += [0.0] * (
        min(WHITENED_COMPONENTS, len(model.sums)) - len(variance_ratios)
    )
    components = F.posexplode(nested_literal(variance_ratios, "array<double>")).alias(
        "at", "explained"
    )
    exploded = whitening.whiten(embeddings, model).select("*", components)
    return exploded.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        F.get("whitened", "at").alias("whitened"),
        "explained",
        F.lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    )


def token_alignment(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report how each text's tokens align across two tokenizers and how common the pairs are.

    Tokenizer files are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    tokenizers = read_tokenizers(*(tokenizer_path / name for name in TOKENIZER_FILES))
    docs = read_table(spark, corpus_dir)
    aligned = alignment.align_corpus(docs, tokenizers)
    return alignment.compute_document_metrics(docs, aligned).drop("groups")


REPORTS = (
    deduplicated_lines,
    deduplicated_passages,
    near_duplicate_components,
    similar_text_components,
    secret_findings,
    license_findings,
    toxicity_scores,
    repetition_quality,
    benchmark_contamination,
    source_mix,
    shard_assignment,
    whitened_embeddings,
    token_alignment,
)


def get_report_sql(report: Callable) -> str:
    """Return the DuckDB SQL that defines a report, over views named after the corpus tables."""
    return resources.files(__package__).joinpath(f"{report.__name__}.sql").read_text()


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the corpus labels, excluding those held out for evaluation."""
    return read_table(spark, corpus_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0).alias(
        "held_out"
    )


def _read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ids and texts, repartitioning inputs too small for Spark to split across all cores."""
    texts = read_table(spark, corpus_dir).select("doc_id", "text")
    size_bytes = (Location(spark, str(corpus_dir)) / "documents.parquet").size()
    is_small = size_bytes < spark.sparkContext.defaultParallelism * SMALLEST_SPLIT_BYTES
    return repartition_if_few_files(texts) if is_small else texts
