"""Build training shards from a raw text corpus: filter, deduplicate, decontaminate, mix and shard.

    python corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and
is materialized before the next begins. All but the last preserve the input schema, whatever the
column names. Every stage handles texts of any length without truncation, operates on rows rather
than ids (so a null or duplicate id never causes a row to be dropped), and returns an empty result
for an empty corpus.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiolake.llm import decontamination, mixing, sharding, simhash, toxicity
from radiolake.llm.documents import read_table
from radiolake.llm.queries import read_training_labels
from radiolake.session import build_session
from radiolake.sources.locations import Location
from radiolake.sources.tables import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold for their language.

    Null text is scored as an empty string. Duplicate rows are all kept or all dropped.
    """
    return toxicity.drop_toxic(docs, read_training_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster.

    Documents are linked when the SimHashes of their 4-word shingles differ by at most four bits.
    Null and empty texts form one cluster, duplicate rows are kept once, and null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with less than 5% benchmark overlap.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match cyclic source weights of 1, 2, 3.

    Texts with no words are dropped, null counts as one source, and duplicate rows count separately.
    """
    return mixing.mix_whole_documents(docs, mixing.cyclic_weights(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``, co-locating related texts to limit leakage into held-out shards.

    Identical texts, including nulls, share a shard, and each duplicate gets its own slot. Existing
    columns with these names are overwritten. Source weights hold globally, not per shard.
    """
    text_hash = F.xxhash64("text")
    edges = sharding.build_edges_by_key(docs, sharding.longest_line(), text_hash)
    return sharding.assign_shards(docs, edges, group=text_hash)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a corpus directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write one directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    sharding.write_shards(run(spark, args.corpus_dir), Location(spark, args.output_dir))


if __name__ == "__main__":
    main()
