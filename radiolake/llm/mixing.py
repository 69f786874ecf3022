"""Mix sources to target weights, apportioning fixed-size word blocks by the Sainte-Laguë method.

Each source's documents are shuffled into a circular order (a *ring*) and divided into blocks. Each
block is allocated to the source with the highest quotient, ``target / (2 * allocated blocks + 1)``,
and shards are filled in order. Every shard, and every prefix of the shards, therefore has integer
quotas close to the weights. A source fills its quotas by reading its ring from a seeded starting
block. Only built-in Spark functions are used, and neither a single source nor the list of sources
has to fit in one task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiolake.functions import ColumnOrName, as_column
from radiolake.functions.draws import uniform
from radiolake.llm.documents import (
    MAX_BROADCAST_ROWS,
    non_null_id,
    pack_rows,
    unpack_rows,
    with_duplicate_salt,
)
from radiolake.llm.expressions import nested_literal, let, record, word_count
from radiolake.operators.ordering import (
    with_running_aggregates,
    running_count,
    running_sum,
    slice_count,
    slice_large_groups,
)
from radiolake.operators.skew import skew_join
from radiolake.sources.tables import materialize


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    The mix has ``share`` times the corpus word count and uses no word more than ``max_epochs``
    times. Blocks have ``block_words`` words regardless of corpus size. Small blocks cost no more
    than large ones, and let small sources meet their targets too.
    """

    share: float = 1.0
    max_epochs: int = 3
    shards: int = 16
    block_words: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or min(self.max_epochs, self.shards, self.block_words) < 1:
            raise ValueError(
                "share must not be negative, and the other amounts must be positive"
            )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: ColumnOrName | None = None,
) -> DataFrame:
    """Add columns describing how each row is sampled, given a table of ``source`` and ``weight``.

    - ``size``: the whitespace-delimited word count, unless a column of token counts is given
    - ``source_size``, ``target``: the actual and target word counts of the row's source
    - ``pieces``: the sampled word spans, each with a ``shard``, ``start`` and exclusive ``end``
    - ``taken``: the word count of these spans. A source's total differs from its target by at most
      half a block plus its proportional share of the other sources' rounding error.
    - ``copies``: the number of spans containing the middle word, for whole-document sampling

    Null sources are treated as one source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Null and empty texts have size 0 and are not sampled,
    and a very long text may span several shards. Duplicate rows are separate documents, empty input
    gives empty output, and existing columns with the output names are overwritten. The result
    depends on the seed, but not on row order or partitioning.
    """
    size = word_count("text") if size is None else F.greatest(as_column(size), F.lit(0))
    rows = pack_rows(
        docs, source=F.col("source"), doc=non_null_id(), size=size.cast("bigint")
    )
    rows = with_duplicate_salt(rows, ["source", "size"])
    # Range-partition each ring by its random sort key, so no source has to pass through one task.
    sort_key = uniform(config.seed, "ring", "doc", "size", "repeat")
    rows = rows.withColumn(
        "arc", record(source=rows.source, at=F.floor(sort_key * slice_count(rows)))
    )
    segments = materialize(
        rows.groupBy("arc").agg(F.sum("size").alias("words")), "arcs"
    )
    source_sizes = segments.groupBy("arc.source").agg(
        F.sum("words").alias("source_size")
    )
    plan = _build_mix_plan(
        compute_source_targets(source_sizes, weights, config), config
    )

    words_before = (
        F.sum("words").over(Window.partitionBy("arc.source").orderBy("arc.at"))
        - segments.words
    )
    segment_offsets = segments.withColumn("passed", words_before).join(
        plan, segments.arc.source.eqNullSafe(plan.planned)
    )
    segment_window = Window.partitionBy("arc").orderBy(sort_key, "doc", "size")
    end = F.sum("size").over(
        segment_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    planned = rows.withColumn("end", end).join(segment_offsets, "arc")
    return unpack_rows(
        planned, let(_compute_shard_spans(config.max_epochs), _summarize_spans)
    )


def mix_whole_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by its ``copies`` from ``mix_sources``.

    The mix is planned from document sizes only. All rows of a source have the same copy count
    except in one contiguous range of its ring, so one rule per source can be applied without
    shuffling the texts. They are shuffled only if a range boundary falls among rows with the same
    id and size, which the rule can't distinguish.
    """
    rows = pack_rows(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=word_count("text")
    )
    source_hash = F.xxhash64("source").alias("ring")
    doc_id = non_null_id()
    sort_key = record(
        draw=uniform(config.seed, "ring", doc_id, "size"), doc=doc_id
    ).alias("place")
    mixed = mix_sources(materialize(rows.drop("row"), "sizes"), weights, config, "size")
    planned = materialize(
        mixed.filter(F.col("size") > 0).select(source_hash, sort_key, "copies"),
        "copies",
    )

    key_range = record(
        first=F.min("place"), last=F.max("place"), copies=F.col("copies")
    )
    key_ranges = planned.groupBy("ring", "copies").agg(
        key_range.alias("at"), F.count("*").alias("n")
    )
    rule_aggs = (
        F.max("at").alias("inner"),
        F.min("at")["copies"].alias("outer"),
        F.sum("n").alias("n"),
    )
    rules = materialize(key_ranges.groupBy("ring").agg(*rule_aggs), "mix-rules")
    can_broadcast = rules.count() <= MAX_BROADCAST_ROWS
    inner_range = F.col("inner")
    in_range = F.col("place").between(inner_range["first"], inner_range["last"])
    copies = F.when(in_range, inner_range["copies"]).otherwise(F.col("outer"))

    def join_rules(df: DataFrame) -> DataFrame:
        if can_broadcast:
            return df.join(F.broadcast(rules), "ring")
        return skew_join(df, rules, "ring", uses="n")

    if join_rules(planned).filter(copies != F.col("copies")).isEmpty():
        joined = join_rules(rows.select("row", "size", source_hash, sort_key))
        mixed = joined.withColumn("copies", F.when(F.col("size") > 0, copies))
    else:
        mixed = mix_sources(rows, weights, config, "size")
    return mixed.select(F.inline(F.array_repeat("row", "copies")))


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by code point, nulls last."""
    sources = materialize(
        docs.select("source").distinct().withColumn("name", _source_sort_key()),
        "sources",
    )
    slices = slice_large_groups(sources, [], "name")
    ranked = with_running_aggregates(
        sources, [], ["name"], slices, place=running_count()
    )
    weight = nested_literal(cycle, "array<double>")[
        ((F.col("place") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Uses water-filling: words are allocated by weight up to each source's cap, and the excess is
    redistributed to the others. With sources sorted by when they reach their caps, each prefix of
    capped sources implies a words-per-weight rate for the rest. The highest such rate is used.
    """
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(F.col("source").alias("weighed")).agg(
        F.sum("weight").alias("weight")
    )
    weight = F.col("weight").cast("double")
    cap = F.when(F.isnotnull(weight), F.col("source_size") * float(config.max_epochs))
    weighted = source_sizes.join(
        source_weights, F.col("source").eqNullSafe(F.col("weighed")), "left"
    )
    weighted = materialize(
        weighted.withColumn("limit", F.zeroifnull(cap / weight)), "weighed"
    )
    ranked = with_running_aggregates(
        weighted,
        [],
        ["limit", "source"],
        slice_large_groups(weighted, [], "limit"),
        full=running_sum(cap),
        spent=running_sum(weight),
        words=running_sum("source_size"),
    )
    remaining_words = F.col("words_total") * config.share - (F.col("full") - cap)
    (words_per_weight,) = ranked.agg(
        F.max(remaining_words / (F.col("spent_total") - F.col("spent") + weight))
    ).first()
    target = F.coalesce(F.least(cap, weight * words_per_weight), F.lit(0.0))
    return weighted.select(*source_sizes.columns, target.alias("target"))


def apportion_blocks(targets: DataFrame, n_blocks: int, shards: int) -> DataFrame:
    """Return the block ``quota`` and its running total ``so_far`` per ``source`` and ``shard``.

    Ties between quotients are broken by source, nulls last. With ``n`` sources, each is guaranteed
    nearly its share of all but ``n / 2`` blocks, so only a few quotients per source need ranking,
    regardless of the number of blocks.
    """
    eligible = targets.filter(F.col("target") > 0)
    total_target, n_sources = eligible.agg(F.sum("target"), F.count("*")).first()
    cumulative_blocks = nested_literal(
        [n_blocks * (shard + 1) // shards for shard in range(shards)], "array<bigint>"
    )
    share = F.col("target") / total_target
    min_blocks = F.greatest(
        F.floor((F.col("given") - n_sources / 2) * share - 0.5), F.lit(0)
    )
    max_blocks = F.ceil((F.col("given") + n_sources / 2) * share + 0.5)
    eligible = eligible.select(
        "source", "target", F.posexplode(cumulative_blocks).alias("shard", "given")
    )
    remaining_by_shard = (
        eligible.groupBy("shard").agg(F.max("given") - F.sum(min_blocks)).collect()
    )
    remaining_blocks = nested_literal(
        [count for _, count in sorted(remaining_by_shard)], "array<bigint>"
    )[F.col("shard")]
    # Ties are common, so combine the quotient and source name into one key for range partitioning.
    inverse_quotient = F.format_string(
        "%060.32f", (2 * F.col("block") - 1) / F.col("target")
    )
    candidates = (
        eligible.withColumn("sure", min_blocks)
        .withColumn("block", F.explode(F.sequence(F.col("sure") + 1, max_blocks)))
        .withColumn("turn", F.concat(inverse_quotient, _source_sort_key()))
    )
    slices = slice_large_groups(candidates, ["shard"], "turn")
    source_window = Window.partitionBy("source").orderBy("shard")
    return (
        with_running_aggregates(
            candidates, ["shard"], ["turn"], slices, place=running_count()
        )
        .withColumn("won", F.col("place") <= remaining_blocks)
        .groupBy("source", "shard")
        .agg((F.max("sure") + F.count_if("won")).alias("so_far"))
        .withColumn(
            "quota", F.col("so_far") - F.lag("so_far", 1, 0).over(source_window)
        )
    )


def _source_sort_key() -> Column:
    """Return a string key that sorts ``source`` by code point, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _build_mix_plan(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's start offset (``origin``) and the shard ranges relative to it (``runs``)."""
    total_words = round(targets.agg(F.sum("target")).first()[0] or 0)
    block_words = config.block_words
    quotas = (
        apportion_blocks(targets, round(total_words / block_words), config.shards)
        .groupBy(F.col("source").alias("served"))
        .agg(
            F.sort_array(F.collect_list(F.struct("shard", "quota", "so_far"))).alias(
                "quotas"
            )
        )
    )

    def to_shard_range(allocation: Column) -> Column:
        end = F.least(
            allocation["so_far"] * block_words, F.col("source_size") * config.max_epochs
        )
        return record(
            shard=allocation["shard"],
            start=(allocation["so_far"] - allocation["quota"]) * block_words,
            end=end,
        )

    first_block = F.floor(
        uniform(config.seed, "block", "source") * F.col("source_size") / block_words
    )
    return targets.join(
        quotas, F.col("source").eqNullSafe(F.col("served")), "left"
    ).select(
        F.col("source").alias("planned"),
        "source_size",
        "target",
        (first_block * block_words).alias("origin"),
        F.coalesce(F.transform("quotas", to_shard_range), F.array()).alias("runs"),
    )


def _compute_shard_spans(max_epochs: int) -> Column:
    """Return the spans where shard ranges overlap the row, for each epoch of its source."""

    def compute_epoch_spans(doc_start: Column) -> Column:
        def clip_to_doc(shard_range: Column) -> Column:
            start = F.greatest(shard_range["start"], doc_start)
            end = F.least(shard_range["end"], doc_start + F.col("size"))
            return record(
                shard=shard_range["shard"], start=start - doc_start, end=end - doc_start
            )

        return F.transform(
            F.filter("runs", lambda shard_range: _overlaps(shard_range, doc_start)),
            clip_to_doc,
        )

    position = F.col("passed") + F.col("end") - F.col("size") - F.col("origin")
    doc_starts = F.array(
        *(position + epoch * F.col("source_size") for epoch in range(max_epochs + 1))
    )
    return F.flatten(F.transform(doc_starts, compute_epoch_spans))


def _overlaps(shard_range: Column, doc_start: Column) -> Column:
    return F.greatest(shard_range["start"], doc_start) < F.least(
        shard_range["end"], doc_start + F.col("size")
    )


def _summarize_spans(pieces: Column) -> Column:
    midpoint = F.floor(F.col("size") / 2)
    zero = F.lit(0).cast("bigint")
    return record(
        **{name: F.col(name) for name in ("size", "source_size", "target")},
        taken=F.aggregate(
            pieces, zero, lambda acc, span: acc + span["end"] - span["start"]
        ),
        copies=F.size(
            F.filter(
                pieces,
                lambda span: (span["start"] <= midpoint) & (midpoint < span["end"]),
            )
        ),
        pieces=pieces,
    )
