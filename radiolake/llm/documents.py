"""Helpers for reading a corpus and joining results back to it while preserving its columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

from radiolake.functions import ColumnOrName, as_column
from radiolake.operators.ordering import first_per_key, shuffle_order
from radiolake.operators.skew import find_large_groups
from radiolake.sources.tables import materialize

DOC_KEY_COLUMNS = ["doc", "version"]
# Broadcast threshold for narrow numeric tables with a known row count.
MAX_BROADCAST_ROWS = 2**18

# A prime just under 2**26, so a key bitmap has at most 2**20 words of 64 bits.
_BITMAP_BITS = 67_108_859
_NULL_ID_SENTINEL = 2**63 - 1


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def non_null_id(column: ColumnOrName = "doc_id") -> Column:
    """Cast an integer id to a non-null key, replacing nulls with a sentinel that sorts last."""
    return F.coalesce(as_column(column).cast("bigint"), F.lit(_NULL_ID_SENTINEL))


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields to ``docs`` as columns, replacing any with the same names."""
    retained_columns = docs.drop(*_get_field_names(docs, struct)).columns
    quoted_columns = ["`" + name.replace("`", "``") + "`" for name in retained_columns]
    return docs.select(*quoted_columns, F.inline(F.array(struct)))


def pack_rows(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so they can't collide with ``extra_columns``."""
    columns = [value.alias(name) for name, value in extra_columns.items()]
    return docs.select(F.struct("*").alias("row"), *columns)


def pack_with_doc_key(docs: DataFrame) -> DataFrame:
    """Pack rows and add ``DOC_KEY_COLUMNS``. Rows with the same id and text are one document."""
    return pack_rows(docs, doc=non_null_id(), version=F.xxhash64("text"))


def unpack_rows(packed_df: DataFrame, struct: Column) -> DataFrame:
    """Reverse ``pack_rows`` and add a struct's fields, as ``with_struct_fields`` does."""
    added_names = {name.lower() for name in _get_field_names(packed_df, struct)}
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    retained_columns = [F.col("row")[name].alias(name) for name in names]
    return packed_df.select("row", struct.alias("results")).select(
        *retained_columns, F.inline(F.array("results"))
    )


def with_duplicate_salt(packed_df: DataFrame, keys: list[str]) -> DataFrame:
    """Add a ``repeat`` salt column for packed rows with the same ``doc`` and ``keys``.

    For skewed ids with too many rows for one task, duplicates are numbered from 0 and materialized
    to keep the numbering stable. All other rows get null, which hash functions ignore.
    """
    unsalted_df = packed_df.withColumn("repeat", F.lit(None).cast("bigint"))
    large_groups = find_large_groups(packed_df, ["doc"])
    if large_groups is None:
        return unsalted_df
    skewed_df = packed_df.filter(large_groups.contain).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    ordered_df = shuffle_order(
        materialize(skewed_df, "crowded"), ["serial"], 0, "repeat", ["doc", *keys]
    )
    salted_df = ordered_df.select(*packed_df.columns, F.col("place").alias("repeat"))
    return unsalted_df.filter(~large_groups.contain).union(
        materialize(salted_df, "repeats")
    )


def bounded_sample(df: DataFrame, max_rows: int, random_value: Column) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest uniform ``random_value``, added as ``draw``.

    Rows very unlikely to be selected are filtered out first; otherwise every task would send its
    own lowest ``max_rows`` rows.
    """
    is_candidate = F.col("draw") < (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.withColumn("draw", random_value)
        .filter(is_candidate)
        .orderBy("draw")
        .limit(max_rows)
    )


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose integer ``key`` may be in ``keys_df``, without shuffling ``df``.

    Only a bounded-size bitmap is broadcast. Use this before an exact join: false positives
    increase as the bitmap fills up, but there are no false negatives.
    """
    return _probe_bitmap(df, keys_df, key).filter("_listed").select(*df.columns)


def join_sparse(left_df: DataFrame, right_df: DataFrame, keys: list[str]) -> DataFrame:
    """Left join to a materialized table, skipping the shuffle for rows that cannot match."""
    probed_df = _probe_bitmap(left_df, right_df, keys[0])
    joined_df = (
        probed_df.filter("_listed")
        .select(*left_df.columns)
        .join(right_df, keys, "left")
    )
    unmatched_df = probed_df.filter(~F.col("_listed")).select(*left_df.columns)
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def deduplicate_by_doc_key(
    docs: DataFrame, all_keys_df: DataFrame, selected_keys_df: DataFrame
) -> DataFrame:
    """Return one unchanged row of ``docs`` for each document key in ``selected_keys_df``.

    ``all_keys_df`` is a materialized table with the ``DOC_KEY_COLUMNS`` of every row. Rows that are
    selected and have no duplicates, the common case, avoid the shuffle.
    """
    tagged_df = all_keys_df.select(*DOC_KEY_COLUMNS, F.lit(False).alias("chosen"))
    tagged_df = tagged_df.union(selected_keys_df.select(*DOC_KEY_COLUMNS, F.lit(True)))
    key_stats_df = tagged_df.groupBy(*DOC_KEY_COLUMNS).agg(
        F.bool_or("chosen").alias("kept"), F.count_if(~F.col("chosen")).alias("n")
    )
    excess_keys_df = materialize(
        key_stats_df.filter(~F.col("kept") | (F.col("n") > 1)), "surplus"
    )
    packed_df = pack_with_doc_key(docs)
    duplicate_keys_df = excess_keys_df.filter(F.col("n") > 1)
    if not duplicate_keys_df.isEmpty():
        probed_df = _probe_bitmap(packed_df, duplicate_keys_df, "doc")
        deduplicated_df = first_per_key(
            probed_df.filter("_listed"), DOC_KEY_COLUMNS, [row_hash(packed_df)]
        )
        packed_df = (
            probed_df.filter(~F.col("_listed"))
            .union(deduplicated_df)
            .select(*packed_df.columns)
        )
    joined_df = join_sparse(
        packed_df, excess_keys_df.filter(~F.col("kept")), DOC_KEY_COLUMNS
    )
    return joined_df.filter(F.isnull("kept")).select("row.*")


def row_hash(packed_df: DataFrame) -> Column:
    """Hash the string, numeric and binary fields of each packed row."""
    row_schema = packed_df.schema["row"].dataType
    hashable_types = (StringType, BinaryType, NumericType)
    hashable_fields = (
        field for field in row_schema if isinstance(field.dataType, hashable_types)
    )
    return F.xxhash64(
        F.lit(0), *(F.col("row")[field.name] for field in hashable_fields)
    )


def _get_field_names(df: DataFrame, struct: Column) -> list[str]:
    return df.select(struct.alias("results")).schema["results"].dataType.names


def _probe_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    bit_index = F.pmod(key, F.lit(_BITMAP_BITS)).cast("int")
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed_df = df.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left")
    return probed_df.withColumn(
        "_listed", F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    )
