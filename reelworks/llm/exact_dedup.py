"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972), using only DataFrame operations.

Texts are split into blocks, which are sorted to assign equal blocks the same integer ID (``name``). Adjacent IDs are
then paired and assigned new IDs in the same way until each document has one. Two texts get the same final ID only if
they are byte-identical, so hash collisions cannot affect the result. The text is sorted once, and each subsequent level
halves the row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.llm.corpus import (
    drop_documents,
    join_documents,
    select_keyed_texts,
    get_column_type,
)
from reelworks.operators.relational import (
    get_shuffle_partitions,
    union_all,
    with_group_totals,
)
from reelworks.sources.scratch import materialize, materialize_with_metrics, release

BLOCK_BYTES = 1024
HEAD_BYTES = 8

# A value is skewed if it occurs at least MIN_SAMPLES times in a sample of SAMPLES_PER_PARTITION rows per partition.
SAMPLES_PER_PARTITION = 32
MIN_SAMPLES = 8


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``keep_id`` (the largest ID with the same text), ``group_size`` and a ``kept`` flag to each document.

    Null and empty texts are treated as equal. Rows are deduplicated by ID and text. A null ID is kept only if no other
    ID has the same text. Existing columns with the same names as the output columns are replaced.
    """
    joined = join_documents(docs, _find_duplicate_groups(docs, block_bytes))
    return joined.withColumns(
        {
            "keep_id": F.coalesce("keep_id", "doc_id"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate by text, returning the rows that ``mark_exact_duplicates`` keeps with all columns unchanged."""
    duplicates = _find_duplicate_groups(docs, block_bytes).filter(
        "NOT key.doc_id <=> keep_id"
    )
    return drop_documents(docs, duplicates)


def assign_text_ids(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Assign each ``key`` a (``level``, ``name``) pair that two keys share if and only if their ``text`` is equal."""
    values = _split_blocks(texts, block_bytes)
    n_values = texts.select(F.sum(_block_count(block_bytes))).first()[0] or 0
    level_results, to_release = [], []
    while n_values or not level_results:
        value_ids, metrics = materialize_with_metrics(
            _assign_value_ids(values, n_values),
            n_pairs=F.count_if(F.expr("length > 1 AND position % 2 = 0")),
        )
        release(*to_release)
        text_ids = value_ids.filter("length = 1").select(
            "key", F.lit(len(level_results)).alias("level"), "name"
        )
        level_results.append(materialize(text_ids))
        values = _pair_adjacent_ids(value_ids.filter("length > 1"))
        n_values = metrics["n_pairs"]
        to_release = [value_ids]
    release(*to_release)
    return union_all(level_results).distinct()


def _find_duplicate_groups(docs: DataFrame, block_bytes: int) -> DataFrame:
    text_ids = materialize(assign_text_ids(select_keyed_texts(docs), block_bytes))
    groups = with_group_totals(
        text_ids, ["level", "name"], "key", "inner", keep_id=F.max("key.doc_id")
    )
    return groups.select("key", "keep_id", "group_size")


def _block_count(block_bytes: int) -> Column:
    return F.greatest(F.ceil(F.octet_length("text") / block_bytes), F.lit(1)).cast(
        "int"
    )


def _split_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into ``length`` rows of block ``position`` and ``value``. Empty text gives one empty block."""
    return (
        texts.select(
            "key",
            _block_count(block_bytes).alias("length"),
            F.col("text").cast("binary").alias("bytes"),
        )
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.col("length") - 1)))
        .withColumn(
            "value",
            F.substring("bytes", F.col("position") * block_bytes + 1, block_bytes),
        )
        .drop("bytes")
    )


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs to form the next level. A trailing unpaired ID is paired with null."""
    pair_cols = [
        F.expr(f"max(if(position % 2 = {side}, name, NULL))").alias(f"side_{side}")
        for side in (0, 1)
    ]
    next_level_cols = [
        F.expr("position DIV 2").alias("position"),
        F.expr("(length + 1) DIV 2").alias("length"),
    ]
    return value_ids.groupBy("key", *next_level_cols).agg(
        F.struct(*pair_cols).alias("value")
    )


def _assign_value_ids(df: DataFrame, n_rows: int) -> DataFrame:
    """Replace each ``value`` with an integer ID (``name``): the rank of its first occurrence in sort order.

    Equal values shuffle to the same partition, so skewed values get their IDs up front and their rows are salted. Spark
    collects a sample of the keys to choose range boundaries, so the sort key starts with a short prefix (``head``) and
    a hash that spreads equal prefixes across partitions. Equality is still determined by the full value.
    """
    value = F.when(F.isnull("frequent_name"), F.col("value"))
    sort_keys = {
        "head": (
            F.substring(value, 1, HEAD_BYTES)
            if get_column_type(df, "value") == "binary"
            else value
        ),
        "scatter": F.when(value.isNull(), F.xxhash64("key", "position")).otherwise(
            F.xxhash64("value")
        ),
        "value": value,
    }
    ranked = (
        df.join(F.broadcast(_find_skewed_values(df, n_rows)), "value", "left")
        .withColumns(sort_keys)
        .repartitionByRange("head", "scatter")
        .sortWithinPartitions(*sort_keys)
        .withColumn("rank", F.monotonically_increasing_id())
    )
    value_id = F.coalesce(
        "frequent_name", F.min("rank").over(Window.partitionBy(*sort_keys))
    )
    return ranked.select("key", "position", "length", value_id.alias("name"))


def _find_skewed_values(df: DataFrame, n_rows: int) -> DataFrame:
    """Find values that would dominate a partition and assign them negative IDs, at most four per shuffle partition.

    Sampling only affects the partition balance of the sort, never the result.
    """
    sample_size = SAMPLES_PER_PARTITION * get_shuffle_partitions(df)
    sampled = df.select("value").sample(
        min(sample_size / max(n_rows, 1), 1 / MIN_SAMPLES), seed=0
    )
    counts = sampled.groupBy("value").count().filter(F.col("count") >= MIN_SAMPLES)
    skewed_values = counts.orderBy(F.desc("count"), "value").limit(
        sample_size // MIN_SAMPLES
    )
    return materialize(
        skewed_values.select(
            "value", (-1 - F.monotonically_increasing_id()).alias("frequent_name")
        )
    )
