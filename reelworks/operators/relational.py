"""Joins, rankings and running aggregates that tolerate data skew."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.sources.scratch import materialize

# Largest rank limit that Spark applies to each window group before the shuffle (window group limit pushdown).
MAX_GROUP_LIMIT = 1000

# Number of buckets that a salted key is spread across: one for each bit of a long.
SALT_BUCKETS = 64

# Bounds on compressed input bytes per aggregation task. The rows take about twenty times as much space in memory.
MIN_TASK_BYTES, MAX_TASK_BYTES = 1 << 18, 4 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, without reading any data."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition round-robin before a step that is expensive relative to its input size.

    Without an explicit partition count, Spark coalesces shuffle partitions by size and would leave most cores idle.
    """
    return rows.repartition(get_shuffle_partitions(rows))


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's source files. Unlike a plan estimate, it is not inflated by joins."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.relation().sizeInBytes()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )


def repartition_by_input_size(
    rows: DataFrame, key: Sequence[str], growth: int = 1
) -> DataFrame:
    """Repartition by key before an aggregation that holds about ``growth`` entries per input row.

    The partition count scales with input size, which keeps each task's hash table bounded. By default, Spark would
    build one for a whole file split before the shuffle, and one for a fixed fraction of all rows after it.
    """
    n_bytes = growth * get_input_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(n_bytes // MAX_TASK_BYTES, min(n_bytes // MIN_TASK_BYTES, cores), 2), *key
    )


def join_skew_aware(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a summary aggregated by the join key, in a way that lets Spark split a hot key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The summary is
    already partitioned by key, so Spark would skip its shuffle and send all rows of a hot key to one task. Wrapping
    the key in a no-op expression hides that partitioning. A summary that turns out to be small is still broadcast.
    """
    rekeyed = summary.withColumns(
        {name: F.expr(f"CASE WHEN {name} IS NOT NULL THEN {name} END") for name in key}
    )
    return rows.join(rekeyed, list(key), how)


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key appears at least once in ``other``."""
    return join_skew_aware(rows, other.select(*key).distinct(), key, "left_semi")


def with_group_totals(
    rows: DataFrame,
    key: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
    **aggregates: Column,
) -> DataFrame:
    """Add ``group_size`` and other aggregates to the rows that share their key with another row.

    Single-row groups get nulls, or are dropped if ``how`` is ``inner``. A window would send each group to one task.
    Instead, rows are salted by ``salt_by`` and a group's totals are replicated for each salt it uses; Spark can split
    any partition that is still too large. The key must not be null. The input is scanned twice.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(SALT_BUCKETS)).cast("int")
    )
    aggregates = {
        "group_size": F.count("*"),
        **aggregates,
        "_salts": F.expr("bit_or(shiftleft(1L, _salt))"),
    }
    group_totals = salted.groupBy(*key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    salted_totals = (
        materialize(group_totals.filter("group_size > 1"))
        .withColumn("_salt", F.explode(F.lit(list(range(SALT_BUCKETS)))))
        .filter("bit_get(_salts, _salt) = 1")
    )
    return salted.join(salted_totals.drop("_salts"), [*key, "_salt"], how).drop("_salt")


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``pos``."""
    if k <= MAX_GROUP_LIMIT:
        ranked = rows.withColumn(
            "pos", F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        )
    else:
        ranked = with_exclusive_prefix_sum(rows, group, order, pos=F.lit(1)).withColumn(
            "pos", (F.col("pos") + 1).cast("int")
        )
    return ranked.filter(F.col("pos") <= k)


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, group, order, 1).drop("pos")


def with_running_aggregate(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    chunk: Column,
    agg_func: Callable[[Column], Column],
    **values: Column,
) -> DataFrame:
    """Add the ``F.sum``, ``F.max`` or ``F.min`` of each value over the group's preceding rows; null for the first row.

    A plain window would sort a whole group in one task. Instead, each ``chunk`` is sorted separately and combined with
    the totals of the preceding chunks. ``chunk`` must be non-null and non-decreasing along ``order``.
    The input is scanned twice.
    """
    chunk_key = [*group, "_chunk"]
    rows = rows.withColumn("_chunk", chunk)
    preceding_chunks = (
        Window.partitionBy(*group)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*chunk_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    prefix_cols = {name: f"_carried_{name}" for name in values}
    chunk_totals = rows.groupBy(chunk_key).agg(
        *(agg_func(value).alias(name) for name, value in values.items())
    )
    prefix_totals = chunk_totals.select(
        *chunk_key,
        *(
            agg_func(name).over(preceding_chunks).alias(prefix_cols[name])
            for name in values
        ),
    )
    local_totals = rows.withColumns(
        {name: agg_func(value).over(preceding_rows) for name, value in values.items()}
    )

    combine = {F.sum: _add_ignoring_nulls, F.max: F.greatest, F.min: F.least}[agg_func]
    return (
        local_totals.join(
            prefix_totals.dropna("all", subset=list(prefix_cols.values())),
            chunk_key,
            "left",
        )
        .withColumns(
            {name: combine(F.col(name), F.col(prefix_cols[name])) for name in values}
        )
        .drop("_chunk", *prefix_cols.values())
    )


def _add_ignoring_nulls(a: Column, b: Column) -> Column:
    return F.coalesce(a + b, a, b)


def with_exclusive_prefix_sum(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add the sum of each value over the group's preceding rows (0 for the first), for any ordering or group size.

    The chunks are Spark's range partitions, which are balanced regardless of the data distribution. Their bounds are
    sampled, so the input is materialized to give both scans the same chunks.
    """
    range_partitioned = materialize(
        rows.repartitionByRange(*group, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    return (
        with_running_aggregate(
            range_partitioned, group, order, F.col("_range"), F.sum, **values
        )
        .fillna(0, list(values))
        .drop("_range")
    )
