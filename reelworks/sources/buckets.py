"""Read and write bucketed Parquet tables, which Spark joins on their bucket columns without a shuffle.

Spark supports bucketing only through session catalog tables. This module registers a uniquely named external table
and drops it as soon as the write completes or the read is planned. Dropping it does not delete the data files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.sources.scratch import materialize_with_metrics

# A key is hot if its row count reaches both this minimum and half the average bucket's row count.
MIN_HOT_ROWS = 100_000
# Approximate number of rows sampled per key at the hot-key threshold. Sampling only affects bucket balance.
SAMPLES_PER_HOT_KEY = 100


def split_hot_keys(
    rows: DataFrame, key: list[str], n_buckets: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-skewed rows and the hot-key rows (or ``None``). Spark cannot split an oversized bucket."""
    rows, metrics = materialize_with_metrics(rows, n=F.count("*"))
    hot_key_threshold = max(
        metrics["n"] // (2 * n_buckets), MIN_HOT_ROWS, SAMPLES_PER_HOT_KEY
    )
    if metrics["n"] < hot_key_threshold:
        return rows, None
    sample_counts = (
        rows.select(key)
        .sample(SAMPLES_PER_HOT_KEY / hot_key_threshold, seed=0)
        .groupBy(key)
        .count()
    )
    hot_keys, metrics = materialize_with_metrics(
        sample_counts.filter(F.col("count") >= SAMPLES_PER_HOT_KEY), n=F.count("*")
    )
    if not metrics["n"]:
        return rows, None
    # Safe to broadcast: the threshold allows at most about two hot keys per bucket.
    return rows.join(F.broadcast(hot_keys), key, "left_anti"), rows.join(
        F.broadcast(hot_keys), key, "left_semi"
    )


def write_buckets(
    rows: DataFrame, path: str, key: list[str], n_buckets: int, partition: str
) -> None:
    """Write Parquet partitioned by the ``partition`` column, with one sorted file per bucket in each partition."""
    writer = (
        rows.repartition(n_buckets, *key)
        .write.partitionBy(partition)
        .bucketBy(n_buckets, *key)
        .sortBy(*key)
    )
    with _temporary_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=path)


def read_buckets(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    schema: str,
    key: list[str],
    n_buckets: int,
) -> DataFrame:
    """Read folders under ``root`` as one bucketed table. They must have been written with the given bucket spec."""
    if not folders:
        return spark.read.schema(schema).parquet()
    location = f"{root}/{{{','.join(folders)}}}".replace("\\", "\\\\").replace(
        "'", "\\'"
    )
    bucket_spec = f"CLUSTERED BY ({', '.join(key)}) INTO {n_buckets} BUCKETS"
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"reelworks_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
