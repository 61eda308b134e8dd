"""Inserts, updates and deletes expressed as transformations of a stored table and a batch of changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.operators.bloom import narrowed_to, join_with_bloom_filter
from reelworks.operators.relational import first_per_group, join_skew_aware, union_all

# Minimum table-to-batch key size ratio for a Bloom filter split. Below it, the shuffle saved is not worth a second scan.
SPLIT_RATIO = 4


def matching_rows(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct stored rows whose key occurs in the batch.

    The batch is small relative to the stored history. Joining in this direction broadcasts the batch keys, or a
    Bloom filter of them, so the history is scanned without a full shuffle.
    """
    return narrowed_to(stored, batch, key).distinct()


def exclude_existing_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the stored table."""
    return join_skew_aware(
        batch, matching_rows(stored.select(*key), batch, key), key, "left_anti"
    )


def get_rows_to_insert(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first batch row for each new key (insert-if-absent semantics)."""
    return first_per_group(exclude_existing_keys(stored, batch, key), key, order_by)


def validate_inserts(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], sequence_column: str
) -> DataFrame:
    """Add a strict-insert ``status`` to each batch row: ``key_exists``, ``key_repeated`` or ``appended``.

    ``sequence_column`` must be unique and defines the arrival order.
    """
    existing_keys = matching_rows(stored.select(*key), batch, key).withColumn(
        "_taken", F.lit(True)
    )
    grouped_keys = union_all(
        [batch.select(*key, sequence_column), existing_keys]
    ).groupBy(*key)
    key_summary = grouped_keys.agg(
        F.min(sequence_column).alias("_first"), F.max("_taken").alias("_taken")
    )
    status = (
        F.when(F.col("_taken"), "key_exists")
        .when(F.col(sequence_column) > F.col("_first"), "key_repeated")
        .otherwise("appended")
    )
    return join_skew_aware(batch, key_summary, key).select(
        *batch.columns, status.alias("status")
    )


def update_by_key(
    stored: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Update matching rows with the non-key columns of ``updates``, including nulls. Other rows are unchanged."""
    update_columns = [name for name in updates.columns if name not in key]
    new_values = F.col("_new")

    def apply_updates(df: DataFrame) -> DataFrame:
        return (
            join_skew_aware(
                df, updates.select(*key, F.struct(*update_columns).alias("_new")), key
            )
            .withColumns(
                {
                    name: F.when(new_values.isNotNull(), new_values[name]).otherwise(
                        F.col(name)
                    )
                    for name in update_columns
                }
            )
            .select(stored.columns)
        )

    return join_with_bloom_filter(stored, updates, key, apply_updates, SPLIT_RATIO)


def with_amendments(
    stored: DataFrame, amendments: DataFrame, key: list[str]
) -> DataFrame:
    """Update each row with the non-null values of its amendment with the highest ``revision``.

    If the amendments are too large to broadcast, only rows that may match are joined. The rest bypass the join.
    """
    amended_columns = amendments.drop(*key, "revision").columns
    latest_amendments = amendments.groupBy(key).agg(
        *(
            F.max_by(column, "revision").alias(f"_{column}")
            for column in amended_columns
        )
    )
    amended_values = {
        column: F.coalesce(f"_{column}", column) for column in amended_columns
    }

    def apply_amendments(df: DataFrame) -> DataFrame:
        return (
            df.join(latest_amendments, key, "left")
            .withColumns(amended_values)
            .select(stored.columns)
        )

    return join_with_bloom_filter(stored, amendments, key, apply_amendments)


def delete_by_key(stored: DataFrame, delete_keys: DataFrame) -> DataFrame:
    """Drop the rows that match ``delete_keys``, a materialized key table. Only possible matches are shuffled."""

    def apply_deletes(df: DataFrame) -> DataFrame:
        return df.join(delete_keys, delete_keys.columns, "left_anti").select(
            stored.columns
        )

    return join_with_bloom_filter(
        stored, delete_keys, delete_keys.columns, apply_deletes
    )


def replace_by_key(
    stored: DataFrame, replacements: DataFrame, keys: DataFrame
) -> DataFrame:
    """Delete all stored rows that match ``keys`` and append ``replacements``, which need not cover every key."""

    def apply_deletes(df: DataFrame) -> DataFrame:
        return join_skew_aware(df, keys.distinct(), keys.columns, "left_anti").select(
            stored.columns
        )

    return join_with_bloom_filter(
        stored, keys, keys.columns, apply_deletes, SPLIT_RATIO
    ).unionByName(replacements)
