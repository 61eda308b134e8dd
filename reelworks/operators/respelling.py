"""Normalize ids and names to their canonical spelling, so that exact comparisons agree with lenient ones.

Only rows that contain a variant are joined to their corrections. Normalization can produce duplicate keys, in which
case all but one row per key are rejected, as they would be by a case-insensitive database.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.operators.bloom import join_with_bloom_filter
from reelworks.operators.changes import update_by_key, validate_inserts
from reelworks.operators.integrity import row_key
from reelworks.operators.relational import join_skew_aware, union_all
from reelworks.operators.spellings import DomainField, places
from reelworks.sources.export import CHILD_TABLES
from reelworks.sources.schemas import PRIMARY_KEYS
from reelworks.sources.scratch import materialize


class NormalizationResult(NamedTuple):
    """The retained ``rows``, and the rejected ones (``refused``) as ``table_name``, ``row_key`` and JSON ``record``."""

    rows: DataFrame
    refused: DataFrame


def normalize_table(
    table: str, rows: DataFrame, variants: DataFrame
) -> NormalizationResult:
    """Apply corrections from ``find_variant_spellings`` to an exported table's columns and nested arrays.

    On a key collision, keep the row that already had the key, or else the one with the lowest original key. Reject the
    rest along with their nested records. For duplicate server or win ids, keep the first under the lowest parent id.
    """
    key = PRIMARY_KEYS[table]
    keyed = rows.withColumns(
        {"row_key": F.expr(row_key(key)), "old_key": F.struct(*key)}
    )
    corrected = materialize(
        _correct_variants(keyed, variants.filter(F.col("table_name") == table))
    )
    is_key_unchanged = F.col("old_key").eqNullSafe(F.struct(*key))
    same_key_rows = corrected.filter(is_key_unchanged)
    rekeyed_rows = corrected.filter(~is_key_unchanged).distinct()
    validated = materialize(
        validate_inserts(same_key_rows, rekeyed_rows, key, "old_key")
    )
    retained = union_all(
        [same_key_rows, validated.filter("status = 'appended'")]
    ).select(rows.columns)
    result = NormalizationResult(
        retained,
        _to_rejected_rows(
            table,
            validated.filter("status <> 'appended'"),
            "row_key",
            F.struct(*rows.columns),
        ),
    )
    for child_table, spec in CHILD_TABLES.items():
        if spec.owner == table:
            result = _deduplicate_children(result, child_table)
    return result


def normalize_feed(feed: DataFrame, variants: DataFrame) -> DataFrame:
    """Deduplicate a feed and apply corrections from ``match_feed_spellings``. The first column must be the row id."""
    return update_by_key(
        feed, materialize(_get_corrected_rows(feed, variants)), feed.columns[:1]
    )


def normalize_messages(
    messages: DataFrame, record_dfs: Iterable[DataFrame], variants: DataFrame
) -> DataFrame:
    """Normalize inbox messages like ``normalize_feed``, given the ``get_accepted_records`` output for each kind.

    A payload with a variant is reserialized from its typed record, which drops any extra fields. Others are unchanged.
    """

    def build_corrected_payloads(typed_records: DataFrame) -> DataFrame:
        fields = F.struct(*typed_records.drop(*messages.columns).columns)
        return _get_corrected_rows(typed_records, variants).select(
            "msg_id", F.to_json(fields).alias("payload")
        )

    return update_by_key(
        messages,
        materialize(union_all(map(build_corrected_payloads, record_dfs))),
        ["msg_id"],
    )


def _get_corrected_rows(feed: DataFrame, variants: DataFrame) -> DataFrame:
    keyed = feed.withColumn("row_key", F.expr(row_key(feed.columns[:1])))
    return _apply_corrections(keyed, _build_correction_maps(variants), "inner").drop(
        "row_key"
    )


def _to_rejected_rows(
    table: str, rows: DataFrame, key: Column | str, record: Column | str
) -> DataFrame:
    return rows.select(F.lit(table), key, F.to_json(record)).toDF(
        "table_name", "row_key", "record"
    )


def _correct_variants(keyed: DataFrame, variants: DataFrame) -> DataFrame:
    corrections = materialize(_build_correction_maps(variants))
    return join_with_bloom_filter(
        keyed,
        corrections,
        ["row_key"],
        lambda candidates: _apply_corrections(candidates, corrections, "left"),
    )


def _build_correction_maps(variants: DataFrame) -> DataFrame:
    """Collect each row's corrections into one map, which is no larger than the row itself."""
    entry = F.struct(F.array("column_name", "spelling"), "canonical")
    return variants.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(entry)).alias("fixes")
    )


def _apply_corrections(keyed: DataFrame, corrections: DataFrame, how: str) -> DataFrame:
    joined = keyed.join(corrections, "row_key", how)
    for field in places(keyed):
        joined = joined.withColumn(field.column, _canonicalize_column(field))
    return joined.select(keyed.columns)


def _canonicalize_column(field: DomainField) -> Column:
    """Return the column containing ``field``, with the row's ``fixes`` applied to that field."""

    def canonicalize(text: Column) -> Column:
        return F.coalesce(
            F.try_element_at("fixes", F.array(F.lit(field.name), text)), text
        )

    if field.path != field.column:
        return F.transform(
            field.column,
            lambda entry: entry.withField(field.name, canonicalize(entry[field.name])),
        )
    return (
        F.transform(field.column, canonicalize)
        if field.is_list
        else canonicalize(F.col(field.column))
    )


def _deduplicate_children(
    parents: NormalizationResult, child_table: str
) -> NormalizationResult:
    parent_table = CHILD_TABLES[child_table].owner
    array_col = CHILD_TABLES[child_table].entries
    (parent_id,), (child_id,) = PRIMARY_KEYS[parent_table], PRIMARY_KEYS[child_table]
    children = parents.rows.select(
        parent_id, F.posexplode(array_col).alias("place", "entry")
    )
    children = children.withColumns(
        {child_id: F.col("entry")[child_id], "turn": F.struct(parent_id, "place")}
    )
    first_occurrences = (
        children.groupBy(child_id)
        .agg(F.min("turn").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = materialize(
        join_skew_aware(children, first_occurrences, [child_id], "inner").filter(
            "turn > first"
        )
    )
    duplicate_positions = duplicates.groupBy(parent_id).agg(
        F.collect_list("place").alias("dropped")
    )
    retained_entries = F.expr(
        f"filter({array_col}, (entry, place) -> array_contains(dropped, place) IS NOT TRUE)"
    )
    rows = (
        parents.rows.join(duplicate_positions, parent_id, "left")
        .withColumn(array_col, retained_entries)
        .select(parents.rows.columns)
    )
    return NormalizationResult(
        rows,
        parents.refused.union(
            _to_rejected_rows(child_table, duplicates, child_id, "entry")
        ),
    )
