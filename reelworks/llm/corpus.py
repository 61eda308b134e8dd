"""Helpers for building document keys, joining results back to documents and sampling labelled examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.operators.changes import delete_by_key
from reelworks.sources.scratch import materialize, materialize_with_metrics


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build a non-null key from ``doc_id`` and a ``version`` hash that distinguishes texts with the same ID.

    The key has exactly the type it will have when read back from Parquet. Otherwise a join with stored keys would add
    a cast, causing an extra shuffle of the texts.
    """
    key = F.struct("doc_id", F.xxhash64(text_or_empty()))
    return key.cast(f"struct<doc_id {get_column_type(docs, 'doc_id')}, version long>")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document ``key`` and ``text`` of every row."""
    return docs.select(document_key(docs).alias("key"), text_or_empty().alias("text"))


def get_column_type(df: DataFrame, column: str) -> str:
    """Return the column's data type as a string for use in a DDL schema."""
    return df.schema[column].dataType.simpleString()


def join_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join deduplicated documents to ``results`` on ``key``. Result columns replace those of the same name."""
    keyed, key_col = _with_document_key(docs, distinct=True)
    keyed = keyed.drop(*(name for name in results.columns if name != "key"))
    return keyed.join(results.withColumnRenamed("key", key_col), key_col, "left").drop(
        key_col
    )


def drop_documents(
    docs: DataFrame, keys_to_drop: DataFrame, distinct: bool = True
) -> DataFrame:
    """Drop documents whose ``key`` is in ``keys_to_drop``. Only texts that may match those keys are shuffled."""
    keyed, key_col = _with_document_key(docs, distinct)
    return delete_by_key(
        keyed, materialize(keys_to_drop.select(F.col("key").alias(key_col)))
    ).drop(key_col)


def _with_document_key(docs: DataFrame, distinct: bool) -> tuple[DataFrame, str]:
    """Add the document key under an unused column name, and return the DataFrame and that name.

    With ``distinct``, rows are deduplicated by ID and text. Only rows with a duplicate ID are shuffled for
    deduplication.
    """
    key_col = "_" * max(map(len, docs.columns)) + "key"
    keyed = docs.withColumn(key_col, document_key(docs))
    if distinct:
        id_counts = docs.groupBy(F.col("doc_id").alias(f"{key_col}_id")).count()
        duplicate_ids, metrics = materialize_with_metrics(
            id_counts.filter("count > 1"), n=F.count("*")
        )
        if metrics["n"]:
            unique, duplicates = (
                keyed.join(duplicate_ids, F.expr(f"doc_id <=> {key_col}_id"), how)
                for how in ("anti", "semi")
            )
            keyed = unique.union(duplicates.dropDuplicates([key_col]))
    return keyed, key_col


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of at most ``max_examples`` labelled documents, sampled by ID hash.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; rows with a null in either are ignored. If an ID has multiple
    labels or texts, the maximum label and the first text in sort order are used.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )
