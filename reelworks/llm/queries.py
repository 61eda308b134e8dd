"""Queries that run each operator on a full table of a corpus directory, using production settings.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations`` as ``<name>.parquet``.
Models are trained on all documents except one ``held_out`` fold, which is reserved for evaluation.
"""

import os
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.llm.capture_index import build_capture_index
from reelworks.llm.conversation_repair import plan_repairs, apply_repairs
from reelworks.llm.corpus import text_or_empty
from reelworks.llm.decontamination import detect_contamination
from reelworks.llm.exact_dedup import mark_exact_duplicates
from reelworks.llm.lm_scoring import train_language_model
from reelworks.llm.packing import pack_documents
from reelworks.llm.quality import train_quality_model
from reelworks.llm.quality_rules import RESULT_TYPES, train_quality_filter
from reelworks.llm.quotations import format_chats, link_replies
from reelworks.llm.simhash import near_duplicate_groups
from reelworks.llm.spelling_variants import group_variants, extract_words
from reelworks.llm.substring_dedup import remove_repeated_spans
from reelworks.llm.toxicity import ToxicityModel, train_toxicity_model
from reelworks.llm.warc import read_archives, write_archives
from reelworks.operators.bloom import narrowed_to
from reelworks.sources.scratch import materialize, release, temporary_folder

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 1


class Fold(NamedTuple):
    """A holdout split: documents where the CRC-32 of the id string, modulo ``modulus``, equals ``remainder``."""

    modulus: int
    remainder: int

    def held_out(self) -> Column:
        """Return a boolean column marking the rows in this fold. It is false for null ids."""
        return (
            (F.crc32(F.col("doc_id").cast("string")) % self.modulus)
            .eqNullSafe(self.remainder)
            .alias("held_out")
        )


LANGUAGE_FOLD = Fold(7, 2)
TOXICITY_FOLD = Fold(5, 0)
QUALITY_FOLD = Fold(3, 1)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents, repartitioning only if there are fewer input partitions than cores."""
    docs = read_table(spark, input_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    return docs.repartition(n_cores) if docs.rdd.getNumPartitions() < n_cores else docs


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log10 probability under the recurrent model and an add-one smoothed unigram baseline."""
    docs = read_documents(spark, input_dir)
    model = train_language_model(docs.filter(~LANGUAGE_FOLD.held_out()))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        LANGUAGE_FOLD.held_out(),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, along with the closest benchmark item."""
    return detect_contamination(
        read_documents(spark, input_dir), read_table(spark, input_dir, "benchmark")
    )


def build_toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus documents and labels."""
    return train_toxicity_model(
        read_documents(spark, input_dir),
        _read_training_labels(spark, input_dir, "toxic", TOXICITY_FOLD),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    return _verdicts(
        read_documents(spark, input_dir),
        build_toxicity_model(spark, input_dir).score("text"),
        TOXICITY_FOLD,
    )


def formatted_chats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each conversation as a chat in reply order, with quotes removed."""
    return format_chats(link_replies(read_table(spark, input_dir, "conversations")))


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, input_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def archived_captures(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read the archives back and index them. Without ``output_dir`` the archives are temporary."""
    archive_dir = output_dir or temporary_folder(spark, "archives")
    write_archives(read_table(spark, input_dir, "pages"), archive_dir)
    records = read_archives(spark, archive_dir, with_payloads=False)
    metadata_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "fetched_at",
    ]
    index = build_capture_index(records, [*metadata_cols, "file", "offset", "size"])
    return index.select(*metadata_cols, "url_key", "position", "capture_no")


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read_documents(spark, input_dir)
    model = train_quality_model(
        docs, _read_training_labels(spark, input_dir, "quality", QUALITY_FOLD)
    )
    return _verdicts(docs, model.score("text"), QUALITY_FOLD)


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences and return each piece with its token ids.

    ``tokenizer_dir`` is a local directory and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    ).absolute()
    return pack_documents(docs, f"file://{tokenizer_file}", END_ID)


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed pieces with their token ids replaced by a checksum."""
    pieces = build_token_pieces(docs, tokenizer_dir).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return build_packing_layout(
        read_table(spark, input_dir, "documents"), tokenizer_dir
    )


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return, for each document, the id retained from its exact-duplicate group, the group size and the text digest."""
    docs = read_table(spark, input_dir, "documents").withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's count of words in repeated passages and a digest of the remaining text."""
    cleaned_df = remove_repeated_spans(read_documents(spark, input_dir))
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def spelling_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each word in the documents to its more frequent, canonical spelling."""
    return group_variants(extract_words(read_documents(spark, input_dir)))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using positively labeled documents as the trusted set."""
    docs = read_documents(spark, input_dir)
    positive_labels = _read_training_labels(
        spark, input_dir, "quality", QUALITY_FOLD
    ).filter("label = 1")
    trusted_docs = materialize(
        narrowed_to(docs.select("doc_id", "text"), positive_labels, ["doc_id"]).select(
            "text"
        )
    )
    quality_filter = train_quality_filter(docs, trusted_docs)
    release(trusted_docs)
    return quality_filter.judge(docs).select(
        "doc_id", *RESULT_TYPES, QUALITY_FOLD.held_out()
    )


def repaired_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each conversation's messages after applying its minimum-cost repair."""
    return apply_repairs(plan_repairs(read_table(spark, input_dir, "conversations")))


def _read_training_labels(
    spark: SparkSession, input_dir: str, label_col: str, fold: Fold
) -> DataFrame:
    return (
        read_table(spark, input_dir, "labels")
        .filter(~fold.held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _verdicts(docs: DataFrame, score: Column, fold: Fold) -> DataFrame:
    scored_df = docs.select("doc_id", fold.held_out(), score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
