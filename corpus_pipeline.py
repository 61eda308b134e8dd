"""Build training sequences from raw documents: filter toxic content, deduplicate, decontaminate and pack.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages but the last filter
rows without modifying them. Null text is treated as empty and a null ID as a valid ID, so such rows are dropped only
if they are duplicates. Identical rows are reduced to one, and empty input produces no sequences. Extra columns are
passed through regardless of name. Very long texts are processed in chunks without truncation and need a few times
their size in memory.
"""

import argparse
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.llm.decontamination import drop_contaminated
from reelworks.llm.exact_dedup import drop_exact_duplicates
from reelworks.llm.packing import assemble_sequences
from reelworks.llm.queries import (
    build_packing_layout,
    read_table,
    build_token_pieces,
    build_toxicity_model,
)
from reelworks.llm.simhash import drop_near_duplicates
from reelworks.llm.stages import apply_stages, count_removed_rows, resume_stages
from reelworks.llm.toxicity import drop_toxic
from reelworks.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Empty texts and duplicate rows are kept."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest ID. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Empty texts and empty benchmark items never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the sequence packing layout, one row per document piece. An empty text is a single EOS token."""
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet for the next stage."""
    return apply_stages(STAGES, read_table(spark, sf_dir, "documents"), sf_dir)


def build_training_sequences(
    spark: SparkSession, sf_dir: str, pad_id: int = 0
) -> DataFrame:
    """Like ``run``, but return padded token ID sequences for training instead of the packing layout."""
    return _build_sequences(
        pad_id,
        spark,
        apply_stages(STAGES[:-1], read_table(spark, sf_dir, "documents"), sf_dir),
        sf_dir,
    )


class Corpus(NamedTuple):
    """The padded training ``sequences``, and the ``removed`` documents with the stage that dropped each."""

    sequences: DataFrame
    removed: DataFrame


def build_corpus(
    spark: SparkSession, sf_dir: str, output_dir: str, pad_id: int = 0
) -> Corpus:
    """Write each filter's output and the training sequences. Call again to resume an interrupted run."""
    docs = read_table(spark, sf_dir, "documents")
    stages = [
        *STAGES[:-1],
        (f"sequences_pad{pad_id}", partial(_build_sequences, pad_id)),
    ]
    results = resume_stages(stages, docs, sf_dir, output_dir)
    _, sequences = results.popitem()
    return Corpus(sequences, count_removed_rows(docs, results))


def main(argv: Sequence[str] | None = None) -> None:
    """Build a corpus and show the number of rows removed per stage and the remaining token count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the results; a stopped run goes on from it",
    )
    parser.add_argument(
        "--pad-id",
        type=int,
        default=0,
        help="the token that fills sequences; default: %(default)s",
    )
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    args = parser.parse_args(argv)
    corpus = build_corpus(
        build_session(args.master), args.input, args.output, args.pad_id
    )
    corpus.removed.groupBy("stage").agg(F.sum("n_rows").alias("removed")).orderBy(
        "stage"
    ).show()
    corpus.sequences.agg(
        F.count("*").alias("sequences"), F.sum("n_tokens").alias("tokens")
    ).show()


def _build_sequences(
    pad_id: int, spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return assemble_sequences(build_token_pieces(docs), pad_id)


if __name__ == "__main__":
    main()
