"""Check that operators return the same rows after recovering from lost shuffle output. All texts are synthetic."""

import pytest
from pyspark.sql import DataFrame

from reelworks.llm.capture_index import build_capture_index
from reelworks.llm.conversation_repair import plan_repairs
from reelworks.llm.exact_dedup import mark_exact_duplicates
from reelworks.llm.simhash import near_duplicate_groups
from reelworks.llm.spelling_variants import group_variants
from reelworks.llm.substring_dedup import remove_repeated_spans
from reelworks.llm.warc import read_archives, write_archives
from reelworks.session import overridden
from reelworks.sources.scratch import temporary_folder
from tests.llm.texts import count_rows, documents, generate_text
from tests.losses import losing_shuffles

# Disable automatic broadcast joins and partition coalescing to mimic execution on large inputs.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def repeats(docs: DataFrame) -> DataFrame:
    return remove_repeated_spans(docs, seeds_per_share=20).drop("repeats")


def archive_index(docs: DataFrame) -> DataFrame:
    archive_dir = temporary_folder(docs.sparkSession, "archives")
    write_archives(
        docs.selectExpr(
            "doc_id AS page_id", "'example.org/' || doc_id % 7 AS url", "text AS html"
        ),
        archive_dir,
    )
    return build_capture_index(
        read_archives(docs.sparkSession, archive_dir),
        ["page_id", "refers_to", "payload_digest"],
    )


def spellings(docs: DataFrame) -> DataFrame:
    return group_variants(
        docs.selectExpr(
            "explode(array_repeat('word' || doc_id, int(3 + doc_id % 11))) AS word"
        )
    )


def repairs(docs: DataFrame) -> DataFrame:
    messages = docs.selectExpr(
        "doc_id % 7 AS conv_id", "doc_id AS turn", "'user' AS role", "text"
    )
    return (
        plan_repairs(messages, segment_messages=16).filter("edit <> 'I'").drop("place")
    )


OPERATORS = [
    mark_exact_duplicates,
    near_duplicate_groups,
    repeats,
    archive_index,
    spellings,
    repairs,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, operator):
    texts = [
        (
            generate_text(0, 80)
            if n % 3 == 0
            else f"{generate_text(n, 40)} {generate_text(-1 - n % 5, 40)}"
        )
        for n in range(300)
    ]
    docs = documents(*enumerate(texts)).repartition(4)
    expected = count_rows(operator(docs))
    with overridden(spark, CLUSTER_LIKE_SETTINGS), losing_shuffles(spark):
        actual = count_rows(operator(docs))
    assert actual == expected and actual.total() == len(texts)
