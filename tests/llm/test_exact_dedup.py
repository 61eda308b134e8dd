import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelworks.llm import exact_dedup, queries, queries_sql
from reelworks.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from reelworks.session import overridden
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    count_rows,
    query_corpus,
    documents,
    odd_documents,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_exact_dedup(docs: list[tuple]) -> Counter:
    results = Counter()
    for doc_id, text in docs:
        matching_ids = [other_id for other_id, other_text in docs if other_text == text]
        keep_id = max(
            (other_id for other_id in matching_ids if other_id is not None),
            default=None,
        )
        results[doc_id, keep_id, len(matching_ids), doc_id == keep_id] += 1
    return results


def test_query_matches_reference_sql(spark, data):
    assert count_rows(queries.exact_duplicates(spark, data)) == Counter(
        query_corpus(data, queries_sql.EXACT_DUPLICATES)
    )


@pytest.mark.parametrize("block_bytes", [1, 3])
def test_texts_differing_in_block_order_or_count_are_not_duplicates(spark, block_bytes):
    rng = random.Random(block_bytes)
    docs = [(n, "".join(rng.choices("aé\0", k=rng.randrange(8)))) for n in range(900)]
    docs += [(1000 + n, "aaaéaaa") for n in range(450)]
    assert count_rows(
        mark_exact_duplicates(documents(*docs).repartition(4), block_bytes),
        *RESULT_COLUMNS,
    ) == reference_exact_dedup(docs)


def test_long_texts_differing_in_last_byte_are_not_duplicates(spark):
    docs = [(1, LONG_TEXT + "a"), (2, LONG_TEXT + "b"), (3, LONG_TEXT + "a")]
    assert count_rows(
        drop_exact_duplicates(documents(*docs), 1 << 17), "doc_id"
    ) == Counter([(2,), (3,)])


def test_edge_case_rows(spark):
    docs = odd_documents()
    assert count_rows(
        mark_exact_duplicates(docs, 1 << 18), *RESULT_COLUMNS
    ) == reference_exact_dedup(EDGE_CASE_DOCUMENTS)
    deduplicated = drop_exact_duplicates(docs, 1 << 18)
    assert deduplicated.columns == docs.columns and count_rows(
        deduplicated
    ) <= count_rows(docs)
    assert sorted(
        text or "" for (text,) in count_rows(deduplicated, "text").elements()
    ) == sorted({text for _, text in EDGE_CASE_DOCUMENTS})


def test_empty_input(spark):
    assert mark_exact_duplicates(documents()).count() == 0


def test_hot_block_is_spread_across_partitions_without_python_udfs(spark, capsys):
    value_expr = "if(id % 4 > 0, 'hot', string(id)) AS value"
    skewed_df = spark.range(20_000).selectExpr(
        "id AS key", "0 AS position", "1 AS length", value_expr
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        value_ids = exact_dedup._assign_value_ids(skewed_df, 20_000)
        partition_value_counts = count_rows(
            value_ids.select(F.spark_partition_id(), "name")
        )
    assert (
        max(partition_value_counts.values()) < 4_000
        and len({value_id for _, value_id in partition_value_counts}) == 5_001
    )
    value_ids.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_join_with_dedup_results_shuffles_texts_only_once(spark, capsys):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_exact_duplicates(documents((1, "a"), (2, "a"))).explain()
    assert "hashpartitioning(cast(" not in capsys.readouterr().out
