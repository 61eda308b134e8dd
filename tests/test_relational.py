import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelworks.operators.changes import (
    get_rows_to_insert,
    update_by_key,
    replace_by_key,
    validate_inserts,
)
from reelworks.operators.relational import (
    MAX_GROUP_LIMIT,
    join_skew_aware,
    with_running_aggregate,
    top_per_group,
    with_exclusive_prefix_sum,
    with_group_totals,
)
from reelworks.session import overridden
from tests.compare import rows
from tests.samples import create_df


@pytest.fixture
def series(spark):
    rng = random.Random(1)
    values = [
        (rng.choice("aaab"), time, rng.choice([None, *range(-5, 9)]))
        for time in range(200)
    ]
    return create_df("g string, t int, v bigint", *values)


@pytest.mark.parametrize("aggregate", [F.sum, F.max, F.min])
def test_running_aggregate_matches_window_function(series, aggregate):
    preceding_window = (
        Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    )
    chunked = with_running_aggregate(
        series, ["g"], ["t"], F.floor(F.col("t") / 7), aggregate, so_far=F.col("v")
    )
    assert rows(chunked, "g", "t", "so_far") == rows(
        series.select("g", "t", aggregate("v").over(preceding_window))
    )


def test_exclusive_prefix_sum_carries_across_range_partitions(spark, series):
    preceding_window = (
        Window.partitionBy("g")
        .orderBy(F.desc("t"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = with_exclusive_prefix_sum(
            series, ["g"], [F.desc("t")], so_far=F.col("v")
        )
    assert rows(totals, "g", "t", "so_far") == rows(
        series.select("g", "t", F.zeroifnull(F.sum("v").over(preceding_window)))
    )


def test_top_per_group_ranks_correctly_above_max_group_limit(spark):
    k = MAX_GROUP_LIMIT + 200
    top_k = top_per_group(
        spark.range(3000).withColumn("g", F.col("id") % 2), ["g"], ["id"], k
    )
    assert rows(top_k, "id", "pos") == [(n, n // 2 + 1) for n in range(2 * k)]


def test_skew_aware_join_lets_aqe_split_skewed_partition(spark, capsys):
    facts = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS k", "md5(string(id)) AS v"
    )
    facts = facts.withColumn("k", F.nullif("k", F.lit("")))
    key_counts = facts.groupBy("k").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }

    def uses_skew_join(joined) -> bool:
        result = joined.selectExpr("max(v)", "sum(count)")
        result.collect()
        result.explain()
        return "skew=true" in capsys.readouterr().out

    with overridden(spark, skew_join_conf):
        assert uses_skew_join(join_skew_aware(facts, key_counts, ["k"]))
        assert not uses_skew_join(facts.join(key_counts, "k", "left"))


class TestChanges:
    @pytest.fixture
    def stored(self, spark):
        return create_df("k string, v int", ("a", 1), ("b", 2))

    @pytest.fixture
    def batch(self, spark):
        return create_df(
            "id int, k string, v int",
            (1, "a", 10),
            (3, "c", 30),
            (2, "c", 20),
            (4, "a", 40),
        )

    def test_insert_skips_existing_keys_and_deduplicates_batch(self, stored, batch):
        assert rows(get_rows_to_insert(stored, batch, ["k"], ["id"]), "k", "v") == [
            ("c", 20)
        ]

    def test_validate_inserts_reports_rejection_reasons(self, stored, batch):
        validated = validate_inserts(stored.union(stored), batch, ["k"], "id")
        statuses = ["key_exists", "appended", "key_repeated", "key_exists"]
        assert rows(validated, "id", "status") == list(enumerate(statuses, start=1))

    def test_update_sets_nulls_and_ignores_unmatched_keys(self, stored):
        changes = create_df("k string, v int", ("a", None), ("z", 9))
        assert rows(update_by_key(stored, changes, ["k"])) == [("a", None), ("b", 2)]

    def test_replace_deletes_keys_without_replacement_rows(self, stored):
        keys = create_df("k string", ("a",), ("b",))
        replaced = replace_by_key(
            stored, create_df("k string, v int", ("b", 5), ("b", 6)), keys
        )
        assert rows(replaced) == [("b", 5), ("b", 6)]


def test_group_totals_cover_skewed_group_and_spread_rows_across_partitions(spark):
    skewed_df = spark.range(6000).select(
        "id", F.when(F.col("id") % 3 > 0, -1).otherwise(F.col("id")).alias("group")
    )
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, conf):
        result = with_group_totals(
            skewed_df, ["group"], "id", last=F.max("id")
        ).withColumn("task", F.spark_partition_id())
        result = result.collect()
    assert Counter((row.group_size, row.last) for row in result) == {
        (4000, 5999): 4000,
        (None, None): 2000,
    }
    assert max(Counter(row.task for row in result).values()) < 1500
