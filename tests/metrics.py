"""Helpers for inspecting a DataFrame's executed physical plan and its metrics."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def get_executed_plan(df: DataFrame):
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df = df.select("*")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Count the rows written by all shuffles whose partitioning key includes ``column``."""
    shuffles = (
        node
        for node in _iter_plan_nodes(get_executed_plan(df))
        if node.nodeName() == "Exchange"
    )
    matching_shuffles = (
        node for node in shuffles if column in node.outputPartitioning().toString()
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_shuffles
    )


def _iter_plan_nodes(node) -> Iterator:
    yield node
    if node.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(node.plan())
    for i in range(node.children().size()):
        yield from _iter_plan_nodes(node.children().apply(i))
