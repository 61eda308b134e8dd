"""Check delivered views against the restrictions of the viewer's country and paid plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.calendar import day_of
from reelworks.operators.subscriptions import with_active_plan
from reelworks.policy import EXCLUSIVE_PLANS, PREVIEW_PLANS

FACT_COLUMNS = (
    "user_id",
    "view_ts",
    "country",
    "film_id",
    "container_id",
    "resolution",
    "audio_languages",
)


def count_rights_violations(
    facts: DataFrame, countries: DataFrame, films: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count violating views (``n_views``) and their users (``n_users``) per ``country``, ``plan_name`` and ``rule``.

    A view is counted under every rule it violates. A rule passes if the country, film or resolution it checks is unknown.
    """
    daily_views = (
        facts.join(countries, "country", "left")
        .join(films, "film_id", "left")
        .groupBy(
            "user_id",
            day_of("view_ts").alias("day"),
            F.coalesce("country", F.lit("unknown")).alias("country"),
            F.array_contains("blocked_containers", F.col("container_id")).alias(
                "is_blocked"
            ),
            F.array_contains("audio_languages", F.col("first_language")).alias(
                "has_audio"
            ),
            "resolution",
            "is_preview",
            "is_exclusive",
        )
        .agg(F.count("*").alias("n_views"))
    )
    violation_conditions = {
        "blocked": F.col("is_blocked"),
        "language": ~F.col("has_audio"),
        "resolution": F.col("resolution") != F.col("granted"),
        "preview": F.col("is_preview") & ~F.col("plan_name").isin(*PREVIEW_PLANS),
        "exclusive": F.col("is_exclusive") & ~F.col("plan_name").isin(*EXCLUSIVE_PLANS),
    }
    return (
        with_active_plan(daily_views, payments)
        .withColumns(violation_conditions)
        .unpivot(
            ["user_id", "country", "plan_name", "n_views"],
            list(violation_conditions),
            "rule",
            "broken",
        )
        .filter("broken")
        .groupBy("country", "plan_name", "rule")
        .agg(
            F.sum("n_views").alias("n_views"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
