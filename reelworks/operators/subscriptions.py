"""Derive plans, revenue and subscription periods from payments.

A user has at most one payment per day, so the size of each user's window partition is bounded by the number of days.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelworks.functions.calendar import day_of, minutes_watched, month_start
from reelworks.operators.purchases import card_expired
from reelworks.operators.relational import first_per_group, join_skew_aware, union_all
from reelworks.policy import LAPSE_DAYS, PAID_DAYS

MONEY_TOTAL_TYPE = "decimal(20,2)"


def user_payment_window() -> WindowSpec:
    """Return a window partitioned by user and ordered by payment date."""
    return Window.partitionBy("user_id").orderBy("paid_on")


def filter_plan_payments(payments: DataFrame) -> DataFrame:
    """Keep only payments for a currently offered plan."""
    return payments.filter(F.col("resolution").isNotNull()).select(
        "user_id", "paid_on", "plan_name", "resolution"
    )


def current_plans(payments: DataFrame) -> DataFrame:
    """Return each user's latest payment for an offered plan, however old, with its ``plan_name`` and ``resolution``."""
    return first_per_group(
        filter_plan_payments(payments), ["user_id"], [F.desc("paid_on")]
    )


def build_payment_history(payments: DataFrame, end_date: date) -> DataFrame:
    """Deduplicate payments through ``end_date``, adding ``gap`` (days since the user's last one) and ``previous_plan``."""
    distinct_payments = (
        payments.filter(F.col("paid_on") <= end_date)
        .select("user_id", "paid_on", "amount", "plan_name")
        .distinct()
    )
    return distinct_payments.withColumns(
        {
            "gap": F.datediff("paid_on", F.lag("paid_on").over(user_payment_window())),
            "previous_plan": F.lag("plan_name").over(user_payment_window()),
        }
    )


def compute_monthly_revenue(payments: DataFrame, run_date: date) -> DataFrame:
    """Aggregate revenue, payers and payment counts (total, first, returning and plan-switching) by month and plan."""
    return (
        build_payment_history(payments, run_date)
        .groupBy(month_start("paid_on").alias("month_start"), "plan_name")
        .agg(
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("revenue"),
            F.count("*").alias("n_payments"),
            F.count_distinct("user_id").alias("n_payers"),
            F.count_if(F.col("gap").isNull()).alias("n_first"),
            F.count_if(F.col("gap") > LAPSE_DAYS).alias("n_returning"),
            F.count_if(F.col("previous_plan") != F.col("plan_name")).alias(
                "n_switched"
            ),
        )
    )


def compute_subscription_periods(payments: DataFrame, run_date: date) -> DataFrame:
    """Group each user's payments into periods of consecutive paid days."""
    period_index = F.count_if(F.col("gap") > PAID_DAYS).over(user_payment_window())
    return (
        build_payment_history(payments, run_date)
        .withColumn("spell_no", period_index)
        .groupBy("user_id", "spell_no")
        .agg(
            F.min("paid_on").alias("first_day"),
            F.date_add(F.max("paid_on"), PAID_DAYS - 1).alias("last_day"),
            F.count("*").alias("n_payments"),
            F.sum("amount").cast(MONEY_TOTAL_TYPE).alias("total_paid"),
            F.max_by("plan_name", "paid_on").alias("last_plan"),
        )
        .withColumn("is_active", F.col("last_day") >= run_date)
        .drop("spell_no")
    )


def find_renewals_at_risk(
    payments_due: DataFrame, subscribers: DataFrame, cards: DataFrame, run_date: date
) -> DataFrame:
    """Return upcoming payments whose default card is unknown or will have expired by the due date, with the ``reason``."""
    is_unknown_card = F.col("expiry_year").isNull() | F.col("expiry_month").isNull()
    reason = F.when(is_unknown_card, "unknown_card").when(
        card_expired(F.col("due_on")), "card_expired"
    )
    upcoming = payments_due.filter(F.col("due_on") > run_date).join(
        subscribers.select("user_id", "default_card_id"), "user_id"
    )
    return (
        join_skew_aware(
            upcoming,
            cards.withColumnRenamed("card_id", "default_card_id"),
            ["default_card_id"],
        )
        .select(
            "user_id",
            "due_on",
            F.col("amount").alias("due_amount"),
            "default_card_id",
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def with_active_plan(daily_views: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the active ``plan_name`` (or ``unpaid``) and its ``granted`` resolution for each ``user_id`` and ``day``.

    ``daily_views`` must be pre-aggregated, with an ``n_views`` column and a bounded number of rows per user and day.
    This is an as-of join: views and payments are unioned, and each user's latest payment is forward-filled.
    """
    payment = F.struct("paid_on", "plan_name", "resolution").alias("payment")
    payment_events = payments.select(
        "user_id", F.col("paid_on").alias("day"), payment
    ).distinct()
    # Payment rows have a null n_views and nulls sort first, so a payment applies from the start of its day.
    running_window = (
        Window.partitionBy("user_id")
        .orderBy("day", "n_views")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    active_payment = F.when(
        F.datediff("day", "payment.paid_on") < PAID_DAYS, F.col("payment")
    )
    return (
        union_all([daily_views, payment_events])
        .withColumn("payment", F.last("payment", ignorenulls=True).over(running_window))
        .filter(F.col("n_views").isNotNull())
        .withColumns(
            {
                "plan_name": F.nvl(active_payment["plan_name"], F.lit("unpaid")),
                "granted": active_payment["resolution"],
            }
        )
        .drop("payment")
    )


def aggregate_views_by_active_plan(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate views, viewers and minutes watched by month and active plan. Days with no plan count as ``unpaid``."""
    daily_views = facts.groupBy("user_id", day_of("view_ts").alias("day")).agg(
        F.count("*").alias("n_views"),
        F.sum(F.zeroifnull(minutes_watched())).alias("minutes"),
    )
    return (
        with_active_plan(daily_views, payments)
        .groupBy(month_start("day").alias("month_start"), "plan_name")
        .agg(
            F.sum("n_views").alias("n_views"),
            F.count_distinct("user_id").alias("n_users"),
            F.sum("minutes").alias("minutes"),
        )
    )
