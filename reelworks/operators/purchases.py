"""Validate plan purchases and derive the account, card and payment changes for the accepted ones."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.calendar import day_of
from reelworks.functions.values import map_values, plan_price
from reelworks.operators.changes import get_rows_to_insert
from reelworks.operators.relational import first_per_group, join_skew_aware, union_all
from reelworks.policy import PAID_DAYS, PLAN_RESOLUTIONS

# Columns that determine whether a purchase is valid.
VALIDATED_COLUMNS = ["user_id", "card_id", "expiry_year", "expiry_month", "plan_name"]


def card_expired(as_of_date: Column) -> Column:
    """Check ``expiry_year`` and ``expiry_month`` against a date. A card is valid through its expiry month."""
    year = F.col("expiry_year")
    return (year < F.year(as_of_date)) | (
        (year == F.year(as_of_date)) & (F.col("expiry_month") < F.month(as_of_date))
    )


def validate_purchases(
    purchases: DataFrame, payments: DataFrame, run_date: date
) -> DataFrame:
    """Validate distinct purchases in id order as of the run date, adding ``status``, ``amount`` and ``due_on``.

    A user's first valid purchase is accepted unless their subscription is still active. It blocks their later ones.
    """
    purchases = purchases.distinct().withColumn(
        "flaw", _get_validation_error(F.lit(run_date))
    )
    active_payments = payments.filter(
        F.col("paid_on") > run_date - timedelta(days=PAID_DAYS)
    ).select("user_id", "paid_on")
    valid_purchases = purchases.filter(F.col("flaw").isNull()).select(
        "user_id", "purchase_id"
    )
    user_summary = (
        union_all([active_payments, valid_purchases])
        .groupBy("user_id")
        .agg(
            (F.count("paid_on") > 0).alias("covered"),
            F.min("purchase_id").alias("first_sound"),
        )
    )
    validated = _with_status_and_amount(
        join_skew_aware(purchases, user_summary, ["user_id"]),
        F.expr("covered OR purchase_id > first_sound"),
    )
    due_on = F.when(
        F.col("status") == "ok", F.lit(run_date + timedelta(days=PAID_DAYS))
    )
    return validated.drop("covered", "first_sound").withColumn("due_on", due_on)


def replay_purchases(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Validate each distinct purchase as of its request date, returning ``judged_on``, ``status`` and ``amount``.

    An accepted purchase can block the user's next one, so purchases must be processed sequentially. Only the first
    valid purchase of a day can be accepted, so the fold covers at most one per calendar day, however many a user sends.
    """
    purchases = (
        purchases.select("purchase_id", "requested_at", *VALIDATED_COLUMNS)
        .distinct()
        .withColumn("judged_on", day_of("requested_at"))
        .withColumns(
            {
                "flaw": _get_validation_error(F.col("judged_on")),
                "turn": F.struct("judged_on", "requested_at", "purchase_id"),
            }
        )
    )
    first_per_day = (
        purchases.filter("flaw IS NULL")
        .groupBy("user_id", "judged_on")
        .agg(F.min("turn").alias("turn"))
    )

    def has_active_subscription(purchase: Column, accepted: Column) -> Column:
        last_accepted_on = F.array_max(
            F.filter(accepted, lambda other: other < purchase)
        )["judged_on"]
        return (
            F.datediff(purchase["judged_on"], F.greatest("last_paid", last_accepted_on))
            < PAID_DAYS
        )

    def append_if_eligible(accepted: Column, purchase: Column) -> Column:
        return F.when(has_active_subscription(purchase, accepted), accepted).otherwise(
            F.array_append(accepted, purchase)
        )

    user_summary = (
        union_all(
            [
                first_per_day.select("user_id", "turn"),
                payments.select("user_id", "paid_on"),
            ]
        )
        .groupBy("user_id")
        .agg(
            F.max("paid_on").alias("last_paid"),
            F.sort_array(F.collect_list("turn")).alias("turns"),
        )
        .select(
            "user_id",
            "last_paid",
            F.aggregate("turns", F.slice("turns", 1, 0), append_if_eligible).alias(
                "accepted"
            ),
        )
    )
    validated = _with_status_and_amount(
        join_skew_aware(purchases, user_summary, ["user_id"]),
        has_active_subscription(F.col("turn"), F.col("accepted")),
    )
    return validated.select("purchase_id", "user_id", "judged_on", "status", "amount")


def compute_account_changes(subscribers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the accounts that accepted purchases create or assign a new default card, with the ``change`` type."""
    first_purchase = F.min(
        F.struct("purchase_id", "first_name", "last_name", "email", "card_id")
    )
    latest_card_request = F.expr(
        "max(if(default_card_id IS NULL, NULL, struct(purchase_id, default_card_id)))"
    )
    buyers = accepted.groupBy("user_id").agg(
        first_purchase.alias("first"), latest_card_request.alias("wish")
    )
    accounts = buyers.join(
        subscribers.withColumn("known", F.lit(True)), "user_id", "left"
    )
    # The purchase that creates an account sets the charged card as the default, ignoring any requested default.
    use_requested_card = "known OR wish.purchase_id > first.purchase_id"
    return accounts.filter(
        "known IS NULL OR wish.default_card_id <> default_card_id"
    ).selectExpr(
        "user_id",
        *(
            f"if(known, {name}, first.{name}) AS {name}"
            for name in ("first_name", "last_name", "email")
        ),
        f"if({use_requested_card}, wish.default_card_id, first.card_id) AS default_card_id",
        "if(known, 'updated', 'inserted') AS change",
    )


def get_new_cards(cards: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return unregistered charged cards, with the details and ``user_id`` of the first purchase that used each."""
    return get_rows_to_insert(cards, accepted, ["card_id"], ["purchase_id"]).select(
        *cards.columns, "user_id"
    )


def build_new_payments(accepted: DataFrame) -> DataFrame:
    """Build one payment per accepted purchase, dated on the day it was accepted."""
    return to_payment_rows(
        accepted.withColumn("paid_on", F.date_sub("due_on", PAID_DAYS))
    )


def build_new_dues(accepted: DataFrame) -> DataFrame:
    """Build each buyer's next due payment from their latest accepted purchase."""
    return first_per_group(to_due_rows(accepted), ["user_id"], [F.desc("due_on")])


def to_payment_rows(rows: DataFrame) -> DataFrame:
    """Project rows to the payments schema, adding the plan's resolution if the plan is on sale."""
    resolution = map_values("plan_name", PLAN_RESOLUTIONS).alias("resolution")
    return rows.select(
        "user_id", "paid_on", "amount", "card_id", "plan_name", resolution
    )


def to_due_rows(rows: DataFrame) -> DataFrame:
    """Project rows to the due payments schema."""
    return rows.select("user_id", "due_on", "amount", "plan_name")


def _get_validation_error(as_of_date: Column) -> Column:
    """Return a purchase's row-level validation error, or null if it is valid."""
    is_well_formed = F.expr(
        """user_id IS NOT NULL AND card_id IS NOT NULL AND expiry_year IS NOT NULL
        AND (expiry_month BETWEEN 0 AND 12) IS TRUE"""
    )
    return (
        F.when(~is_well_formed, "invalid")
        .when(card_expired(as_of_date), "card_expired")
        .when(plan_price().isNull(), "unknown_plan")
    )


def _with_status_and_amount(
    purchases: DataFrame, has_active_subscription: Column
) -> DataFrame:
    error = F.col("flaw")
    status = (
        F.when(error == "invalid", error)
        .when(has_active_subscription, "active_subscription")
        .otherwise(F.nvl(error, F.lit("ok")))
    )
    amount = F.when(F.col("status") == "ok", plan_price())
    return (
        purchases.withColumn("status", status).withColumn("amount", amount).drop("flaw")
    )
