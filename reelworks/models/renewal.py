"""Predict subscription renewal from a user's activity in the paid period and their payment history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelworks.functions.calendar import day_of
from reelworks.models.logistic import fit_logistic
from reelworks.operators.relational import union_all
from reelworks.policy import LAPSE_DAYS, PAID_DAYS
from reelworks.sources.scratch import materialize

FEATURES = {
    "activity": "log1p(active_days)",
    "unused": "int(active_days = 0)",
    "recency": f"coalesce(last_active - day, -1) / {PAID_DAYS}",
    "tenure": "ln(payment_no)",
    "is_first": "int(payment_no = 1)",
    "is_return": f"int((gap > {LAPSE_DAYS}) IS TRUE)",
}


def build_renewal_examples(payments: DataFrame, connections: DataFrame) -> DataFrame:
    """Build one example per distinct payment, labelled ``renewed``. Features use no data from after the paid period."""
    user_days = (
        union_all(
            [
                payments.select(
                    "user_id", F.unix_date("paid_on").alias("day"), "paid_on"
                ),
                connections.select(
                    "user_id", F.unix_date(day_of("conn_ts")).alias("day")
                ),
            ]
        )
        .groupBy("user_id", "day")
        .agg(
            F.max("paid_on").alias("paid_on"),
            F.expr("max(if(paid_on IS NULL, day, NULL)) AS active_day"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    paid_period_window = user_window.rangeBetween(0, PAID_DAYS - 1)
    return (
        user_days.withColumns(
            {
                "active_days": F.count("active_day").over(paid_period_window),
                "last_active": F.max("active_day").over(paid_period_window),
            }
        )
        .filter("paid_on IS NOT NULL")
        .withColumns(
            {
                "payment_no": F.row_number().over(user_window),
                "gap": F.col("day") - F.lag("day").over(user_window),
                "wait": F.lead("day").over(user_window) - F.col("day"),
            }
        )
        .selectExpr(
            "user_id",
            "paid_on",
            f"(wait <= {LAPSE_DAYS}) IS TRUE AS renewed",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )


def predict_renewal(
    payments: DataFrame,
    connections: DataFrame,
    train_end_date: date,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Train on payments up to ``train_end_date`` and predict the probability ``p_renew`` for those in the date range."""
    examples = materialize(build_renewal_examples(payments, connections))
    model = fit_logistic(
        examples.filter(F.col("paid_on") <= train_end_date), list(FEATURES), "renewed"
    )
    scoring_examples = examples.filter(F.col("paid_on").between(start_date, end_date))
    return scoring_examples.select(
        "user_id", "paid_on", "renewed", model.probability().alias("p_renew")
    )
