"""Plan purchase processing and billing reports.

Each purchase is validated once, by the first job that reads it, and the result is written to ``purchase_log``. An
accepted purchase requires two steps: upserting the account and posting the payment. If a job runs only one step, it
queues the purchase for the other.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.operators import purchases, rights, subscriptions
from reelworks.operators.changes import exclude_existing_keys
from reelworks.operators.relational import join_skew_aware, union_all, semi_join
from reelworks.plans import inputs
from reelworks.policy import RUN_DATE
from reelworks.sources.schemas import PRIMARY_KEYS
from reelworks.sources.scratch import materialize, materialize_all
from reelworks.sources.warehouse import Commit, Warehouse

ACCOUNT_QUEUE = "purchases_awaiting_account"
PAYMENT_QUEUE = "purchases_awaiting_payment"


def process_purchases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Validate unprocessed purchases and write accounts, cards, payments and payments due for the accepted ones.

    All tables are updated atomically. Returns the validation result for every purchase in the feed.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    with tables.commit() as commit:
        accepted = _validate_pending_purchases(tables, commit, run_date)
        _store_accounts(tables, commit, accepted)
        _store_payments(tables, commit, accepted)
    return inputs.read_logged_decisions(tables, tables["purchases"], "purchase_log")


def upsert_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert accounts and add new cards for accepted purchases. Returns every account with its change type."""
    tables = Warehouse(spark, input_dir, output_dir)
    with tables.commit() as commit:
        accepted = _validate_pending_purchases(tables, commit, run_date)
        account_changes, new_cards = _store_accounts(tables, commit, accepted)
        commit.append(PAYMENT_QUEUE, accepted)
    return (
        tables["subscribers"]
        .join(account_changes.select("user_id", "change"), "user_id", "left")
        .join(
            new_cards.selectExpr("user_id", "card_id AS added_card_id"),
            "user_id",
            "left",
        )
        .fillna("unchanged", "change")
    )


def post_payments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Post a payment for each accepted purchase and upsert the user's next payment due. Returns both ledgers."""
    tables = Warehouse(spark, input_dir, output_dir)
    with tables.commit() as commit:
        accepted = _validate_pending_purchases(tables, commit, run_date)
        payments_and_dues = _store_payments(tables, commit, accepted)
        commit.append(ACCOUNT_QUEUE, accepted)

    join_keys = ["ledger", "user_id", "booked_for"]
    new_entries = _build_ledger_entries(*payments_and_dues).select(
        *join_keys, F.lit(True).alias("is_new")
    )
    ledgers = join_skew_aware(
        _build_ledger_entries(tables["payments"], tables["payments_due"]),
        new_entries,
        join_keys,
    )
    return ledgers.fillna(False, "is_new").select(
        *join_keys, "amount", "plan_name", "card_id", "is_new"
    )


def replay_purchases(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay a backlog as of each purchase's date. An accepted purchase blocks the user's next one for 30 days."""
    tables = Warehouse(spark, input_dir, output_dir)
    backlog = tables["purchases"]
    return purchases.replay_purchases(
        backlog, semi_join(tables["payments"], backlog, ["user_id"])
    )


def current_plan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each user's plan and permitted resolution, based on their latest payment."""
    return subscriptions.current_plans(
        Warehouse(spark, input_dir, output_dir)["payments"]
    )


def monthly_revenue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Aggregate revenue by month and plan, with first payments, reactivations and plan changes."""
    return subscriptions.compute_monthly_revenue(
        Warehouse(spark, input_dir, output_dir)["payments"], run_date
    )


def subscription_spells(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Merge each user's paid periods into continuous subscription periods."""
    return subscriptions.compute_subscription_periods(
        Warehouse(spark, input_dir, output_dir)["payments"], run_date
    )


def renewals_at_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Find upcoming payments that will fail because the default card is unknown or will have expired."""
    tables = Warehouse(spark, input_dir, output_dir)
    return subscriptions.find_renewals_at_risk(
        tables["payments_due"], tables["subscribers"], tables["cards"], run_date
    )


def views_by_plan_in_force(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate views by month and the plan active on the view date, including views outside any paid period."""
    tables = Warehouse(spark, input_dir, output_dir)
    facts = inputs.read_view_facts(tables, "user_id", "view_ts", "view_end")
    return subscriptions.aggregate_views_by_active_plan(facts, tables["payments"])


def audit_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count views per country and plan that violated a geo-block, the country's language rule or plan entitlements."""
    tables = Warehouse(spark, input_dir, output_dir)
    facts = inputs.read_view_facts(tables, *rights.FACT_COLUMNS)
    return rights.count_rights_violations(
        facts, tables["countries"], tables["films"], tables["payments"]
    )


def _validate_pending_purchases(
    tables: Warehouse, commit: Commit, run_date: date
) -> DataFrame:
    """Validate purchases not yet in ``purchase_log``, log the results and return the accepted purchases."""
    pending = inputs.read_unprocessed_rows(tables, tables["purchases"], "purchase_log")
    payments = tables["payments"]
    if PAYMENT_QUEUE in tables:
        payments = payments.unionByName(
            purchases.build_new_payments(tables[PAYMENT_QUEUE])
        )
    validated = materialize(purchases.validate_purchases(pending, payments, run_date))
    commit.append(
        "purchase_log",
        validated.select("purchase_id", "user_id", "status", "amount", "due_on"),
    )
    return validated.filter("status = 'ok'")


def _union_queued_purchases(
    tables: Warehouse, commit: Commit, accepted: DataFrame, queue: str
) -> DataFrame:
    commit.drop(queue)
    return accepted.unionByName(tables[queue]) if queue in tables else accepted


def _store_accounts(
    tables: Warehouse, commit: Commit, accepted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    accepted = _union_queued_purchases(tables, commit, accepted, ACCOUNT_QUEUE)
    account_changes, new_cards = materialize_all(
        purchases.compute_account_changes(tables["subscribers"], accepted),
        purchases.get_new_cards(tables["cards"], accepted),
    )
    commit.upsert("subscribers", account_changes.drop("change"), ["user_id"])
    commit.append("cards", new_cards.drop("user_id"))
    commit.append("card_holders", new_cards.select("user_id", "card_id"))
    return account_changes, new_cards


def _store_payments(
    tables: Warehouse, commit: Commit, accepted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    accepted = _union_queued_purchases(tables, commit, accepted, PAYMENT_QUEUE)
    payments = purchases.build_new_payments(accepted)
    dues = purchases.build_new_dues(accepted)
    if PAYMENT_QUEUE in tables:
        # Avoid duplicates: a payment may have been ingested from the inbox while its purchase was queued.
        payments = exclude_existing_keys(
            tables["payments"], payments, PRIMARY_KEYS["payments"]
        )
    commit.append("payments", payments)
    commit.upsert("payments_due", dues, ["user_id"])
    return payments, dues


def _build_ledger_entries(payments: DataFrame, dues: DataFrame) -> DataFrame:
    paid_entries = payments.selectExpr("'paid' AS ledger", "paid_on AS booked_for", "*")
    return union_all(
        [paid_entries, dues.selectExpr("'due' AS ledger", "due_on AS booked_for", "*")]
    )
