"""Parse raw inbox messages into typed records and assign a rejection reason to invalid messages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.payloads import any_field_matches, coerce, parse_json_object
from reelworks.operators import rules
from reelworks.operators.rules import DATE_LIMITS
from reelworks.sources.schemas import COLUMNS

# Record schema for each message kind. All fields are required.
RECORD_SCHEMAS = {
    "review": COLUMNS["reviews"],
    "win": {
        "win_id": "string",
        "film_id": "string",
        "won_on": "date",
        "award": "string",
        "category": "string",
    },
    "payment": {
        "user_id": "string",
        "paid_on": "date",
        "amount": "decimal(10,2)",
        "card_id": "string",
        "plan_name": "string",
    },
    "due": {
        "user_id": "string",
        "due_on": "date",
        "amount": "decimal(10,2)",
        "plan_name": "string",
    },
    "film": COLUMNS["films"]
    | {
        "genres": ["string"],
        "actors": [
            {"actor_id": "string", "first_name": "string", "last_name": "string"}
        ],
        "wins": [
            {
                "win_id": "string",
                "won_on": "date",
                "award": "string",
                "category": "string",
            }
        ],
        "files": [{"file_id": "string", "size_mb": "int", "container_id": "string"}],
    },
}

# Fields whose range rules reject a message. An unexpected amount is still a real payment, so it is left to the audit.
ENFORCED_RANGES = ("score", "size_mb")


def validate_messages(
    inbox: DataFrame, run_date: date, kinds: Sequence[str] = tuple(RECORD_SCHEMAS)
) -> DataFrame:
    """Add each message's validation ``status`` and its typed record, in a column named after its kind.

    The status is the first match among ``unknown_kind``, ``malformed``, ``bad_field``, ``too_long``,
    ``out_of_range`` and ``bad_date``, or ``ok`` if none applies. Primary and foreign keys are not checked.
    """
    fields = dict.fromkeys(field for kind in kinds for field in RECORD_SCHEMAS[kind])
    record_exprs = [
        f"CASE WHEN kind = '{kind}' THEN {coerce('fields', RECORD_SCHEMAS[kind])} END AS {kind}"
        for kind in kinds
    ]
    status_cases = " ".join(
        f"WHEN '{kind}' THEN {_verdict(kind, run_date)}" for kind in kinds
    )
    return (
        inbox.withColumn("fields", parse_json_object(F.col("payload"), fields))
        .selectExpr("*", *record_exprs)
        .selectExpr(
            "* EXCEPT (fields)",
            f"CASE kind {status_cases} ELSE 'unknown_kind' END AS status",
        )
    )


def validate_messages_of_kinds(
    inbox: DataFrame, run_date: date, *kinds: str
) -> DataFrame:
    """Deduplicate and validate the messages of the given kinds."""
    return validate_messages(
        inbox.filter(F.col("kind").isin(*kinds)).distinct(), run_date, kinds
    )


def get_accepted_records(validated: DataFrame, kind: str) -> DataFrame:
    """Return ``msg_id``, ``received_at`` and the record fields for the valid messages of one kind."""
    accepted = validated.filter((F.col("kind") == kind) & (F.col("status") == "ok"))
    return accepted.select("msg_id", "received_at", f"{kind}.*")


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the invalid messages in their raw form, with ``status`` as the rejection reason."""
    return validated.filter(F.col("status") != "ok").select(*COLUMNS["inbox"], "status")


def parse_records(inbox: DataFrame, kind: str) -> DataFrame:
    """Parse the distinct messages of one kind whose payload is a JSON object. Unparseable fields become null."""
    # The generator blocks predicate pushdown, which would parse the payload a second time for the filter.
    fields = F.explode_outer(
        F.array(parse_json_object(F.col("payload"), RECORD_SCHEMAS[kind]))
    )
    return (
        inbox.filter(F.col("kind") == kind)
        .distinct()
        .select("msg_id", fields.alias("fields"))
        .filter(F.col("fields").isNotNull())
        .selectExpr("msg_id", f"{coerce('fields', RECORD_SCHEMAS[kind])} AS record")
        .select("msg_id", "record.*")
    )


def _verdict(kind: str, run_date: date) -> str:
    """Build the SQL expression for the validation status of a message of a known kind."""
    checks = {
        "bad_field": lambda value, name, data_type: f"{value} IS NULL",
        "too_long": lambda value, name, data_type: (
            rules.too_long(value, name) if data_type == "string" else None
        ),
        "out_of_range": lambda value, name, data_type: (
            rules.out_of_range(value, name) if name in ENFORCED_RANGES else None
        ),
        "bad_date": lambda value, name, data_type: (
            rules.bad_date(value, name, run_date) if name in DATE_LIMITS else None
        ),
    }
    cases = " ".join(
        f"WHEN {any_field_matches(kind, RECORD_SCHEMAS[kind], check)} THEN '{status}'"
        for status, check in checks.items()
    )
    return f"CASE WHEN fields IS NULL THEN 'malformed' {cases} ELSE 'ok' END"
