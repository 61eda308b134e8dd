"""Field-level validation rules, shared by the inbox (which rejects invalid records) and the audit (which reports them)."""

from datetime import date

from reelworks.policy import PLAN_PRICES, max_length

# Value constraints by column or field name. Bounds are inclusive.
RANGES = {
    "score": "BETWEEN 0 AND 10",
    "size_mb": ">= 1",
    "video_quality": "BETWEEN 1 AND 5",
    "audio_quality": "BETWEEN 1 AND 5",
    "lat": "BETWEEN -90 AND 90",
    "lon": "BETWEEN -180 AND 180",
    "expiry_year": ">= 0",
    "expiry_month": "BETWEEN 0 AND 12",
    "amount": f"IN ({', '.join(map(str, PLAN_PRICES.values()))})",
    "conn_end": ">= conn_ts",
    "view_end": ">= view_ts",
}

# Release years, award dates and payment dates must not be in the future; due dates must be.
DATE_LIMITS = {
    "release_year": "<= year({today})",
    "won_on": "<= {today}",
    "paid_on": "<= {today}",
    "due_on": "> {today}",
}


def too_long(value: str, name: str) -> str:
    """Return a SQL predicate that flags text exceeding the maximum length for column ``name``."""
    return f"length({value}) > {max_length(name)}"


def out_of_range(value: str, name: str) -> str:
    """Return a SQL predicate that flags values violating the range rule for ``name``. Nulls are not flagged."""
    return f"NOT ({value} {RANGES[name]})"


def bad_date(value: str, name: str, run_date: date) -> str:
    """Return a SQL predicate that flags values violating the date rule for ``name``. Nulls are not flagged."""
    limit = DATE_LIMITS[name].format(today=f"DATE '{run_date}'")
    return f"NOT ({value} {limit})"
