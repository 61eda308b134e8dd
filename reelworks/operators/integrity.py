"""Integrity checks that validate the twenty tables against their declared constraints.

Each check takes the tables by name and reports violations as ``table_name, rule, row_key``. A row key is the primary
key values joined by ``|``. A violation in a record that the export nests in a parent row is usually reported under
that parent. Only violating rows are shuffled, except where a check needs a join or a count.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.operators import rules
from reelworks.operators.relational import join_skew_aware, union_all
from reelworks.policy import PLAN_PRICES
from reelworks.sources.export import MOVED_COLUMNS, DIMENSION_TABLES
from reelworks.sources.schemas import (
    CONNECTION_KEY,
    EXPORTED_TABLES,
    FACT_TABLES,
    PRIMARY_KEYS,
)

Tables = Mapping[str, DataFrame]

VIOLATION_COLUMNS = ["check_name", "table_name", "rule", "row_key"]

OPTIONAL_COLUMNS = ("conn_end", "view_end", "server_id")
# No feed supplies these columns, so they cannot be required for rows ingested from a feed.
UNSUPPLIED_COLUMNS = (
    "logged_at",
    "resolution",
    "video_codec",
    "video_quality",
    "audio_codec",
    "audio_quality",
)

# Schemas of the records that the export nests in arrays. All fields are required.
RECORD_FIELDS = {
    "actors": dict.fromkeys(["actor_id", "first_name", "last_name"], "string"),
    "award_wins": dict.fromkeys(["win_id", "award", "category"], "string")
    | {"won_on": "date"},
    "cards": dict.fromkeys(["card_id", "card_type", "network"], "string")
    | dict.fromkeys(["expiry_year", "expiry_month"], "int"),
    "devices": dict.fromkeys(
        ["device_id", "category", "resolution", "aspect_ratio"], "string"
    ),
}

# Columns covered by range checks and date checks, by table.
RANGE_CHECK_COLUMNS = {
    "countries": ["lat", "lon"],
    "film_files": ["size_mb", "video_quality", "audio_quality"],
    "cards": ["expiry_year", "expiry_month"],
    "payments": ["amount"],
    "reviews": ["score"],
    "connections": ["lat", "lon", "conn_end"],
    "viewings": ["view_end"],
}
DATE_CHECK_COLUMNS = {
    "films": ["release_year"],
    "award_wins": ["won_on"],
    "payments_due": ["due_on"],
    "payments": ["paid_on"],
}

# Maps (table, check) to the table name and key to report a violation under, where they differ from the table's own.
REPORTING_OVERRIDES = {
    **{
        ("payments_due", check): ("subscribers", ["user_id"])
        for check in ("required", "date", "foreign_key")
    },
    ("cards", "range"): ("subscribers", ["user_id"]),
    ("award_wins", "date"): ("films", ["win_id"]),
    ("server_cache", "foreign_key"): ("film_files", ["file_id"]),
    ("blocked_containers", "foreign_key"): ("countries", ["country"]),
}

# Denormalized lookup tables, each mapped to its source table and its columns (the key, then its attributes).
LOOKUPS = {
    "containers": ("film_files", ["container_id", "video_codec", "audio_codec"]),
    "video_formats": ("film_files", ["video_codec", "video_quality", "resolution"]),
    "audio_formats": ("film_files", ["audio_codec", "audio_quality"]),
    "plans": ("payments", ["plan_name", "resolution"]),
    **{name: (name, list(RECORD_FIELDS[name])) for name in DIMENSION_TABLES},
}


@dataclass(frozen=True)
class RowRule:
    """A row-level validation rule. ``broken`` is a SQL predicate that is true for violating rows."""

    check: str
    table: str
    rule: str
    broken: str


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``table`` to ``target``, on the ``via`` columns or, by default, the column named ``rule``."""

    table: str
    rule: str
    target: str
    via: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The foreign key columns."""
        return list(self.via or [self.rule])


FOREIGN_KEYS = (
    ForeignKey("film_files", "film_id", "films"),
    ForeignKey("server_cache", "cached_on", "servers", ["server_id"]),
    ForeignKey("subscribers", "default_card_id", "cards"),
    ForeignKey("payments", "user_id", "subscribers"),
    ForeignKey("payments", "card_id", "cards"),
    ForeignKey("reviews", "film_id", "films"),
    ForeignKey("reviews", "user_id", "subscribers"),
    ForeignKey("connections", "user_id", "subscribers"),
    ForeignKey("connections", "device_id", "devices"),
    ForeignKey("viewings", "file_id", "film_files"),
    ForeignKey("viewings", "server_id", "servers"),
    ForeignKey("viewings", "connection", "connections", CONNECTION_KEY),
    ForeignKey("payments_due", "user_id", "subscribers"),
)
CONTAINER_FOREIGN_KEYS = (
    ForeignKey("film_files", "container_id", "containers"),
    ForeignKey(
        "blocked_containers", "blocked_containers", "containers", ["container_id"]
    ),
)
PLAN_RULES = (
    RowRule(
        "foreign_key", "payments", "plan_name", f"plan_name NOT IN {tuple(PLAN_PRICES)}"
    ),
    RowRule(
        "foreign_key",
        "payments_due",
        "due_plan",
        f"due_on IS NOT NULL AND plan_name NOT IN {tuple(PLAN_PRICES)}",
    ),
)


def build_required_rules(skipped: Collection[str] = ()) -> list[RowRule]:
    """Build not-null and maximum-length rules for the exported tables, excluding the ``skipped`` columns."""
    row_rules = [
        RowRule(
            "required",
            "payments_due",
            "length:due_plan",
            rules.too_long("plan_name", "due_plan"),
        )
    ]
    for table, columns in EXPORTED_TABLES.items():
        excluded = {*skipped, *MOVED_COLUMNS.get(table, [])}
        row_rules += _build_field_rules(
            table,
            {
                name: data_type
                for name, data_type in columns.items()
                if name not in excluded
            },
        )
    return row_rules


def build_record_rules() -> list[RowRule]:
    """Build not-null and maximum-length rules for actor, award win, card and device records."""
    return [
        rule
        for table, fields in RECORD_FIELDS.items()
        for rule in _build_field_rules(table, fields)
    ]


def build_range_rules() -> list[RowRule]:
    """Build range rules for scores, sizes, qualities, coordinates, card expiry, prices and intervals."""
    return _build_value_rules("range", RANGE_CHECK_COLUMNS, rules.out_of_range)


def build_date_rules(run_date: date) -> list[RowRule]:
    """Build date rules: due dates must be after the run date, and release, win and payment dates must not be."""
    return _build_value_rules(
        "date", DATE_CHECK_COLUMNS, partial(rules.bad_date, run_date=run_date)
    )


def build_row_rules(run_date: date, skipped: Collection[str] = ()) -> list[RowRule]:
    """Build all row-level rules."""
    return [
        *build_required_rules(skipped),
        *build_record_rules(),
        *build_range_rules(),
        *build_date_rules(run_date),
        *PLAN_RULES,
    ]


def broken_rules(tables: Tables, row_rules: Sequence[RowRule]) -> DataFrame:
    """Return the row-level violations with their ``check_name``. Each table is scanned once for all of its rules."""

    def validate_table(table: str) -> DataFrame:
        table_rules = [rule for rule in row_rules if rule.table == table]
        stack_args = ", ".join(
            f"{', '.join(_build_violation_exprs(rule.check, table, rule.rule))}, {rule.broken}"
            for rule in table_rules
        )
        invalid_rows = tables[table].filter(
            " OR ".join(f"({rule.broken})" for rule in table_rules)
        )
        return invalid_rows.selectExpr(
            f"stack({len(table_rules)}, {stack_args}) AS ({', '.join(VIOLATION_COLUMNS)}, broken)"
        )

    rule_results = union_all(
        map(validate_table, dict.fromkeys(rule.table for rule in row_rules))
    )
    return rule_results.filter("broken").select(VIOLATION_COLUMNS).distinct()


def get_target_keys(tables: Tables, target: str) -> DataFrame:
    """Return the distinct keys a foreign key may reference. A container exists if any file gives its video codec."""
    if target == "containers":
        return (
            tables["film_files"]
            .filter("video_codec IS NOT NULL")
            .select("container_id")
            .distinct()
        )
    keys = tables[target].select(PRIMARY_KEYS[target])
    return keys.distinct() if target in (*FACT_TABLES, *DIMENSION_TABLES) else keys


def dangling_links(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return the foreign key violations. A foreign key that contains a null is not a violation."""

    def find_orphans(fk: ForeignKey) -> DataFrame:
        target_keys = get_target_keys(tables, fk.target).toDF(*fk.columns)
        orphans = join_skew_aware(
            tables[fk.table].dropna(subset=fk.columns),
            target_keys,
            fk.columns,
            "left_anti",
        )
        return orphans.selectExpr(
            *_build_violation_exprs("foreign_key", fk.table, fk.rule)
        ).toDF(*VIOLATION_COLUMNS)

    return union_all(map(find_orphans, foreign_keys)).distinct()


def repeated_keys(tables: Tables) -> DataFrame:
    """Return the duplicate primary keys in each of the given tables, with their row count as ``n_rows``."""

    def find_duplicates(name: str) -> DataFrame:
        counts = tables[name].groupBy(PRIMARY_KEYS[name]).count().filter("count > 1")
        return counts.selectExpr(
            *_build_violation_exprs("primary_key", name, "duplicate"), "count"
        ).toDF(*VIOLATION_COLUMNS, "n_rows")

    return union_all(map(find_duplicates, tables))


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Find duplicate keys wherever an export can contain them: fact tables, genre arrays and cast arrays."""
    exploded_tables = {
        "film_genres": tables["films"].selectExpr(
            "film_id", "explode(genres) AS genre"
        ),
        "film_cast": tables["films"].selectExpr(
            "film_id", "explode(actors.actor_id) AS actor_id"
        ),
    }
    return repeated_keys({name: tables[name] for name in FACT_TABLES} | exploded_tables)


def find_lookup_conflicts(tables: Tables) -> DataFrame:
    """Find lookup keys with conflicting attributes, and count their distinct versions as ``n_versions``."""

    def count_versions(name: str) -> DataFrame:
        source, columns = LOOKUPS[name]
        versions = tables[source].select(columns).distinct()
        grouped = versions.groupBy(
            F.lit(name).alias("table_name"), versions[0].alias("row_key")
        )
        return grouped.agg(F.count("*").alias("n_versions"))

    return union_all(map(count_versions, LOOKUPS)).filter(
        "row_key IS NOT NULL AND n_versions > 1"
    )


def find_core_violations(tables: Tables, run_date: date) -> DataFrame:
    """Find primary key, foreign key, required column, range and date violations."""
    row_rules = (
        build_required_rules() + build_range_rules() + build_date_rules(run_date)
    )
    violations = [
        broken_rules(tables, row_rules),
        dangling_links(tables),
        find_duplicate_keys(tables),
    ]
    return union_all(violations).select(VIOLATION_COLUMNS)


def find_value_violations(
    tables: Tables, run_date: date, key_tables: Tables | None = None
) -> DataFrame:
    """Find violations of all row-level rules and foreign keys that apply to rows ingested from a feed.

    If given, ``key_tables`` is used for the foreign key checks. It holds the same rows but needs only their primary
    and foreign key columns.
    """
    row_violations = broken_rules(tables, build_row_rules(run_date, UNSUPPLIED_COLUMNS))
    return row_violations.unionByName(
        dangling_links(key_tables or tables, FOREIGN_KEYS + CONTAINER_FOREIGN_KEYS)
    )


def summarize_violations(violations: DataFrame) -> DataFrame:
    """Return ``n_violations`` per check, table and rule, with the smallest row key as an example in ``first_key``."""
    return violations.groupBy("check_name", "table_name", "rule").agg(
        F.count("*").alias("n_violations"), F.min("row_key").alias("first_key")
    )


def row_key(columns: Sequence[str]) -> str:
    """Build the SQL expression that concatenates the given columns into a row key."""
    return f"concat_ws('|', {', '.join(f'string({name})' for name in columns)})"


def _build_field_rules(table: str, fields: Mapping[str, str]) -> list[RowRule]:
    null_checks = {
        f"null:{name}": f"{name} IS NULL"
        for name in fields
        if name not in OPTIONAL_COLUMNS
    }
    length_checks = {
        f"length:{name}": rules.too_long(name, name)
        for name in fields
        if fields[name] == "string"
    }
    return [
        RowRule("required", table, rule, predicate)
        for rule, predicate in (null_checks | length_checks).items()
    ]


def _build_value_rules(
    check: str,
    columns: Mapping[str, list[str]],
    build_predicate: Callable[[str, str], str],
) -> list[RowRule]:
    return [
        RowRule(check, table, name, build_predicate(name, name))
        for table, names in columns.items()
        for name in names
    ]


def _build_violation_exprs(check: str, table: str, rule: str) -> list[str]:
    reported_table, key_columns = REPORTING_OVERRIDES.get(
        (table, check), (table, PRIMARY_KEYS[table])
    )
    return [f"'{check}'", f"'{reported_table}'", f"'{rule}'", row_key(key_columns)]
