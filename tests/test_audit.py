import re
from datetime import date

from reelworks.operators import constraints, integrity
from reelworks.operators.constraints import REFERENCES
from reelworks.operators.integrity import dangling_links
from reelworks.plans import audit, audit_sql
from reelworks.plans.audit import check_dates, check_ranges, integrity_audit
from reelworks.plans.loading import append_dues, append_payments
from reelworks.sources.schemas import PRIMARY_KEYS, VIEW_KEY
from reelworks.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_result, rows
from tests.samples import minutes_after_noon, cast, server, make_award_wins
from tests.test_inbox import PAYMENT_DUE, PAYMENT, make_messages

VIOLATION_SCHEMA = "table_name string, rule string, row_key string"
NOON_KEY = "2024-03-30 12:00:00"
CARD = {
    "card_id": "card",
    "expiry_year": 2030,
    "expiry_month": 0,
    "card_type": "debit",
    "network": "net",
}
DEVICE = {
    "device_id": "device",
    "category": "tv",
    "resolution": "4k",
    "aspect_ratio": "16:9",
}


def add_valid_rows(export, card=CARD):
    export.add("countries", {"servers": [server()]})
    export.add("subscribers", {"cards": [card], "devices": [DEVICE]})
    for name in (
        "films",
        "film_files",
        "payments",
        "reviews",
        "connections",
        "viewings",
    ):
        export.add(name, {})


def test_stored_violation_count_matches_audit_summary(spark, data, output):
    summary_df = integrity_audit(spark, data, output)
    assert_matches_sql(summary_df, data, audit_sql.INTEGRITY_AUDIT)
    assert Warehouse(spark, data, output)["violations"].count() == sum(
        n for (n,) in rows(summary_df, "n_violations")
    )


def test_valid_tables_have_no_violations(spark, export):
    add_valid_rows(export)
    assert integrity_audit(spark, export.path).count() == 0


def test_range_checks_allow_boundary_values_and_nulls(spark, export):
    export.add(
        "reviews",
        *(
            {"user_id": str(score), "score": score}
            for score in [None, 0.0, 10.0, 10.1, 10.1]
        ),
    )
    export.add(
        "viewings",
        {"device_id": "instant", "view_end": minutes_after_noon(0)},
        {"device_id": "early", "view_end": minutes_after_noon(-1)},
    )
    assert rows(check_ranges(spark, export.path)) == [
        ("reviews", "score", "film|10.1"),
        ("viewings", "view_end", "2024-03-30 12:00:00|2024-03-30 12:00:00|early"),
    ]


def test_date_checks_allow_run_date_except_as_due_date(spark, export):
    run_date = date(2020, 1, 1)
    export.add("films", {"release_year": 2020, "wins": make_award_wins("Oscar")})
    export.add("payments", {"paid_on": run_date})
    export.add("subscribers", {"due_on": run_date})
    assert rows(check_dates(spark, export.path, run_date=run_date)) == [
        ("subscribers", "due_on", "user")
    ]
    assert rows(check_dates(spark, export.path, run_date=date(2019, 12, 31))) == [
        ("films", "release_year", "film"),
        ("films", "won_on", "win0"),
        ("payments", "paid_on", "user|2020-01-01"),
    ]


def test_detects_duplicate_keys(spark, export):
    export.add(
        "films",
        {
            "genres": ["war", "war", "War"],
            "actors": [*cast("ann"), {"actor_id": "ann"}],
        },
    )
    export.add("payments", {}, {}, {}, {"user_id": "other", "resolution": "4k"})
    assert_result(
        audit.check_primary_keys(spark, export.path),
        "table_name string, row_key string, n_rows bigint",
        ("film_cast", "film|ann", 2),
        ("film_genres", "film|war", 2),
        ("payments", "user|2024-01-01", 3),
    )
    assert_result(
        audit.check_lookup_keys(spark, export.path),
        "table_name string, row_key string, n_versions bigint",
        ("actors", "ann", 2),
        ("plans", "halo", 2),
    )


def test_detects_dangling_references(spark, export):
    add_valid_rows(export)
    export.add(
        "countries", {"country": "Bland", "blocked_containers": ["box", "tin", "jar"]}
    )
    export.add(
        "film_files",
        {
            "file_id": "odd",
            "container_id": "tin",
            "video_codec": None,
            "cached_on": ["x", "y"],
        },
    )
    export.add(
        "payments", *[{"user_id": "User", "card_id": None, "plan_name": "Halo"}] * 2
    )
    export.add("subscribers", {"user_id": "undated", "due_plan": "gold"})
    export.add(
        "subscribers",
        {"user_id": "dated", "due_plan": "gold", "due_on": date(2030, 1, 1)},
    )
    export.add("viewings", {"device_id": "lost", "server_id": None})
    assert_result(
        audit.check_foreign_keys(spark, export.path),
        VIOLATION_SCHEMA,
        ("film_files", "cached_on", "odd"),
        ("payments", "user_id", "User|2024-01-01"),
        ("viewings", "connection", f"{NOON_KEY}|{NOON_KEY}|lost"),
    )
    assert_result(
        audit.check_lookup_links(spark, export.path),
        VIOLATION_SCHEMA,
        ("countries", "blocked_containers", "Bland"),
        ("film_files", "container_id", "odd"),
        ("payments", "plan_name", "User|2024-01-01"),
        ("subscribers", "due_plan", "dated"),
    )


def test_detects_not_null_and_max_length_violations(spark, export):
    export.add(
        "films", {"title": "\U0001f3ac" * 50, "description": "", "actors": cast("ann")}
    )
    export.add(
        "films",
        {
            "film_id": "bad",
            "title": None,
            "description": "x" * 3001,
            "actors": [{"actor_id": "ann"}],
        },
    )
    export.add(
        "subscribers", {"due_plan": "x" * 51, "cards": [CARD | {"network": " " * 51}]}
    )
    assert_result(
        audit.check_required(spark, export.path),
        VIOLATION_SCHEMA,
        ("films", "length:description", "bad"),
        ("films", "null:title", "bad"),
        ("subscribers", "length:due_plan", "user"),
    )
    assert_result(
        audit.check_folded_records(spark, export.path),
        VIOLATION_SCHEMA,
        ("actors", "null:first_name", "ann"),
        ("actors", "null:last_name", "ann"),
        ("cards", "length:network", "card"),
    )


def test_warehouse_audit_distinguishes_new_violations_from_exported_ones(
    spark, export, output
):
    add_valid_rows(export, CARD | {"expiry_month": 13})
    export.add(
        "inbox",
        *make_messages(
            ("payment", PAYMENT | {"user_id": "ghost"}),
            ("due", PAYMENT_DUE | {"user_id": "ghost"}),
        ),
    )
    append_payments(spark, export.path, output)
    append_dues(spark, export.path, output)
    assert_result(
        audit.audit_warehouse(spark, export.path, output),
        f"check_name string, {VIOLATION_SCHEMA}, is_new boolean",
        ("foreign_key", "payments", "user_id", "ghost|2024-03-30", True),
        ("foreign_key", "subscribers", "user_id", "ghost", True),
        ("range", "payments", "amount", "ghost|2024-03-30", True),
        ("range", "subscribers", "expiry_month", "user", False),
    )
    assert integrity_audit(spark, export.path, output).count() == 4


def test_enforce_constraints_leaves_no_dangling_references(spark, data, output):
    assert_matches_sql(
        audit.enforce_constraints(spark, data, output),
        data,
        audit_sql.ENFORCE_CONSTRAINTS,
    )
    tables = Warehouse(spark, data, output)
    assert (
        dangling_links(
            {name: tables[f"kept_{name}"] for name in PRIMARY_KEYS}, REFERENCES
        ).count()
        == 0
    )
    assert not any(name in tables for name in PRIMARY_KEYS)


def test_invalid_card_rejection_cascades_to_dependent_rows(spark, export, output):
    add_valid_rows(export)
    cards = [CARD | {"expiry_year": -1}, CARD | {"card_id": "good"}]
    overdue = {"due_on": date(2020, 1, 1)}
    export.add(
        "subscribers",
        {"user_id": "fine", "default_card_id": "good", "cards": cards} | overdue,
    )
    export.add("connections", {"user_id": "fine", "conn_ts": minutes_after_noon(1)})
    export.add("viewings", {"conn_ts": minutes_after_noon(1), "server_id": "x" * 51})
    audit.enforce_constraints(spark, export.path, output)

    tables = Warehouse(spark, export.path, output)
    assert rows(
        tables["refused_rows"], "table_name", "status", "broken_rules", "depends_on"
    ) == [
        ("cards", "broken", ["range/expiry_year"], []),
        ("connections", "dependent", [], ["subscribers/user"]),
        ("payments", "dependent", [], ["subscribers/user", "cards/card"]),
        ("payments_due", "broken", ["date/due_on"], []),
        ("reviews", "dependent", [], ["subscribers/user"]),
        ("subscribers", "dependent", [], ["cards/card"]),
        ("viewings", "dependent", [], [f"connections/{NOON_KEY}|device"]),
    ]
    assert rows(tables["kept_viewings"], "conn_ts", "server_id") == [
        (minutes_after_noon(1), None)
    ]


def test_keys_of_growing_tables_are_not_broadcast_even_when_small(
    spark, export, monkeypatch
):
    def capture_plans(*dfs):
        plans.extend(df._jdf.queryExecution().sparkPlan().toString() for df in dfs)
        return original_materialize_all(*dfs)

    add_valid_rows(export)
    plans = []
    original_materialize_all = constraints.materialize_all
    monkeypatch.setattr(constraints, "materialize_all", capture_plans)
    audit.enforce_constraints(spark, export.path)
    broadcast_keys = set(re.findall(r"BroadcastHashJoin \[(\w+)", "".join(plans)))
    assert len(plans) == len(PRIMARY_KEYS) and broadcast_keys <= {
        "country",
        "server_id",
        "container_id",
    }


def test_view_end_amendments_are_validated_but_not_read_by_key_checks(
    spark, export, output, monkeypatch
):
    add_valid_rows(export)
    tables = Warehouse(spark, export.path, output)
    tables.compact("viewings")
    with tables.commit() as commit:
        commit.amend(
            "viewings",
            tables["viewings"].selectExpr(
                *VIEW_KEY, "view_ts - INTERVAL 1 HOUR AS view_end"
            ),
        )

    def capture_input_files(check):
        return lambda input_tables, *args: input_files.extend(
            input_tables["viewings"].inputFiles()
        ) or check(input_tables, *args)

    input_files = []
    for name in ("dangling_links", "repeated_keys"):
        monkeypatch.setattr(
            integrity, name, capture_input_files(getattr(integrity, name))
        )
    new_violations_df = audit.audit_warehouse(spark, export.path, output).filter(
        "is_new"
    )
    assert rows(new_violations_df, "check_name", "table_name", "rule") == [
        ("range", "viewings", "view_end")
    ]
    assert input_files and not any("/view_ends/" in path for path in input_files)
