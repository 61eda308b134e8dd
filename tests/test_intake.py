"""Integration tests that run multiple jobs against one warehouse, using synthetic messages."""

import pytest

from reelworks.plans import (
    audit_sql,
    billing_sql,
    catalogue_sql,
    loading_sql,
    playback,
    playback_sql,
    ratings_sql,
)
from reelworks.plans.audit import audit_warehouse
from reelworks.plans.intake import apply_feeds
from reelworks.plans.loading import load_warehouse
from reelworks.plans.refresh import daily_refresh
from reelworks.policy import PLAN_RESOLUTIONS
from reelworks.sources.schemas import EXPORTED_TABLES, LOADED_KEYS, PRIMARY_KEYS
from reelworks.sources.warehouse import Warehouse
from tests.compare import assert_result, connect, rows
from tests.samples import minutes_after_noon, server
from tests.test_inbox import FILM, PAYMENT, REVIEW, make_messages


@pytest.fixture(scope="module")
def taken_in(spark, data, tmp_path_factory, checked_writes) -> tuple:
    """Apply the generated export's feeds to a new warehouse and return its path and the ingestion report."""
    output = str(tmp_path_factory.mktemp("warehouse"))
    return output, apply_feeds(spark, data, output)


def compute_sequential_report(export_dir: str) -> list[tuple]:
    """Build the expected report by running each job's reference SQL on the results of the previous jobs."""
    database = connect(export_dir)

    def replace_table(name: str, sql: str) -> None:
        database.sql(f"CREATE OR REPLACE TEMPORARY TABLE {name} AS {sql}")

    def fetch_one(sql: str) -> tuple:
        return database.sql(sql).fetchall()[0]

    loaded = {
        name: written
        for name, _, written in database.sql(loading_sql.LOAD_WAREHOUSE).fetchall()
    }
    agg_exprs = "count_if(status = 'ok'), sum(n_genres), sum(n_cast), sum(n_new_actors), sum(n_wins), sum(n_files)"
    catalogue_tables = [
        "films",
        "film_genres",
        "film_cast",
        "actors",
        "award_wins",
        "film_files",
    ]
    inserted = dict(
        zip(
            catalogue_tables,
            fetch_one(f"SELECT {agg_exprs} FROM ({catalogue_sql.INGEST_FILMS})"),
        )
    )
    wins_expr = "[{win_id: id, won_on: win_dates[n], award: awards[n], category: categories[n]} FOR id, n IN win_ids]"
    new_films_sql = f"SELECT film_id, rating, {wins_expr} AS wins FROM ({catalogue_sql.ACCEPTED_FILMS})"
    replace_table("films", f"FROM films UNION ALL BY NAME {new_films_sql}")
    replace_table("rated", ratings_sql.INCREMENTAL_RATINGS)

    def insert_payments(from_clause: str) -> None:
        resolution_expr = f"MAP {PLAN_RESOLUTIONS}[plan_name] AS resolution"
        replace_table(
            "payments",
            f"FROM payments UNION BY NAME SELECT *, {resolution_expr} {from_clause}",
        )

    appended_ids_sql = (
        f"SELECT msg_id FROM ({loading_sql.APPEND_PAYMENTS}) WHERE status = 'appended'"
    )
    insert_payments(
        f"""FROM (SELECT user_id, paid_on, amount, plan_name FROM ({loading_sql.VALIDATED_PAYMENTS})
        WHERE msg_id IN ({appended_ids_sql}))"""
    )
    replace_table(
        "bought", f"FROM ({billing_sql.VALIDATED_PURCHASES}) WHERE status = 'ok'"
    )
    replace_table("accounts", billing_sql.UPSERT_ACCOUNTS)
    insert_payments(
        "FROM (SELECT user_id, DATE '2024-03-30' AS paid_on, price AS amount, plan_name FROM bought)"
    )
    dues_sql = f"""SELECT user_id, due_amount AS amount FROM subscribers WHERE due_on IS NOT NULL
        UNION ALL SELECT user_id, amount FROM ({loading_sql.APPEND_DUES}) WHERE status = 'appended'"""
    replace_table(
        "dues",
        f"FROM ({dues_sql}) ANTI JOIN bought USING (user_id) UNION ALL SELECT user_id, price FROM bought",
    )

    replace_table("opened", playback_sql.OPEN_SESSIONS)
    used_bandwidth_sql = f"SELECT sum(in_use) FROM ({playback_sql.RECONCILE_BANDWIDTH})"
    (capacity,) = fetch_one(
        f"SELECT sum(free_bandwidth) + ({used_bandwidth_sql}) FROM ({playback_sql.SERVERS})"
    )
    replace_table("viewings", "FROM viewings UNION BY NAME FROM opened")
    replace_table("viewings", playback_sql.MERGE_PLAYBACK_EVENTS)

    inserted["reviews"], n_new_wins = fetch_one(
        "SELECT sum(n_new_reviews), sum(n_new_wins) FROM rated"
    )
    inserted["award_wins"] += n_new_wins
    (inserted["subscribers"],) = fetch_one(
        "SELECT count_if(change = 'inserted') FROM accounts"
    )
    (inserted["cards"],) = fetch_one("SELECT count(added_card_id) FROM accounts")
    (inserted["connections"],) = fetch_one(
        "SELECT count_if(new_connection) FROM opened"
    )
    final_totals = {
        name: (count + inserted.get(name, 0), 0) for name, count in loaded.items()
    } | {
        "films": fetch_one(
            "SELECT count(*), sum(coalesce(rating_after, rating)) FROM films LEFT JOIN rated USING (film_id)"
        ),
        "payments": fetch_one("SELECT count(*), sum(amount) FROM payments"),
        "payments_due": fetch_one("SELECT count(*), sum(amount) FROM dues"),
        "servers": (loaded["servers"], capacity - fetch_one(used_bandwidth_sql)[0]),
        "viewings": fetch_one(
            "SELECT count(*), count_if(view_end IS NULL) FROM viewings"
        ),
    }
    return [
        (name, loaded[name], count, float(total))
        for name, (count, total) in final_totals.items()
    ]


def find_violations(database) -> set[tuple]:
    """Run each audit check's reference SQL on the eight exported tables and return the violations."""
    checks = {
        "foreign_key": [audit_sql.CHECK_FOREIGN_KEYS, audit_sql.CHECK_LOOKUP_LINKS],
        "required": [
            f"FROM ({audit_sql.CHECK_REQUIRED}) WHERE NOT regexp_matches(rule, 'resolution|codec|quality')",
            audit_sql.CHECK_FOLDED_RECORDS,
        ],
        "range": [audit_sql.CHECK_RANGES],
        "date": [audit_sql.CHECK_DATES],
    }
    return {
        (name, *row)
        for name, queries in checks.items()
        for sql in queries
        for row in database.sql(sql).fetchall()
    }


def test_apply_feeds_matches_sequential_reference_sql(spark, data, taken_in):
    schema = (
        "table_name string, rows_before bigint, rows_after bigint, control_total double"
    )
    assert_result(taken_in[1], schema, *compute_sequential_report(data))


def test_live_audit_matches_checks_on_reexported_warehouse(spark, data, taken_in):
    tables = Warehouse(spark, data, taken_in[0])
    database = connect(data)
    baseline_violations = find_violations(database)
    for name in LOADED_KEYS:
        database.register(f"live_{name}", tables[name].toArrow())
    denormalized_columns = {
        "countries": "(SELECT list(s) FROM live_servers s WHERE s.country = t.country) AS servers",
        "film_files": "(SELECT list(server_id) FROM live_server_cache WHERE file_id = t.file_id) AS cached_on",
        "subscribers": """(SELECT devices FROM first_subscribers WHERE user_id = t.user_id) AS devices,
            (SELECT list(c) FROM live_cards c JOIN live_card_holders USING (card_id) WHERE user_id = t.user_id) cards,
            (SELECT due_on FROM live_payments_due WHERE user_id = t.user_id) AS due_on,
            (SELECT plan_name FROM live_payments_due WHERE user_id = t.user_id) AS due_plan""",
    }
    database.sql("CREATE TABLE first_subscribers AS FROM subscribers")
    for name in EXPORTED_TABLES:
        database.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT *, {denormalized_columns.get(name, '')} FROM live_{name} t"
        )
    orphaned_dues = database.sql(
        "SELECT user_id FROM live_payments_due ANTI JOIN live_subscribers USING (user_id)"
    )
    violations = find_violations(database) | {
        ("foreign_key", "subscribers", "user_id", *row)
        for row in orphaned_dues.fetchall()
    }
    assert rows(audit_warehouse(spark, data, taken_in[0])) == sorted(
        (*row, row not in baseline_violations) for row in violations
    )


def test_resume_rerun_and_reload_produce_identical_tables(
    spark, export, output, monkeypatch
):
    export.add("countries", {"servers": [server(free=500)]})
    export.add("films", {})
    export.add("reviews", {"score": 10.0})
    export.add("film_files", {"cached_on": ["edge"]})
    messages = [
        ("film", FILM),
        ("review", REVIEW | {"film_id": "new"}),
        ("payment", PAYMENT | {"user_id": "payer"}),
    ]
    export.add("inbox", *make_messages(*messages))
    export.add("purchases", {"purchase_id": 1}, {"purchase_id": 2, "user_id": "payer"})
    export.add(
        "play_requests",
        {"request_id": 1},
        {"request_id": 2, "view_ts": minutes_after_noon(1)},
    )
    export.add(
        "playback_events",
        {"event_id": 1, "kind": "end", "event_ts": minutes_after_noon(9)},
    )
    export.complete()

    def run_pipeline() -> dict[str, list]:
        apply_feeds(spark, export.path, output)
        recommendations = daily_refresh(spark, export.path, output)
        tables = Warehouse(spark, export.path, output)
        return {
            name: rows(tables[name]) for name in [*PRIMARY_KEYS, "purchase_log"]
        } | {"lists": rows(recommendations)}

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(playback, "store_reported_views", lambda *_: 1 / 0)
        apply_feeds(spark, export.path, output)
    resumed = run_pipeline()
    assert [status for _, _, status, *_ in resumed["purchase_log"]] == [
        "ok",
        "active_subscription",
    ]
    assert resumed["servers"][0][:4] == ("edge", 1000, 1000, 495)
    assert resumed["lists"] == [("user", "new", 1, 325 + 35, 6.5)]
    assert run_pipeline() == resumed
    load_warehouse(spark, export.path, output)
    assert run_pipeline() == resumed
