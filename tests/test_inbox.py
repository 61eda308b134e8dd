"""These tests use synthetic payloads, including intentionally invalid ones."""

import json
import random
from datetime import date

from reelworks.operators.inbox import parse_records, validate_messages
from reelworks.plans import catalogue_sql, loading_sql
from reelworks.plans.catalogue import ingest_films, insert_new_actors, reset_previews
from reelworks.plans.loading import (
    QUARANTINE,
    RECORD_TABLES,
    append_dues,
    append_payments,
    load_inbox,
)
from reelworks.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, rows
from tests.samples import cast, table, make_award_wins

REVIEW = {
    "film_id": "film",
    "user_id": "user",
    "score": 7,
    "description": "",
    "upvotes": 1,
    "downvotes": 0,
}
WIN = {
    "win_id": "new_win",
    "won_on": "2024-03-30",
    "award": "Oscar",
    "category": "music",
}
PAYMENT = {
    "user_id": "user",
    "paid_on": "2024-03-30",
    "amount": 7.77,
    "card_id": "card",
    "plan_name": "halo",
}
PAYMENT_DUE = {
    "user_id": "user",
    "due_on": "2024-03-31",
    "amount": "5",
    "plan_name": "wisp",
}
FILE = {"file_id": "new_file", "size_mb": 0.5, "container_id": "box"}
FILM = {
    "film_id": "new",
    "title": "New",
    "release_year": 2024,
    "origin_country": "Aland",
    "description": "text",
    "duration": 90,
    "is_exclusive": False,
    "is_preview": True,
    "rating": 11,
    "director_id": "director",
    "genres": ["noir", "noir"],
    "actors": cast("ann", "bob"),
    "wins": [WIN],
    "files": [FILE],
}

CASES = [
    ("review", REVIEW, "ok"),
    (
        "review",
        REVIEW
        | {
            "score": "1e1",
            "film_id": 7,
            "user_id": True,
            "description": "{[<",
            "extra": {},
        },
        "ok",
    ),
    (
        "review",
        REVIEW | {"film_id": "\U0001f3ac" * 50, "description": "x" * 3000},
        "ok",
    ),
    ("Review", REVIEW, "unknown_kind"),
    ("trailer", None, "unknown_kind"),
    *(
        ("review", text, "malformed")
        for text in [None, "", "null", "7", "[]", "{'score': 1}", '{"score": NaN}']
    ),
    *(
        ("review", json.dumps(REVIEW)[:-1] + suffix, "malformed")
        for suffix in ["", ",}", "} x", "},{}", "}]"]
    ),
    *(
        ("review", json.dumps(REVIEW) + suffix, "malformed")
        for suffix in ['],"x":[1', '],"closed":true} junk']
    ),
    *(
        ("review", json.dumps(REVIEW) + suffix, "malformed")
        for suffix in [',"x":1', ',"closed":true} junk']
    ),
    ("review", {}, "bad_field"),
    *(
        ("review", REVIEW | {"score": value}, "bad_field")
        for value in ["", "7,5", "NaN", "1e999", "7d"]
    ),
    *(
        ("review", REVIEW | {"score": value}, "bad_field")
        for value in [None, True, [7]]
    ),
    *(
        ("review", REVIEW | {"film_id": value}, "bad_field")
        for value in [None, {}, ["film"]]
    ),
    ("review", REVIEW | {"upvotes": 2**31 - 0.5, "film_id": "x" * 51}, "bad_field"),
    ("review", REVIEW | {"film_id": "x" * 51, "score": 11}, "too_long"),
    ("review", REVIEW | {"description": "x" * 3001}, "too_long"),
    ("review", REVIEW | {"score": -0.1}, "out_of_range"),
    ("win", WIN | {"film_id": "film"}, "ok"),
    ("win", WIN | {"film_id": "film", "won_on": "2024-03-31"}, "bad_date"),
    ("payment", PAYMENT, "ok"),
    ("payment", PAYMENT | {"amount": 1e8}, "bad_field"),
    *(
        ("payment", PAYMENT | {"paid_on": day}, "bad_field")
        for day in ["2023-02-29", "2024-3-1", "2024-03-01 10:00"]
    ),
    ("payment", PAYMENT | {"paid_on": "2024-03-31"}, "bad_date"),
    ("due", PAYMENT_DUE, "ok"),
    ("due", PAYMENT_DUE | {"due_on": "2024-03-30"}, "bad_date"),
    ("film", FILM, "ok"),
    ("film", FILM | {"genres": [], "actors": [], "wins": [], "files": []}, "ok"),
    *(
        ("film", FILM | {"genres": value}, "bad_field")
        for value in ["noir", [None], [["noir"]], None]
    ),
    *(
        ("film", FILM | {"actors": value}, "bad_field")
        for value in [["ann"], [None], [{"actor_id": "ann"}]]
    ),
    ("film", FILM | {"is_preview": "maybe"}, "bad_field"),
    ("film", FILM | {"genres": ["x" * 51]}, "too_long"),
    (
        "film",
        FILM | {"files": [FILE, FILE | {"size_mb": 0.49}], "release_year": 2025},
        "out_of_range",
    ),
    ("film", FILM | {"release_year": "2024.5"}, "bad_date"),
    ("film", FILM | {"wins": [WIN, WIN | {"won_on": "2025-01-01"}]}, "bad_date"),
]


def make_messages(*entries: tuple) -> list[dict]:
    return [
        {
            "msg_id": msg_id,
            "kind": kind,
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for msg_id, (kind, payload, *_) in enumerate(entries)
    ]


def test_each_message_gets_first_matching_status(spark):
    validated = validate_messages(
        table("inbox", *make_messages(*CASES)), date(2024, 3, 30)
    )
    assert [
        (*CASES[msg_id][:2], status)
        for msg_id, status in rows(validated, "msg_id", "status")
    ] == CASES


def test_parser_accepts_same_payloads_as_python_json(spark):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = random.Random(0)
    fragments = [
        *']]}}[{,,: "1',
        ',"closed":true',
        ',"values":[',
        ',"value":',
        ',"x":',
        "{}",
    ]
    prefixes = ['{"score":1}', '{"score":1', '{"score":[1']
    payloads = [
        rng.choice(prefixes) + "".join(rng.choices(fragments, k=rng.randrange(6)))
        for _ in range(20_000)
    ]
    parsed = parse_records(
        table("inbox", *make_messages(*(("review", text) for text in payloads))),
        "review",
    )
    assert rows(parsed, "msg_id") == [
        (msg_id,) for msg_id, text in enumerate(payloads) if is_json_object(text)
    ]


def test_integer_fields_are_rounded_from_exact_decimal_values(spark):
    cases = {
        "2.49999999999999999": 2,
        "2.5": 3,
        "-.5": -1,
        "25e-1": 3,
        "1e-999999999": 0,
        "1e999999999": None,
    }
    inbox = table(
        "inbox", *make_messages(*(("review", {"upvotes": text}) for text in cases))
    )
    assert rows(parse_records(inbox, "review"), "msg_id", "upvotes") == list(
        enumerate(cases.values())
    )


def test_unparseable_field_does_not_affect_other_fields(spark):
    inbox = make_messages(
        (
            "review",
            {
                "downvotes": "-2.5",
                "upvotes": 2.5,
                "score": "n/a",
                "description": ' é"\n',
            },
        ),
        ("review", '{"score": 1'),
        ("win", REVIEW),
    )
    assert rows(parse_records(table("inbox", *inbox * 2), "review")) == [
        (0, None, None, None, ' é"\n', 3, -3)
    ]


def test_load_inbox_is_idempotent(spark, data, output):
    load_inbox(spark, data, output)
    statuses = load_inbox(spark, data, output)
    assert_matches_sql(statuses, data, loading_sql.LOAD_INBOX)

    tables = Warehouse(spark, data, output)
    for kind, name in RECORD_TABLES.items():
        assert rows(tables[name], "msg_id") == rows(
            statuses.filter(f"status = 'ok' AND kind = '{kind}'"), "msg_id"
        )
    rejected_sql = f"""SELECT DISTINCT inbox.*, status
        FROM inbox JOIN ({loading_sql.LOAD_INBOX}) USING (msg_id) WHERE status <> 'ok'"""
    assert_matches_sql(tables[QUARANTINE], data, rejected_sql)


def test_append_payments_is_idempotent(spark, data, output):
    for _ in range(2):
        statuses = append_payments(spark, data, output)
        assert_matches_sql(statuses, data, loading_sql.APPEND_PAYMENTS)
    keys_sql = f"SELECT user_id, paid_on FROM payments UNION SELECT user_id, paid_on FROM ({loading_sql.APPEND_PAYMENTS})"
    assert_matches_sql(
        Warehouse(spark, data, output)["payments"].select("user_id", "paid_on"),
        data,
        keys_sql,
    )


def test_append_dues_keeps_one_due_payment_per_user(spark, data, output):
    statuses = append_dues(spark, data, output)
    assert_matches_sql(statuses, data, loading_sql.APPEND_DUES)
    users = (
        Warehouse(spark, data)["payments_due"]
        .select("user_id")
        .union(statuses.select("user_id"))
        .distinct()
    )
    assert rows(Warehouse(spark, data, output)["payments_due"], "user_id") == rows(
        users
    )


def test_insert_new_actors_is_idempotent(spark, data, output):
    assert_matches_sql(
        insert_new_actors(spark, data, output), data, catalogue_sql.INSERT_NEW_ACTORS
    )
    assert insert_new_actors(spark, data, output).count() == 0
    all_actors_sql = f"""SELECT actor_id FROM ({catalogue_sql.INSERT_NEW_ACTORS})
        UNION SELECT unnest(actors).actor_id FROM films"""
    assert_matches_sql(
        Warehouse(spark, data, output)["actors"].select("actor_id"),
        data,
        all_actors_sql,
    )


def test_ingest_films_report_matches_sql(spark, data):
    assert_matches_sql(ingest_films(spark, data), data, catalogue_sql.INGEST_FILMS)


def test_ingest_films_populates_catalogue_tables_idempotently(spark, export, output):
    export.add(
        "films",
        {
            "is_preview": True,
            "actors": [{"actor_id": "ann"}],
            "wins": make_award_wins("BAFTA"),
        },
    )
    export.add("film_files", {})
    first_film = FILM | {
        "wins": [WIN | {"win_id": "win0"}, WIN],
        "files": [FILE, FILE, FILE | {"file_id": "file"}],
    }
    export.add(
        "inbox",
        *make_messages(
            ("film", first_film),
            ("film", FILM | {"film_id": "last"}),
            ("film", FILM),
            ("film", "{"),
        ),
    )

    for _ in range(2):
        assert rows(ingest_films(spark, export.path, output)) == [
            (0, "new", "ok", 1, 2, 1, 1, 1),
            (1, "last", "ok", 1, 2, 0, 0, 0),
            (2, "new", "duplicate", 0, 0, 0, 0, 0),
            (3, None, "invalid", 0, 0, 0, 0, 0),
        ]
    tables = Warehouse(spark, export.path, output)
    assert rows(tables["films"], "film_id", "is_preview", "wins.win_id") == [
        ("film", False, ["win0"]),
        ("last", True, []),
        ("new", False, ["new_win"]),
    ]
    assert rows(tables["film_genres"]) == [
        ("film", "drama"),
        ("last", "noir"),
        ("new", "noir"),
    ]
    assert tables["film_cast"].count() == 5
    assert rows(tables["actors"]) == [("ann", None, None), ("bob", "First", "Last")]
    assert rows(tables["award_wins"], "win_id", "film_id") == [
        ("new_win", "new"),
        ("win0", "film"),
    ]
    assert ("new_file", "new", 1, "1080p") in rows(
        tables["film_files"], "file_id", "film_id", "size_mb", "resolution"
    )
    assert rows(tables["refused_films"], "msg_id", "status") == [
        (2, "duplicate"),
        (3, "malformed"),
    ]
    assert rows(tables["refused_wins"], "msg_id", "status") == [
        (0, "key_exists"),
        (1, "key_repeated"),
    ]
    assert tables["refused_files"].count() == 3


def test_rejected_submissions_do_not_reset_previews(spark, export):
    export.add("films", {"is_preview": True})
    export.add(
        "inbox",
        *make_messages(
            ("film", FILM | {"film_id": "film"}), ("film", FILM | {"title": None})
        ),
    )
    assert rows(reset_previews(spark, export.path)) == [("film", False, True, True)]
