"""Tests for normalizing feeds to the warehouse's canonical spellings, using synthetic messages and variants."""

import pytest

from reelworks.operators.inbox import get_accepted_records, validate_messages
from reelworks.plans.intake import apply_feeds
from reelworks.plans.spellings import FEED_CORRECTIONS, REGISTER, respell_feeds
from reelworks.plans.spellings_sql import FEED_VARIANTS
from reelworks.policy import RUN_DATE
from reelworks.sources.schemas import FEEDS
from reelworks.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, rows
from tests.samples import minutes_after_noon, server
from tests.test_inbox import FILM, REVIEW, make_messages


def lenient(value: object) -> object:
    """Recursively lowercase strings and strip their trailing spaces."""
    if isinstance(value, list | tuple):
        return list(map(lenient, value))
    return value.lower().rstrip(" ") if isinstance(value, str) else value


def test_normalizing_generated_feeds_changes_only_spelling(spark, data, output):
    corrections = respell_feeds(spark, data, output)
    assert_matches_sql(corrections, data, FEED_VARIANTS)
    assert not corrections.isEmpty()
    tables = Warehouse(spark, data, output)
    for name in FEEDS:
        source, normalized = tables.export.read(name).distinct(), tables[name]
        if name == "inbox":
            source, normalized = (
                validate_messages(feed, RUN_DATE).drop("payload")
                for feed in (source, normalized)
            )
        assert lenient(rows(normalized)) == lenient(rows(source))


def test_misspelt_keys_match_existing_rows_and_new_ids_keep_their_spelling(
    spark, export, output, checked_writes
):
    export.add("countries", {"servers": [server()]})
    export.add("film_files", {"cached_on": ["edge"]})
    for name in ("films", "subscribers", "payments"):
        export.add(name, {})
    export.complete()
    film = FILM | {"film_id": "new", "genres": ["DRAMA", "drama"]}
    reviews = [
        REVIEW | {"film_id": "NEW ", "user_id": "user"},
        REVIEW | {"film_id": "FILM", "score": 11},
    ]
    export.add(
        "inbox",
        *make_messages(("film", film), *(("review", review) for review in reviews))
    )
    export.add("purchases", {"purchase_id": 1, "user_id": "USER", "plan_name": "Halo "})
    export.add(
        "play_requests",
        *[{"request_id": 1, "film_id": "Film"}] * 2,
        {"request_id": 2, "film_id": "new"}
    )
    export.add("playback_events")
    initial_corrections = respell_feeds(spark, export.path, output)
    assert_matches_sql(initial_corrections, export.path, FEED_VARIANTS)
    assert rows(initial_corrections.drop("row_key")) == [
        ("inbox", "film_id", "NEW ", "new"),
        ("inbox", "genres", "DRAMA", "drama"),
        ("play_requests", "film_id", "Film", "film"),
        ("purchases", "plan_name", "Halo ", "halo"),
        ("purchases", "user_id", "USER", "user"),
    ]

    export.add(
        "play_requests",
        *({"request_id": n, "film_id": "NEW", "user_id": None} for n in range(3, 9))
    )
    export.add(
        "playback_events",
        {
            "event_id": 1,
            "device_id": "DEVICE",
            "kind": "end",
            "event_ts": minutes_after_noon(9),
        },
    )
    apply_feeds(spark, export.path, output)
    tables = Warehouse(spark, export.path, output)
    new_corrections = tables[FEED_CORRECTIONS].exceptAll(initial_corrections)
    assert rows(new_corrections, "spelling", "canonical") == [
        ("DEVICE", "device"),
        *[("NEW", "new")] * 6,
    ]
    assert rows(tables[REGISTER].filter("pool = 'film_id'"), "spelling") == [
        ("film",),
        ("new",),
    ]
    assert rows(tables["play_requests"], "request_id") == list(zip(range(1, 9)))
    assert rows(
        get_accepted_records(validate_messages(tables["inbox"], RUN_DATE), "film"),
        "genres",
    ) == [(["drama"] * 2,)]
    assert rows(tables["subscribers"], "user_id") == [("user",)]
    assert rows(tables["reviews"], "film_id", "user_id") == [("new", "user")]
    assert rows(tables["viewings"], "device_id", "file_id", "view_end") == [
        ("device", "file", minutes_after_noon(9))
    ]
    assert '"FILM"' in tables["inbox_quarantine"].first().payload


def test_unnormalized_warehouse_is_rejected_and_left_unchanged(spark, export, output):
    Warehouse(spark, export.path, output).note({"some job": 1})
    with pytest.raises(ValueError, match="unify_spellings"):
        respell_feeds(spark, export.path, output)
    assert Warehouse(spark, export.path, output).version == 1
