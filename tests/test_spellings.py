import json
import random

import pytest

from reelworks.operators import spellings as spelling_operators
from reelworks.operators.spellings import DOMAIN_BY_COLUMN, places
from reelworks.plans.audit import check_spellings
from reelworks.plans.ratings import refresh_film_ratings
from reelworks.plans.spellings import QUARANTINE, respell_feeds, unify_spellings
from reelworks.plans.spellings_sql import SPELLING_CORRECTIONS, VARIANT_SPELLINGS
from reelworks.sources.schemas import EXPORTED_TABLES, LOADED_KEYS
from reelworks.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_result, rows
from tests.samples import minutes_after_noon, cast, server, make_award_wins

SCHEMA = "table_name string, row_key string, column_name string, spelling string, canonical string, clashes boolean"


def test_check_spellings_reports_expected_variants(spark, export):
    export.add(
        "films",
        {
            "film_id": "a",
            "genres": ["noir", "Noir ", "Noir ", " noir", "noir\t", "noír"],
        },
        {"film_id": "b", "genres": ["noir"], "wins": make_award_wins("ÓSCAR", "óscar")},
        {"film_id": "B", "genres": ["NOIR"]},
    )
    export.add(
        "reviews",
        *[{"film_id": "A"}] * 3,
        {"film_id": "a", "user_id": "other"},
        {"film_id": "b"},
    )
    assert_result(
        check_spellings(spark, export.path),
        SCHEMA,
        ("films", "a", "genres", "Noir ", "noir", True),
        ("films", "B", "genres", "NOIR", "noir", True),
        ("films", "B", "film_id", "B", "b", True),
        ("films", "b", "award", "óscar", "ÓSCAR", False),
        ("reviews", "A|user", "film_id", "A", "a", False),
    )
    assert ("noír",) in rows(
        check_spellings(spark, export.path, "UNICODE_CI_AI_RTRIM"), "spelling"
    )


@pytest.fixture
def misspelt(export):
    """Return an export with synthetic spelling variants in every column that belongs to a value domain."""
    rng = random.Random(1)

    def sample_variants(n: int) -> list[str]:
        return rng.sample(
            [
                f"{prefix}{i}{suffix}"
                for prefix in ("é", "É")
                for i in range(12)
                for suffix in ("", "  ")
            ],
            n,
        )

    def make_fields(*columns: str) -> dict:
        return dict(zip(columns, sample_variants(len(columns))))

    def make_records(field: str) -> list[dict]:
        return [{field: variant} for variant in sample_variants(2)]

    for i, (key, child_key) in enumerate(zip(sample_variants(14), sample_variants(14))):
        nested_fields = {
            "servers": [server(child_key)],
            "blocked_containers": sample_variants(3),
        }
        export.add(
            "countries",
            {"country": key} | nested_fields | make_fields("first_language"),
        )
        nested_fields = {
            "genres": sample_variants(3),
            "actors": cast(*sample_variants(2)),
            "wins": [{"win_id": child_key} | make_fields("award")],
        }
        export.add(
            "films",
            {"film_id": key}
            | nested_fields
            | make_fields("origin_country", "director_id"),
        )
        nested_fields = {
            column: sample_variants(2)
            for column in ("audio_languages", "subtitle_languages", "cached_on")
        }
        export.add(
            "film_files",
            {"file_id": key} | nested_fields | make_fields("film_id", "container_id"),
        )
        nested_fields = {
            "cards": make_records("card_id"),
            "devices": make_records("device_id"),
        }
        export.add(
            "subscribers",
            {"user_id": key}
            | nested_fields
            | make_fields("default_card_id", "due_plan"),
        )
        export.add(
            "payments",
            {"user_id": child_key, "paid_on": minutes_after_noon(i % 2 * 2000).date()}
            | make_fields("card_id", "plan_name"),
        )
        export.add(
            "reviews", {"film_id": child_key, "user_id": rng.choice(["é1", "É1", "é2"])}
        )
        export.add(
            "connections",
            *[
                {"device_id": key, "conn_ts": minutes_after_noon(i % 2)}
                | make_fields("user_id")
            ]
            * 2,
        )
        export.add(
            "viewings",
            {"device_id": child_key, "view_ts": minutes_after_noon(i % 2)}
            | make_fields("file_id", "server_id"),
        )
        export.add(
            "purchases",
            {"purchase_id": i}
            | make_fields("user_id", "default_card_id", "card_id", "plan_name"),
        )
    return export


def test_check_spellings_matches_sql_for_all_domains(spark, misspelt, checked_writes):
    variants_df = check_spellings(spark, misspelt.path)
    assert_matches_sql(variants_df, misspelt.path, VARIANT_SPELLINGS)
    assert len(set(rows(variants_df, "table_name", "column_name"))) == 36


def test_check_spellings_matches_sql_on_generated_export(spark, data):
    assert_matches_sql(check_spellings(spark, data), data, VARIANT_SPELLINGS)


def test_unify_spellings_corrects_variants_and_quarantines_key_collisions(
    spark, export, output
):
    export.add(
        "films",
        {
            "film_id": "a",
            "genres": ["noir", "Noir "],
            "wins": make_award_wins("OSCAR ", "OSCAR "),
        },
        {
            "film_id": "b",
            "genres": ["noir"],
            "wins": make_award_wins("bafta", "bafta", "bafta", prefix="WIN"),
        },
        {"film_id": "B", "genres": ["western"], "title": "The other one"},
    )
    export.add(
        "reviews",
        *[{"film_id": "A", "score": 10.0}] * 3,
        {"film_id": "a ", "score": 0.0},
        {"film_id": "b"},
    )
    export.add("reviews", {"film_id": "a", "user_id": "other", "score": None})
    export.complete()
    assert rows(unify_spellings(spark, export.path, output)) == [
        ("films", "B", "film_id", "B", "b", True),
        ("films", "a", "award", "OSCAR ", "Oscar", False),
        ("films", "a", "genres", "Noir ", "noir", False),
        ("films", "a", "win_id", "win0", "WIN0", False),
        ("films", "a", "win_id", "win1", "WIN1", False),
        ("films", "b", "award", "bafta", "BAFTA", False),
        ("reviews", "A|user", "film_id", "A", "a", False),
        ("reviews", "a |user", "film_id", "a ", "a", True),
    ]
    warehouse = Warehouse(spark, export.path, output)
    assert rows(warehouse["film_genres"]) == [("a", "noir"), ("b", "noir")]
    assert rows(warehouse["award_wins"], "win_id", "film_id") == [
        ("WIN0", "a"),
        ("WIN1", "a"),
        ("WIN2", "b"),
    ]
    quarantined = {
        key: json.loads(record) for _, key, record in rows(warehouse[QUARANTINE])
    }
    assert (
        quarantined.keys() == {"B", "WIN0", "WIN1", "a |user"}
        and quarantined["B"]["title"] == "The other one"
    )
    ratings_df = refresh_film_ratings(spark, export.path, output).select(
        "film_id", "rating"
    )
    assert_result(ratings_df, "film_id string, rating double", ("a", 9.4), ("b", 4.66))


def test_unify_spellings_leaves_unique_keys_and_no_variants_in_any_domain(
    spark, misspelt, output, checked_writes
):
    assert_matches_sql(
        unify_spellings(spark, misspelt.path, output),
        misspelt.path,
        SPELLING_CORRECTIONS,
    )
    warehouse = Warehouse(spark, misspelt.path, output)

    def normalize(records) -> list[tuple]:
        return [
            tuple(str(value).lower().rstrip(" ") for value in record)
            for record in records
        ]

    spellings = set()
    for table_name, key_columns in LOADED_KEYS.items():
        domain_columns = list(places(warehouse[table_name]))
        table_rows = (
            warehouse[table_name]
            .selectExpr(
                f"struct({', '.join(key_columns)})",
                *(column.values for column in domain_columns),
            )
            .collect()
        )
        keys = normalize(row[0] for row in table_rows)
        assert len(keys) == len(set(keys)), table_name
        assert table_name not in EXPORTED_TABLES or set(keys) == set(
            normalize(rows(warehouse.export.read(table_name), *key_columns))
        )
        for _, *value_arrays in table_rows:
            spellings |= {
                (DOMAIN_BY_COLUMN[column.name], value)
                for column, values in zip(domain_columns, value_arrays)
                for value in values
            }
    assert len(spellings) == len(set(normalize(spellings)))


def test_unify_spellings_matches_sql_on_generated_export(spark, data, output):
    corrections_df = unify_spellings(spark, data, output)
    assert_matches_sql(corrections_df, data, SPELLING_CORRECTIONS)
    assert not corrections_df.isEmpty()


def test_unify_spellings_handles_empty_export(spark, export, output):
    export.complete()
    assert rows(unify_spellings(spark, export.path, output)) == []
    assert rows(Warehouse(spark, export.path, output)[QUARANTINE]) == []
    assert rows(respell_feeds(spark, export.path, output)) == []


def test_tables_without_ambiguous_domains_are_not_rescanned(spark, export, monkeypatch):
    export.add(
        "films",
        {"genres": ["drama"]},
        {"film_id": "other", "genres": ["drama", "Drama"]},
    )
    export.add("viewings", {})
    scanned_files = []
    original_materialize = spelling_operators.materialize
    monkeypatch.setattr(
        spelling_operators,
        "materialize",
        lambda df: scanned_files.extend(df.inputFiles()) or original_materialize(df),
    )
    assert rows(check_spellings(spark, export.path), "row_key", "spelling") == [
        ("other", "Drama")
    ]
    assert sum("viewings.parquet" in path for path in scanned_files) == 1
