import pytest

from reelworks.operators.ratings import compute_award_bonus, compute_film_ratings
from reelworks.plans import ratings_sql
from reelworks.plans.ratings import incremental_ratings, refresh_film_ratings
from reelworks.sources.export import explode_nested_table
from reelworks.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.samples import table, make_award_wins


def make_review(film_id, user_id, score, upvotes, downvotes):
    return {
        "film_id": film_id,
        "user_id": user_id,
        "score": score,
        "upvotes": upvotes,
        "downvotes": downvotes,
    }


def test_film_ratings_match_hand_computed_values(spark):
    films = table(
        "films",
        {"film_id": "awarded", "wins": make_award_wins("Oscar", "oscar", "Palm")},
        {"film_id": "mixed"},
        {
            "film_id": "weightless",
            "rating": 4.0,
            "wins": make_award_wins(*["Oscar"] * 6),
        },
        {"film_id": "unreviewed", "rating": 3.0},
        {"film_id": "brigaded"},
    )
    reviews = table(
        "reviews",
        make_review("awarded", "a", 8.7, 25, 3),
        *[make_review("mixed", "a", 8.0, 5, 2)] * 3,
        make_review("mixed", "b", 1.0, 0, 2),
        make_review("mixed", "c", 10.0, 4, 4),
        make_review("mixed", "d", 10.1, 9, 0),
        make_review("mixed", "e", None, 9, 0),
        make_review("weightless", "a", 9.0, 2, 2),
        make_review("brigaded", "a", 10.0, 2**31 - 1, -(2**31)),
        make_review("unknown", "a", 9.0, 1, 0),
    )
    assert_same_rows(
        compute_film_ratings(
            films, reviews, explode_nested_table("award_wins", films)
        ).collect(),
        [
            ("awarded", 7.83, 0.2, 8.03),
            ("mixed", 6.3, 0.0, 6.3),
            ("weightless", None, 1.0, 4.0),
            ("unreviewed", None, 0.0, 3.0),
            ("brigaded", 9.0, 0.0, 9.0),
        ],
    )


@pytest.mark.parametrize(("single_award", "bonus"), [(False, 0.52), (True, 0.2)])
def test_award_bonuses_are_summed_unless_single_award_is_set(
    spark, single_award, bonus
):
    award_wins = explode_nested_table(
        "award_wins",
        table("films", {"wins": make_award_wins("BAFTA", "Oscar", "BAFTA", "Zebra")}),
    )
    assert rows(compute_award_bonus(award_wins, single_award)) == [("film", bonus)]


def test_refresh_updates_only_ratings_and_is_idempotent(spark, data, output):
    ratings = refresh_film_ratings(spark, data, output)
    assert_matches_sql(ratings, data, ratings_sql.FILM_RATINGS)
    stored_films = Warehouse(spark, data, output)["films"]
    assert rows(stored_films, "film_id", "rating") == rows(ratings, "film_id", "rating")
    assert rows(stored_films.drop("rating")) == rows(
        Warehouse(spark, data)["films"].drop("rating")
    )

    refresh_film_ratings(spark, data, output)
    assert rows(Warehouse(spark, data, output)["films"]) == rows(stored_films)


def test_incremental_ratings_match_full_refresh(spark, data, output):
    changes = incremental_ratings(spark, data, output)
    assert_matches_sql(changes, data, ratings_sql.INCREMENTAL_RATINGS)

    updated_ratings = dict(rows(changes, "film_id", "rating_after"))
    exported_ratings = dict(rows(Warehouse(spark, data)["films"], "film_id", "rating"))
    assert (
        dict(rows(Warehouse(spark, data, output)["films"], "film_id", "rating"))
        == exported_ratings | updated_ratings
    )
    assert incremental_ratings(spark, data, output).count() == 0
    warehouse = Warehouse(spark, data, output)
    assert rows(explode_nested_table("award_wins", warehouse["films"])) == rows(
        warehouse["award_wins"]
    )
    assert (
        updated_ratings.items()
        <= dict(
            rows(refresh_film_ratings(spark, data, output), "film_id", "rating")
        ).items()
    )
