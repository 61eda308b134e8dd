from reelworks.operators import tastes
from tests.compare import rows
from tests.metrics import count_shuffled_rows
from tests.samples import create_df, table
from tests.test_recommendations import WATCHED_SCHEMA, generate_random_dataset


def test_short_history_path_returns_same_favourites_without_shuffling_by_trait(
    spark, monkeypatch
):
    films, views_by_user = generate_random_dataset(0, 90)
    profiles_df = tastes.film_profiles(table("films", *films))
    watched_df = create_df(
        WATCHED_SCHEMA,
        *(
            (user_id, film_id, n_views)
            for user_id, view_counts in views_by_user.items()
            for film_id, n_views in view_counts.items()
        )
    )
    favourites_df = tastes.compute_favourites(watched_df, profiles_df)
    assert count_shuffled_rows(favourites_df, "trait") == 0
    for max_views in (0, 5):
        monkeypatch.setattr(tastes, "MAX_SHORT_HISTORY", max_views)
        assert rows(tastes.compute_favourites(watched_df, profiles_df)) == rows(
            favourites_df
        )
