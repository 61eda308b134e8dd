"""Test reports on small exports against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from reelworks.plans import (
    audience,
    billing,
    charts,
    delivery,
    playback,
    recommendations,
)
from tests.compare import assert_result
from tests.samples import minutes_after_noon, server

MINUTES_PER_WEEK = 7 * 24 * 60


def add_views(export, *views: dict) -> None:
    """Add views, each with its own connection that starts at the view time by default. Every row is added twice."""
    records = [
        {"device_id": f"d{i}", "view_ts": minutes_after_noon(0)} | view
        for i, view in enumerate(views)
    ]
    records = [{"conn_ts": view["view_ts"]} | view for view in records]
    for table_name, excluded_columns in [
        ("viewings", ["user_id", "lon"]),
        ("connections", ["view_ts", "view_end", "file_id"]),
    ]:
        export.add(
            table_name,
            *[
                {
                    key: value
                    for key, value in view.items()
                    if key not in excluded_columns
                }
                for view in records
            ]
            * 2,
        )


def add_films(export, *films: dict) -> None:
    """Add films, each with one file whose file_id equals the film_id."""
    export.add("films", *films)
    export.add(
        "film_files",
        *({"file_id": film["film_id"], "film_id": film["film_id"]} for film in films),
    )


def test_view_facts_require_connection_and_file_but_not_country(spark, export):
    export.add("countries", {"country": "Bland"}, {})
    export.add("film_files", {})
    add_views(
        export,
        {"view_end": minutes_after_noon(-5)},
        {"lon": 10.001},
        {"file_id": "lost"},
    )
    export.add("viewings", {"device_id": "d0", "conn_ts": minutes_after_noon(-1)})
    assert_result(
        audience.view_facts(spark, export.path),
        "view_ts timestamp_ntz, conn_ts timestamp_ntz, device_id string, view_end timestamp_ntz, user_id string, "
        "file_id string, film_id string, container_id string, bitrate int, country string, server_id string",
        (
            minutes_after_noon(0),
            minutes_after_noon(0),
            "d0",
            minutes_after_noon(-5),
            "user",
            "file",
            "film",
            "box",
            5,
            "Aland",
            "edge",
        ),
        (
            minutes_after_noon(0),
            minutes_after_noon(0),
            "d1",
            None,
            "user",
            "file",
            "film",
            "box",
            5,
            None,
            "edge",
        ),
    )


def test_unserved_demand_reports_each_failure_reason(spark, export):
    export.add(
        "countries",
        {"blocked_containers": ["tin"], "servers": [server(), server("dry", free=0)]},
    )
    export.add("payments", {})
    file_overrides = {
        "no_resolution": {"resolution": "720p"},
        "no_audio": {"audio_languages": [], "subtitle_languages": ["Alish"]},
        "blocked": {"container_id": "tin"},
        "not_cached": {"cached_on": ["gone"]},
        "no_bandwidth": {"cached_on": ["dry"]},
        "served": {"cached_on": ["edge"]},
    }
    export.add(
        "film_files",
        *(
            {"file_id": name, "film_id": name} | overrides
            for name, overrides in file_overrides.items()
        ),
    )
    requests = [
        *({"film_id": name} for name in file_overrides),
        {"film_id": None},
        {"user_id": None},
        {"lon": None},
    ]
    export.add(
        "play_requests",
        *[
            {"request_id": request_id} | request
            for request_id, request in enumerate(requests)
        ]
        * 2,
    )
    assert_result(
        playback.unserved_demand(spark, export.path),
        "country string, reason string, n_requests bigint, n_users bigint, n_films bigint",
        *(("Aland", reason, 1, 1, 1) for reason in file_overrides.keys() - {"served"}),
        ("Aland", "no_file", 1, 1, 0),
        ("Aland", "no_plan", 1, 0, 1),
        ("unknown", "no_country", 1, 1, 1),
    )
    assert_result(
        playback.eligible_files(spark, export.path),
        "request_id bigint, file_id string, country string, bitrate int",
        (3, "not_cached", "Aland", 5),
        (4, "no_bandwidth", "Aland", 5),
        (5, "served", "Aland", 5),
    )


def test_prefetch_gain_for_recommended_film_cached_one_degree_away(spark, export):
    export.add(
        "countries",
        {"servers": [server()]},
        {"country": "North", "lat": 51.0, "servers": [server("far")]},
    )
    export.add(
        "film_files", {"cached_on": ["far"]}, {"file_id": "uncached", "film_id": "new"}
    )
    export.add("films", {}, {"film_id": "new"})
    for table_name in ("subscribers", "payments", "connections"):
        export.add(table_name, {})
    export.add(
        "play_requests",
        *(
            {"request_id": request_id, "film_id": film_id}
            for request_id, film_id in enumerate(["film", "new", "none"])
        ),
    )
    assert_result(
        delivery.prefetch_gain(spark, export.path),
        "country string, n_requests bigint, ok_before bigint, ok_after bigint, km_before bigint, km_after bigint",
        ("Aland", 3, 1, 2, 111, 2),
    )


def test_charts_by_origin_and_container(spark, export):
    export.add("countries", {})
    add_films(
        export,
        *(
            {"film_id": film_id, "origin_country": None if film_id == "c" else "Oz"}
            for film_id in "abc"
        ),
    )
    export.add("film_files", {"file_id": "tin", "film_id": "a", "container_id": "tin"})
    export.add(
        "film_files",
        {"file_id": "jar", "film_id": "b", "container_id": "jar", "video_codec": None},
    )
    views = [{"file_id": file_id} for file_id in ["a", "jar", "c"]] + [
        {"file_id": "tin", "lon": 0.0}
    ] * 2
    add_views(
        export, *views, {"file_id": "b", "conn_ts": datetime(2024, 3, 23, 23, 59)}
    )
    assert_result(
        charts.chart_origin(spark, export.path),
        "origin_country string, film_id string, pos int, n_views bigint",
        ("Oz", "a", 1, 1),
        ("Oz", "b", 2, 1),
    )
    assert_result(
        charts.chart_container(spark, export.path),
        "film_id string, container_id string, pos int, n_views bigint",
        ("a", "tin", 1, 2),
        ("a", "box", 2, 1),
        ("c", "box", 1, 1),
    )


def test_film_reentering_chart_has_no_previous_position(spark, export):
    export.add("countries", {})
    add_films(export, {"film_id": "a"}, {"film_id": "b"})
    views = [("b", 3), ("a", 2), ("b", 2), ("b", 0)]
    add_views(
        export,
        *(
            {
                "file_id": file_id,
                "view_ts": minutes_after_noon(-weeks_ago * MINUTES_PER_WEEK),
            }
            for file_id, weeks_ago in views
        ),
    )
    assert_result(
        charts.chart_history(spark, export.path),
        "week_start date, country string, film_id string, pos int, n_views bigint, previous_pos int, "
        "weeks_in_chart int",
        (date(2024, 3, 3), "Aland", "b", 1, 1, None, 1),
        (date(2024, 3, 10), "Aland", "a", 1, 1, None, 1),
        (date(2024, 3, 10), "Aland", "b", 2, 1, 1, 2),
        (date(2024, 3, 24), "Aland", "b", 1, 1, None, 3),
    )


def test_audience_cube_counts_distinct_viewers_in_each_subtotal(spark, export):
    export.add("film_files", {})
    add_views(export, {}, {"view_ts": minutes_after_noon(60)}, {"user_id": "other"})
    grouping_keys = [
        (country, month, weekday)
        for country in ("unknown", None)
        for month in (3, None)
        for weekday in (7, None)
    ]
    assert_result(
        audience.audience_cube(spark, export.path),
        "country string, month_no int, weekday int, hour_no int, n_views bigint, n_viewers bigint",
        *(
            (*key, *hourly_counts)
            for key in grouping_keys
            for hourly_counts in [(12, 2, 2), (13, 1, 1), (None, 3, 2)]
        ),
    )


def test_payment_gap_boundaries_at_30_and_45_days(spark, export):
    payment_dates = [
        date(2023, 1, 1) + timedelta(days=offset) for offset in (0, 30, 61, 106, 152)
    ]
    payments = [
        {"paid_on": day, "amount": Decimal(10)}
        for day in [*payment_dates, date(2024, 3, 1), date(2024, 3, 31)]
    ]
    payments[4]["plan_name"] = "nova"
    export.add("payments", *payments * 2)
    assert_result(
        billing.subscription_spells(spark, export.path),
        "user_id string, first_day date, last_day date, n_payments bigint, total_paid decimal(20,2), "
        "last_plan string, is_active boolean",
        ("user", date(2023, 1, 1), date(2023, 3, 1), 2, 20, "halo", False),
        ("user", date(2023, 3, 3), date(2023, 4, 1), 1, 10, "halo", False),
        ("user", date(2023, 4, 17), date(2023, 5, 16), 1, 10, "halo", False),
        ("user", date(2023, 6, 2), date(2023, 7, 1), 1, 10, "nova", False),
        ("user", date(2024, 3, 1), date(2024, 3, 30), 1, 10, "halo", True),
    )
    assert_result(
        billing.monthly_revenue(spark, export.path),
        "month_start date, plan_name string, revenue decimal(20,2), n_payments bigint, n_payers bigint, "
        "n_first bigint, n_returning bigint, n_switched bigint",
        (date(2023, 1, 1), "halo", 20, 2, 1, 1, 0, 0),
        (date(2023, 3, 1), "halo", 10, 1, 1, 0, 0, 0),
        (date(2023, 4, 1), "halo", 10, 1, 1, 0, 0, 0),
        (date(2023, 6, 1), "nova", 10, 1, 1, 0, 1, 1),
        (date(2024, 3, 1), "halo", 10, 1, 1, 0, 1, 1),
    )


def test_card_is_valid_through_expiry_month_regardless_of_holder(spark, export):
    def make_due_subscriber(user_id: str, due_on: date, card_id: str = "card") -> dict:
        return {
            "user_id": user_id,
            "due_on": due_on,
            "due_amount": Decimal(5),
            "default_card_id": card_id,
        }

    cards = [
        {"card_id": "card", "expiry_year": 2024, "expiry_month": month}
        for month in (3, 4, None)
    ]
    export.add(
        "subscribers",
        {"cards": [*cards, {"card_id": "blank"}]},
        make_due_subscriber("today", date(2024, 3, 30), "none"),
    )
    export.add(
        "subscribers",
        make_due_subscriber("a", date(2024, 4, 30)),
        make_due_subscriber("b", date(2024, 5, 1)),
    )
    export.add("subscribers", make_due_subscriber("c", date(2024, 4, 1), "blank"))
    assert_result(
        billing.renewals_at_risk(spark, export.path),
        "user_id string, due_on date, due_amount decimal(10,2), default_card_id string, reason string",
        ("b", date(2024, 5, 1), 5, "card", "card_expired"),
        ("c", date(2024, 4, 1), 5, "blank", "unknown_card"),
    )


def test_plan_and_entitlements_expire_after_30_days(spark, export):
    export.add("countries", {"blocked_containers": ["box"]})
    export.add("films", {"is_preview": True, "is_exclusive": True})
    export.add("film_files", {"audio_languages": []})
    export.add(
        "payments",
        {"paid_on": date(2024, 1, 1), "plan_name": "flare", "resolution": "4k"},
    )
    timestamps = [
        datetime(2023, 12, 31, 23),
        datetime(2024, 1, 1),
        datetime(2024, 1, 30, 23),
        datetime(2024, 1, 31),
    ]
    views = [
        {"view_ts": ts, "view_end": ts + timedelta(seconds=119), "lon": None}
        for ts in timestamps
    ]
    add_views(export, views[0] | {"lon": 10.0, "view_end": None}, *views[1:])
    assert_result(
        billing.views_by_plan_in_force(spark, export.path),
        "month_start date, plan_name string, n_views bigint, n_users bigint, minutes bigint",
        (date(2023, 12, 1), "unpaid", 1, 1, 0),
        (date(2024, 1, 1), "flare", 2, 1, 2),
        (date(2024, 1, 1), "unpaid", 1, 1, 1),
    )
    assert_result(
        billing.audit_deliveries(spark, export.path),
        "country string, plan_name string, rule string, n_views bigint, n_users bigint",
        *(
            ("Aland", "unpaid", rule, 1, 1)
            for rule in ("blocked", "language", "preview", "exclusive")
        ),
        *(("unknown", "flare", rule, 2, 1) for rule in ("resolution", "exclusive")),
        *(("unknown", "unpaid", rule, 1, 1) for rule in ("preview", "exclusive")),
    )


def test_backtest_compares_taste_and_rating_methods(spark, export):
    export.add("subscribers", {}, {"user_id": "inactive"})
    dissimilar_film = {
        "film_id": "acclaimed",
        "rating": 6.0,
        "genres": ["war"],
        "director_id": None,
    }
    add_films(export, {"film_id": "seen"}, {"film_id": "similar"}, dissimilar_film)
    add_views(
        export,
        {"file_id": "seen", "view_ts": datetime(2024, 2, 29, 23, 59)},
        *[{"file_id": "similar"}] * 2,
    )
    assert_result(
        recommendations.recommendation_backtest(spark, export.path),
        "method string, pos int, n_users bigint, n_hits bigint, hit_rate double",
        ("rating", 1, 1, 0, 0.0),
        ("rating", 2, 1, 1, 1.0),
        ("taste", 1, 1, 1, 1.0),
        ("taste", 2, 1, 0, 0.0),
    )
