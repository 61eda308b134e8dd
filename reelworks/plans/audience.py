"""Audience reports on viewing activity, retention and reach."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelworks.functions.calendar import season_months
from reelworks.operators import audience, graphs, history, intervals, similarity
from reelworks.plans import inputs
from reelworks.policy import RUN_DATE
from reelworks.sources.scratch import materialize
from reelworks.sources.warehouse import Warehouse


def view_facts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each view enriched with its user, film, container, bitrate, country and server."""
    return inputs.read_view_facts(
        Warehouse(spark, input_dir, output_dir), *history.FACT_COLUMNS
    )


def locate_connections(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each connection, with a country and language where its coordinates exactly match a country's."""
    tables = Warehouse(spark, input_dir, output_dir)
    located = history.with_country(
        tables["connections"], tables["countries"], "first_language"
    )
    return inputs.once(
        tables, "connections", located, "user_id", "country", "first_language"
    )


def audience_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    wrap: bool = False,
) -> DataFrame:
    """Write the run date's report of the season's busiest and quietest times and top and bottom films by retention."""
    tables = Warehouse(spark, input_dir, output_dir)
    views = _get_timed_views(tables)
    season_views = _get_season_views(tables, run_date, wrap)
    if tables.rests_on_export("viewings"):
        views = season_views = materialize(
            views.select("view_ts", "view_end", "file_id")
        )
    retention = audience.get_retention_extremes(
        audience.compute_film_retention(views, tables["film_files"], tables["films"])
    )
    report = audience.build_audience_report(
        audience.activity_extremes(season_views, run_date, wrap), retention
    )
    with tables.commit() as commit:
        commit.replace_day("audience_reports", report, run_date)
    return tables.on_day("audience_reports", run_date)


def activity_extremes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    wrap: bool = False,
) -> DataFrame:
    """Return the season's busiest and quietest hour, weekday and month. ``wrap`` lets the season span the year end."""
    return audience.activity_extremes(
        _get_season_views(Warehouse(spark, input_dir, output_dir), run_date, wrap),
        run_date,
        wrap,
    )


def retention_extremes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 20 and bottom 20 films by retention, with their catalogue details."""
    tables = Warehouse(spark, input_dir, output_dir)
    extremes = audience.get_retention_extremes(_compute_retention(tables))
    return extremes.join(tables["films"].drop("genres", "actors", "wins"), "film_id")


def film_retention(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each film's average retention, a measure of how much of it viewers watch."""
    return _compute_retention(Warehouse(spark, input_dir, output_dir))


def approx_retention_quantiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate retention quantiles per film. Unlike the mean, these are robust to abnormally long views."""
    tables = Warehouse(spark, input_dir, output_dir)
    return audience.estimate_retention_quantiles(
        _get_timed_views(tables), tables["film_files"], tables["films"]
    )


def audience_cube(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count views and distinct viewers by country, month, weekday and hour, with all subtotals."""
    tables = Warehouse(spark, input_dir, output_dir)
    return audience.build_audience_cube(
        inputs.read_view_facts(tables, "view_ts", "user_id", "country")
    )


def approx_unique_viewers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate weekly and all-time distinct viewers, per film and for the whole service."""
    return audience.estimate_weekly_reach(
        inputs.read_view_facts(
            Warehouse(spark, input_dir, output_dir), "conn_ts", "user_id", "film_id"
        )
    )


def similar_films(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find pairs of films with high audience overlap."""
    tables = Warehouse(spark, input_dir, output_dir)
    facts = inputs.read_view_facts(tables, "user_id", "film_id", keep_repeats=True)
    return similarity.find_similar_films(
        history.filter_known_films(facts, tables["films"])
    )


def film_influence(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each film's centrality in the graph of film-to-film viewing transitions."""
    tables = Warehouse(spark, input_dir, output_dir)
    edges = graphs.build_film_edges(
        inputs.views(tables, "file_id"), tables["film_files"], tables["films"]
    )
    return graphs.compute_film_influence(edges, tables["films"])


def shared_account_views(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find accounts with concurrent views in different countries."""
    tables = Warehouse(spark, input_dir, output_dir)
    facts = inputs.read_view_facts(tables, "user_id", "country", "view_ts", "view_end")
    return intervals.find_shared_accounts(facts, tables["countries"])


def linked_accounts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group subscribers into households: connected components of accounts that share a card or device."""
    tables = Warehouse(spark, input_dir, output_dir)
    subscribers = tables["subscribers"]
    return graphs.assign_households(
        subscribers,
        graphs.build_account_edges(
            subscribers, tables["payments"], tables["connections"]
        ),
    )


def _compute_retention(tables: Warehouse) -> DataFrame:
    return audience.compute_film_retention(
        _get_timed_views(tables), tables["film_files"], tables["films"]
    )


def _get_timed_views(tables: Warehouse) -> DataFrame:
    return inputs.views(tables, "file_id", "view_end")


def _get_season_views(tables: Warehouse, run_date: date, wrap: bool) -> DataFrame:
    views = tables.unamended().in_months(
        "viewings", "view_ts", season_months(run_date, wrap)
    )
    return inputs.once(tables, "viewings", views)
