"""Chart (leaderboard) jobs. ``week`` is either a date within the week or a week number matched across all years."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelworks.operators import charts, subscriptions
from reelworks.operators.history import filter_known_films, filter_known_subscribers
from reelworks.plans import inputs
from reelworks.policy import RUN_DATE
from reelworks.sources.scratch import materialize
from reelworks.sources.warehouse import Commit, Warehouse


def refresh_charts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Overwrite the five chart tables with the rankings for the run date's week and return their union."""
    tables = Warehouse(spark, input_dir, output_dir)
    with tables.commit() as commit:
        store_charts(tables, commit, run_date)
    return charts.union_charts(
        {name: tables[f"chart_{name}"] for name in charts.CHARTS}
    )


def store_charts(tables: Warehouse, commit: Commit, run_date: date) -> None:
    """Overwrite the five chart tables. The week's view facts are materialized once to avoid repeating the joins."""
    facts = materialize(
        inputs.week_facts(
            tables, run_date, "user_id", "country", "container_id", "video_codec"
        )
    )
    commit.replace("chart_rating", charts.rank_by_rating(tables["films"]))
    commit.replace("chart_country", charts.rank_by_country(facts))
    commit.replace("chart_origin", charts.rank_by_origin(facts, tables["films"]))
    commit.replace(
        "chart_plan", charts.rank_by_plan(facts, _get_subscriber_plans(tables))
    )
    commit.replace("chart_container", charts.rank_containers_by_film(facts))


def chart_rating(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all films in the catalogue by rating."""
    return charts.rank_by_rating(Warehouse(spark, input_dir, output_dir)["films"])


def chart_country(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    week: date | int = RUN_DATE,
) -> DataFrame:
    """Return the week's ten most viewed films per viewer country."""
    return charts.rank_by_country(
        inputs.week_facts(Warehouse(spark, input_dir, output_dir), week, "country")
    )


def chart_origin(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    week: date | int = RUN_DATE,
) -> DataFrame:
    """Return the week's ten most viewed films per production country."""
    tables = Warehouse(spark, input_dir, output_dir)
    return charts.rank_by_origin(
        inputs.week_facts(tables, week, "country"), tables["films"]
    )


def chart_plan(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    week: date | int = RUN_DATE,
    every_payment: bool = False,
) -> DataFrame:
    """Return the week's ten most viewed films per current plan, or per each payment's plan if ``every_payment``."""
    tables = Warehouse(spark, input_dir, output_dir)
    return charts.rank_by_plan(
        inputs.week_facts(tables, week, "user_id"),
        _get_subscriber_plans(tables, every_payment),
    )


def chart_container(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    week: date | int = RUN_DATE,
) -> DataFrame:
    """Return the week's ten most viewed containers per film."""
    tables = Warehouse(spark, input_dir, output_dir)
    return charts.rank_containers_by_film(
        inputs.week_facts(tables, week, "container_id", "video_codec")
    )


def chart_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the country charts for all weeks, with each film's previous position and number of weeks in the chart."""
    tables = Warehouse(spark, input_dir, output_dir)
    counts = charts.count_weekly_views(
        inputs.read_view_facts(tables, "conn_ts", "country", "film_id")
    )
    history = charts.with_chart_history(
        charts.build_weekly_charts(filter_known_films(counts, tables["films"]))
    )
    with tables.commit() as commit:
        commit.replace("chart_history", history)
    return tables["chart_history"]


def _get_subscriber_plans(tables: Warehouse, every_payment: bool = False) -> DataFrame:
    payments = tables["payments"]
    plans = (
        subscriptions.filter_plan_payments(payments).distinct()
        if every_payment
        else subscriptions.current_plans(payments)
    )
    return filter_known_subscribers(plans, tables["subscribers"])
