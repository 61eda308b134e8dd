"""Shared table readers and joins that provide the inputs for many jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.calendar import in_week, week_bounds
from reelworks.operators import history
from reelworks.operators.bloom import narrowed_to
from reelworks.operators.changes import exclude_existing_keys
from reelworks.operators.relational import semi_join
from reelworks.operators.routing import Network
from reelworks.sources.schemas import CONNECTION_KEY, PRIMARY_KEYS
from reelworks.sources.warehouse import Warehouse


def table_names(spark: SparkSession) -> DataFrame:
    """Return a ``table_name`` row for each of the twenty tables, so that reports include empty tables."""
    return spark.range(1).select(
        F.explode(F.lit(list(PRIMARY_KEYS))).alias("table_name")
    )


def once(tables: Warehouse, name: str, rows: DataFrame, *columns: str) -> DataFrame:
    """Select the primary key and given columns, deduplicated. Loaded tables are already unique and skip the shuffle."""
    rows = rows.select(*PRIMARY_KEYS[name], *columns)
    return rows.distinct() if tables.rests_on_export(name) else rows


def views(tables: Warehouse, *columns: str) -> DataFrame:
    """Return all views, deduplicated, with the primary key and the given columns."""
    return once(
        tables,
        "viewings",
        _get_tables_for_columns(tables, columns)["viewings"],
        *columns
    )


def read_view_facts(
    tables: Warehouse, *columns: str, keep_repeats: bool = False
) -> DataFrame:
    """Read the given columns of the full viewing history. Callers that do not count views can set ``keep_repeats``."""
    tables = _get_tables_for_columns(tables, columns)
    if not tables.n_buckets:
        return _build_view_facts(
            tables, tables["viewings"], tables["connections"], columns, keep_repeats
        )
    connections, _ = tables.by_bucket("connections")
    joined_views = tables.amended(
        "viewings",
        history.join_bucketed_views(*tables.by_bucket("viewings"), connections),
    )
    return history.enrich_views(
        joined_views, tables["film_files"], tables["countries"], columns
    )


def read_facts_for_views(
    tables: Warehouse, views: DataFrame, *columns: str
) -> DataFrame:
    """Read view facts for each row in a batch of views. Only the matching connections are shuffled."""
    connections = narrowed_to(
        tables.around("connections", views), views, CONNECTION_KEY
    )
    return _build_view_facts(tables, views, connections, columns, keep_repeats=True)


def read_facts_for_users(
    tables: Warehouse, users: DataFrame, *columns: str
) -> DataFrame:
    """Read view facts for the given users. Only their connections and views are shuffled."""
    connections = narrowed_to(tables["connections"], users, ["user_id"])
    viewings = narrowed_to(
        _get_tables_for_columns(tables, columns)["viewings"],
        connections,
        CONNECTION_KEY,
    )
    return _build_view_facts(tables, viewings, connections, columns)


def read_week_views(tables: Warehouse, day: date, *columns: str) -> DataFrame:
    """Read the key and given columns of distinct views with ``view_ts`` or ``conn_ts`` in the week of ``day``."""
    candidate_views = _get_tables_for_columns(tables, columns).near(
        "viewings", *week_bounds(day)
    )
    return once(
        tables,
        "viewings",
        candidate_views.filter(in_week("view_ts", day) | in_week("conn_ts", day)),
        *columns
    )


def week_facts(
    tables: Warehouse, week: date | int, *columns: str, views: DataFrame | None = None
) -> DataFrame:
    """Return ``film_id`` and the given columns for views of known films whose connection began in the given week.

    Pass an existing ``read_week_views`` result as ``views`` to avoid another scan.
    """
    tables = _get_tables_for_columns(tables, columns)
    connections = read_week_rows(tables, "connections", "conn_ts", week)
    viewings = (
        read_week_rows(tables, "viewings", "conn_ts", week)
        if views is None
        else views.filter(in_week("conn_ts", week))
    )
    facts = _build_view_facts(
        tables,
        viewings,
        connections,
        ["film_id", *columns],
        keep_repeats=views is not None,
    )
    return history.filter_known_films(facts, tables["films"])


def read_week_rows(
    tables: Warehouse, name: str, column: str, week: date | int
) -> DataFrame:
    """Read the rows of a time-partitioned table where ``column`` falls in the given week."""
    df = (
        tables[name]
        if isinstance(week, int)
        else tables.between(name, column, *week_bounds(week))
    )
    return df.filter(in_week(column, week))


def network(tables: Warehouse) -> Network:
    """Return the current state of the delivery network."""
    return Network(
        tables["countries"],
        tables["servers"],
        tables["film_files"],
        tables["server_cache"],
    )


def read_unprocessed_rows(tables: Warehouse, feed: DataFrame, log: str) -> DataFrame:
    """Return the feed rows not yet in the job's log. Processing only these rows makes a job idempotent."""
    return (
        exclude_existing_keys(
            _read_log_for_feed(tables, feed, log), feed, [_get_sequence_column(feed)]
        )
        if log in tables
        else feed
    )


def read_logged_decisions(tables: Warehouse, feed: DataFrame, log: str) -> DataFrame:
    """Return the job's log entries for the rows in the feed."""
    return semi_join(tables[log], feed, [_get_sequence_column(feed)])


def _get_tables_for_columns(tables: Warehouse, columns: Sequence[str]) -> Warehouse:
    """Return the warehouse to read views from, skipping amendments unless ``view_end`` is requested."""
    return tables if "view_end" in columns else tables.unamended()


def _get_sequence_column(feed: DataFrame) -> str:
    """Return the name of the feed's first column, which is always an id that increases in arrival order."""
    return feed.columns[0]


def _read_log_for_feed(tables: Warehouse, feed: DataFrame, log: str) -> DataFrame:
    """Read the log starting at the feed's minimum id. Parquet statistics let Spark skip older files."""
    return tables[log].filter(
        F.col(_get_sequence_column(feed))
        >= feed.agg(F.min(_get_sequence_column(feed))).scalar()
    )


def _build_view_facts(
    tables: Warehouse,
    viewings: DataFrame,
    connections: DataFrame,
    columns: Sequence[str],
    keep_repeats: bool = False,
) -> DataFrame:
    return history.build_view_facts(
        viewings,
        connections,
        tables["film_files"],
        tables["countries"],
        columns,
        dedupe_views=tables.rests_on_export("viewings") and not keep_repeats,
        dedupe_connections=tables.rests_on_export("connections"),
    )
