"""Build viewing history facts that link each view to its user, film, country and server."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelworks.functions.values import bitrate
from reelworks.operators.bloom import narrowed_to
from reelworks.operators.relational import first_per_group, join_skew_aware
from reelworks.sources.schemas import CONNECTION_KEY, VIEW_KEY
from reelworks.sources.scratch import materialize

FACT_COLUMNS = (
    *VIEW_KEY,
    "view_end",
    "user_id",
    "file_id",
    "film_id",
    "container_id",
    "bitrate",
    "country",
    "server_id",
)


def with_country(df: DataFrame, countries: DataFrame, *extra_columns: str) -> DataFrame:
    """Look up ``country`` and any ``extra_columns`` in ``countries`` by an exact match on ``lon`` and ``lat``.

    Unmatched rows get nulls. If several countries share coordinates, the name that sorts first is used.
    """
    country_lookup = first_per_group(
        countries.select("lon", "lat", "country", *extra_columns),
        ["lon", "lat"],
        ["country"],
    )
    return join_skew_aware(df, country_lookup, ["lon", "lat"])


def build_view_facts(
    viewings: DataFrame,
    connections: DataFrame,
    files: DataFrame,
    countries: DataFrame,
    columns: Sequence[str] = FACT_COLUMNS,
    dedupe_views: bool = True,
    dedupe_connections: bool = True,
) -> DataFrame:
    """Return one fact row per view that has a matching connection and file.

    ``columns`` may include any view, connection or file column, plus ``country`` and ``bitrate``. Unused columns are
    pruned explicitly to avoid reading and shuffling them, because Spark cannot prune through ``distinct``. Each
    deduplication adds cost and can be disabled for a table that is known to have no duplicates.
    """

    def get_requested_columns(df: DataFrame) -> list[str]:
        return [
            name
            for name in df.columns
            if name in columns and name not in (*VIEW_KEY, "file_id")
        ]

    if "country" in columns:
        connections = with_country(connections, countries)
    views = viewings.select(*VIEW_KEY, "file_id", *get_requested_columns(viewings))
    connections = connections.select(
        *CONNECTION_KEY, *get_requested_columns(connections)
    )
    if dedupe_connections:
        connections = connections.distinct()
    elif dedupe_views:
        views = views.distinct()
    joined = join_skew_aware(views, connections, CONNECTION_KEY, "inner")
    if dedupe_views and dedupe_connections:
        # The join has already co-located duplicate views. They are only reshuffled if a hot connection key was split.
        joined = joined.distinct()
    files = files.withColumn("bitrate", bitrate())
    return joined.join(
        files.select("file_id", *get_requested_columns(files)), "file_id"
    ).select(*columns)


def join_bucketed_views(
    views: DataFrame, hot_views: DataFrame | None, connections: DataFrame
) -> DataFrame:
    """Join identically bucketed views and connections. Only views with hot connection keys may be shuffled."""
    joined = views.join(connections, CONNECTION_KEY)
    if hot_views is None:
        return joined
    hot_connections = materialize(narrowed_to(connections, hot_views, CONNECTION_KEY))
    return joined.unionByName(hot_views.join(hot_connections, CONNECTION_KEY))


def enrich_views(
    views: DataFrame, files: DataFrame, countries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build the same facts as ``build_view_facts`` from views already joined to their connections."""
    enriched = with_country(views, countries) if "country" in columns else views
    return enriched.join(files.withColumn("bitrate", bitrate()), "file_id").select(
        *columns
    )


def filter_known_films(df: DataFrame, films: DataFrame) -> DataFrame:
    """Return the rows whose ``film_id`` exists in ``films``."""
    return df.join(films.select("film_id"), "film_id", "left_semi")


def filter_known_subscribers(df: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return the rows whose ``user_id`` exists in ``subscribers``."""
    return df.join(subscribers.select("user_id"), "user_id", "left_semi")


def filter_known_servers(df: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the rows whose ``server_id`` exists in ``servers``."""
    return df.join(servers.select("server_id"), "server_id", "left_semi")
