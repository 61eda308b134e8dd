"""Country-to-server distances and site selection for new servers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.functions.geo import distance_km, point, rounded_distance_km
from reelworks.operators.relational import union_all
from reelworks.sources.scratch import materialize

# The number of countries does not grow with the service. Exceeding this limit indicates a data error.
MAX_COUNTRIES = 10_000


def collect_countries(countries: DataFrame) -> Column:
    """Collect a table with one row per country into an array-valued scalar subquery, enforcing ``MAX_COUNTRIES``."""
    country_array = F.collect_list(F.struct(*countries.columns))
    checked_array = F.when(F.count("*") <= MAX_COUNTRIES, country_array).otherwise(
        F.raise_error(f"over {MAX_COUNTRIES} countries")
    )
    return countries.limit(MAX_COUNTRIES + 1).agg(checked_array).scalar()


def rank_sites_by_distance(countries: DataFrame, servers: DataFrame) -> DataFrame:
    """Return each country with ``sites``, an array of ``(km, site)`` for countries hosting a server, nearest first."""

    def distance_to(host: Column) -> Column:
        return F.struct(
            F.round(distance_km(point(), host), 6).alias("km"),
            host["country"].alias("site"),
        )

    sites = F.sort_array(F.transform("hosts", distance_to))
    return countries.withColumn("hosts", _collect_host_countries(servers)).select(
        "country", sites.alias("sites")
    )


def find_nearest_servers(countries: DataFrame, servers: DataFrame) -> DataFrame:
    """Return each country's nearest servers, including ties, with ``km``. ``is_first`` marks the lowest server id."""
    nearest_sites = F.inline_outer(
        F.expr("filter(sites, site -> site.km = sites[0].km)")
    )
    is_first = F.col("server_id") == F.min("server_id").over(
        Window.partitionBy("country")
    )
    return (
        rank_sites_by_distance(countries, servers)
        .select("country", nearest_sites)
        .join(servers.select(F.col("country").alias("site"), "server_id"), "site")
        .select("country", "server_id", "km", is_first.alias("is_first"))
    )


def select_new_server_sites(
    countries: DataFrame, servers: DataFrame, facts: DataFrame, n_sites: int
) -> DataFrame:
    """Greedily select the countries where a new server would most reduce the total demand-weighted distance.

    Return one row per selected site: ``round_no``, ``country``, ``demand`` and the resulting total, ``cost_after``.
    """
    coverage = materialize(_compute_coverage(countries, servers, facts))
    selected_sites = []
    for round_no in range(1, n_sites + 1):
        candidate_costs = materialize(_with_candidate_site_cost(coverage))
        best_site = (
            candidate_costs.filter("NOT is_site")
            .orderBy("cost_after", "country")
            .limit(1)
        )
        selected_sites.append(
            best_site.select(
                F.lit(round_no).alias("round_no"), "country", "demand", "cost_after"
            )
        )
        coverage = _with_new_site(candidate_costs, best_site)
    return union_all(selected_sites)


def _compute_coverage(
    countries: DataFrame, servers: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return each country's ``demand``, ``is_site`` flag and distance to the nearest site (``km``)."""
    demand = facts.groupBy("country").agg(F.sum("bitrate").alias("demand"))
    is_site = F.array_contains("hosts.country", F.col("country"))
    km = F.array_min(
        F.transform("hosts", lambda host: rounded_distance_km(point(), host))
    )
    return (
        countries.join(demand, "country", "left")
        .fillna(0, "demand")
        .withColumn("hosts", _collect_host_countries(servers))
        .select(
            "country", "lon", "lat", "demand", is_site.alias("is_site"), km.alias("km")
        )
    )


def _with_candidate_site_cost(coverage: DataFrame) -> DataFrame:
    """Add ``cost_after``, the total cost across all countries if this country became a site."""

    def add_cost(acc: Column, country: Column) -> Column:
        return acc + country["demand"] * F.least(
            country["km"], rounded_distance_km(point(), country)
        )

    cost_after = F.aggregate("others", F.lit(0).cast("bigint"), add_cost)
    return (
        coverage.withColumn("others", collect_countries(coverage))
        .withColumn("cost_after", cost_after)
        .drop("others")
    )


def _with_new_site(coverage: DataFrame, new_site: DataFrame) -> DataFrame:
    """Update the coverage to include ``new_site``, which may be empty."""
    km = F.array_min(
        F.transform("added", lambda site: rounded_distance_km(point(), site))
    )
    is_site = F.col("is_site") | F.array_contains("added.country", F.col("country"))
    updates = {"km": F.least("km", km), "is_site": is_site}
    return (
        coverage.withColumn("added", collect_countries(new_site))
        .withColumns(updates)
        .drop("added")
    )


def _collect_host_countries(servers: DataFrame) -> Column:
    return collect_countries(servers.select("country", "lon", "lat").distinct())
