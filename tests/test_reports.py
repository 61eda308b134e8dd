"""Check that every report matches its reference SQL query and has a distributable query plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelworks.plans import (
    audience,
    audience_sql,
    audit,
    audit_sql,
    billing,
    billing_sql,
    catalogue,
    catalogue_sql,
    charts,
    charts_sql,
    delivery,
    delivery_sql,
    loading,
    loading_sql,
    playback,
    playback_sql,
    ratings,
    ratings_sql,
    recommendations,
    recommendations_sql,
)
from tests.compare import assert_distributable, assert_matches_sql

REPORTS = {
    audience.activity_extremes: audience_sql.ACTIVITY_EXTREMES,
    audience.audience_cube: audience_sql.AUDIENCE_CUBE,
    audience.film_retention: audience_sql.FILM_RETENTION,
    audience.locate_connections: audience_sql.LOCATE_CONNECTIONS,
    audience.retention_extremes: audience_sql.RETENTION_EXTREMES,
    audience.shared_account_views: audience_sql.SHARED_ACCOUNT_VIEWS,
    audience.similar_films: audience_sql.SIMILAR_FILMS,
    audience.view_facts: audience_sql.VIEW_FACTS,
    audit.check_dates: audit_sql.CHECK_DATES,
    audit.check_folded_records: audit_sql.CHECK_FOLDED_RECORDS,
    audit.check_foreign_keys: audit_sql.CHECK_FOREIGN_KEYS,
    audit.check_lookup_keys: audit_sql.CHECK_LOOKUP_KEYS,
    audit.check_lookup_links: audit_sql.CHECK_LOOKUP_LINKS,
    audit.check_primary_keys: audit_sql.CHECK_PRIMARY_KEYS,
    audit.check_ranges: audit_sql.CHECK_RANGES,
    audit.check_required: audit_sql.CHECK_REQUIRED,
    billing.audit_deliveries: billing_sql.AUDIT_DELIVERIES,
    billing.current_plan: billing_sql.CURRENT_PLAN,
    billing.monthly_revenue: billing_sql.MONTHLY_REVENUE,
    billing.renewals_at_risk: billing_sql.RENEWALS_AT_RISK,
    billing.subscription_spells: billing_sql.SUBSCRIPTION_PERIODS,
    billing.views_by_plan_in_force: billing_sql.VIEWS_BY_ACTIVE_PLAN,
    catalogue.reset_previews: catalogue_sql.RESET_PREVIEWS,
    charts.chart_container: charts_sql.CHART_CONTAINER,
    charts.chart_country: charts_sql.CHART_COUNTRY,
    charts.chart_origin: charts_sql.CHART_ORIGIN,
    charts.chart_plan: charts_sql.CHART_PLAN,
    charts.chart_rating: charts_sql.CHART_RATING,
    delivery.approx_heavy_files: delivery_sql.HEAVY_FILES,
    delivery.chart_moves: delivery_sql.CHART_MOVES,
    delivery.cold_cache_entries: delivery_sql.COLD_CACHE_ENTRIES,
    delivery.demand_moves: delivery_sql.DEMAND_MOVES,
    delivery.home_country: delivery_sql.HOME_COUNTRY,
    delivery.hot_files: delivery_sql.HOT_FILES,
    delivery.nearest_servers: delivery_sql.NEAREST_SERVERS,
    delivery.server_hourly_load: delivery_sql.SERVER_HOURLY_LOAD,
    delivery.server_peak_bandwidth: delivery_sql.SERVER_PEAK_BANDWIDTH,
    delivery.server_roles: delivery_sql.SERVER_ROLES,
    loading.typed_reviews: loading_sql.TYPED_REVIEWS,
    playback.connection_conflicts: playback_sql.CONNECTION_CONFLICTS,
    playback.eligible_files: playback_sql.ELIGIBLE_FILES,
    playback.file_bitrates: playback_sql.FILE_BITRATES,
    playback.reserve_bandwidth: playback_sql.RESERVE_BANDWIDTH,
    playback.route_to_idle_servers: playback_sql.ROUTE_TO_IDLE_SERVERS,
    playback.score_servers: playback_sql.SCORE_SERVERS,
    playback.unserved_demand: playback_sql.UNSERVED_DEMAND,
    ratings.review_weights: ratings_sql.REVIEW_WEIGHTS,
    recommendations.recommendation_backtest: recommendations_sql.RECOMMENDATION_BACKTEST,
    recommendations.score_requested_films: recommendations_sql.SCORE_REQUESTED_FILMS,
    recommendations.user_tastes: recommendations_sql.USER_TASTES,
}


@pytest.fixture(scope="module")
def comparisons(spark, data, request, checked_writes):
    """Compare the selected reports with their SQL concurrently. Running them serially would leave most cores idle."""

    def run_and_compare(report):
        result_df = report(spark, data)
        assert_matches_sql(result_df, data, REPORTS[report])
        return result_df

    selected_reports = [
        item.callspec.params["report"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            report: pool.submit(run_and_compare, report) for report in selected_reports
        }


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_matches_sql_and_is_distributable(comparisons, report):
    assert_distributable(comparisons[report].result())
