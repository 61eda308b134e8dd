"""Forecast each server's daily load a week ahead from its smoothed weekly load and network-wide weekday seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.calendar import day_of
from reelworks.operators.balancing import get_delivered_views
from reelworks.sources.scratch import materialize

# Exponential decay with a half-life of four weeks.
WEEKLY_DECAY = 0.5 ** (1 / 4)


def compute_daily_load(
    viewings: DataFrame, files: DataFrame, servers: DataFrame
) -> DataFrame:
    """Sum view bitrates as ``actual`` for each server and ``load_date`` with views."""
    by_day = get_delivered_views(viewings, files, servers).groupBy(
        "server_id", day_of("view_ts").alias("load_date")
    )
    return by_day.agg(F.sum("bitrate").alias("actual"))


def forecast_week(
    daily_load: DataFrame, servers: DataFrame, start_date: date
) -> DataFrame:
    """Return each server's daily ``actual`` load for the week from ``start_date``, with a ``forecast`` from prior days."""
    daily_load = materialize(daily_load)
    age_weeks = F.floor((F.datediff(F.lit(start_date), "load_date") - 1) / 7)
    history = daily_load.filter(F.col("load_date") < start_date).withColumn(
        "age", age_weeks
    )

    # Weeks without views count as zero load, starting from the first week with a view on any server.
    total_weight = history.agg(
        (1 - F.pow(WEEKLY_DECAY, F.max("age") + 1)) / (1 - WEEKLY_DECAY)
    ).scalar()
    levels = history.groupBy("server_id").agg(
        F.sum(F.col("actual") * F.pow(WEEKLY_DECAY, "age")).alias("level")
    )
    weekday_totals = history.groupBy(F.dayofweek("load_date").alias("weekday")).agg(
        F.sum("actual").alias("on_weekday")
    )
    weekday_share = F.try_divide("on_weekday", history.agg(F.sum("actual")).scalar())

    forecast_dates = F.sequence(F.lit(start_date), F.date_add(F.lit(start_date), 6))
    return (
        servers.select("server_id", F.explode(forecast_dates).alias("load_date"))
        .withColumn("weekday", F.dayofweek("load_date"))
        .join(daily_load, ["server_id", "load_date"], "left")
        .join(levels, "server_id", "left")
        .join(weekday_totals, "weekday", "left")
        .select(
            "server_id",
            "load_date",
            "actual",
            (F.col("level") / total_weight * weekday_share).alias("forecast"),
        )
        .fillna(0)
    )
