"""Column expressions for rounding and for price, bonus and bitrate lookups."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelworks.policy import BITRATES, PLAN_PRICES, RESOLUTIONS


def map_values(column: str, mapping: Mapping, default=None) -> Column:
    """Map a column's values through a small lookup table of constants."""
    (first_key, first_value), *other_items = mapping.items()
    key = F.col(column)
    result = F.when(key == first_key, first_value)
    for other_key, value in other_items:
        result = result.when(key == other_key, value)
    return result.otherwise(default)


def round_half_up(number: Column) -> Column:
    """Round to the nearest integer, with ties rounded towards positive infinity."""
    return F.floor(number + 0.5).cast("int")


def bitrate(resolution: str = "resolution") -> Column:
    """Return the bitrate of a single view at the given resolution."""
    return map_values(resolution, BITRATES, default=0)


def resolution_level(resolution: str) -> Column:
    """Return a resolution's rank from lowest to highest, or null if it is unknown."""
    return map_values(
        resolution, {name: level for level, name in enumerate(RESOLUTIONS)}
    )


def plan_price(plan_name: str = "plan_name") -> Column:
    """Return a plan's price, or null if it is not in ``PLAN_PRICES``."""
    return map_values(plan_name, PLAN_PRICES).cast("decimal(10,2)")
