"""Constants that define the service's business rules."""

from datetime import date
from decimal import Decimal

# Default run date, which jobs treat as the current date.
RUN_DATE = date(2024, 3, 30)

# Ratings: reviews contribute up to nine points and awards add at most one more.
REVIEW_WEIGHT = 0.9
MAX_AWARD_BONUS = 1
AWARD_BONUS = {
    "Oscar": Decimal("0.20"),
    "Cannes Film Festival Awards": Decimal("0.19"),
    "Venice Film Festival Awards": Decimal("0.19"),
    "Golden Globe Awards": Decimal("0.18"),
    "BAFTA": Decimal("0.16"),
}

# Recommendations: number of favourites of each kind per user, and the points a film scores for matching them.
FAVOURITES_PER_KIND = {"genre": 3, "actor": 5, "director": 3}
GENRE_POINTS = (100, 85, 70)
ACTOR_POINTS = 25
DIRECTOR_POINTS = 35
POINTS_PER_STAR = 50
RECOMMENDATIONS_PER_USER = 5

# Reports: top-N limits, the window in months on either side of the run date, and the retention value of a full view.
CHART_LENGTH = 10
RETENTION_LIST_LENGTH = 20
SEASON_MONTHS = 3
FULL_RETENTION = 95

# Delivery: resolutions in ascending order, and the bandwidth used per view (0 if not listed).
RESOLUTIONS = ("SD", "720p", "1080p", "4k")
BITRATES = {"720p": 3, "1080p": 5, "4k": 15}
EARTH_RADIUS_KM = 6370.986

# Rebalancing and caching: number of busy servers to offload, files moved per server, and days until a copy is cold.
SOURCE_SERVERS = 5
HOT_FILES_PER_SERVER = 3
COLD_AFTER_DAYS = 90

# Billing: plan prices and entitlements, days covered by a payment, and the payment gap that counts as a lapse.
PLAN_PRICES = {
    "wisp": Decimal("5.00"),
    "glow": Decimal("10.00"),
    "halo": Decimal("12.50"),
    "flare": Decimal("15.00"),
    "nova": Decimal("20.00"),
}
PLAN_RESOLUTIONS = {
    "wisp": "SD",
    "glow": "720p",
    "halo": "1080p",
    "flare": "4k",
    "nova": "4k",
}
PREVIEW_PLANS = ("flare", "nova")
EXCLUSIVE_PLANS = ("nova",)
PAID_DAYS = 30
LAPSE_DAYS = 45

# Data retention: subscribers with no activity on or after this date are erased.
DORMANT_BEFORE = date(2023, 10, 1)

# Maximum text lengths, in code points.
MAX_TEXT_LENGTH = 50
MAX_DESCRIPTION_LENGTH = 3000


def max_length(column: str) -> int:
    """Return the maximum allowed length of the given text column, in code points."""
    return MAX_DESCRIPTION_LENGTH if column == "description" else MAX_TEXT_LENGTH
