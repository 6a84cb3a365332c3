"""Default values for the business rules. Operators accept each one as a parameter."""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal
from typing import NamedTuple

# An audience cell is a segment and device pair; a log series is a cell within one ad unit.
CELL_KEYS = ("user_segment", "device_type")
SERIES_KEYS = ("ad_unit", *CELL_KEYS)
DEVICES = ("mobile", "desktop", "tablet", "tv")

# Traffic is invalid above either threshold: CTR (as a fraction) or impressions per hour.
MAX_CTR = Decimal("0.35")
MAX_VELOCITY = 400

# Ad units above this percentage of invalid rows are excluded from private deals.
MAX_UNIT_IVT_PCT = 4

# Minimum sell-through percentages for classifying a week as high or medium.
HIGH_SELL_THROUGH_PCT = 78
MEDIUM_SELL_THROUGH_PCT = 65

# Supply forecast: seasonal period, forecast horizon, festival uplift per forecast week,
# and the fraction of supply held back from commitments.
SEASON_WEEKS = 4
HORIZON_WEEKS = 6
FESTIVAL_UPLIFT = (1.00, 1.00, 1.22, 1.22, 1.08, 1.05)
SAFETY_BUFFER = Decimal("0.15")

# Pacing: allocate a sixth of a deal's volume to each week with at least four flight days.
PACING_WEEKS = 6
MIN_ACTIVE_DAYS = 4

# Festival campaign dates (inclusive) and the start of the following planning period.
CAMPAIGN_START = date(2024, 10, 14)
CAMPAIGN_END = date(2024, 11, 30)
PLANNING_START = date(2024, 12, 2)

# Booking status labels shown to the sales team.
OVERBOOKED = "OVERBOOKED ⚠"
SAFE = "SAFE ✓"

# Private deals are priced at this quantile of weekly prices and modelled at these fill rates.
FLOOR_QUANTILE = 0.75
BASE_FILL_RATE = 0.85
FILL_SCENARIOS = (
    ("Conservative (70% fill)", 0.70),
    ("Base (85% fill)", BASE_FILL_RATE),
    ("Optimistic (95% fill)", 0.95),
)

# Planning rules: ad unit fill rate multipliers, fill rate cap and weekend price multiplier.
MOBILE_FILL_FACTOR = Decimal("1.07")
VIDEO_FILL_FACTOR = Decimal("1.12")
LULL_FILL_FACTOR = Decimal("0.78")
MAX_FILL_RATE = Decimal("0.98")
WEEKEND_PRICE_FACTOR = Decimal("0.82")

# Price scatter plot: sample size, sampling seed and number of points on the trend line.
SAMPLE_ROWS = 400
SAMPLE_SEED = 42
TREND_LINE_POINTS = 100


class Smoothing(NamedTuple):
    """Holt-Winters smoothing parameters for level, trend and seasonality."""

    alpha: float
    beta: float
    gamma: float


# Used when smoothing parameters are fixed rather than estimated.
STANDARD_SMOOTHING = Smoothing(alpha=0.5, beta=0.25, gamma=0.25)


@dataclass(frozen=True)
class Campaign:
    """An inclusive campaign date range, covering the weeks that start within it."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.weeks < 1:
            raise ValueError(f"No week starts between {self.start} and {self.end}")

    @property
    def first_week(self) -> date:
        return self.start + timedelta(days=-self.start.weekday() % 7)

    @property
    def weeks(self) -> int:
        return (self.end - self.first_week).days // 7 + 1


FESTIVAL_CAMPAIGN = Campaign(CAMPAIGN_START, CAMPAIGN_END)
PLANNING_WEEKS = Campaign(
    PLANNING_START, PLANNING_START + timedelta(weeks=HORIZON_WEEKS, days=-1)
)


@dataclass(frozen=True)
class Assumptions:
    """Run parameters for the pre-sales jobs. ``smoothing`` is estimated when ``None``.

    If ``campaign`` is ``None``, plans cover the ``horizon_weeks`` after the log ends, and
    historical reports cover the festival campaign.
    """

    max_ctr: Decimal = MAX_CTR
    max_velocity: float = MAX_VELOCITY
    smoothing: Smoothing | None = None
    horizon_weeks: int = HORIZON_WEEKS
    uplift: tuple[float, ...] = FESTIVAL_UPLIFT
    buffer: Decimal = SAFETY_BUFFER
    floor_quantile: float = FLOOR_QUANTILE
    scenarios: tuple[tuple[str, float], ...] = FILL_SCENARIOS
    campaign: Campaign | None = None


STANDARD_ASSUMPTIONS = Assumptions()
