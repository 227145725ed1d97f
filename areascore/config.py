"""User configuration: study area, build settings and buyer preferences."""

from collections.abc import Mapping
from dataclasses import astuple, dataclass
from datetime import date
from typing import Any

from areascore.functions.dates import Period, years_before

PILLARS = ("affordability", "commute", "lifestyle", "growth")
DEFAULT_BUDGET = 1_200_000


@dataclass(frozen=True)
class Box:
    """An inclusive bounding box in degrees of latitude and longitude."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def __post_init__(self) -> None:
        if self.lat_min > self.lat_max or self.lon_min > self.lon_max:
            raise ValueError(f"a box's minimum must not exceed its maximum: {self}")


@dataclass(frozen=True)
class Anchor:
    """A commute destination."""

    name: str
    lat: float
    lon: float


STUDY_AREA = Box(lat_min=-34.20, lat_max=-33.40, lon_min=150.50, lon_max=151.45)
METRO_REGION = "1GMET"
CITY_CENTRE = Anchor("centre", lat=-33.8731, lon=151.2069)
WESTERN_CENTRE = Anchor("west", lat=-33.8150, lon=151.0011)
BUSINESS_CENTRES = (CITY_CENTRE, WESTERN_CENTRE)


@dataclass(frozen=True)
class Settings:
    """Build settings. Changing any of them requires rebuilding the fact table.

    Attributes:
        as_of: Reference date of the build. It is explicit so that runs are reproducible.
        state: Code of the state to analyse.
        box: A suburb is in scope if the midpoint of its shape lies in this bounding box.
        nature: Property type code that identifies residential sales.
        min_price: Sales at or below this price are treated as nominal transfers.
        date_format: Spark pattern for contract dates; None means strict YYYY-MM-DD.
        history_years: Years of sales to retain. The oldest is the baseline for price growth.
        growth_years: Years over which the change between the two windows is compounded.
        min_window_sales: Minimum sales required in each window to report growth.
        crime_months: Trailing months of offences included in the crime rate.
        crime_min_pop: Minimum population for a crime rate; smaller suburbs are too noisy.
        anchor: Commute destination.
        minutes_per_km: Door-to-door travel time per straight-line kilometre.
        budget: The price against which affordability is measured.
        clip: Lower and upper quantiles at which each pillar is clipped before scaling.
    """

    as_of: date = date(2026, 5, 17)
    state: str = "1"
    box: Box = STUDY_AREA
    nature: str = "R"
    min_price: float = 1000
    date_format: str | None = None
    history_years: int = 5
    growth_years: float = 5
    min_window_sales: int = 3
    crime_months: int = 12
    crime_min_pop: int = 500
    anchor: Anchor = CITY_CENTRE
    minutes_per_km: float = 1.5
    budget: int = DEFAULT_BUDGET
    clip: tuple[float, float] = (0.01, 0.99)

    def __post_init__(self) -> None:
        if min(self.history_years, self.crime_months) < 1 or self.growth_years <= 0:
            raise ValueError(
                "history_years, growth_years and crime_months must be positive"
            )
        if not 0 <= self.clip[0] <= self.clip[1] <= 1:
            raise ValueError(f"clip must be two ascending fractions, not {self.clip}")

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> "Settings":
        """Deserialise settings from a build's stored JSON record."""
        parsed_fields = {
            "as_of": date.fromisoformat(record["as_of"]),
            "box": Box(**record["box"]),
            "anchor": Anchor(**record["anchor"]),
            "clip": tuple(record["clip"]),
        }
        return cls(**{**record, **parsed_fields})

    @property
    def history(self) -> Period:
        """The sales retention period. Like the current window, it includes future dates."""
        return Period(years_before(self.as_of, self.history_years))

    @property
    def current_window(self) -> Period:
        """The trailing year, used to compute current suburb prices."""
        return Period(years_before(self.as_of, 1))

    @property
    def base_window(self) -> Period:
        """The oldest year of the history, used as the baseline for growth."""
        return Period(
            self.history.start, years_before(self.as_of, self.history_years - 1)
        )

    @property
    def price_windows(self) -> tuple[Period, Period]:
        return self.current_window, self.base_window


@dataclass(frozen=True)
class Weights:
    """Relative pillar weights. They need not sum to 1."""

    affordability: float = 0.35
    commute: float = 0.20
    lifestyle: float = 0.25
    growth: float = 0.20

    def __post_init__(self) -> None:
        if not all(weight >= 0 for weight in astuple(self)):
            raise ValueError(f"weights must be zero or more: {self}")

    @property
    def total(self) -> float:
        return self.affordability + self.commute + self.lifestyle + self.growth

    @property
    def divisor(self) -> float:
        """The total, kept positive so that all-zero weights score 0 instead of dividing by zero."""
        return max(self.total, 1e-6)


LIFESTYLE_FIRST_WEIGHTS = Weights(
    affordability=0.20, commute=0.20, lifestyle=0.50, growth=0.20
)


@dataclass(frozen=True)
class Buyer:
    """Buyer preferences for querying the fact table. Changes do not require a rebuild.

    Attributes:
        weights: Pillar weights for the composite score.
        budget: The highest median price that the buyer can afford.
        under_budget_only: Whether to exclude suburbs over budget.
        min_pop: Suburbs with a smaller or unknown population are excluded.
    """

    weights: Weights = Weights()
    budget: int = DEFAULT_BUDGET
    under_budget_only: bool = True
    min_pop: int = 500


DEFAULT_SETTINGS = Settings()
DEFAULT_BUYER = Buyer()
