"""Analysis settings, including the observation window and minimum group sizes for reporting."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class DateRange:
    """A date range, inclusive of both endpoints."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )


@dataclass(frozen=True)
class Support:
    """Minimum group size for reliable rates: the lesser of ``rows`` and ``percent`` of a table."""

    rows: int
    percent: int

    def threshold(self, total_rows: int) -> int:
        """Return the minimum group size for a table with ``total_rows`` rows."""
        return min(self.rows, (total_rows * self.percent + 99) // 100)


@dataclass(frozen=True)
class Settings:
    """Configurable analysis parameters, as opposed to fixed properties of the registry.

    Attributes:
        window: Observation window. Staging sets dates outside it to null.
        calendar: Range covered by the date dimension.
        group_support: Minimum size of a condition or any other comparison group.
        country_support: Minimum size for a country to count as a major host of trials.
        top_conditions: Number of conditions shown in the report.
        top_countries: Number of countries shown in the report.
        model_cutoff: Models train on trials posted before this date and score the rest.
    """

    window: DateRange = DateRange(date(2010, 1, 1), date(2024, 12, 31))
    calendar: DateRange = DateRange(date(2010, 1, 1), date(2026, 12, 31))
    group_support: Support = Support(rows=1_000, percent=1)
    country_support: Support = Support(rows=10_500, percent=8)
    top_conditions: int = 5
    top_countries: int = 10
    model_cutoff: date = date(2020, 1, 1)


DEFAULTS = Settings()
