"""Business rules that define which orders count as sales and which business day they fall on."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta


@dataclass(frozen=True)
class ChainRules:
    """Sales reporting rules for a retail chain.

    Attributes:
        utc_offset_hours: the stores' fixed offset from UTC; there is no daylight saving.
        sale_status: the order status that marks a completed sale.
        excluded_stores: store codes excluded from all sales metrics.
        first_day: the business day on which a full sync starts.
    """

    utc_offset_hours: int = 8
    sale_status: str = "20"
    excluded_stores: tuple[str, ...] = ("TWI000",)
    first_day: date = date(2026, 1, 1)

    def day_start(self, day: date) -> datetime:
        """Return the start of a business day as a naive UTC datetime."""
        return datetime.combine(day, time.min) - timedelta(hours=self.utc_offset_hours)

    def today(self) -> date:
        """Return the current business day, independent of the system time zone."""
        return (utc_now() + timedelta(hours=self.utc_offset_hours)).date()


DEFAULT_RULES = ChainRules()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
