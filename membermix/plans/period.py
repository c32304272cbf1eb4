"""The default reporting period for plans: the first half of 2026."""

from datetime import date

FIRST_DAY = date(2026, 1, 1)
FIRST_QUARTER_END = date(2026, 3, 31)
LAST_DAY = date(2026, 6, 30)

# Models are trained on data before this date and score data from this date onward.
HOLDOUT_START = date(2026, 6, 1)

DateLike = date | str
