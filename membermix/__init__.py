"""Member-mix analytics for a retail chain, built on Spark.

The *mix* is the share of sales from orders placed with a member card.
"""

from membermix.config import DEFAULT_RULES, ChainRules
from membermix.dates import DayRange

__all__ = ["DEFAULT_RULES", "ChainRules", "DayRange"]
