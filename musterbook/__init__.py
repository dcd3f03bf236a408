"""Daily workforce coverage on Spark: people requested, rostered and present per day, facility and contract type."""

from musterbook.settings import Period, Run
from musterbook.sources.tables import Tables

__all__ = ["Period", "Run", "Tables"]
