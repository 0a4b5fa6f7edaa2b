"""Time parsing and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hourly feed time text: local wall-clock minute, e.g. 2024-01-01T13:00.
FEED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"


def try_ntz(text: Column) -> Column:
    """Text to a zone-less timestamp, NULL when it does not name a real date-time."""
    return text.try_cast("timestamp_ntz")


def feed_time_ok(text: Column) -> Column:
    """True when text is YYYY-MM-DDTHH:MM naming a real date-time."""
    return text.isNotNull() & text.rlike(FEED_TIME_PATTERN) & try_ntz(text).isNotNull()


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def is_weekend(d: Column) -> Column:
    """1 on Saturday and Sunday, else 0 (weekday(): Monday is 0)."""
    return F.when(F.weekday(d) >= 5, 1).otherwise(0).cast("int")
