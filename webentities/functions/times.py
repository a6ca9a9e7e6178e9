"""UTC date functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

_DAY_SECONDS = 24 * 60 * 60


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")
