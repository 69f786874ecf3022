"""Column expressions for UTC dates and weeks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from radiolake.functions import ColumnOrName

_SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return F.date_sub(to_utc_date(timestamp), F.weekday(to_utc_date(timestamp)))
