"""Column expressions: polygon geometry, extent predicates, WKB and time helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_midnight(date: Column | str) -> Column:
    """The instant 00:00 UTC of a date column, whatever the session time zone."""
    d = F.col(date) if isinstance(date, str) else date
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp column, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / F.lit(86400)).cast("int"))
