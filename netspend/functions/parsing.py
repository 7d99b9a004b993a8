"""Parsing the text columns of billing and flow data into typed values.

All expressions are built-in Spark functions, so they run inside whole-stage
code generation and never raise on dirty input under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Money is summed as an exact decimal and cast back, so totals do not depend
# on the order in which partial sums meet. What this type cannot hold (values
# from 1e18, digits after the tenth decimal) is summed beside it as a double.
MONEY_SUM_TYPE = "decimal(28,10)"

SECONDS_PER_DAY = 86400

# What counts as a number or a usage start; casts alone accept more, such as "1.5d", "NaN" or "+02" offsets.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
USAGE_START = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9:]{8}|T[0-9:]{8}Z?)$"


def parse_number(col: Column | str) -> Column:
    """Text to double; text that is not a number gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(NUMBER), c).try_cast("double")


def sum_parts(col: Column | str, over: WindowSpec | None = None) -> tuple[Column, Column]:
    """NULL-ignoring sum of a double column in two parts: the exact decimal
    sum, and the sum of what decimals cannot hold. Only the second is NULL
    exactly when no value is there; :func:`joined_sum` adds them."""
    c = F.col(col) if isinstance(col, str) else col
    exact = c.try_cast(MONEY_SUM_TYPE)
    parts = F.sum(exact), F.sum(c - F.coalesce(exact.cast("double"), F.lit(0.0)))
    return parts if over is None else (parts[0].over(over), parts[1].over(over))


def joined_sum(exact: Column, rest: Column) -> Column:
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + rest


def exact_sum(col: Column | str, over: WindowSpec | None = None) -> Column:
    """NULL-ignoring sum of a double column that drops and rounds no value; it
    is exact for values with up to 18 digits before and ten after the point."""
    return joined_sum(*sum_parts(col, over))


def usage_start(col: Column | str) -> Column:
    """Usage start as an instant, reading ``yyyy-MM-dd HH:mm:ss`` and ISO 8601
    (``T``, optional ``Z``) as UTC whatever the session time zone; anything
    else gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.when(c.rlike(USAGE_START), c)
    return F.coalesce(
        F.try_to_timestamp(F.concat(c, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def usage_date(col: Column | str) -> Column:
    """UTC date of a usage start (see :func:`usage_start`); NULL when unreadable."""
    return utc_date(usage_start(col))


def epoch_date(col: Column | str) -> Column:
    """UTC date of epoch seconds, independent of the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    days = ((c - F.pmod(c, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def epoch_hour(col: Column | str) -> Column:
    """UTC hour (0 to 23) of epoch seconds."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.pmod(c, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def hour_start(date_col: Column | str, hour_col: Column | str) -> Column:
    """The instant a UTC date plus an hour offset names, as a timestamp."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    h = F.col(hour_col) if isinstance(hour_col, str) else hour_col
    return F.timestamp_seconds(F.unix_date(d).cast("long") * SECONDS_PER_DAY + h.cast("long") * 3600)


def day_start(date_col: Column | str) -> Column:
    """Midnight UTC starting a date, as a timestamp."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.timestamp_seconds(F.unix_date(d).cast("long") * SECONDS_PER_DAY)


def utc_date(ts_col: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return epoch_date(F.unix_seconds(t))
