"""Numeric and temporal column helpers shared by all reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

GWEI_PER_ETH = 10**9
WEI_PER_ETH = 10**18
WEI_PER_GWEI = 10**9

# Days per year used by every annualized figure.
DAYS_PER_YEAR = 365.25


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero.

    Scales to a whole number first and rounds that, so that a double such as 1.005
    (stored just below) rounds by its binary value, the same way other engines do.
    """
    c = col_(c)
    if places == 0:
        return F.round(c, 0)
    scale = float(10**places)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` in double, NULL when the divisor is NULL or zero."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def wei_lit(n: int) -> Column:
    """An exact ``decimal(38,0)`` literal, for integers beyond 64 bits."""
    return F.lit(Decimal(n)).cast("decimal(38,0)")


def gwei_to_eth(c: Column | str) -> Column:
    return col_(c).cast("double") / F.lit(float(GWEI_PER_ETH))


def eth_sum(c: Column | str) -> Column:
    """Sum of ETH amounts, added as whole gwei so that the order of rows never shows in it.

    An amount beyond 64 bits of gwei (over 9.2e9 ETH) is an error, not a gap in the sum.
    """
    return gwei_to_eth(F.sum(F.round(col_(c) * F.lit(float(GWEI_PER_ETH)), 0).cast("long")))


def eth_avg(c: Column | str) -> Column:
    """Mean of the non-NULL ETH amounts, from their exact sum."""
    return F.try_divide(eth_sum(c), F.count(c).cast("double"))


def wei_to_eth(c: Column | str) -> Column:
    """Exact wei (decimal) to ETH as a double: one conversion, then one division."""
    return col_(c).cast("double") / F.lit(float(WEI_PER_ETH))


def wei_to_gwei(c: Column | str) -> Column:
    return col_(c).cast("double") / F.lit(float(WEI_PER_GWEI))


def gas_fee_wei(gas_used: Column | str = "gas_used", gas_price: Column | str = "gas_price") -> Column:
    """Exact gas fee in wei: ``gas_used * gas_price`` as ``decimal(38,0)``."""
    return (col_(gas_used).cast("decimal(20,0)") * col_(gas_price)).cast("decimal(38,0)")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour days from ``start`` to ``end`` (negative when ``end`` is earlier).

    23:00 to 01:00 the next day is 0 days: elapsed time counts, not calendar dates.
    """
    return F.timestamp_diff("DAY", col_(start), col_(end))


def day_start(c: Column | str = "block_time") -> Column:
    return F.date_trunc("day", col_(c))


def month_start(c: Column | str = "block_time") -> Column:
    return F.date_trunc("month", col_(c))


def quarter_start(c: Column | str = "block_time") -> Column:
    return F.date_trunc("quarter", col_(c))


def as_of_instant(as_of: dt.date | str | None) -> dt.datetime:
    """A report date taken at 00:00 UTC."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)


def ts_lit(instant: dt.datetime) -> Column:
    """A timestamp literal; compared with raw columns it reaches the Parquet scan."""
    return F.lit(instant).cast("timestamp")


# Default report date: the end of the ledger's time span.
DEFAULT_AS_OF = dt.date(2026, 7, 1)
