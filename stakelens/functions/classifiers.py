"""Label rules. Each tests unrounded values and takes the first matching branch.

The label strings are output data and must stay exactly as written here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakelens.functions.numeric import GWEI_PER_ETH, WEI_PER_ETH, col_, wei_lit

# Special recipients: the staking deposit contract and the burn address.
BEACON_DEPOSIT_CONTRACT = bytes.fromhex("00000000219ab540356cbb839cbe05303d7705fa")
BURN_ADDRESS = bytes(20)

# APR rating labels (percent thresholds 5 and 3, both exclusive).
APR_EXCELLENT = "Excellent (Above 5% APR)"
APR_GOOD = "Good (3-5% APR)"
APR_BELOW = "Below Average (Under 3%)"
APR_RATINGS = (APR_EXCELLENT, APR_GOOD, APR_BELOW)

# Exit status labels: largest single withdrawal of at least 30 ETH means exited.
EXITED = "EXITED"
ACTIVE = "ACTIVE"
EXIT_THRESHOLD_GWEI = 30 * GWEI_PER_ETH

# Lifecycle classes: full exit from 32.5 ETH, partial exit from 16 ETH.
FULLY_EXITED = "Fully Exited (32+ ETH)"
PARTIAL_EXIT = "Partial Exit (16-32 ETH)"
ACTIVE_EARNING = "Active (Earning Rewards)"
OTHER_STATUS = "Other Status"
FULL_EXIT_GWEI = 32_500_000_000
PARTIAL_EXIT_GWEI = 16 * GWEI_PER_ETH

# A reward is a withdrawal strictly below 1 ETH.
REWARD_LIMIT_GWEI = GWEI_PER_ETH

# Transfer size bands, upper bounds exclusive, in ETH; the dash is U+2013.
SIZE_BANDS = (
    (100, "50 – 100 ETH"),
    (500, "100 – 500 ETH"),
    (1_000, "500 – 1,000 ETH"),
    (5_000, "1,000 – 5,000 ETH"),
    (10_000, "5,000 – 10,000 ETH"),
)
TOP_SIZE_BAND = "> 10,000 ETH"

# Counterparty types.
BEACON_LABEL = "Beacon Deposit Contract"
BURN_LABEL = "Burn Address"
REGULAR_LABEL = "Regular Address"

# Defaults for unlabelled deposits.
DIRECT_DEPOSIT = "Direct Deposit"
UNKNOWN_CATEGORY = "Unknown"

# Trend labels for month-over-month comparison.
TREND_FIRST = "🆕 First Month"
TREND_UP = "📈 Increasing"
TREND_DOWN = "📉 Decreasing"
TREND_FLAT = "➡️ Stable"


def apr_rating(apr: Column | str) -> Column:
    apr = col_(apr)
    return F.when(apr > 5, APR_EXCELLENT).when(apr > 3, APR_GOOD).otherwise(APR_BELOW)


def exit_status(peak_gwei: Column | str) -> Column:
    return F.when(col_(peak_gwei) >= EXIT_THRESHOLD_GWEI, EXITED).otherwise(ACTIVE)


def lifecycle_status(peak_gwei: Column | str, rewards_gwei: Column | str) -> Column:
    peak, rewards = col_(peak_gwei), col_(rewards_gwei)
    return (
        F.when(peak >= FULL_EXIT_GWEI, FULLY_EXITED)
        .when(peak >= PARTIAL_EXIT_GWEI, PARTIAL_EXIT)
        .when((rewards > 0) & (peak < PARTIAL_EXIT_GWEI), ACTIVE_EARNING)
        .otherwise(OTHER_STATUS)
    )


def size_band(value_wei: Column | str) -> Column:
    """Band of an exact wei value; compared as decimals, never as doubles."""
    v = col_(value_wei)
    expr = None
    for limit_eth, label in SIZE_BANDS:
        bound = wei_lit(limit_eth * WEI_PER_ETH)
        expr = F.when(v < bound, label) if expr is None else expr.when(v < bound, label)
    return expr.otherwise(TOP_SIZE_BAND)


def counterparty_type(address: Column | str) -> Column:
    a = col_(address)
    return (
        F.when(a == F.lit(BEACON_DEPOSIT_CONTRACT), BEACON_LABEL)
        .when(a == F.lit(BURN_ADDRESS), BURN_LABEL)
        .otherwise(REGULAR_LABEL)
    )


def trend(current: Column | str, previous: Column | str) -> Column:
    cur, prev = col_(current), col_(previous)
    return (
        F.when(cur.isNull() | prev.isNull(), TREND_FIRST)
        .when(cur > prev, TREND_UP)
        .when(cur < prev, TREND_DOWN)
        .otherwise(TREND_FLAT)
    )


def entity_or_direct(entity: Column | str = "entity") -> Column:
    return F.coalesce(col_(entity), F.lit(DIRECT_DEPOSIT))


def category_or_unknown(category: Column | str = "entity_category") -> Column:
    return F.coalesce(col_(category), F.lit(UNKNOWN_CATEGORY))
