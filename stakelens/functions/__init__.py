"""Column expressions: units, rounding, day spans, addresses and label rules."""

from stakelens.functions.addresses import address, address_hex
from stakelens.functions.classifiers import (
    apr_rating,
    category_or_unknown,
    counterparty_type,
    entity_or_direct,
    exit_status,
    lifecycle_status,
    size_band,
    trend,
)
from stakelens.functions.numeric import (
    as_of_instant,
    day_start,
    gas_fee_wei,
    gwei_to_eth,
    month_start,
    quarter_start,
    round_half_away,
    safe_div,
    wei_to_eth,
    wei_to_gwei,
    whole_days,
)

__all__ = [
    "address",
    "address_hex",
    "apr_rating",
    "as_of_instant",
    "category_or_unknown",
    "counterparty_type",
    "day_start",
    "entity_or_direct",
    "exit_status",
    "gas_fee_wei",
    "gwei_to_eth",
    "lifecycle_status",
    "month_start",
    "quarter_start",
    "round_half_away",
    "safe_div",
    "size_band",
    "trend",
    "wei_to_eth",
    "wei_to_gwei",
    "whole_days",
]
