"""The fourteen reports as one table for a dashboard: titled values in display order.

The reports themselves have different columns and no order, which is what further jobs want.
A dashboard reads a few addresses at a time and shows any report, so here every value is a
row of its own, with the place of its row and column and a readable title.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakelens.operators.joins import semi_join_subjects
from stakelens.plans.refresh import build_reports, stage_inputs
from stakelens.sources.publish import publish, read_published

RANK = "rank_in_report"

#: How rows follow each other within an address; ``-`` means largest or newest first.
ROW_ORDER: dict[str, tuple[str, ...]] = {
    "daily_deposits": ("day",),
    "monthly_deposit_growth": ("-month",),
    "daily_rewards": ("-day",),
    "monthly_flows": ("-month",),
    "validator_cohorts": ("-cohort",),
    "top_counterparties": (RANK,),
    "top_validators": (RANK,),
    "transfer_size_distribution": ("-total_eth", "size_band"),
    "staking_services": ("-staked_eth", "entity", "category"),
    "validator_status_breakdown": ("-validators", "status"),
}


def title_of(column: str) -> str:
    """``staked_eth`` as ``Staked eth``."""
    words = column.replace("_", " ")
    return words[:1].upper() + words[1:]


def _order(name: str) -> list[Column]:
    keys = ROW_ORDER.get(name, ("subject",))
    return [F.col(k[1:]).desc_nulls_last() if k.startswith("-") else F.col(k).asc_nulls_last() for k in keys]


def titled_values(report: DataFrame, name: str) -> DataFrame:
    """One row per value of a report: its address, place, title and the value by type."""

    def value(field: T.StructField, number: int) -> Column:
        kind = field.dataType
        slots = {"number_value": T.NumericType, "text_value": T.StringType, "time_value": T.TimestampType}
        types = {"number_value": "double", "text_value": "string", "time_value": "timestamp"}
        filled = [(F.col(field.name) if isinstance(kind, slots[s]) else F.lit(None)).cast(types[s]).alias(s) for s in slots]
        return F.struct(F.lit(number).cast("long").alias("column_no"), F.lit(title_of(field.name)).alias("title"), *filled)

    shown = [f for f in report.schema.fields if f.name not in ("subject", RANK)]
    place = F.row_number().over(Window.partitionBy("subject").orderBy(*_order(name))).cast("long")
    values = F.inline(F.array(*[value(f, i) for i, f in enumerate(shown, 1)]))
    return report.withColumn("row_no", place).select(F.lit(name).alias("report"), F.col("subject").alias("address"), "row_no", values)


def watchlist_dashboard(
    watchlist: DataFrame, deposits: DataFrame, withdrawals: DataFrame, transactions: DataFrame, root: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """All reports of the watched addresses, published as the table ``dashboard`` under ``root``.

    The inputs are narrowed to rows that touch a watched address before anything else, so the
    work depends on how busy these are and not on the size of the ledger. An address without
    rows in a report has none here.
    """
    ends = [semi_join_subjects(transactions, end, watchlist) for end in ("from_address", "to_address")]
    narrowed = (
        semi_join_subjects(deposits, "withdrawal_address", watchlist),
        semi_join_subjects(withdrawals, "address", watchlist),
        ends[0].unionByName(ends[1]),
    )
    reports = build_reports(*stage_inputs(*narrowed, root), root, as_of, rank_col=RANK)
    shown = None
    for name, report in reports.items():
        values = titled_values(semi_join_subjects(report, "subject", watchlist), name)
        shown = values if shown is None else shown.unionByName(values)
    publish(shown, root, "dashboard")
    return read_published(watchlist.sparkSession, root, "dashboard")
