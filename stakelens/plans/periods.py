"""Distinct depositors in any range of days, from stored daily summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.functions.numeric import day_start, month_start
from stakelens.operators.incremental import IncrementalTable
from stakelens.plans.approx import DISTINCT_LG_K


def _summed(summaries: DataFrame, *by: str) -> DataFrame:
    return summaries.groupBy(*by).agg(F.sum("deposits").alias("deposits"), F.hll_union_agg("depositors").alias("depositors"))


def depositor_days_store(spark: SparkSession, root: str) -> IncrementalTable:
    """Per UTC day the number of deposits and a sketch of their senders, kept current by
    merging batches of new deposits; each deposit counts once, however often it arrives."""
    return IncrementalTable(
        spark,
        root,
        key="deposit_index",
        output_keys=["day"],
        keys_of=lambda df: df.withColumn("day", day_start()),
        derive=lambda df: df.groupBy("day").agg(
            F.count(F.lit(1)).alias("deposits"), F.hll_sketch_agg("tx_from", DISTINCT_LG_K).alias("depositors")
        ),
        merge=lambda old, new: _summed(old.unionByName(new), "day"),
    )


def month_ranges(days: DataFrame) -> DataFrame:
    """Every range of whole calendar months between the first and the last stored day."""
    span = days.agg(month_start(F.min("day")).alias("first"), month_start(F.max("day")).alias("last")).where("first is not null")
    month = F.expr("interval 1 month")
    starts = span.select(F.explode(F.sequence("first", "last", month)).alias("from_day"), "last")
    ends = starts.select("from_day", F.explode(F.sequence("from_day", "last", month)).alias("end"))
    return ends.select("from_day", (F.col("end") + month - F.expr("interval 1 day")).alias("to_day"))


def depositors_in(days: DataFrame, ranges: Iterable[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Exact deposits and estimated distinct depositors of each range (both days inclusive).

    ``days`` is the stored table. Whole months within a range are answered by one summary
    each, so a range of years merges some dozens of sketches and not a thousand.
    """
    if ranges is None:
        wanted = month_ranges(days)
    else:
        wanted = days.sparkSession.createDataFrame(list(ranges), "from_day date, to_day date").distinct()
        wanted = wanted.select(*[F.col(c).cast("timestamp").alias(c) for c in wanted.columns])
    one_day = F.expr("interval 1 day")
    months = wanted.select("*", F.explode(F.sequence(month_start("from_day"), month_start("to_day"), F.expr("interval 1 month"))).alias("month"))
    last = F.col("month") + F.expr("interval 1 month") - one_day
    whole = (F.col("from_day") <= F.col("month")) & (F.col("to_day") >= last)
    single = F.sequence(F.greatest("from_day", "month"), F.least("to_day", last), one_day)
    parts = months.select("from_day", "to_day", whole.alias("whole"), F.explode(F.when(whole, F.array("month")).otherwise(single)).alias("day"))

    by_month = _summed(days.withColumn("day", month_start("day")), "day")
    summaries = days.withColumn("whole", F.lit(False)).unionByName(by_month.withColumn("whole", F.lit(True)))
    found = _summed(parts.join(summaries, ["whole", "day"]), "from_day", "to_day")
    return wanted.join(found, ["from_day", "to_day"], "left").select(
        "from_day",
        "to_day",
        F.coalesce("deposits", F.lit(0)).cast("long").alias("deposits"),
        F.coalesce(F.hll_sketch_estimate("depositors"), F.lit(0)).cast("long").alias("depositors"),
    )
