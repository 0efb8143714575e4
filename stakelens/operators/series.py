"""Windows over per-period rollups: running totals, moving averages, lags, shares, top-k.

All windows run on aggregated rows (one per subject and period), partitioned by the
subject, never on raw events. Network-wide variants pass ``partition=()``; their input is
one row per calendar period, bounded by the ledger's time span, not by data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakelens.functions.numeric import col_, safe_div


def _window(partition: Sequence[str], order: Sequence[Column | str]):
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return w.orderBy(*[col_(o) for o in order])


def running_total(x: Column | str, order: Sequence[Column | str], partition: Sequence[str] = ("subject",)) -> Column:
    """Sum of ``x`` over this and all earlier rows (NULLs add nothing)."""
    w = _window(partition, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(col_(x)).over(w)


def moving_average(x: Column | str, n: int, order: Sequence[Column | str], partition: Sequence[str] = ("subject",)) -> Column:
    """Mean of ``x`` over this row and up to ``n - 1`` earlier rows (rows, not days)."""
    w = _window(partition, order).rowsBetween(1 - n, Window.currentRow)
    return F.avg(col_(x)).over(w)


def previous(x: Column | str, n: int, order: Sequence[Column | str], partition: Sequence[str] = ("subject",)) -> Column:
    """Value ``n`` rows back, NULL when there is none."""
    return F.lag(col_(x), n).over(_window(partition, order))


def growth_pct(current: Column | str, prev: Column | str) -> Column:
    """Percent change, NULL when the base is NULL or zero."""
    return safe_div(col_(current) - col_(prev), prev) * 100


def share_of_total(x: Column | str, partition: Sequence[str] = ("subject",)) -> Column:
    """Percent of ``x`` in the sum of ``x`` over the partition; NULL on a zero total."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return safe_div(col_(x), F.sum(col_(x)).over(w)) * 100


def top_k(df: DataFrame, k: int, order: Sequence[Column], partition: Sequence[str] = ("subject",), rank_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each partition in ``order``; ties must be broken by ``order``.

    Per subject this plans as a ``WindowGroupLimit`` before and after the shuffle, so each
    task forwards at most ``k`` rows per subject. Network-wide it is a sorted ``limit``,
    which keeps ``k`` rows per task before merging.
    """
    if partition:
        rn = F.row_number().over(Window.partitionBy(*partition).orderBy(*order))
        out = df.withColumn("_rn", rn).where(F.col("_rn") <= k)
        if rank_col:
            return out.withColumnRenamed("_rn", rank_col)
        return out.drop("_rn")
    out = df.orderBy(*order).limit(k)
    if rank_col:
        out = out.withColumn(rank_col, F.row_number().over(Window.partitionBy().orderBy(*order)).cast("long"))
    return out
