"""Tables kept current by merging batches of new rows, each natural key counted once.

State under ``root``:

* ``ledger/{version}/`` - the rows each applied batch added that were not seen before;
* ``table/{version}/``  - snapshots of the derived table;
* ``commits/{version}/`` - one record per applied batch: the batch ids applied so far,
  the ledger folders and the snapshot. Written last, so a stop part way leaves files no
  commit names, which are ignored; the batch is simply applied again.

Merging a batch: drop its repeated keys, drop keys the ledger already holds (the batch's
keys are broadcast after a size check, and only the ledger's files within the batch's key
range are scanned), append the rest to the ledger, then update the derived table.
Mergeable tables (counts, sums, extremes) combine the old snapshot with the batch's
rollup; others recompute only the groups the batch touched. A batch id that is already
committed is skipped, and a re-applied batch under a new id finds all its keys in the
ledger, so either way nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from stakelens.operators.joins import bounded_broadcast
from stakelens.sources.publish import new_version
from stakelens.sources.readers import dedupe

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("batch_ids", T.ArrayType(T.StringType())),
        T.StructField("ledger_paths", T.ArrayType(T.StringType())),
        T.StructField("table_path", T.StringType()),
    ]
)

# Batches with more keys than this are checked against the ledger with a shuffled join.
BATCH_KEYS_BROADCAST_MAX = 2_000_000


@dataclass(frozen=True)
class Commit:
    version: str
    batch_ids: list[str]
    ledger_paths: list[str]
    table_path: str | None


def _between(ledger: DataFrame, column: str, rows: DataFrame, margin: Column | None = None) -> DataFrame:
    """``ledger`` within the range that ``rows`` span in ``column``, as literals, so that the
    scan skips files and row groups outside it. ``margin`` widens the upper end."""
    lo, hi = rows.agg(F.min(column), F.max(column)).first()
    lower, upper = (F.lit(x).cast(ledger.schema[column].dataType) for x in (lo, hi))
    return ledger.where((F.col(column) >= lower) & (F.col(column) <= (upper if margin is None else upper + margin)))


class IncrementalTable:
    """A derived table maintained from batches of rows keyed by ``key``.

    ``keys_of`` adds the derived table's key columns (``output_keys``) to raw rows;
    ``derive`` builds the derived table from keyed rows. ``merge(old, delta)``, when
    given, combines a snapshot with the rollup of new rows; otherwise the touched
    groups are recomputed from the ledger. ``day_of`` names the timestamp column if each
    group lies within one day of it, so that only the touched days are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        output_keys: Sequence[str],
        keys_of: Callable[[DataFrame], DataFrame],
        derive: Callable[[DataFrame], DataFrame],
        merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        day_of: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.output_keys = list(output_keys)
        self.keys_of = keys_of
        self.derive = derive
        self.merge_fn = merge
        self.day_of = day_of

    def latest(self) -> Commit | None:
        try:
            commits = (
                self.spark.read.schema(COMMIT_SCHEMA)
                .option("recursiveFileLookup", "true")
                .parquet(f"{self.root}/commits")
            )
            row = commits.orderBy(F.col("version").desc()).first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if row is None:
            return None
        return Commit(row["version"], list(row["batch_ids"]), list(row["ledger_paths"]), row["table_path"])

    def table(self) -> DataFrame:
        c = self.latest()
        if c is None or c.table_path is None:
            raise FileNotFoundError(f"nothing merged into {self.root} yet")
        return self.spark.read.parquet(c.table_path)

    def new_rows(self, batch: DataFrame, ledger_paths: Sequence[str]) -> DataFrame:
        """The batch's rows whose key isn't in the ledger, each once."""
        # Dealt by key, so that dropping repeats and seen keys takes a single shuffle of the batch.
        rows = dedupe(batch.repartition(self.key), self.key)
        if ledger_paths:
            seen = _between(self.spark.read.parquet(*ledger_paths), self.key, batch).select(self.key)
            batch_keys = batch.select(self.key)
            if batch_keys.count() <= BATCH_KEYS_BROADCAST_MAX:
                seen = seen.join(F.broadcast(batch_keys), self.key, "left_semi")
            rows = rows.join(seen, self.key, "left_anti")
        return rows

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Apply one batch; False when ``batch_id`` was already applied."""
        c = self.latest()
        if c is not None and batch_id in c.batch_ids:
            return False
        ledger_paths = list(c.ledger_paths) if c else []
        rows = self.new_rows(batch, ledger_paths)
        version = new_version()
        new_path = f"{self.root}/ledger/{version}"
        rows.write.mode("errorifexists").parquet(new_path)
        new_rows = self.spark.read.parquet(new_path)
        all_ledger = ledger_paths + [new_path]

        delta = self.derive(self.keys_of(new_rows))
        if self.merge_fn is not None:
            table = delta if c is None else self.merge_fn(self.spark.read.parquet(c.table_path), delta)
        else:
            touched = bounded_broadcast(delta.select(*self.output_keys).distinct(), BATCH_KEYS_BROADCAST_MAX)
            ledger = self.spark.read.parquet(*all_ledger)
            if self.day_of is not None:
                day = F.date_trunc("day", self.day_of)
                ledger = _between(ledger, self.day_of, new_rows.select(day.alias(self.day_of)), F.expr("interval 1 day"))
            source = self.keys_of(ledger).join(touched, self.output_keys, "left_semi")
            recomputed = self.derive(source)
            if c is None:
                table = recomputed
            else:
                kept = self.spark.read.parquet(c.table_path).join(touched, self.output_keys, "left_anti")
                table = kept.unionByName(recomputed)
        table_path = f"{self.root}/table/{version}"
        table.write.mode("errorifexists").parquet(table_path)

        record = (version, (c.batch_ids if c else []) + [batch_id], all_ledger, table_path)
        self.spark.createDataFrame([record], COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/commits/{version}"
        )
        return True
