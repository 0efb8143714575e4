"""Publishing result tables so that readers see a whole version or the previous one.

A table ``name`` under ``root`` is a set of immutable data versions plus a commit log:

* ``{root}/{name}/data/{version}/`` - the Parquet files of one version;
* ``{root}/{name}/commits/{version}/`` - a one-row record written only after the data
  of that version is complete.

The current version is the newest commit. A run that stops part way leaves a data
folder without a commit, which readers never see; a rerun writes a new version with
the same rows. Versions sort by their UTC write time, so no pointer is ever rewritten
in place and nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from stakelens.session import new_run_id

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Published:
    name: str
    version: str
    path: str
    rows: int


def new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{new_run_id()}"


def publish(df: DataFrame, root: str, name: str) -> Published:
    """Write ``df`` as a new version of table ``name`` and commit it."""
    spark = df.sparkSession
    base = f"{root.rstrip('/')}/{name}"
    version = new_version()
    path = f"{base}/data/{version}"
    df.write.mode("errorifexists").parquet(path)
    # The row count comes from the Parquet footers of what was written.
    rows = spark.read.parquet(path).count()
    record = spark.createDataFrame([(version, path, rows)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").parquet(f"{base}/commits/{version}")
    return Published(name, version, path, rows)


def current_version(spark: SparkSession, root: str, name: str) -> Published | None:
    """The newest committed version of ``name``, or None if there is none yet."""
    base = f"{root.rstrip('/')}/{name}"
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{base}/commits")
        row = commits.orderBy(F.col("version").desc()).first()
    except AnalysisException:
        return None
    if row is None:
        return None
    return Published(name, row["version"], row["path"], row["rows"])


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of table ``name``."""
    v = current_version(spark, root, name)
    if v is None:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return spark.read.parquet(v.path)
