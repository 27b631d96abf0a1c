"""A small table of which each streaming micro-batch writes a whole new version, such as totals.

Large keyed tables are kept as changes instead, see :mod:`cohortline.streaming.changes`.

Each micro-batch writes a complete new version of the table to
``<root>/v=<epoch>`` and then records the epoch in ``<root>/_commits``.
Readers take the newest committed version.  A micro-batch that runs again
after a failure reads the newest version committed *before* its epoch and
writes its own version again, so replays give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = "_commits"


def _version_path(root: str, epoch: int) -> str:
    return f"{root}/v={epoch:012d}"


def last_committed(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Newest committed epoch (below ``before`` when given), or None."""
    try:
        commits = spark.read.parquet(f"{root}/{_COMMITS}")
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise
    if before is not None:
        commits = commits.where(F.col("epoch") < before)
    return commits.agg(F.max("epoch")).first()[0]


def read_version(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest committed version (below ``before``), or an empty table of ``schema``."""
    epoch = last_committed(spark, root, before)
    if epoch is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_version_path(root, epoch))


def commit_version(df: DataFrame, root: str, epoch: int) -> None:
    """Write ``df`` as the version of ``epoch`` and mark it committed."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(_version_path(root, epoch))
    spark.createDataFrame([(int(epoch),)], "epoch long").write.mode("append").parquet(f"{root}/{_COMMITS}")
