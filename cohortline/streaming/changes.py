"""A keyed table kept as change files: a commit writes only what it brings, and readers merge.

Each commit writes its rows to a folder of its own and then enters it in
``<root>/_commits``.  Readers take all committed rows and reduce them to one
per key by a rule that does not depend on order, such as the latest line.
Compacting writes the reduced rows once and lets readers start from them.  A
commit that runs again after a failure writes its own rows again, so replays
give the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = "_commits"
_LOG_SCHEMA = "epoch long, folder string, compacted boolean"


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet log that may not have been written yet."""
    try:
        spark.read.parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise
    return spark.read.schema(schema).parquet(path)


def last_epoch(spark: SparkSession, root: str) -> int:
    """The newest committed epoch, or 0."""
    return read_log(spark, f"{root}/{_COMMITS}", _LOG_SCHEMA).agg(F.max("epoch")).first()[0] or 0


def commit_changes(rows: DataFrame, root: str, epoch: int) -> str:
    """Write ``rows`` as the changes of ``epoch``, enter them in the log and return their folder."""
    folder = f"changes/{epoch:012d}"
    rows.write.mode("overwrite").parquet(f"{root}/{folder}")
    _enter(rows.sparkSession, root, [(epoch, folder, False)])
    return f"{root}/{folder}"


def stage_changes(rows: DataFrame, root: str) -> str:
    """Write the changes of many commits with one job, by the ``epoch`` of ``rows``; :func:`commit_staged` enters them."""
    staged = f"{root}/staged/{uuid.uuid4().hex[:12]}"
    rows.withColumn("_epoch", F.col("epoch")).write.partitionBy("_epoch").parquet(staged)
    return staged


def commit_staged(spark: SparkSession, root: str, staged: str, epochs: list[int]) -> None:
    """Give each of ``epochs`` its staged changes as a folder of its own, and enter them in the log.

    An epoch without rows is entered without a folder.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path(f"{root}/changes"))
    entries = []
    for epoch in epochs:
        source, folder = path(f"{staged}/_epoch={epoch}"), f"changes/{epoch:012d}"
        if not files.exists(source):
            entries.append((epoch, None, False))
            continue
        if files.exists(path(f"{root}/{folder}")):  # left by a commit that was stopped before it was entered
            folder += f"-{uuid.uuid4().hex[:8]}"
        if not files.rename(source, path(f"{root}/{folder}")):
            raise OSError(f"cannot move the changes of epoch {epoch} to {root}/{folder}")
        entries.append((epoch, folder, False))
    _enter(spark, root, entries)


def read_changes(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All committed rows (of epochs below ``before``), from the newest compacted ones on."""
    log = read_log(spark, f"{root}/{_COMMITS}", _LOG_SCHEMA)
    entries = log.where(F.lit(True) if before is None else F.col("epoch") < before).distinct().collect()
    start = max((e for e in entries if e.compacted), key=lambda e: (e.epoch, e.folder), default=None)
    folders = [e.folder for e in entries if e.folder and not e.compacted and (start is None or e.epoch > start.epoch)] + ([start.folder] if start else [])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{f}" for f in sorted(folders)])


def compact(rows: DataFrame, root: str) -> None:
    """Let readers start from ``rows``, which stand for all that is committed so far; old files stay for running readers."""
    epoch = last_epoch(rows.sparkSession, root)
    folder = f"compacted/{epoch:012d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{root}/{folder}")
    _enter(rows.sparkSession, root, [(epoch, folder, True)])


def _enter(spark: SparkSession, root: str, entries: list[tuple[int, str | None, bool]]) -> None:
    spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{_COMMITS}")
