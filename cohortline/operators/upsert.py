"""Merge delivered batches into a current-patients table, restartably.

The target is a change table (see :mod:`cohortline.streaming.changes`).  A
commit writes, for each batch that it merges, the latest line of every key in
that batch, and then logs the batch in ``_merged`` with the number and checksum
of its lines.  Readers take the rows of the logged merges and keep the latest
line per key, so a commit costs as much as its batches and never touches the
rest of the table.  One job writes the rows of all pending commits, each to a
folder of its own; the commits are then entered in arrival order.

When a merged batch has other lines by now, because some landed late or were
corrected or withdrawn, it is merged again: its newer log entry replaces the
older one, and values that its old lines brought give way to those before them.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.functions.conform import pack_lines, packed_value
from cohortline.operators.current import LINE_ORDER
from cohortline.spec import Layout
from cohortline.streaming import changes

_MERGED = "_merged"
_LOG_SCHEMA = "batch_id long, epoch long, lines long, checksum string"
_COMMITS_PER_ENTRY = 1000  # commits that are entered in the logs together


def table_schema(layout: Layout) -> T.StructType:
    fields = [T.StructField(f.name, f.spark_type) for f in layout.fields]
    fields += [
        T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()), T.StructField("first_seen_at", T.TimestampType()),
        T.StructField("epoch", T.LongType()),
    ]
    return T.StructType(fields)


def _merge_log(spark: SparkSession, target: str) -> DataFrame:
    """The newest log entry of each batch."""
    log = changes.read_log(spark, f"{target}/{_MERGED}", _LOG_SCHEMA)
    return log.groupBy("batch_id").agg(F.max(F.struct("epoch", "lines", "checksum")).alias("m")).select("batch_id", "m.*")


def merged_batches(spark: SparkSession, target: str) -> DataFrame:
    """(batch_id, epoch) of batches whose lines are merged into ``target``."""
    return _merge_log(spark, target).where("lines > 0").select("batch_id", "epoch")


def _landed_batches(rows: DataFrame) -> DataFrame:
    """Number and order-free checksum of the landed lines of each batch."""
    columns = [F.col(c) for c in sorted(rows.columns) if c != "batch_id"]
    line = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(20,0)")
    return rows.groupBy(F.col("batch_id").cast("long").alias("batch_id")).agg(F.count("*").alias("lines"), F.sum(line).cast("string").alias("checksum"))


def pending_batches(rows: DataFrame, batches: DataFrame, target: str) -> DataFrame:
    """(batch_id, lines, checksum, received_at) of batches with other lines than were merged.

    A batch without lines waits until some land; one whose merged lines are all gone has 0.
    """
    log = _merge_log(rows.sparkSession, target).select("batch_id", F.col("lines").alias("_lines"), F.col("checksum").alias("_checksum"))
    states = _landed_batches(rows).join(log, "batch_id", "full").withColumn("lines", F.coalesce("lines", F.lit(0)))
    same = (F.col("lines") == F.coalesce("_lines", F.lit(0))) & F.col("checksum").eqNullSafe(F.col("_checksum"))
    known = batches.groupBy("batch_id").agg(F.min("received_at").alias("received_at"))
    return states.where(~same).join(known, "batch_id", "left").select("batch_id", "lines", "checksum", "received_at")


def _lines_to_merge(rows: DataFrame, epochs: dict[int, int]) -> DataFrame:
    """The lines of the batches in ``epochs``, with the epoch of their batch.

    Spark knows the size of an Arrow table, so it shuffles the lines for this
    join only when there are too many batches to broadcast.
    """
    merges = pa.table({"batch_id": pa.array(epochs.keys(), pa.int64()), "epoch": pa.array(epochs.values(), pa.int64())})
    return rows.withColumn("batch_id", F.col("batch_id").cast("long")).join(rows.sparkSession.createDataFrame(merges), "batch_id")


def _latest(lines: DataFrame, keys: list[str], layout: Layout, seen: str) -> DataFrame:
    """The latest of the packed ``lines`` per ``keys``, unpacked, and the earliest time in ``seen`` among all of them."""
    order = [c for c in LINE_ORDER if c not in keys]
    reduced = lines.groupBy(*keys).agg(F.max(F.struct(*order, "packed")).alias("_m"), F.min(seen).alias("first_seen_at"))
    values = [packed_value("_m.packed", layout, n) for n in layout.non_key_names]
    return reduced.select(*keys, *values, *[F.col(f"_m.{c}").alias(c) for c in order], "first_seen_at")


def _batch_changes(lines: DataFrame, layout: Layout) -> DataFrame:
    """The latest conformed line of each key in each batch; lines are packed before they move to the task of their batch."""
    keys = [layout.key, "batch_id", "epoch"]
    packed = pack_lines(lines.where(F.col(layout.key).isNotNull()), layout, [*keys, "line_no", "ingested_at"])
    return _latest(packed.repartition("batch_id", "epoch"), keys, layout, "ingested_at").select(*table_schema(layout).names)


def upsert_batches(rows: DataFrame, batches: DataFrame, layout: Layout, target: str,
                   batches_per_commit: int = 1, limit_commits: int | None = None) -> DataFrame:
    """Merge every batch of the landed ``rows`` that ``target`` does not hold as it is; return the current table.

    Only lines of those batches are written, by one job for all commits.  Batches are
    applied in arrival order (received_at, then batch_id; unlisted ones come
    first), ``batches_per_commit`` per commit.
    ``limit_commits`` stops early, as a scheduled run with a time budget would.
    """
    spark = rows.sparkSession
    todo = pending_batches(rows, batches, target).orderBy("received_at", "batch_id").collect()
    groups = [todo[i:i + batches_per_commit] for i in range(0, len(todo), batches_per_commit)][:limit_commits]
    if groups:
        entries = [(b.batch_id, epoch, b.lines, b.checksum) for epoch, group in enumerate(groups, changes.last_epoch(spark, target) + 1) for b in group]
        staged = changes.stage_changes(_batch_changes(_lines_to_merge(rows, {e[0]: e[1] for e in entries}), layout), target)
        step = _COMMITS_PER_ENTRY * batches_per_commit
        for part in (entries[i:i + step] for i in range(0, len(entries), step)):
            changes.commit_staged(spark, target, staged, sorted({e[1] for e in part}))
            spark.createDataFrame(part, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/{_MERGED}")
    return current_table(spark, target, layout)


def _merged_rows(spark: SparkSession, target: str, layout: Layout) -> DataFrame:
    """The rows of the newest merge of each batch."""
    return changes.read_changes(spark, target, table_schema(layout)).join(merged_batches(spark, target), ["batch_id", "epoch"], "left_semi")


def compact_table(spark: SparkSession, target: str, layout: Layout) -> None:
    """Gather the rows of all merges into few files, without those of merges that were replaced.

    Each batch keeps its rows, so that it can still be corrected or withdrawn.
    """
    changes.compact(_merged_rows(spark, target, layout).select(*table_schema(layout).names), target)


def current_table(spark: SparkSession, target: str, layout: Layout) -> DataFrame:
    """The merged table with its provenance: source_batch_id, updated_at and first_seen_at."""
    lines = pack_lines(_merged_rows(spark, target, layout), layout, [layout.key, *LINE_ORDER, "first_seen_at"])
    t = _latest(lines, [layout.key], layout, "first_seen_at")
    return t.select(*layout.names, F.col("batch_id").alias("source_batch_id"),
                    F.col("ingested_at").alias("updated_at"), "first_seen_at")
