"""Structured Streaming jobs over arriving survey files.

Every job takes a streaming DataFrame (for example
``spark.readStream.schema(s).parquet(landing)``), a sink folder and a
checkpoint folder, starts the query and returns the ``StreamingQuery``.
Progress and state live in the checkpoint, so a stopped job restarts without
losing or repeating a line.  Sinks are either Spark's exactly-once file sink
or a ``foreachBatch`` writer whose output per epoch is idempotent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortline.functions.conform import canonical_level
from cohortline.operators.constraints import rule_reasons
from cohortline.operators.current import LINE_ORDER, latest_rows
from cohortline.sources import archives as zips
from cohortline.sources import csvtext
from cohortline.spec import Layout
from cohortline.streaming import changes, snapshots


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval) if interval else writer


def patients_schema(layout: Layout) -> T.StructType:
    fields = [T.StructField(f.name, f.spark_type) for f in layout.fields]
    fields += [T.StructField("batch_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
               T.StructField("ingested_at", T.TimestampType())]
    return T.StructType(fields)


def read_current(spark: SparkSession, sink: str, layout: Layout) -> DataFrame:
    """The current patients that a stream keeps in ``sink``: the latest committed line per key."""
    schema, key = patients_schema(layout), layout.key
    rows = changes.read_changes(spark, sink, schema)
    s = F.struct(*[F.col(c) for c in LINE_ORDER], *[F.col(v) for v in schema.names if v not in (key, *LINE_ORDER)])
    return rows.groupBy(key).agg(F.max(s).alias("_m")).select(*[F.col(key) if n == key else F.col(f"_m.{n}").alias(n) for n in schema.names])


def compact_current(spark: SparkSession, sink: str, layout: Layout) -> None:
    """Write the current patients of ``sink`` once, so that readers need not merge the changes so far."""
    changes.compact(read_current(spark, sink, layout), sink)


def current_patients_stream(rows: DataFrame, layout: Layout, sink: str, checkpoint: str,
                            available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep ``sink`` equal to the latest landed line per key as lines arrive; read it with :func:`read_current`.

    Each micro-batch writes the latest of its lines per key, and readers keep
    the latest of all, so the sink is the only state.  No line is dropped as late.  Run :func:`compact_current` from time to time, while the stream is stopped.
    """

    def upsert(batch: DataFrame, epoch: int) -> None:
        changes.commit_changes(latest_rows(batch, layout), sink, epoch)

    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(upsert), available_now, interval).start()


def level_totals_stream(rows: DataFrame, layout: Layout, sink: str, checkpoint: str,
                        available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Patients per canonical level, moving a key between levels when a later line changes it.

    Alongside the current-patients table in ``<sink>/patients``, each
    micro-batch joins its keys with their previous rows, turns the level moves
    of those with a later line into +1/-1 deltas and publishes new totals to
    ``<sink>/totals``.
    """
    key = layout.key
    totals_schema = T.StructType([T.StructField("level", T.StringType()), T.StructField("patient_count", T.LongType())])

    def upsert(batch: DataFrame, epoch: int) -> None:
        spark, schema, patients = batch.sparkSession, patients_schema(layout), f"{sink}/patients"
        written = spark.read.schema(schema).parquet(changes.commit_changes(latest_rows(batch, layout), patients, epoch))
        line = F.struct(*LINE_ORDER, canonical_level("level").alias("level"))
        fresh = written.select(key, line.alias("new"))
        prev = changes.read_changes(spark, patients, schema, before=epoch).join(fresh, key, "left_semi").groupBy(key).agg(F.max(line).alias("old"))
        later = reduce(lambda rest, c: (F.col(f"new.{c}") > F.col(f"old.{c}")) | ((F.col(f"new.{c}") == F.col(f"old.{c}")) & rest), reversed(LINE_ORDER), F.lit(False))
        moved = fresh.join(prev, key, "left").where(F.col("old").isNull() | later)
        deltas = moved.select(F.explode(F.array(
            F.struct(F.col("new.level").alias("level"), F.lit(1).alias("d")),
            F.struct(F.col("old.level").alias("level"), F.lit(-1).alias("d")),
        )).alias("x")).select("x.*").where(F.col("level").isNotNull())
        old_totals = snapshots.read_version(spark, f"{sink}/totals", totals_schema, before=epoch)
        totals = old_totals.select("level", F.col("patient_count").alias("d")).unionByName(deltas).groupBy("level").agg(
            F.sum("d").cast("long").alias("patient_count")
        )
        snapshots.commit_version(totals, f"{sink}/totals", epoch)

    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(upsert), available_now, interval).start()


def dedup_landing_stream(rows: DataFrame, sink: str, checkpoint: str, keys=("batch_id", "line_no"),
                         available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append each line to ``sink`` once: the first arrival of every (batch_id, line_no).

    The seen keys are streaming deduplication state, kept without a
    watermark so a copy is recognised however late it arrives.
    """
    writer = (rows.dropDuplicates(list(keys)).writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def validate_stream(rows: DataFrame, layout: Layout, sink: str, checkpoint: str,
                    available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Route every arriving line to ``<sink>/route=accepted`` or ``route=quarantine`` with its reasons."""
    routed = rows.withColumn("reasons", rule_reasons(layout)).withColumn(
        "route", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("accepted"))
    )
    writer = (routed.writeStream.format("parquet").outputMode("append").partitionBy("route")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def hourly_site_counts_stream(rows: DataFrame, batches: DataFrame, layout: Layout, sink: str, checkpoint: str,
                              lateness: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Rows and distinct keys per site and UTC hour of landing, each hour emitted once when complete.

    An hour is complete when the watermark (latest landing time seen minus
    ``lateness``) passes its end; lines later than that would be dropped,
    so ``lateness`` must cover the feed's disorder.  Distinct keys come from
    a first aggregation per (hour, site, key) feeding a second per
    (hour, site), both in append mode.
    """
    key = layout.key
    sites = batches.select("batch_id", "site_code")
    timed = rows.withWatermark("ingested_at", lateness).join(sites, "batch_id", "left")
    per_key = timed.groupBy(F.window("ingested_at", "1 hour").alias("w"), "site_code", key).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_site = per_key.groupBy(F.window(F.window_time("w"), "1 hour").alias("hour"), "site_code").agg(
        F.sum("n").cast("long").alias("landed_rows"), F.count(key).alias("distinct_keys")
    )
    out = per_site.select("site_code", F.col("hour.start").alias("window_start"), "landed_rows", "distinct_keys")
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def archive_ingest_stream(archives: DataFrame, layout: Layout, sink: str, checkpoint: str,
                          available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Parse each arriving archive once into records; file reports go beside them.

    Rows are told apart by ``kind``: ``record`` (bound by header name),
    ``member`` (one report row per CSV member) and ``archive`` (one per archive
    that holds no file or is no ZIP).  Read ``sink`` itself and filter on
    ``kind``: only there does Spark follow the sink's commit log, by which no
    archive counts twice.
    """
    members = zips.list_members(archives).where(F.col("member_name").isNull() | zips.is_csv_name())
    parsed = csvtext.parse_csv_members(zips.spread_members(members), layout)
    writer = (parsed.writeStream.format("parquet").outputMode("append").partitionBy("kind")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()
