"""The nightly run: take in new deliveries, bring both staged tables up to date and report the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.functions.time import utc_date
from cohortline.operators.nightly import changes_by_run, latest_lines, steps_by_run
from cohortline.plans.stages import run_stages
from cohortline.plans.tables import SurveyTables
from cohortline.streaming.changes import read_log

_REPORT = "run_date date, deliveries long, lines long, inserted_patients long, updated_patients long, patient_count long"
_RUNS = f"{_REPORT}, digest long, state string, finished_at timestamp"


def nightly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run per UTC date on which deliveries were received; dates that finished before are not run again.

    All pending dates are taken in by one set of Spark jobs, whose report still
    tells them apart.  ``<output>/stage1`` and ``<output>/stage2`` hold the tables after
    the last run.  ``<output>/runs`` records finished runs and where the steps with the
    latest line of every patient stand; it is written last, so a run that was stopped
    starts again from the state before it.  If the announced deliveries of a
    finished date have changed since, all dates are run anew.  Lines of batches
    that nobody announced are left out.  Returns the report of all finished runs.
    """
    t = SurveyTables(spark, tables_dir)
    out, state = t.output_dir("nightly"), t.run_dir("nightly")
    announced = t.batches.distinct().withColumn("run_date", utc_date("received_at"))
    digests = announced.groupBy("run_date").agg(F.bit_xor(F.xxhash64(*t.batches.columns)).alias("digest"))
    finished = read_log(spark, f"{out}/runs", _RUNS)
    anew = not finished.join(digests, ["run_date", "digest"], "left_anti").isEmpty()
    if anew:
        finished = finished.limit(0)
    pending = announced.select("batch_id", "run_date").distinct().join(finished.select("run_date"), "run_date", "left_anti")
    if not pending.isEmpty():
        last = finished.orderBy(F.desc("finished_at"), F.desc("run_date")).select("state", "patient_count").first()
        before = latest_lines(spark.read.parquet(f"{last.state}/lines") if last else t.rows.limit(0), t.layout)
        steps_by_run(before, t.rows.join(pending, "batch_id"), t.layout).write.parquet(f"{state}/lines")
        steps = spark.read.parquet(f"{state}/lines")
        _report(pending, changes_by_run(steps), last.patient_count if last else 0).write.parquet(f"{state}/report")
        run_stages(spark, latest_lines(steps, t.layout), t.layout, out, one_per_key=True)
        done = spark.read.parquet(f"{state}/report").join(digests, "run_date").withColumns({"state": F.lit(state), "finished_at": F.current_timestamp()})
        done.coalesce(1).write.mode("overwrite" if anew else "append").parquet(f"{out}/runs")
    return read_log(spark, f"{out}/runs", _RUNS).drop("digest", "state", "finished_at")


def _report(pending: DataFrame, changes: DataFrame, patients_before: int) -> DataFrame:
    """A row per pending run; the running total is over dates, of which there is one a day."""
    deliveries = pending.groupBy("run_date").agg(F.count("*").alias("deliveries"))
    runs = deliveries.join(changes, "run_date", "left").fillna(0)
    total = F.sum("inserted_patients").over(Window.orderBy("run_date")) + F.lit(patients_before)
    return runs.select("run_date", "deliveries", "lines", "inserted_patients", "updated_patients", total.alias("patient_count"))
