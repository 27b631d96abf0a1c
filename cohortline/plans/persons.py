"""Jobs on persons rather than keys: unified records, erasure, and patients known only from archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators.backfill import latest_of_both
from cohortline.operators.persons import erasure_report, unify_persons, without_erased
from cohortline.plans.archives import archive_to_records
from cohortline.plans.stages import run_stages
from cohortline.plans.tables import SurveyTables
from cohortline.sources.parquet import table_path


def unified_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per person across all spellings of their key, written as a table of its own and returned as written."""
    t = SurveyTables(spark, tables_dir)
    out = t.output_dir("unified_patients")
    unify_persons(t.rows, t.layout).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def erase_patients(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """Erase the people whose keys ``requests`` holds in its key column, however the keys were spelled.

    The landed folder itself is only read.  Its tables without the erased
    people go to ``<output>``, laid out like a landed folder, so later jobs (and
    later requests) can run over it.  Both staged tables of the landed folder
    are built again from the remaining lines, which replaces the versions that
    still held the erased people.  Returns what was erased.
    """
    t = SurveyTables(spark, tables_dir)
    out, key = t.output_dir("erasure"), t.layout.key
    report = erasure_report(t.rows, requests, key)
    without_erased(t.rows, report, key).write.mode("overwrite").parquet(table_path(out, "survey_rows"))
    t.table("field_specs").write.mode("overwrite").parquet(table_path(out, "field_specs"))
    run_stages(spark, SurveyTables(spark, out).rows, t.layout, t.output_dir("transform"))
    return report


def archive_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current patients from landed lines and archived records together, written as one table and returned as written.

    Unreadable archives and members without the declared headers are reported
    beside the parsed records; archives are only read.
    """
    t = SurveyTables(spark, tables_dir)
    out = t.output_dir("archive_backfill")
    records = archive_to_records(spark, tables_dir).join(t.archives.select("archive_id", "received_at"), "archive_id")
    latest_of_both(t.rows, records, t.layout).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
