"""Load jobs: staged Parquet tables into a relational database, and the whole pipeline.

``load_job`` replaces both database tables with the staged tables;
``load_declared_tables`` keeps declared, constrained tables and refuses rows
that break them; ``load_verification`` compares what was loaded with what was
staged; ``etl_end_to_end`` runs archives to database in one application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortline.plans.stages import STAGE1, STAGE2
from cohortline.plans.transform import stage_archives
from cohortline.sources import jdbc
from cohortline.sources.parquet import read_stage
from cohortline.spec import PATIENT_LAYOUT, Layout

STAGED_TABLES = ((f"{STAGE1[0]}/{STAGE1[1]}", STAGE1[1]), (f"{STAGE2[0]}/{STAGE2[1]}", STAGE2[1]))


class LoadFailed(RuntimeError):
    """At least one table failed to load; raised after every table was tried."""


def load_job(spark: SparkSession, stage_root: str, target: jdbc.JdbcTarget) -> DataFrame:
    """Replace the database tables patients and patients_features with the staged tables.

    Fails before any load when ``stage_root`` is missing; otherwise reports
    (table_name, status, row_count, error) for both, in order.
    """
    return jdbc.load_tables(spark, stage_root, STAGED_TABLES, target)


def load_declared_tables(spark: SparkSession, stage_root: str, target: jdbc.JdbcTarget,
                         layout: Layout = PATIENT_LAYOUT) -> DataFrame:
    """Load each staged table into its declared table, refusing a table with violating rows.

    Every table is validated before anything is written.  Returns
    (table_name, status, row_count, violations).
    """
    tables = [(name, read_stage(spark, stage_root, *rel.split("/"))) for rel, name in STAGED_TABLES]
    checked = [(name, df, jdbc.declared_violations(df, layout).count()) for name, df in tables]
    report = []
    for name, df, bad in checked:
        if bad:
            report.append((name, "refused", None, bad))
        else:
            report.append(jdbc.load_declared(spark, df, target, name, layout))
    return spark.createDataFrame(report, "table_name string, status string, row_count long, violations long")


def load_verification(spark: SparkSession, stage_root: str, target: jdbc.JdbcTarget) -> DataFrame:
    """Compare each loaded database table with its staged table, whole rows as multisets."""
    parts = []
    for rel, name in STAGED_TABLES:
        staged = read_stage(spark, stage_root, *rel.split("/"))
        loaded = jdbc.read_table(spark, target, name, push_down=False)
        parts.append(jdbc.compare_tables(staged, loaded, name))
    return parts[0].unionByName(parts[1])


def etl_end_to_end(spark: SparkSession, archives: DataFrame, root: str, target: jdbc.JdbcTarget,
                   layout: Layout = PATIENT_LAYOUT) -> DataFrame:
    """Archives to database tables in one application; returns (table_name, status, row_count).

    Expands and parses the archives (unreadable archives and members without
    the declared headers are reported in ``<root>/reports/unusable``), cleans and
    projects the records into ``<root>/stage1`` and ``<root>/stage2``, then
    loads both tables.  Inputs are never deleted.  When a load fails the job
    raises :class:`LoadFailed` after trying both.
    """
    stage_archives(spark, archives, root, layout)
    report = load_job(spark, root, target)
    rows = report.collect()
    failed = [r for r in rows if r.status != "loaded"]
    if failed:
        raise LoadFailed("; ".join(f"{r.table_name}: {r.error}" for r in failed))
    return report.select("table_name", "status", "row_count")
