"""Data for research: current answers without identifiers and without people who stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortline.functions.conform import canonical_level
from cohortline.operators.charts import binned
from cohortline.operators.current import latest_rows
from cohortline.operators.release import large_groups
from cohortline.plans.patients import sql_conformed, sql_latest_lines
from cohortline.plans.tables import SurveyTables
from cohortline.spec import PATIENT_LAYOUT

SMALLEST_GROUP = 10
_SCORES = [f.name for f in PATIENT_LAYOUT.fields if f.is_integer and f.name not in ("age", "gender")]
_GROUP = ("age_band", "gender", "region")

RESEARCH_RELEASE_SQL = f"""
WITH cur AS (SELECT {sql_conformed()}, batch_id FROM ({sql_latest_lines()})),
banded AS (
  SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, gender, region, {", ".join(_SCORES)},
    CASE lower(trim(level)) WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High' ELSE 'Unknown' END AS level
  FROM cur LEFT JOIN survey_batches b ON b.batch_id = cur.batch_id LEFT JOIN screening_sites s ON s.site_code = b.site_code
)
SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY age_band, gender, region) AS n FROM banded) WHERE n >= {SMALLEST_GROUP}
"""


def with_region(patients: DataFrame, batches: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the ``site_code`` and ``region`` of the batch that each patient's line came in.

    The two small tables are joined one after the other: Spark overrates the size
    of both together and would shuffle all patients to meet them.
    """
    placed = patients.join(batches.select("batch_id", "site_code"), "batch_id", "left")
    return placed.join(sites.select("site_code", "region"), "site_code", "left")


def research_release(spark: SparkSession, tables_dir: str, k: int = SMALLEST_GROUP) -> DataFrame:
    """Answers of current patients who share age band, gender and region with at least ``k`` patients, themselves included.

    The released rows are written as a table of their own, in an order that
    says nothing about whose they are, and returned as written.
    """
    t = SurveyTables(spark, tables_dir)
    answers = with_region(latest_rows(t.rows, t.layout), t.batches, t.sites).select(
        binned("age", 10).alias("age_band"), "gender", "region", *_SCORES, canonical_level("level").alias("level")
    )
    current, out = t.run_dir("research"), t.output_dir("research_release")
    answers.write.parquet(current)
    released = large_groups(spark.read.parquet(current), _GROUP, k)
    released.repartition(*released.columns).sortWithinPartitions(*released.columns).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
