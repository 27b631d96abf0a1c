"""Constraint checks and intake quality reports over the landed survey tables.

Each public function takes a SparkSession and the folder of landed tables and
returns a DataFrame.  ``*_SQL`` constants state the same results in SQL over
the landed tables; tests compare the two on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.functions.conform import declared_length
from cohortline.operators import quality
from cohortline.operators.constraints import domain_violations, key_violations
from cohortline.operators.identity import normalize_key
from cohortline.plans.patients import sql_conformed, sql_int
from cohortline.plans.stages import STAGE1, run_stages
from cohortline.plans.tables import SurveyTables
from cohortline.sources.parquet import read_stage
from cohortline.spec import PATIENT_LAYOUT

HEAVY_SHARE = 0.01

_INTS = [f.name for f in PATIENT_LAYOUT.fields if f.is_integer]
_TEXT_FIELDS = ["export_index"] + PATIENT_LAYOUT.names


def _sql_reasons() -> str:
    parts = [
        "CASE WHEN patient_id IS NULL THEN 'null_key' END",
        "CASE WHEN length(rtrim(patient_id)) > 50 THEN 'key_too_long' END",
        "CASE WHEN level IS NOT NULL AND level NOT IN ('Low', 'Medium', 'High') THEN 'level_not_allowed' END",
    ] + [f"CASE WHEN {c} IS NOT NULL AND {sql_int(c)} IS NULL THEN 'not_integer:{c}' END" for c in _INTS]
    return "list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)"


_ANY_BAD_INT = " OR ".join(f"({c} IS NOT NULL AND {sql_int(c)} IS NULL)" for c in _INTS)

CHECK_PRIMARY_KEY_SQL = """
SELECT patient_id, count(*) AS row_count,
  CASE WHEN patient_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS reason
FROM survey_rows GROUP BY patient_id
HAVING patient_id IS NULL OR count(*) > 1
"""

CHECK_ALLOWED_VALUES_SQL = """
SELECT batch_id, line_no, patient_id, level FROM survey_rows
WHERE level IS NOT NULL AND level NOT IN ('Low', 'Medium', 'High')
"""

CHECK_MAX_LENGTH_SQL = """
SELECT batch_id, line_no, patient_id, CAST(length(rtrim(patient_id)) AS INTEGER) AS key_length
FROM survey_rows WHERE length(rtrim(patient_id)) > 50
"""

QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT batch_id, line_no, patient_id, reasons FROM (
  SELECT batch_id, line_no, patient_id, {_sql_reasons()} AS reasons FROM survey_rows
) WHERE len(reasons) > 0
"""

LOAD_READY_TABLES_SQL = f"""
WITH valid AS (
  SELECT * REPLACE (left(patient_id, {dict(PATIENT_LAYOUT.length_checks)['patient_id']}) AS patient_id) FROM survey_rows WHERE len({_sql_reasons()}) = 0
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC, batch_id DESC, line_no DESC) AS rn FROM valid
)
SELECT {sql_conformed()} FROM latest WHERE rn = 1
"""

VALIDATION_REPORT_SQL = f"""
WITH flagged AS (
  SELECT batch_id, line_no,
    CAST(patient_id IS NULL AS INTEGER) AS null_key,
    CAST(coalesce(length(rtrim(patient_id)) > 50, false) AS INTEGER) AS key_too_long,
    CAST(level IS NOT NULL AND level NOT IN ('Low', 'Medium', 'High') AS INTEGER) AS level_not_allowed,
    CAST({_ANY_BAD_INT} AS INTEGER) AS not_integer
  FROM survey_rows
), per_batch AS (
  SELECT batch_id, sum(null_key) AS null_key, sum(key_too_long) AS key_too_long,
    sum(level_not_allowed) AS level_not_allowed, sum(not_integer) AS not_integer,
    count(*) - count(DISTINCT line_no) AS repeated_line
  FROM flagged GROUP BY batch_id
), stacked AS (
  SELECT batch_id, 'null_key' AS rule, null_key AS violations FROM per_batch
  UNION ALL SELECT batch_id, 'key_too_long', key_too_long FROM per_batch
  UNION ALL SELECT batch_id, 'level_not_allowed', level_not_allowed FROM per_batch
  UNION ALL SELECT batch_id, 'not_integer', not_integer FROM per_batch
  UNION ALL SELECT batch_id, 'repeated_line', repeated_line FROM per_batch
)
SELECT s.batch_id, b.site_code, s.rule, CAST(s.violations AS BIGINT) AS violations
FROM stacked s LEFT JOIN survey_batches b ON s.batch_id = b.batch_id
WHERE s.violations > 0
"""

BATCH_RECONCILIATION_SQL = """
WITH landed AS (
  SELECT batch_id, count(*) AS landed_rows, count(DISTINCT line_no) AS distinct_lines
  FROM survey_rows GROUP BY batch_id
)
SELECT b.batch_id, b.site_code, b.declared_rows,
  coalesce(l.landed_rows, 0) AS landed_rows, coalesce(l.distinct_lines, 0) AS distinct_lines,
  coalesce(l.landed_rows, 0) - coalesce(l.distinct_lines, 0) AS repeated_rows,
  CASE WHEN coalesce(l.distinct_lines, 0) = 0 THEN 'missing'
       WHEN b.declared_rows IS NULL THEN 'unknown'
       WHEN b.declared_rows = l.distinct_lines THEN 'match' ELSE 'mismatch' END AS status
FROM survey_batches b LEFT JOIN landed l ON b.batch_id = l.batch_id
"""

HEAVY_KEY_REPORT_SQL = """
WITH keyed AS (SELECT patient_id FROM survey_rows WHERE patient_id IS NOT NULL),
total AS (SELECT count(*) AS n FROM keyed)
SELECT patient_id, count(*) AS row_count, count(*) / (SELECT n FROM total) AS share
FROM keyed GROUP BY patient_id
HAVING count(*) * 100 >= (SELECT n FROM total)
"""

SITE_QUALITY_SCORECARD_SQL = f"""
WITH keyed AS (SELECT patient_id FROM survey_rows WHERE patient_id IS NOT NULL),
heavy AS (
  SELECT patient_id FROM keyed GROUP BY patient_id
  HAVING count(*) * 100 >= (SELECT count(*) FROM keyed)
), flagged AS (
  SELECT r.batch_id, r.line_no, b.site_code,
    len({_sql_reasons()}) > 0 AS quarantined,
    r.patient_id IN (SELECT patient_id FROM heavy) AS heavy
  FROM survey_rows r LEFT JOIN survey_batches b ON r.batch_id = b.batch_id
), per_site AS (
  SELECT site_code, count(*) AS landed_rows,
    count(*) - count(DISTINCT (batch_id, line_no)) AS repeated_rows,
    sum(CASE WHEN quarantined THEN 1 ELSE 0 END) AS quarantined_rows,
    sum(CASE WHEN heavy THEN 1 ELSE 0 END) AS heavy_key_rows
  FROM flagged GROUP BY site_code
)
SELECT p.site_code, s.site_name, p.landed_rows, p.repeated_rows,
  CAST(p.quarantined_rows AS BIGINT) AS quarantined_rows, CAST(p.heavy_key_rows AS BIGINT) AS heavy_key_rows,
  p.quarantined_rows / p.landed_rows AS quarantine_share
FROM per_site p LEFT JOIN screening_sites s ON p.site_code = s.site_code
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS non_null, count(DISTINCT {c}) AS distinct_values,
  count(*) FILTER (WHERE trim({c}) = '') AS blank, count({sql_int(c)}) AS integer_values,
  min({sql_int(c)}) AS min_integer, max({sql_int(c)}) AS max_integer,
  CAST(max(length({c})) AS INTEGER) AS max_length
FROM survey_rows"""
    for c in _TEXT_FIELDS
)


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL keys and keys carried by more than one landed row, with their row counts."""
    t = SurveyTables(spark, tables_dir)
    return key_violations(t.rows.select(t.layout.key), [t.layout.key])


def check_allowed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose triage level is outside the declared set (NULL passes)."""
    t = SurveyTables(spark, tables_dir)
    (name, allowed), = [(n, a) for n, a in t.layout.domain_checks if n == "level"]
    return domain_violations(t.rows, name, allowed).select("batch_id", "line_no", t.layout.key, name)


def check_max_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose key exceeds its declared length once trailing spaces are dropped."""
    t = SurveyTables(spark, tables_dir)
    key = t.layout.key
    n = t.layout.key_field.max_length
    measured = t.rows.select("batch_id", "line_no", key, declared_length(key).alias("key_length"))
    return measured.where(F.col("key_length") > F.lit(n))


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split landed rows into accepted and quarantined tables; return the quarantine with reasons."""
    t = SurveyTables(spark, tables_dir)
    path = t.output_dir("quarantine")
    quality.split_quarantine(t.rows, t.layout, path)
    fields = T.StructType([t.rows.schema["batch_id"], t.rows.schema["line_no"], t.rows.schema[t.layout.key]]).add("reasons", T.ArrayType(T.StringType())).add("route", T.StringType())
    return spark.read.schema(fields).parquet(path).where("route = 'quarantine'").select("batch_id", "line_no", t.layout.key, "reasons")


def load_ready_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build both staged tables from valid lines only, so that the declared database tables accept every row.

    ``<output>/lines`` holds all lines split into accepted ones and those set
    aside with their reasons, ``<output>/stage1`` and ``<output>/stage2`` the tables; a
    rerun replaces all three.  Trailing spaces past a column's declared length are
    cut off, as the database does.  Returns the patients table as written.
    """
    t = SurveyTables(spark, tables_dir)
    out = t.output_dir("load_ready")
    quality.split_quarantine(t.rows, t.layout, f"{out}/lines")
    split = T.StructType([*t.rows.schema.fields, T.StructField("route", T.StringType())])
    valid = spark.read.schema(split).parquet(f"{out}/lines").where("route = 'accepted'").drop("route")
    run_stages(spark, valid.withColumns({name: F.substring(name, 1, n) for name, n in t.layout.length_checks}), t.layout, out)
    return read_stage(spark, out, *STAGE1)


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations per delivered batch and rule, for the intake desk."""
    t = SurveyTables(spark, tables_dir)
    return quality.validation_counts(t.rows, t.batches, t.layout)


def batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered batch's declared row count against the lines actually landed."""
    t = SurveyTables(spark, tables_dir)
    return quality.reconcile_batches(t.batches, t.rows)


def heavy_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding at least 1% of the rows with a key, such as placeholder ids."""
    t = SurveyTables(spark, tables_dir)
    return quality.heavy_keys(t.rows, t.layout.key, HEAVY_SHARE)


def approx_heavy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy keys from a bounded-memory frequent-items sketch, with estimated counts."""
    t = SurveyTables(spark, tables_dir)
    return quality.approx_heavy_keys(t.rows, t.layout.key, HEAVY_SHARE)


def approx_distinct_patients_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct patient keys per sending site, merged from per-day HLL sketches."""
    t = SurveyTables(spark, tables_dir)
    key = t.layout.key
    rows = t.rows.select("batch_id", "ingested_at", key)
    return quality.approx_distinct_by(rows, ["site_code"], key, dims=t.batches)


def site_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: landed rows, repeated lines, quarantined rows and rows of heavy keys."""
    t = SurveyTables(spark, tables_dir)
    heavy = quality.heavy_keys(t.rows, t.layout.key, HEAVY_SHARE)
    return quality.site_scorecard(t.rows, t.batches, t.sites, t.layout, heavy)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill, distinct values, blanks, integer conformity, range and longest text of each raw field."""
    t = SurveyTables(spark, tables_dir)
    return quality.column_profile(t.rows, quality.landed_schema_names(t.rows, t.layout))


def site_key_hygiene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: rows whose key is blank-like, a placeholder, padded, a variant spelling or too long."""
    t = SurveyTables(spark, tables_dir)
    heavy = quality.heavy_keys(t.rows, t.layout.key, HEAVY_SHARE)
    return quality.key_hygiene(t.rows, t.batches, t.layout, heavy, normalize_key)
