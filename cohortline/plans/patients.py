"""Patient tables over the landed survey lines.

Each public function takes a SparkSession and the folder holding the landed
tables, and returns a DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over the landed tables (as views named after them); the
tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators.clean import conform
from cohortline.operators.current import change_feed, latest_rows, patients_as_of as _as_of
from cohortline.operators.upsert import upsert_batches
from cohortline.operators.withdrawal import latest_with_and_without, remaining_patients, withdrawal_report
from cohortline.plans.stages import STAGE1, STAGE2, clean_stage as _clean_stage
from cohortline.plans.stages import feature_stage as _feature_stage
from cohortline.plans.tables import SurveyTables
from cohortline.sources.parquet import read_stage
from cohortline.spec import PATIENT_LAYOUT
from cohortline.streaming.changes import read_log

FAULTY_SITE = "S07"
DEFAULT_AS_OF = "2026-07-01 00:00:00"
DEFAULT_T1 = "2026-07-01 00:00:00"
DEFAULT_T2 = "2026-10-01 00:00:00"


def sql_int(c: str, src: str = "") -> str:
    """SQL text of the integer rule: trimmed text of sign and digits, in 32-bit range."""
    x = f"{src}{c}"
    return f"TRY_CAST(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN trim({x}) END AS INTEGER)"


def sql_conformed(src: str = "") -> str:
    """SQL select list of the 25 declared columns, conformed."""
    cols = []
    for f in PATIENT_LAYOUT.fields:
        cols.append(f"{sql_int(f.name, src)} AS {f.name}" if f.is_integer else f"{src}{f.name} AS {f.name}")
    return ",\n  ".join(cols)


def sql_latest_lines(where: str = "") -> str:
    """SQL of the latest line per non-NULL key, raw, with rn = 1."""
    cond = f" AND {where}" if where else ""
    return (
        "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id "
        "ORDER BY ingested_at DESC, batch_id DESC, line_no DESC) AS rn "
        f"FROM survey_rows WHERE patient_id IS NOT NULL{cond}) WHERE rn = 1"
    )


LATEST_PATIENT_ROWS_SQL = f"""
SELECT {sql_conformed()}, batch_id, line_no, ingested_at
FROM ({sql_latest_lines()})
"""

PATIENTS_AS_OF_SQL = f"""
SELECT {sql_conformed()}, batch_id, line_no, ingested_at
FROM ({sql_latest_lines("ingested_at <= TIMESTAMPTZ '" + DEFAULT_AS_OF + "+00'")})
"""

CONFORM_TYPES_SQL = f"""
SELECT batch_id, line_no, {sql_conformed()},
  NULLIF(concat_ws(',', {", ".join(
    f"CASE WHEN {f.name} IS NOT NULL AND {sql_int(f.name)} IS NULL THEN '{f.name}' END"
    for f in PATIENT_LAYOUT.fields if f.is_integer)}), '') AS cast_errors
FROM survey_rows
"""

CLEAN_STAGE_SQL = f"""
SELECT {sql_conformed()}
FROM ({sql_latest_lines()})
"""

FEATURE_STAGE_SQL = f"""
SELECT {", ".join(PATIENT_LAYOUT.feature_names)}
FROM ({CLEAN_STAGE_SQL})
"""

_NON_KEY_DIFF = " OR ".join(
    f"a.{f.name} IS DISTINCT FROM b.{f.name}" for f in PATIENT_LAYOUT.fields if not f.is_key
)

PATIENTS_CHANGE_FEED_SQL = f"""
WITH s2 AS (
  SELECT {sql_conformed()}, ingested_at
  FROM ({sql_latest_lines("ingested_at <= TIMESTAMPTZ '" + DEFAULT_T2 + "+00'")})
), s1 AS (
  SELECT {sql_conformed()}
  FROM ({sql_latest_lines("ingested_at <= TIMESTAMPTZ '" + DEFAULT_T1 + "+00'")})
)
SELECT CASE WHEN a.patient_id IS NULL THEN 'insert' ELSE 'update' END AS change,
  {", ".join("b." + n for n in PATIENT_LAYOUT.names)}, b.ingested_at AS changed_at
FROM s2 b LEFT JOIN s1 a ON a.patient_id = b.patient_id
WHERE a.patient_id IS NULL OR {_NON_KEY_DIFF}
"""


def latest_patient_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current patients: the latest landed line per exact key, conformed, with its provenance."""
    t = SurveyTables(spark, tables_dir)
    return latest_rows(t.rows, t.layout)


def patients_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The current-patients table as it stood at ``as_of`` (UTC)."""
    t = SurveyTables(spark, tables_dir)
    return _as_of(t.rows, t.layout, _utc(as_of))


def patients_change_feed(spark: SparkSession, tables_dir: str,
                         t1: str = DEFAULT_T1, t2: str = DEFAULT_T2) -> DataFrame:
    """Current-patient rows inserted or changed between ``t1`` and ``t2`` (UTC)."""
    t = SurveyTables(spark, tables_dir)
    return change_feed(t.rows, t.layout, _utc(t1), _utc(t2))


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line with declared names and types, and the fields that failed to conform."""
    t = SurveyTables(spark, tables_dir)
    return conform(t.rows, t.layout, keep=["batch_id", "line_no"])


def clean_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 1 over the landed lines: write stage1/patients and return it as written."""
    t = SurveyTables(spark, tables_dir)
    root = t.output_dir("transform")
    _clean_stage(t.rows, t.layout, root)
    return read_stage(spark, root, *STAGE1)


def feature_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 2: write stage2/patients_features from the written stage 1 table and return it."""
    t = SurveyTables(spark, tables_dir)
    root = t.output_dir("transform")
    _clean_stage(t.rows, t.layout, root)
    _feature_stage(spark, t.layout, root)
    return read_stage(spark, root, *STAGE2)


def _utc(ts: str) -> str:
    """Timestamp text with an explicit UTC offset, so the session time zone does not shift it."""
    return ts if ts.endswith(("Z", "+00:00")) else ts + "+00:00"


INCREMENTAL_UPSERT_SQL = f"""
WITH keyed AS (SELECT * FROM survey_rows WHERE patient_id IS NOT NULL),
first_seen AS (SELECT patient_id, min(ingested_at) AS first_seen_at FROM keyed GROUP BY patient_id)
SELECT {sql_conformed("l.")}, l.batch_id AS source_batch_id, l.ingested_at AS updated_at, f.first_seen_at
FROM ({sql_latest_lines()}) l JOIN first_seen f ON l.patient_id = f.patient_id
"""


def incremental_upsert(spark: SparkSession, tables_dir: str, batches_per_commit: int = 1) -> DataFrame:
    """Merge delivered batches, in arrival order, into a restartable current-patients table.

    Each batch is merged as one committed upsert that writes only what the batch
    brings; batches merged before are skipped while their lines stay the same,
    so a rerun resumes with the first unmerged batch.
    """
    t = SurveyTables(spark, tables_dir)
    return upsert_batches(t.rows, t.batches, t.layout, t.output_dir("upsert", "target"), batches_per_commit)


WITHDRAW_DELIVERIES_SQL = f"""
WITH withdrawn AS (SELECT batch_id FROM survey_batches WHERE site_code = '{FAULTY_SITE}'),
before AS ({sql_latest_lines()}),
after AS (SELECT {sql_conformed()}, batch_id FROM ({sql_latest_lines("batch_id NOT IN (SELECT batch_id FROM withdrawn)")}))
SELECT b.patient_id, CASE WHEN a.patient_id IS NULL THEN 'removed' ELSE 'restored' END AS action,
  b.batch_id AS withdrawn_batch_id, a.batch_id AS restored_batch_id, {", ".join("a." + n for n in PATIENT_LAYOUT.names[1:])}
FROM before b LEFT JOIN after a ON a.patient_id = b.patient_id
WHERE b.batch_id IN (SELECT batch_id FROM withdrawn)
"""


def withdraw_deliveries(spark: SparkSession, tables_dir: str, withdrawn: DataFrame | None = None) -> DataFrame:
    """Take the lines of ``withdrawn`` batches out of the current patients; by default all batches of one faulty site.

    ``<output>/withdrawn`` remembers the batches, so withdrawing them together
    or one after another ends in the same table, and withdrawing them again
    changes nothing.  ``<output>/patients`` is the current-patients table after
    all withdrawals.  Returns one row per key whose latest line was withdrawn,
    now or before, with the values it was given back.
    """
    t = SurveyTables(spark, tables_dir)
    out, run = t.output_dir("withdrawal"), t.run_dir("withdrawal")
    asked = t.batches.where(F.col("site_code") == FAULTY_SITE) if withdrawn is None else withdrawn
    earlier = read_log(spark, f"{out}/withdrawn", "batch_id long")
    asked.select(F.col("batch_id").cast("long")).distinct().join(earlier, "batch_id", "left_anti").write.mode("append").parquet(f"{out}/withdrawn")
    latest_with_and_without(t.rows, spark.read.parquet(f"{out}/withdrawn"), t.layout).write.parquet(run)
    both = spark.read.parquet(run)
    remaining_patients(both, t.layout).write.mode("overwrite").parquet(f"{out}/patients")
    return withdrawal_report(both, t.layout)
