"""Patient identity and history queries over the landed survey tables.

Each public function takes a SparkSession and the folder of landed tables and
returns a DataFrame; ``*_SQL`` constants state results that plain SQL can
express (normalising keys needs Unicode NFKC, which the SQL engine used in the
tests lacks, so those queries are tested against brute-force Python versions instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortline.operators import history, identity
from cohortline.operators.current import latest_rows
from cohortline.plans.patients import sql_conformed, sql_latest_lines
from cohortline.plans.tables import SurveyTables
from cohortline.spec import PATIENT_LAYOUT

_NON_KEY = PATIENT_LAYOUT.non_key_names
_MEASURES = ["age"] + [f.name for f in PATIENT_LAYOUT.fields if f.is_integer and f.name not in ("age", "gender")]
_CUR = f"cur AS (SELECT {sql_conformed()}, batch_id, line_no, ingested_at FROM ({sql_latest_lines()}))"
_LINES = (
    "lines AS (SELECT DISTINCT ON (batch_id, line_no) * FROM survey_rows WHERE patient_id IS NOT NULL)"
)
_CLINES = f"clines AS (SELECT batch_id, line_no, ingested_at, {sql_conformed()} FROM lines)"
_CANON_OF = ("CASE lower(trim({c})) WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' "
             "WHEN 'high' THEN 'High' END")

DUPLICATE_CONFLICTS_SQL = f"""
WITH {_LINES}, per_key AS (
  SELECT patient_id, count(*) AS line_count, list_filter([{", ".join(
    f"CASE WHEN count(DISTINCT {c}) + CAST(count(*) > count({c}) AS INTEGER) > 1 THEN '{c}' END" for c in _NON_KEY
  )}], lambda x: x IS NOT NULL) AS differing_columns
  FROM lines GROUP BY patient_id HAVING count(*) >= 2
)
SELECT * FROM per_key WHERE len(differing_columns) > 0
"""

SUSPECTED_DUPLICATE_PATIENTS_SQL = f"""
WITH {_CUR}
SELECT min(patient_id) AS first_key, list_sort(list(patient_id)) AS patient_ids, count(*) AS group_size
FROM cur WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _NON_KEY)}
GROUP BY {", ".join(_NON_KEY)} HAVING count(*) >= 2
"""

LEVEL_CHANGE_REPORT_SQL = f"""
WITH ordered AS (
  SELECT patient_id, ingested_at, {_CANON_OF.format(c="level")} AS lvl,
    row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at, batch_id, line_no) AS rf,
    row_number() OVER (PARTITION BY patient_id ORDER BY ingested_at DESC, batch_id DESC, line_no DESC) AS rl
  FROM survey_rows WHERE patient_id IS NOT NULL
), f AS (SELECT * FROM ordered WHERE rf = 1), l AS (SELECT * FROM ordered WHERE rl = 1)
SELECT f.patient_id, f.lvl AS first_level, l.lvl AS latest_level, f.ingested_at AS first_at,
  l.ingested_at AS latest_at,
  CASE WHEN (CASE l.lvl WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END)
          > (CASE f.lvl WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END) THEN 'up' ELSE 'down' END AS direction
FROM f JOIN l ON f.patient_id = l.patient_id
WHERE f.lvl IS NOT NULL AND l.lvl IS NOT NULL AND f.lvl <> l.lvl
"""

SCORE_DRIFT_BY_MEASURE_SQL = f"""
WITH {_LINES}, {_CLINES}, paired AS (
  SELECT {", ".join(f"{m}, lag({m}) OVER w AS prev_{m}" for m in _MEASURES)},
    row_number() OVER w AS pos
  FROM clines WINDOW w AS (PARTITION BY patient_id ORDER BY ingested_at, batch_id, line_no)
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, count(*) FILTER (WHERE pos > 1 AND {m} IS NOT NULL AND prev_{m} IS NOT NULL) AS n_pairs, "
    f"count(*) FILTER (WHERE pos > 1 AND {m} <> prev_{m}) AS n_changed, "
    f"avg(abs({m} - prev_{m})) FILTER (WHERE pos > 1) AS mean_abs_change FROM paired"
    for m in _MEASURES
)

_SAME_AS_PREV = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in _NON_KEY)

PATIENT_HISTORY_SCD2_SQL = f"""
WITH {_LINES}, {_CLINES}, flagged AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR NOT ({_SAME_AS_PREV}) THEN 1 ELSE 0 END AS starts
  FROM clines WINDOW w AS (PARTITION BY patient_id ORDER BY ingested_at, batch_id, line_no)
), starts AS (
  SELECT * FROM flagged WHERE starts = 1
)
SELECT patient_id, {", ".join(_NON_KEY)},
  CAST(row_number() OVER w AS INTEGER) AS version,
  ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to,
  lead(ingested_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY patient_id ORDER BY ingested_at, batch_id, line_no)
"""


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose distinct landed lines disagree, with the fields that disagree."""
    t = SurveyTables(spark, tables_dir)
    return identity.field_conflicts(t.rows, t.layout)


def key_variant_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized keys reached from several raw spellings, with the spellings and their rows."""
    t = SurveyTables(spark, tables_dir)
    return identity.key_variants(t.rows, t.layout.key)


def suspected_duplicate_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of keys whose current survey answers are identical in every field."""
    t = SurveyTables(spark, tables_dir)
    return identity.shared_profiles(latest_rows(t.rows, t.layout), t.layout)


def duplicate_patient_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of keys linked by normalized key or identical current profile."""
    t = SurveyTables(spark, tables_dir)
    return identity.identity_components(latest_rows(t.rows, t.layout), t.layout)


def level_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose triage level differs between their first and latest landed survey."""
    t = SurveyTables(spark, tables_dir)
    return history.level_changes(t.rows, t.layout)


def score_drift_by_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much consecutive submissions of a key change each answer."""
    t = SurveyTables(spark, tables_dir)
    return history.answer_drift(history.distinct_lines(t.rows, t.layout), t.layout.key, _MEASURES)


def patient_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of each key's survey values; written as a table split by is_current."""
    t = SurveyTables(spark, tables_dir)
    path = t.output_dir("history")
    history.write_history(history.versions(history.distinct_lines(t.rows, t.layout), t.layout), path)
    return history.read_history(spark, path).select(
        t.layout.key, *t.layout.non_key_names, "version", "valid_from", "valid_to", "is_current"
    )
