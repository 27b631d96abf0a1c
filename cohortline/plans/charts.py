"""Chart tables and intake monitors over the landed survey tables.

Most charts read the current patients (latest landed line per key, conformed).
Each public function takes a SparkSession and the folder of landed tables and
returns a DataFrame; ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.conform import canonical_level
from cohortline.functions.time import month_start, utc_date
from cohortline.operators import charts
from cohortline.operators.current import latest_rows
from cohortline.operators.signs import smallest_signs
from cohortline.plans.patients import sql_conformed, sql_latest_lines
from cohortline.plans.tables import SurveyTables
from cohortline.spec import PATIENT_LAYOUT

LATE_DAYS = 14
TOP_SITES = 10
EXPOSED_FROM = 5
RISK_FACTORS = (
    "air_pollution", "alcohol_use", "dust_allergy", "occupational_hazards", "genetic_risk",
    "chronic_lung_disease", "balanced_diet", "obesity", "smoking", "passive_smoker",
)
SYMPTOMS = (
    "chest_pain", "coughing_blood", "fatigue", "weight_loss", "shortness_of_breath", "wheezing",
    "swallowing_difficulty", "clubbing_finger_nails", "frequent_cold", "dry_cough", "snoring",
)
STRONG = (6, 8)
SIGN_SHARE, SIGN_PRECISION = 1, 90
QUANTILE_ACCURACY = 10_000

_MEASURES = [f.name for f in PATIENT_LAYOUT.fields if f.is_integer]
_SCORES = [m for m in _MEASURES if m not in ("age", "gender")]
_AGE_AND_SCORES = ["age"] + _SCORES

_CUR = f"cur AS (SELECT {sql_conformed()}, batch_id, line_no, ingested_at FROM ({sql_latest_lines()}))"
_CANON = ("CASE lower(trim(level)) WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' "
          "WHEN 'high' THEN 'High' ELSE 'Unknown' END")

CHART_DISTRIBUTION_SQL = f"""
WITH {_CUR}
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_bin, level, count(*) AS patient_count,
  count(*) / (SELECT count(*) FROM cur) AS share
FROM cur GROUP BY 1, 2
"""

CHART_METRIC_SUMMARY_SQL = f"""
WITH {_CUR}
""" + "\nUNION ALL\n".join(
    f"SELECT level, '{m}' AS measure, count({m}) AS n, avg({m}) AS mean, min({m}) AS min_value, "
    f"max({m}) AS max_value FROM cur GROUP BY level"
    for m in _AGE_AND_SCORES
)

SCORE_HISTOGRAM_SQL = f"""
WITH {_CUR}
""" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, {_CANON} AS level, {m} AS score, count(*) AS patient_count "
    f"FROM cur GROUP BY 2, 3"
    for m in _SCORES
)

RISK_CORRELATION_MATRIX_SQL = f"""
WITH {_CUR}
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, "
    f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 "
    f"AND stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN corr({a}, {b}) END AS correlation FROM cur"
    for i, a in enumerate(_AGE_AND_SCORES) for b in _AGE_AND_SCORES[i + 1:]
)

REGION_LEVEL_DISTRIBUTION_SQL = f"""
WITH {_CUR}, placed AS (
  SELECT s.region, {_CANON.replace("level", "c.level")} AS level
  FROM cur c LEFT JOIN survey_batches b ON c.batch_id = b.batch_id
  LEFT JOIN screening_sites s ON b.site_code = s.site_code
), counted AS (SELECT region, level, count(*) AS patient_count FROM placed GROUP BY 1, 2)
SELECT region, level, patient_count,
  patient_count / sum(patient_count) OVER (PARTITION BY region) AS share_in_region
FROM counted
"""

AGE_GENDER_PYRAMID_SQL = f"""
WITH {_CUR}
SELECT CASE WHEN age BETWEEN 0 AND 120 THEN CAST(floor(age / 5) * 5 AS INTEGER) END AS age_band,
  gender, count(*) AS patient_count
FROM cur GROUP BY 1, 2
"""

MONTHLY_SITE_LEVEL_COUNTS_SQL = f"""
WITH {_CUR}
SELECT CAST(date_trunc('month', b.period_start) AS DATE) AS month, b.site_code,
  {_CANON.replace("level", "c.level")} AS level, count(*) AS patient_count
FROM cur c LEFT JOIN survey_batches b ON c.batch_id = b.batch_id
GROUP BY 1, 2, 3
"""

TOP_SITES_BY_HIGH_SHARE_SQL = f"""
WITH {_CUR}, per_site AS (
  SELECT b.site_code, count(*) AS patients,
    count(*) FILTER (WHERE lower(trim(c.level)) = 'high') AS high_patients
  FROM cur c LEFT JOIN survey_batches b ON c.batch_id = b.batch_id GROUP BY 1
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY high_patients / patients DESC, patients DESC, site_code ASC) AS INTEGER) AS rank,
    site_code, patients, high_patients, high_patients / patients AS high_share
  FROM per_site
)
SELECT * FROM ranked WHERE rank <= {TOP_SITES}
"""

SITE_INTAKE_DAILY_SQL = """
SELECT b.site_code, CAST(timezone('UTC', r.ingested_at) AS DATE) AS day, count(DISTINCT r.batch_id) AS batches,
  count(DISTINCT (r.batch_id, r.line_no)) AS lines, count(*) AS landed_rows,
  count(DISTINCT r.patient_id) AS distinct_keys
FROM survey_rows r JOIN survey_batches b ON r.batch_id = b.batch_id
GROUP BY 1, 2
"""

LATE_BATCH_REPORT_SQL = f"""
WITH landed AS (SELECT batch_id, count(*) AS n FROM survey_rows GROUP BY batch_id)
SELECT b.batch_id, b.site_code, b.period_start, b.received_at,
  CAST(CAST(timezone('UTC', b.received_at) AS DATE) - b.period_start AS INTEGER) AS days_late,
  coalesce(l.n, 0) AS landed_rows
FROM survey_batches b LEFT JOIN landed l ON b.batch_id = l.batch_id
WHERE CAST(timezone('UTC', b.received_at) AS DATE) - b.period_start > {LATE_DAYS}
"""


RISK_FACTOR_ODDS_SQL = f"""
WITH {_CUR},
scored AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS risk_factor, {f} AS score, {_CANON} AS lvl, floor(age / 10) AS decade, gender FROM cur" for f in RISK_FACTORS
) + f"""),
cells AS (
  SELECT risk_factor, decade, gender,
    count(*) FILTER (WHERE score >= {EXPOSED_FROM} AND lvl = 'High')::DOUBLE AS a,
    count(*) FILTER (WHERE score >= {EXPOSED_FROM} AND lvl <> 'High')::DOUBLE AS b,
    count(*) FILTER (WHERE score < {EXPOSED_FROM} AND lvl = 'High')::DOUBLE AS c,
    count(*) FILTER (WHERE score < {EXPOSED_FROM} AND lvl <> 'High')::DOUBLE AS d
  FROM scored WHERE score BETWEEN 1 AND 8 AND lvl <> 'Unknown' GROUP BY 1, 2, 3
),
found AS (
  SELECT risk_factor, sum(a + b + c + d)::BIGINT AS n, sum(a) * sum(d) AS ad, sum(b) * sum(c) AS bc,
    sum(a * d / (a + b + c + d)) AS over_, sum(b * c / (a + b + c + d)) AS under
  FROM cells GROUP BY 1
)
SELECT f.risk_factor, coalesce(n, 0) AS patient_count, CASE WHEN bc > 0 THEN ad / bc END AS crude_odds_ratio,
  CASE WHEN under > 0 THEN over_ / under END AS adjusted_odds_ratio
FROM (SELECT unnest({list(RISK_FACTORS)}) AS risk_factor) f LEFT JOIN found USING (risk_factor)
"""


def _current(t: SurveyTables) -> DataFrame:
    return latest_rows(t.rows, t.layout)


def _current_with_batch(t: SurveyTables, *cols: str) -> DataFrame:
    return _current(t).join(t.batches.select("batch_id", *cols), "batch_id", "left")


def chart_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current patients and their share by age decade and triage level as stored."""
    t = SurveyTables(spark, tables_dir)
    return charts.distribution(_current(t), ["age", "level"], {"age": 10})


def chart_metric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum of age and every score per triage level as stored."""
    t = SurveyTables(spark, tables_dir)
    return charts.metric_summary(_current(t), ["level"], _AGE_AND_SCORES)


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current patients per score value of each risk and symptom score and canonical level."""
    t = SurveyTables(spark, tables_dir)
    cur = _current(t).withColumn("level", canonical_level("level"))
    return charts.histogram(cur, ["level"], _SCORES)


def risk_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair among age and the scores, over current patients."""
    t = SurveyTables(spark, tables_dir)
    return charts.correlation_matrix(_current(t), _AGE_AND_SCORES)


def region_level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current patients per health region and canonical level, with the share within the region."""
    t = SurveyTables(spark, tables_dir)
    cur = _current_with_batch(t, "site_code").join(t.sites.select("site_code", "region"), "site_code", "left")
    counted = cur.groupBy("region", canonical_level("level").alias("level")).agg(
        F.count(F.lit(1)).alias("patient_count")
    )
    return charts.share_within(counted, ["region"], "patient_count", "share_in_region")


def age_gender_pyramid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current patients by five-year age band (0 to 120, else NULL) and gender code."""
    t = SurveyTables(spark, tables_dir)
    age = F.col("age")
    band = F.when(age.between(0, 120), charts.binned("age", 5))
    return _current(t).groupBy(band.alias("age_band"), "gender").agg(F.count(F.lit(1)).alias("patient_count"))


def monthly_site_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current patients per survey month, site and canonical level."""
    t = SurveyTables(spark, tables_dir)
    cur = _current_with_batch(t, "site_code", "period_start")
    return cur.groupBy(
        month_start("period_start").alias("month"), "site_code", canonical_level("level").alias("level")
    ).agg(F.count(F.lit(1)).alias("patient_count"))


def top_sites_by_high_share(spark: SparkSession, tables_dir: str, k: int = TOP_SITES) -> DataFrame:
    """The ``k`` sites with the largest share of current patients triaged High."""
    t = SurveyTables(spark, tables_dir)
    cur = _current_with_batch(t, "site_code")
    per_site = cur.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count(F.when(canonical_level("level") == "High", F.lit(1))).alias("high_patients"),
    ).withColumn("high_share", (F.col("high_patients") / F.col("patients")).cast("double"))
    order = [F.col("high_share").desc(), F.col("patients").desc(), F.col("site_code").asc()]
    ranked = charts.top_k(per_site, order, k)
    return ranked.select(F.col("rank").cast("int"), "site_code", "patients", "high_patients", "high_share")


def approx_age_quantiles_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate age quartiles of current patients per canonical level."""
    t = SurveyTables(spark, tables_dir)
    cur = _current(t).where(F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = cur.groupBy(canonical_level("level").alias("level")).agg(F.count("age").alias("n"), q.alias("_q"))
    return agg.select("level", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75"])])


def site_intake_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and UTC day of landing: batches, lines, rows and distinct patient keys."""
    t = SurveyTables(spark, tables_dir)
    key = t.layout.key
    per_line = t.rows.groupBy("batch_id", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(utc_date("ingested_at")).alias("day"),
        F.max(key).alias(key),
    )
    placed = per_line.join(t.batches.select("batch_id", "site_code"), "batch_id")
    return placed.groupBy("site_code", "day").agg(
        F.countDistinct("batch_id").alias("batches"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("copies").cast("long").alias("landed_rows"),
        F.countDistinct(key).alias("distinct_keys"),
    )


def late_batch_report(spark: SparkSession, tables_dir: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Batches that arrived more than ``late_days`` whole days after their period start."""
    t = SurveyTables(spark, tables_dir)
    days = F.datediff(utc_date("received_at"), F.col("period_start"))
    late = t.batches.select("batch_id", "site_code", "period_start", "received_at", days.alias("days_late"))
    late = late.where(F.col("days_late") > late_days)
    landed = t.rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    return late.join(landed, "batch_id", "left").select(
        "batch_id", "site_code", "period_start", "received_at", F.col("days_late").cast("int"),
        F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
    )


SITE_SUBMISSION_LATENCY_SQL = """
WITH lines AS (
  SELECT DISTINCT batch_id, line_no, CAST(timezone('UTC', ingested_at) AS DATE) AS day FROM survey_rows
), timed AS (
  SELECT b.site_code, CAST(date_trunc('month', b.period_start) AS DATE) AS month,
    CAST(l.day - b.period_start AS INTEGER) AS days
  FROM lines l JOIN survey_batches b ON l.batch_id = b.batch_id
)
SELECT site_code, month, count(*) AS lines,
  quantile_cont(days, 0.25) AS p25_days, quantile_cont(days, 0.5) AS median_days,
  quantile_cont(days, 0.75) AS p75_days, max(days) AS max_days
FROM timed GROUP BY site_code, month
"""


def site_submission_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and survey month: landed lines and the quartiles of days from period start to landing.

    Lines are counted per (batch, landing day) before the join with the batch
    table; the quartiles are exact, interpolated, and weighted by those
    counts, so the aggregate holds one entry per distinct day value.
    """
    t = SurveyTables(spark, tables_dir)
    lines = t.rows.groupBy("batch_id", "line_no").agg(F.max(utc_date("ingested_at")).alias("day"))
    per_day = lines.groupBy("batch_id", "day").agg(F.count(F.lit(1)).alias("n"))
    timed = per_day.join(t.batches.select("batch_id", "site_code", "period_start"), "batch_id").select(
        "site_code", month_start("period_start").alias("month"),
        F.datediff("day", "period_start").alias("days"), "n",
    )
    q = F.percentile("days", [0.25, 0.5, 0.75], F.col("n"))
    agg = timed.groupBy("site_code", "month").agg(
        F.sum("n").cast("long").alias("lines"), q.alias("_q"), F.max("days").alias("max_days")
    )
    return agg.select(
        "site_code", "month", "lines",
        F.col("_q")[0].alias("p25_days"), F.col("_q")[1].alias("median_days"), F.col("_q")[2].alias("p75_days"),
        F.col("max_days").cast("int"),
    )


def risk_factor_odds(spark: SparkSession, tables_dir: str, exposed_from: int = EXPOSED_FROM) -> DataFrame:
    """How strongly each risk factor goes with a High triage level, before and after adjusting for age decade and gender."""
    t = SurveyTables(spark, tables_dir)
    rated = _current(t).withColumn("level", canonical_level("level")).where("level != 'Unknown'")
    strata = [F.floor(F.col("age") / 10), F.col("gender")]
    return charts.odds_ratios(rated, RISK_FACTORS, F.col("level") == "High", strata, exposed_from, (1, 8))


SYMPTOM_WARNING_SIGNS_SQL = f"""
WITH {_CUR},
held AS (
  SELECT {" + ".join(f"CASE WHEN {s} BETWEEN {STRONG[0]} AND {STRONG[1]} THEN {1 << i} ELSE 0 END" for i, s in enumerate(SYMPTOMS))} AS bits,
    {_CANON} = 'High' AS high
  FROM cur WHERE {_CANON} <> 'Unknown'
),
signs AS (
  SELECT s.sign, count(*) AS n, count(*) FILTER (WHERE high) AS highs
  FROM range(1, {1 << len(SYMPTOMS)}) s(sign) JOIN held ON held.bits & s.sign = s.sign GROUP BY s.sign
  HAVING count(*) * 100 >= (SELECT count(*) FROM held) * {SIGN_SHARE} AND count(*) FILTER (WHERE high) * 100 >= count(*) * {SIGN_PRECISION}
)
SELECT list_filter([{", ".join(f"CASE WHEN sign & {1 << i} <> 0 THEN '{s}' END" for i, s in enumerate(SYMPTOMS))}], lambda x: x IS NOT NULL) AS symptoms,
  n AS patient_count, highs AS high_patients, highs / n AS high_share
FROM signs a WHERE NOT EXISTS (SELECT 1 FROM signs b WHERE b.sign <> a.sign AND a.sign & b.sign = b.sign)
"""


def symptom_warning_signs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest combinations of strong symptoms that nearly always go with a High triage level."""
    t = SurveyTables(spark, tables_dir)
    rated = _current(t).withColumn("level", canonical_level("level")).where("level != 'Unknown'")
    strong = {s: F.col(s).between(*STRONG) for s in SYMPTOMS}
    signs = smallest_signs(rated, strong, F.col("level") == "High", SIGN_SHARE, SIGN_PRECISION)
    return signs.select(F.col("flags").alias("symptoms"), F.col("n").alias("patient_count"), F.col("n_outcome").alias("high_patients"), (F.col("n_outcome") / F.col("n")).alias("high_share"))
