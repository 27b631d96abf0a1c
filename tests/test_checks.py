import pytest
from pyspark.sql import functions as F

from cohortline.plans import checks
from cohortline.plans.tables import SurveyTables
from cohortline.sources.jdbc import declared_violations
from tests.compare import assert_same, duck

CASES = [
    ("check_primary_key", checks.CHECK_PRIMARY_KEY_SQL),
    ("check_allowed_values", checks.CHECK_ALLOWED_VALUES_SQL),
    ("check_max_length", checks.CHECK_MAX_LENGTH_SQL),
    ("quarantine_invalid_rows", checks.QUARANTINE_INVALID_ROWS_SQL),
    ("load_ready_tables", checks.LOAD_READY_TABLES_SQL),
    ("validation_report", checks.VALIDATION_REPORT_SQL),
    ("batch_reconciliation", checks.BATCH_RECONCILIATION_SQL),
    ("heavy_key_report", checks.HEAVY_KEY_REPORT_SQL),
    ("site_quality_scorecard", checks.SITE_QUALITY_SCORECARD_SQL),
    ("column_profile", checks.COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, odd, name, sql):
    df = getattr(checks, name)(spark, odd)
    assert_same(df, duck(odd), sql)


def test_quarantine_split_is_whole(spark, odd):
    from cohortline.plans.tables import SurveyTables
    from cohortline.operators.quality import split_quarantine

    t = SurveyTables(spark, odd)
    good, bad = split_quarantine(t.rows, t.layout, t.run_dir("test-quarantine"))
    n_good, n_bad = spark.read.parquet(good).count(), spark.read.parquet(bad).count()
    assert n_good + n_bad == t.rows.count()
    assert spark.read.parquet(good).where(F.size("reasons") > 0).count() == 0
    assert set(spark.read.parquet(bad).columns) >= set(t.rows.columns)


def test_quarantine_split_writes_without_a_sort(spark, tmp_path, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from cohortline.operators.quality import split_quarantine
    from cohortline.spec import PATIENT_LAYOUT

    limit, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: seen.append(int(spark.conf.get(limit))) or write(self, path))
    before = spark.conf.get(limit, None)
    rows = [tuple(level if n == "level" else "1" for n in PATIENT_LAYOUT.names) for level in ("Low", "odd", "High")]
    parts = split_quarantine(spark.createDataFrame(rows, PATIENT_LAYOUT.text_schema()).coalesce(1), PATIENT_LAYOUT, str(tmp_path / "split"))
    assert [spark.read.parquet(p).count() for p in parts] == [2, 1]
    assert len(seen) == 1 and seen[0] > len(parts)  # at the limit itself, Spark sorts
    assert spark.conf.get(limit, None) == before


def test_rules_on_edge_rows(spark):
    from cohortline.operators.constraints import rule_reasons
    from cohortline.spec import PATIENT_LAYOUT

    names = PATIENT_LAYOUT.names
    base = {n: "1" for n in names}
    base["level"] = "Low"
    rows = [
        dict(base, patient_id=None),
        dict(base, patient_id="K" * 50 + "   "),
        dict(base, patient_id=" " + "K" * 50),
        dict(base, level="low"),
        dict(base, level=None),
        dict(base, age="2.5", snoring="NA"),
        dict(base, age=" 33 "),
    ]
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], PATIENT_LAYOUT.text_schema())
    got = [r[0] for r in df.select(rule_reasons(PATIENT_LAYOUT)).collect()]
    assert got == [
        ["null_key"], [], ["key_too_long"], ["level_not_allowed"], [],
        ["not_integer:age", "not_integer:snoring"], [],
    ]


def test_approx_heavy_keys_bounds(spark, medium):
    exact = {r[0]: r[1] for r in checks.heavy_key_report(spark, medium).collect()}
    approx = {r[0]: r[1] for r in checks.approx_heavy_keys(spark, medium).collect()}
    rows = checks.SurveyTables(spark, medium).rows.where(F.col("patient_id").isNotNull())
    n = rows.count()
    counts = {r[0]: r[1] for r in rows.groupBy("patient_id").count().where(F.col("count") * 200 >= n).collect()}
    assert set(exact) <= set(approx)
    for k, est in approx.items():
        assert k in counts, "reported key under half the threshold"
        assert abs(est - counts[k]) <= 0.001 * n


def test_approx_distinct_by_site(spark, medium):
    t = checks.SurveyTables(spark, medium)
    exact = {
        r[0]: r[1]
        for r in t.rows.join(t.batches, "batch_id").where(F.col("patient_id").isNotNull())
        .groupBy("site_code").agg(F.countDistinct("patient_id")).collect()
    }
    approx = {r[0]: r[1] for r in checks.approx_distinct_patients_by_site(spark, medium).collect()}
    assert set(exact) == set(approx)
    for site, n in exact.items():
        assert abs(approx[site] - n) <= 0.05 * n


def test_site_key_hygiene_against_python(spark, odd):
    import re

    from cohortline.operators.identity import normalize_key_text

    t = checks.SurveyTables(spark, odd)
    site_of = {r.batch_id: r.site_code for r in t.batches.collect()}
    keys = [(r.batch_id, r.patient_id) for r in t.rows.select("batch_id", "patient_id").collect()]
    keyed = [k for _, k in keys if k is not None]
    counts = {}
    for k in keyed:
        counts[k] = counts.get(k, 0) + 1
    heavy = {k for k, c in counts.items() if c * 100 >= len(keyed)}
    space = "[ \t\n\x0b\f\r\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
    want = {}
    for b, k in keys:
        site = site_of.get(b)
        w = want.setdefault(site, [0] * 7)
        stripped = None if k is None else re.sub(f"^{space}|{space}$", "", k)
        blank = k is None or stripped == "" or stripped.lower() in ("-", "null", "n/a")
        flags = [
            blank,
            k in heavy,
            k is not None and stripped != k,
            k is not None and not blank and normalize_key_text(k) != k,
            k is not None and len(k.rstrip(" ")) > 50,
        ]
        w[0] += 1
        for i, f in enumerate(flags):
            w[i + 1] += int(f)
        w[6] += int(not any(flags))
    got = {r.site_code: [r.landed_rows, r.blank_like_rows, r.placeholder_rows, r.padded_rows, r.variant_rows,
                         r.over_length_rows, r.clean_rows] for r in checks.site_key_hygiene(spark, odd).collect()}
    assert got == want


def test_load_ready_tables_keep_the_declaration(spark, small, tmp_path):
    t = SurveyTables(spark, small)
    first = t.rows.where("patient_id IS NOT NULL AND level = 'High'").limit(1)
    padded = [first.withColumn("patient_id", F.rpad(F.lit("padded"), n, " ")) for n in (50, 55, 60)]
    rows = t.rows.unionByName(padded[0]).unionByName(padded[1]).unionByName(padded[2])
    rows.write.parquet(str(tmp_path / "survey_rows.parquet"))
    t.table("field_specs").write.parquet(str(tmp_path / "field_specs.parquet"))
    got = checks.load_ready_tables(spark, str(tmp_path))
    assert declared_violations(got, t.layout).count() == 0
    assert got.where("rtrim(patient_id) = 'padded'").count() == 1
