import pytest
from pyspark.sql import functions as F

from cohortline.plans import load
from cohortline.plans.stages import clean_stage, feature_stage
from cohortline.plans.tables import SurveyTables
from cohortline.sources import jdbc
from cohortline.spec import PATIENT_LAYOUT

# a made-up target: no driver is registered for this URL, so every connection fails
UNREACHABLE = jdbc.JdbcTarget(url="jdbc:nosuchdb://127.0.0.1:1/none", user="loader", password="s3cret-made-up")


@pytest.fixture(scope="module")
def stage_root(spark, small, tmp_path_factory):
    t = SurveyTables(spark, small)
    root = str(tmp_path_factory.mktemp("stages"))
    clean_stage(t.rows, t.layout, root)
    feature_stage(spark, t.layout, root)
    return root


def test_missing_root_fails_before_loading(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load.load_job(spark, str(tmp_path / "absent"), UNREACHABLE)


def test_failed_table_does_not_stop_the_next(spark, stage_root):
    rows = load.load_job(spark, stage_root, UNREACHABLE).collect()
    assert [r.table_name for r in rows] == ["patients", "patients_features"]
    assert all(r.status == "failed" and r.row_count is None and r.error for r in rows)
    assert not any("s3cret-made-up" in r.error for r in rows)
    assert "s3cret" not in repr(UNREACHABLE)


def test_declared_load_refuses_bad_rows_before_connecting(spark):
    df = spark.createDataFrame(
        [("P1", "Low"), ("P1", "High"), (None, "Low"), ("K" * 51, "Low"), ("P9", "low"), ("P8", None)],
        "patient_id string, level string",
    )
    bad = jdbc.declared_violations(df, PATIENT_LAYOUT).count()
    assert bad == 5
    assert jdbc.load_declared(spark, df, UNREACHABLE, "patients", PATIENT_LAYOUT) == ("patients", "refused", None, 5)


def test_declared_ddl_keeps_constraints():
    ddl = jdbc.declared_ddl("patients", PATIENT_LAYOUT)
    assert ddl.startswith("CREATE TABLE IF NOT EXISTS patients (patient_id VARCHAR(50) PRIMARY KEY, age INTEGER")
    assert "level TEXT CHECK (level IN ('Low', 'Medium', 'High'))" in ddl


def test_compare_tables_counts_multisets(spark):
    a = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (3, "y")], "k int, v string")
    (r,) = jdbc.compare_tables(a, b, "t").collect()
    assert (r.staged_rows, r.loaded_rows, r.missing_rows, r.extra_rows, r.matches) == (3, 3, 1, 1, False)
    (same,) = jdbc.compare_tables(a, a, "t").collect()
    assert same.matches


def test_end_to_end_raises_after_trying_both(spark, small, tmp_path):
    t = SurveyTables(spark, small)
    with pytest.raises(load.LoadFailed) as err:
        load.etl_end_to_end(spark, t.archives, str(tmp_path / "etl"), UNREACHABLE)
    assert "patients" in str(err.value) and "patients_features" in str(err.value)
    stage1 = spark.read.parquet(str(tmp_path / "etl" / "stage1" / "patients"))
    assert stage1.where(F.col("patient_id").isNull()).count() == 0
    assert stage1.count() == stage1.select("patient_id").distinct().count()
