import pytest
from pyspark.sql import functions as F

from cohortline.plans import patients
from tests.compare import assert_same, duck


@pytest.mark.parametrize("fixture", ["small", "odd"])
def test_latest_patient_rows(spark, request, fixture):
    d = request.getfixturevalue(fixture)
    df = patients.latest_patient_rows(spark, d)
    assert df.columns[-3:] == ["batch_id", "line_no", "ingested_at"]
    assert_same(df, duck(d), patients.LATEST_PATIENT_ROWS_SQL)


def test_latest_rows_ignore_partitioning(spark, small):
    from cohortline.operators.current import latest_rows
    from cohortline.plans.tables import SurveyTables

    t = SurveyTables(spark, small)
    a = latest_rows(t.rows.repartition(1), t.layout)
    b = latest_rows(t.rows.repartition(7, "line_no"), t.layout)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_conform_types(spark, odd):
    df = patients.conform_types(spark, odd)
    assert_same(df, duck(odd), patients.CONFORM_TYPES_SQL)


def test_patients_as_of(spark, odd):
    assert_same(patients.patients_as_of(spark, odd), duck(odd), patients.PATIENTS_AS_OF_SQL)


def test_as_of_after_end_equals_latest(spark, small):
    late = patients.patients_as_of(spark, small, "2030-01-01 00:00:00")
    now = patients.latest_patient_rows(spark, small)
    assert late.exceptAll(now).count() == 0 and now.exceptAll(late).count() == 0


def test_change_feed(spark, odd):
    assert_same(patients.patients_change_feed(spark, odd), duck(odd), patients.PATIENTS_CHANGE_FEED_SQL)


def test_clean_and_feature_stage(spark, odd):
    con = duck(odd)
    s1 = patients.clean_stage(spark, odd)
    assert_same(s1, con, patients.CLEAN_STAGE_SQL)
    s2 = patients.feature_stage(spark, odd)
    assert s2.columns[0] == "patient_id" and "level" not in s2.columns and len(s2.columns) == 12
    assert_same(s2, con, patients.FEATURE_STAGE_SQL)
    # stage 2 is the projection of stage 1 as written
    s1 = patients.clean_stage(spark, odd)
    assert s2.exceptAll(s1.select(*s2.columns)).count() == 0


def test_to_int_rule(spark):
    from cohortline.functions.conform import to_int

    vals = [" 33 ", "2.5", "4.0", "NA", "3000000000", "-1", "+7", "007", "", " ", None, " 33", "2147483647", "-2147483648"]
    df = spark.createDataFrame([(v,) for v in vals], "x string")
    got = [r[0] for r in df.select(to_int("x")).collect()]
    assert got == [33, None, None, None, None, -1, 7, 7, None, None, None, None, 2147483647, -2147483648]


def test_plan_shuffles_once(spark, small):
    from cohortline.operators.current import latest_rows
    from cohortline.plans.tables import SurveyTables

    t = SurveyTables(spark, small)
    df = latest_rows(t.table("survey_rows"), t.layout)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert df.select(F.countDistinct("patient_id")).first()[0] == df.count()


def test_stage_plans(spark, small, tmp_path):
    from cohortline.operators.clean import select_features
    from cohortline.plans.stages import STAGE1, clean_records, clean_stage
    from cohortline.plans.tables import SurveyTables
    from cohortline.sources.parquet import read_stage

    t = SurveyTables(spark, small)
    stage1 = clean_records(t.table("survey_rows"), t.layout)
    plan1 = stage1._jdf.queryExecution().executedPlan().toString()
    assert plan1.count("Exchange") == 1 and "Python" not in plan1
    clean_stage(t.table("survey_rows"), t.layout, str(tmp_path))
    stage2 = select_features(read_stage(spark, str(tmp_path), *STAGE1), t.layout.feature_names)
    plan2 = stage2._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan2


def test_as_of_keys_only_appear(spark, odd):
    moments = ["2026-03-01 00:00:00", "2026-07-01 00:00:00", "2026-11-01 00:00:00"]
    keys = [
        {r[0] for r in patients.patients_as_of(spark, odd, m).select("patient_id").collect()} for m in moments
    ]
    assert keys[0] <= keys[1] <= keys[2]


def test_lines_are_conformed_before_they_are_reduced(spark, small, capsys):
    latest_patient_rows = patients.latest_patient_rows(spark, small)
    capsys.readouterr()
    latest_patient_rows.explain()
    assert "RLIKE" in capsys.readouterr().out.split("partial_max", 1)[1]
