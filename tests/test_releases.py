"""Withdrawals, research releases, drift and odds against SQL that states them, and on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cohortline.operators.drift import feature_drift
from cohortline.operators.release import large_groups
from cohortline.operators.signs import smallest_signs
from cohortline.plans import charts, patients, research
from cohortline.plans.tables import SurveyTables
from tests.compare import assert_same, duck

QUERIES = [
    (patients.withdraw_deliveries, patients.WITHDRAW_DELIVERIES_SQL),
    (research.research_release, research.RESEARCH_RELEASE_SQL),
    (charts.risk_factor_odds, charts.RISK_FACTOR_ODDS_SQL),
    (charts.symptom_warning_signs, charts.SYMPTOM_WARNING_SIGNS_SQL),
]


@pytest.mark.parametrize("fixture", ["small", "odd"])
@pytest.mark.parametrize("query, sql", QUERIES, ids=lambda q: getattr(q, "__name__", ""))
def test_queries_match_sql(spark, request, fixture, query, sql):
    tables = request.getfixturevalue(fixture)
    assert_same(query(spark, tables), duck(tables), sql)


def test_withdrawing_again_or_in_steps_ends_in_the_same_table(spark, small, tmp_path):
    t = SurveyTables(spark, small)
    ids = [r.batch_id for r in t.batches.orderBy("batch_id").limit(4).collect()]
    tables = []
    for name, steps in (("together", [ids]), ("apart", [ids[:2], ids[2:], ids[:1]])):
        root = tmp_path / name
        for table in ("survey_rows", "survey_batches", "field_specs"):
            t.table(table).write.parquet(str(root / f"{table}.parquet"))
        for step in steps:
            patients.withdraw_deliveries(spark, str(root), spark.createDataFrame([(i,) for i in step], "batch_id long"))
        out = SurveyTables(spark, str(root)).output_dir("withdrawal")
        tables.append(sorted(map(str, spark.read.parquet(f"{out}/patients").collect())))
    left = t.rows.where(~F.col("batch_id").isin(ids) & F.col("patient_id").isNotNull()).select("patient_id").distinct().count()
    assert tables[0] == tables[1] and len(tables[0]) == left


def test_regions_reach_patients_without_a_shuffle(spark, capsys):
    patients = spark.range(10**8).withColumnRenamed("id", "batch_id")
    batches = spark.range(20_000).selectExpr("id AS batch_id", "concat('S', id % 1000) AS site_code")
    sites = spark.range(1_000).selectExpr("concat('S', id) AS site_code", "concat('R', id % 7) AS region")
    placed = research.with_region(patients, batches, sites)
    placed.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert placed.where("batch_id = 1008").select("site_code", "region").collect() == [("S8", "R1")]


def test_small_groups_are_held_back(spark):
    rows = [("a", None)] * 3 + [("a", 1)] * 2 + [(None, None)] * 4
    got = large_groups(spark.createDataFrame(rows, "x string, y int"), ["x", "y"], 3).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [("a", None)] * 3 + [(None, None)] * 4))


def test_drift_passes_over_months_without_rows_or_values(spark):
    month = lambda m: dt.date(2026, m, 1)
    rows = [(month(1), v) for v in (1, 1, 2, None)] + [(month(3), None)] + [(month(4), v) for v in (1, 2, 2)] + [(month(5), v) for v in [1] * 13 + [2] * 17]
    got = {r.month.month: r for r in feature_drift(spark.createDataFrame(rows, "month date, x int"), "month", ["x"]).collect()}
    assert [(m, r.previous_month and r.previous_month.month, r.new_patients, r.shift) for m, r in sorted(got.items())] == [
        (1, None, 4, None), (3, 1, 1, None), (4, 3, 3, None), (5, 4, 30, pytest.approx(0.1))
    ]
    assert got[1].null_share == 0.25 and got[5].drifted is False  # exactly at the threshold


def test_signs_contain_no_smaller_sign(spark):
    rows = [(True, True, None, True)] * 9 + [(True, False, None, False)] * 2 + [(False, True, True, True), (None, None, None, None)]
    df = spark.createDataFrame(rows, "a boolean, b boolean, c boolean, case boolean")
    flags = {c: F.col(c) for c in "abc"}
    find = lambda data, share: sorted(tuple(r) for r in smallest_signs(data, flags, F.col("case"), share, 90).collect())
    assert find(df, 1) == [(["b"], 10, 10), (["c"], 1, 1)]
    assert find(df, 50) == [(["b"], 10, 10)]
    assert find(df.limit(0), 1) == []
