import math

import pytest
from pyspark.sql import functions as F

from cohortline.plans import charts
from tests.compare import assert_same, duck

CASES = [
    "chart_distribution", "chart_metric_summary", "score_histogram", "risk_correlation_matrix",
    "region_level_distribution", "age_gender_pyramid", "monthly_site_level_counts",
    "top_sites_by_high_share", "site_intake_daily", "late_batch_report",
]


@pytest.mark.parametrize("name", CASES)
def test_against_sql(spark, odd, name):
    df = getattr(charts, name)(spark, odd)
    assert_same(df, duck(odd), getattr(charts, name.upper() + "_SQL"))


def test_shares_sum_to_one(spark, small):
    total = charts.chart_distribution(spark, small).agg(F.sum("share")).first()[0]
    assert math.isclose(total, 1.0, rel_tol=1e-9)


def test_correlation_has_all_pairs(spark, small):
    assert charts.risk_correlation_matrix(spark, small).count() == 231


def test_age_quantiles_within_rank_tolerance(spark, odd):
    from cohortline.operators.current import latest_rows
    from cohortline.functions.conform import canonical_level
    from cohortline.plans.tables import SurveyTables

    t = SurveyTables(spark, odd)
    cur = latest_rows(t.rows, t.layout).where(F.col("age").isNotNull())
    ages = {}
    for r in cur.select(canonical_level("level").alias("l"), "age").collect():
        ages.setdefault(r[0], []).append(r[1])
    got = {r["level"]: r for r in charts.approx_age_quantiles_by_level(spark, odd).collect()}
    assert set(got) == set(ages)
    for level, vals in ages.items():
        vals.sort()
        n = len(vals)
        assert got[level]["n"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(q * n)
            v = got[level][col]
            first = vals.index(v) + 1
            last = n - vals[::-1].index(v)
            assert first - tol <= target <= last + tol


@pytest.mark.parametrize("fixture", ["odd", "medium"])
def test_site_submission_latency(spark, request, fixture):
    d = request.getfixturevalue(fixture)
    assert_same(charts.site_submission_latency(spark, d), duck(d), charts.SITE_SUBMISSION_LATENCY_SQL)
