import pytest

from cohortline.plans import charts, identity, patients
from tests.compare import assert_same, duck

CASES = [
    (charts.site_intake_daily, charts.SITE_INTAKE_DAILY_SQL),
    (charts.late_batch_report, charts.LATE_BATCH_REPORT_SQL),
    (patients.patients_as_of, patients.PATIENTS_AS_OF_SQL),
    (patients.patients_change_feed, patients.PATIENTS_CHANGE_FEED_SQL),
    (identity.level_change_report, identity.LEVEL_CHANGE_REPORT_SQL),
]


@pytest.fixture
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_results_do_not_depend_on_session_zone(new_york, small, query, sql):
    assert_same(query(new_york, small), duck(small), sql)
