import pytest
from pyspark.sql import functions as F

from cohortline.operators import upsert
from cohortline.operators.current import latest_rows
from cohortline.plans import patients
from cohortline.plans.tables import SurveyTables
from cohortline.streaming import changes
from tests.compare import assert_same, duck


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("fixture", ["small", "odd"])
def test_incremental_upsert_matches_sql(spark, request, fixture):
    tables = request.getfixturevalue(fixture)
    assert_same(patients.incremental_upsert(spark, tables), duck(tables), patients.INCREMENTAL_UPSERT_SQL)


def test_lines_are_not_shuffled_to_find_their_merge(spark, small):
    lines = upsert._lines_to_merge(SurveyTables(spark, small).rows, {1: 7, 3: 8})
    assert "Exchange hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in lines.select("batch_id", "epoch").distinct().collect()} == {(1, 7), (3, 8)}


def test_odd_answers_and_repeated_lines_are_merged(spark, small, tmp_path):
    t = SurveyTables(spark, small)
    # Lines made up for the test: answers beyond a byte or no integers, a missing key, and every line twice.
    rows = t.rows.where("batch_id <= 3").withColumns({
        "age": F.when(F.col("line_no") % 3 == 0, F.lit("300")).otherwise(F.col("age")),
        "snoring": F.when(F.col("line_no") % 4 == 0, F.lit("n/a")).otherwise(F.col("snoring")),
        "patient_id": F.when(F.col("line_no") % 5 > 0, F.col("patient_id")),
    })
    got = upsert.upsert_batches(rows.unionByName(rows), t.batches, t.layout, str(tmp_path / "target"))
    want = latest_rows(rows, t.layout).select(*t.layout.names, "batch_id", "ingested_at")
    assert got.where("age = 300").count() > 0 and got.where("snoring IS NULL").count() > 0
    assert _rows(got.select(*t.layout.names, F.col("source_batch_id").alias("batch_id"), F.col("updated_at").alias("ingested_at"))) == _rows(want)


def test_restart_resumes_and_each_commit_writes_its_batch_only(spark, small, tmp_path):
    t, target = SurveyTables(spark, small), str(tmp_path / "target")
    upsert.upsert_batches(t.rows, t.batches, t.layout, target, limit_commits=1)
    assert upsert.merged_batches(spark, target).count() == 1
    full = upsert.upsert_batches(t.rows, t.batches, t.layout, target)
    epochs = {r.epoch: r.batch_id for r in upsert.merged_batches(spark, target).collect()}
    assert sorted(epochs.values()) == sorted(r.batch_id for r in t.rows.select("batch_id").distinct().collect())
    keys = {r.batch_id: r.n for r in t.rows.groupBy("batch_id").agg(F.count_distinct("patient_id").alias("n")).collect()}
    for epoch, batch in epochs.items():
        assert spark.read.parquet(f"{target}/changes/{epoch:012d}").count() == keys[batch]
    # merging the same lines again changes nothing and commits nothing
    before, last = _rows(full), changes.last_epoch(spark, target)
    assert _rows(upsert.upsert_batches(t.rows, t.batches, t.layout, target)) == before
    assert changes.last_epoch(spark, target) == last


def test_second_call_merges_nothing_and_unlisted_batches_count(spark, small, tmp_path):
    t = SurveyTables(spark, small)
    for name, table in (("survey_rows", t.rows), ("survey_batches", t.batches.where("batch_id > 2")), ("field_specs", t.table("field_specs"))):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    patients.incremental_upsert(spark, str(tmp_path), batches_per_commit=50)
    target = SurveyTables(spark, str(tmp_path)).output_dir("upsert", "target")
    merged = upsert.merged_batches(spark, target).count()
    again = patients.incremental_upsert(spark, str(tmp_path), batches_per_commit=50)
    assert upsert.merged_batches(spark, target).count() == merged
    assert_same(again, duck(small), patients.INCREMENTAL_UPSERT_SQL)


def test_late_corrected_and_withdrawn_lines_reach_the_table(spark, small, tmp_path):
    t = SurveyTables(spark, small)
    target, some = str(tmp_path / "target"), t.rows.where("batch_id <= 4")
    batches = t.batches.where("batch_id <= 4")
    states = [
        some.where("batch_id <> 3 AND (batch_id <> 2 OR line_no % 2 = 0)"),
        some,
        some.withColumn("patient_id", F.when(F.col("line_no") % 5 == 0, F.concat(F.lit("0"), "patient_id")).otherwise(F.col("patient_id"))),
        some.where("batch_id <> 1"),
    ]
    for i, rows in enumerate(states):
        got = upsert.upsert_batches(rows, batches, t.layout, target, batches_per_commit=50)
        want = upsert.upsert_batches(rows, batches, t.layout, str(tmp_path / f"fresh{i}"), batches_per_commit=50)
        assert _rows(got) == _rows(want)
        assert upsert.merged_batches(spark, target).count() == rows.select("batch_id").distinct().count()
        if i == 1:  # compacting changes no row, and later corrections still reach the table
            upsert.compact_table(spark, target, t.layout)
            assert _rows(upsert.current_table(spark, target, t.layout)) == _rows(want)


def test_jobs_do_not_grow_with_the_number_of_batches(spark, small, tmp_path):
    t, n, sc = SurveyTables(spark, small), 150, spark.sparkContext
    rows = t.rows.where("patient_id IS NOT NULL").limit(n).withColumn("batch_id", F.monotonically_increasing_id() % n + 1).localCheckpoint()
    sc.setJobGroup("many-batches", "many batches")
    got = upsert.upsert_batches(rows, t.batches, t.layout, str(tmp_path / "target"))
    jobs = len(sc.statusTracker().getJobIdsForGroup("many-batches"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert upsert.merged_batches(spark, str(tmp_path / "target")).select("epoch").distinct().count() == rows.select("batch_id").distinct().count()
    assert got.count() == rows.select("patient_id").distinct().count() and jobs < 50
