"""Nightly runs against a version that goes night by night in plain Python."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortline.functions.conform import conform_columns
from cohortline.operators.nightly import changes_by_run, latest_lines, steps_by_run
from cohortline.plans.nightly import nightly_run
from cohortline.plans.stages import clean_records
from cohortline.plans.tables import SurveyTables
from cohortline.sources.parquet import read_stage


def night_by_night(t):
    day = lambda r: r.received_at.astimezone(dt.timezone.utc).date()
    nights, table, out = {}, {}, []
    for b in t.batches.distinct().collect():
        nights.setdefault(day(b), set()).add(b.batch_id)
    lines = t.rows.select("batch_id", "line_no", "ingested_at", F.struct(*conform_columns(t.layout.fields)).alias("row")).collect()
    of_batch = {}
    for r in lines:
        of_batch.setdefault(r.batch_id, []).append(r)
    for night, batches in sorted(nights.items()):
        taken = [r for b in batches for r in of_batch.get(b, [])]
        old = dict(table)
        for r in taken:
            key, place = r.row[t.layout.key], (r.ingested_at, r.batch_id, r.line_no)
            if key is not None and (key not in table or place > table[key][0]):
                table[key] = (place, r.row)
        updated = sum(k in old and old[k][1] != v[1] for k, v in table.items())
        out.append((night, len(batches), len({(r.batch_id, r.line_no) for r in taken}), len(table) - len(old), updated, len(table)))
    return out, {v[1] for v in table.values()}


@pytest.mark.parametrize("fixture", ["small", "odd"])
def test_resumed_and_renewed_runs_match_single_nights(spark, request, tmp_path, fixture):
    landed = SurveyTables(spark, request.getfixturevalue(fixture))
    landed.rows.write.parquet(str(tmp_path / "survey_rows.parquet"))
    landed.table("field_specs").write.parquet(str(tmp_path / "field_specs.parquet"))
    middle = landed.batches.select(F.percentile_approx("received_at", 0.5)).first()[0].date()
    t = SurveyTables(spark, str(tmp_path))
    landed.batches.where(F.to_date("received_at") < F.lit(middle)).write.parquet(str(tmp_path / "survey_batches.parquet"))
    first = nightly_run(spark, t.root).collect()
    landed.batches.where(F.to_date("received_at") >= F.lit(middle)).write.mode("append").parquet(str(tmp_path / "survey_batches.parquet"))
    want, patients = night_by_night(t)
    for _ in range(2):
        got = sorted(tuple(r) for r in nightly_run(spark, t.root).collect())
        assert got == want and 0 < len(first) < len(got)
        root = t.output_dir("nightly")
        assert set(read_stage(spark, root, "stage1", "patients").collect()) == patients
        assert read_stage(spark, root, "stage2", "patients_features").count() == len(patients)
    landed.rows.where("line_no % 2 = 0").write.mode("overwrite").parquet(str(tmp_path / "survey_rows.parquet"))
    landed.batches.where("batch_id % 2 = 0").write.mode("overwrite").parquet(str(tmp_path / "survey_batches.parquet"))
    want, _ = night_by_night(t)
    assert sorted(tuple(r) for r in nightly_run(spark, t.root).collect()) == want


def _steps(t, before, night):
    lines = t.rows.where(F.col("batch_id") % 2 == night).withColumn("run_date", F.lit(dt.date(2026, 1, 1 + night)))
    return steps_by_run(before, lines, t.layout)


def test_lines_are_shuffled_before_they_are_sorted(spark, odd):
    t = SurveyTables(spark, odd)
    plan = _steps(t, t.rows.limit(0), 1)._jdf.queryExecution().sparkPlan().toString()
    assert "Sort" in plan and "Sort" not in plan[plan.rindex("REPARTITION_BY_COL"):]


def test_steps_go_on_from_steps_and_from_landed_lines(spark, odd):
    t = SurveyTables(spark, odd)
    first = _steps(t, t.rows.limit(0), 0)
    landed = t.rows.join(latest_lines(first, t.layout).select("batch_id", "line_no"), ["batch_id", "line_no"], "left_semi").distinct()
    steps = [_steps(t, latest_lines(before, t.layout), 1) for before in (first, landed)]
    assert changes_by_run(steps[0]).collect() == changes_by_run(steps[1]).collect()
    patients = [set(clean_records(latest_lines(s, t.layout), t.layout, one_per_key=True).collect()) for s in steps]
    assert patients[0] == patients[1] == set(clean_records(t.rows, t.layout).collect())


def test_one_record_per_key_is_cleaned_without_a_shuffle(spark, small):
    t = SurveyTables(spark, small)
    records = t.rows.dropDuplicates(["patient_id"]).localCheckpoint()
    cleaned = clean_records(records, t.layout, one_per_key=True)
    assert "Exchange" not in cleaned._jdf.queryExecution().executedPlan().toString()
    assert set(cleaned.collect()) == set(clean_records(records, t.layout).collect())
