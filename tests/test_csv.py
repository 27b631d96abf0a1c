import pytest

from cohortline.plans.transform import transform_job
from cohortline.sources.csvfiles import read_csv_inferred, read_survey_csv
from cohortline.spec import PATIENT_LAYOUT

RAW = PATIENT_LAYOUT.raw_headers


def _write(path, headers, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(headers)] + [",".join(r) for r in rows]) + "\n", encoding="utf-8")


def _values(key, level="Low"):
    return [key] + [str(i % 8 + 1) for i in range(23)] + [level]


def test_reordered_files_give_same_records(spark, tmp_path):
    a = tmp_path / "in" / "a.csv"
    b = tmp_path / "in" / "sub" / "b.CSV"
    _write(a, RAW, [_values("P1"), _values("P2", "High")])
    order = list(reversed(range(25)))
    _write(b, [RAW[i] for i in order], [[_values("P3")[i] for i in order]])
    got = read_survey_csv(spark, str(tmp_path / "in"), PATIENT_LAYOUT)
    rows = sorted((r.patient_id, r.level, r.age) for r in got.collect())
    assert rows == [("P1", "Low", "1"), ("P2", "High", "1"), ("P3", "Low", "1")]


def test_missing_header_fails_the_read(spark, tmp_path):
    _write(tmp_path / "in" / "bad.csv", RAW[:-1], [_values("P1")[:-1]])
    with pytest.raises(Exception, match="without the declared headers"):
        read_survey_csv(spark, str(tmp_path / "in"), PATIENT_LAYOUT).collect()


def test_transform_rejects_wrong_argument_count(spark):
    with pytest.raises(ValueError):
        transform_job(spark, ["only-one"])
    with pytest.raises(ValueError):
        transform_job(spark, ["a", "b", "c"])


def test_transform_job_end_to_end(spark, tmp_path):
    _write(tmp_path / "in" / "a.csv", RAW, [_values("P1"), _values("P1", "High"), _values(" P1"), _values("P2")])
    written = transform_job(spark, [str(tmp_path / "in"), str(tmp_path / "out")])
    report = {r.table_name: (r.stage, r.row_count) for r in written.collect()}
    assert report == {"patients": ("stage1", 3), "patients_features": ("stage2", 3)}
    assert "FileScan" not in written._jdf.queryExecution().executedPlan().toString()  # the tables are not read again to count them
    stage1 = spark.read.parquet(str(tmp_path / "out" / "stage1" / "patients"))
    assert {r.patient_id: r.level for r in stage1.collect()}["P1"] == "High"


def test_records_without_keys_give_empty_tables(spark, tmp_path):
    _write(tmp_path / "in" / "a.csv", RAW, [_values("")])
    report = transform_job(spark, [str(tmp_path / "in"), str(tmp_path / "out")]).collect()
    assert sorted(r.row_count for r in report) == [0, 0]


def test_inferred_reader_renames(spark, tmp_path):
    _write(tmp_path / "in" / "a.csv", ["index"] + RAW, [["0"] + _values("P1")])
    df = read_csv_inferred(spark, str(tmp_path / "in"), PATIENT_LAYOUT.rename_map)
    assert df.columns == PATIENT_LAYOUT.names
    assert dict(df.dtypes)["age"] == "int"


def test_transform_rerun_gives_same_tables(spark, tmp_path):
    _write(tmp_path / "in" / "a.csv", RAW, [_values("P1"), _values("P2", "High"), _values("P2", "Low")])
    args = [str(tmp_path / "in"), str(tmp_path / "out")]
    first = sorted(map(tuple, transform_job(spark, args).collect()))
    stage1 = sorted(map(tuple, spark.read.parquet(str(tmp_path / "out" / "stage1" / "patients")).collect()))
    second = sorted(map(tuple, transform_job(spark, args).collect()))
    again = sorted(map(tuple, spark.read.parquet(str(tmp_path / "out" / "stage1" / "patients")).collect()))
    assert first == second and stage1 == again


def test_wide_files_and_odd_headers_are_read(spark, tmp_path):
    extra = [f"extra {i}" for i in range(70)]
    _write(tmp_path / "in" / "wide name.csv", extra + [h.upper() for h in RAW], [["x"] * 70 + _values("P1")])
    _write(tmp_path / "in" / "short.csv", ['"Clinic\nNote"', "index", *RAW], [["", "7", "P2"], ['"a ""b""\nc"', "", *_values("P3"), "more"]])
    got = read_survey_csv(spark, str(tmp_path / "in"), PATIENT_LAYOUT)
    assert sorted((r.patient_id, r.export_index, r.level) for r in got.collect()) == [("P1", None, "Low"), ("P2", "7", None), ("P3", None, "Low")]


def test_empty_file_fails_the_read(spark, tmp_path):
    _write(tmp_path / "in" / "a.csv", RAW, [_values("P1")])
    (tmp_path / "in" / "empty.csv").write_text("")
    with pytest.raises(ValueError, match="without the declared headers: 1, such as .*empty.csv"):
        read_survey_csv(spark, str(tmp_path / "in"), PATIENT_LAYOUT)


def test_plan_has_no_window(spark, tmp_path, capsys):
    _write(tmp_path / "in" / "a.csv", RAW, [_values("P1")])
    read_survey_csv(spark, str(tmp_path / "in"), PATIENT_LAYOUT, provenance=True).explain()
    plan = capsys.readouterr().out
    assert "Scan csv" in plan and "Window" not in plan


def test_fields_are_bound_once(spark, tmp_path, capsys):
    _write(tmp_path / "in" / "a.csv", RAW, [_values("P1")])
    read_survey_csv(spark, str(tmp_path / "in"), PATIENT_LAYOUT).explain()
    assert capsys.readouterr().out.count("transform(") == 1


def test_filter_on_keys_binds_no_other_field_again(spark, tmp_path, capsys):
    _write(tmp_path / "in" / "a.csv", RAW, [_values("P1")])
    read_survey_csv(spark, str(tmp_path / "in"), PATIENT_LAYOUT).where("patient_id IS NOT NULL").explain()
    assert capsys.readouterr().out.count("transform(") == 1
