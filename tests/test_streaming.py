import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortline.spec import PATIENT_LAYOUT
from cohortline.streaming import jobs, snapshots

SCHEMA = "batch_id long, line_no int, ingested_at timestamp, patient_id string"


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_late_copies_never_reach_the_landing_table(spark, tmp_path):
    t0 = dt.datetime(2026, 1, 1, 8, 0, 0)
    first = [(1, 1, t0, "P1"), (1, 2, t0, None), (1, 2, t0, None), (2, 1, t0, " P1")]
    later = [(1, 1, t0, "P1"), (2, 1, t0, " P1"), (3, 7, t0, "P9")]
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def start():
        rows = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        return jobs.dedup_landing_stream(rows, sink, ckpt)

    spark.createDataFrame(first, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    _run(start())
    spark.createDataFrame(later, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    _run(start())
    got = sorted((r.batch_id, r.line_no) for r in spark.read.parquet(sink).collect())
    assert got == [(1, 1), (1, 2), (2, 1), (3, 7)]


def test_validation_routes_every_line_once(spark, tmp_path):
    names = PATIENT_LAYOUT.names
    good = {n: "1" for n in names} | {"patient_id": "P1", "level": "Low"}
    bad = good | {"patient_id": None, "age": "2.5"}
    rows = [good, bad, bad]
    schema = "batch_id long, line_no int, " + ", ".join(f"{n} string" for n in names)
    data = [(1, i, *[r[n] for n in names]) for i, r in enumerate(rows)]
    landing = str(tmp_path / "landing")
    spark.createDataFrame(data, schema).write.parquet(landing)
    stream = spark.readStream.schema(schema).parquet(landing)
    _run(jobs.validate_stream(stream, PATIENT_LAYOUT, str(tmp_path / "sink"), str(tmp_path / "ckpt")))
    out = spark.read.parquet(str(tmp_path / "sink"))
    counts = {r.route: r["count"] for r in out.groupBy("route").count().collect()}
    assert counts == {"accepted": 1, "quarantine": 2}
    reasons = {tuple(r.reasons) for r in out.where(F.col("route") == "quarantine").collect()}
    assert reasons == {("null_key", "not_integer:age")}


@pytest.mark.parametrize("start", [jobs.current_patients_stream, jobs.level_totals_stream])
def test_patient_streams_need_no_state_beside_the_sink(spark, tmp_path, start):
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), tmp_path / "ckpt"
    schema = SCHEMA + "".join(f", {n} string" for n in PATIENT_LAYOUT.names if n != "patient_id")

    def arrive(*lines):
        rows = [(1, no, dt.datetime(2026, 1, day), key, *["1"] * (len(PATIENT_LAYOUT.names) - 2), level) for no, day, key, level in lines]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        _run(start(spark.readStream.schema(schema).parquet(landing), PATIENT_LAYOUT, sink, str(ckpt)))

    arrive((1, 5, "P1", "Low"), (2, 5, "P2", "High"))
    arrive((3, 4, "P1", "Medium"), (4, 6, "P2", "Low"), (5, 6, None, "High"), (6, 1, "P3", "High"))
    assert not (ckpt / "state").exists()
    if start is jobs.level_totals_stream:
        totals = snapshots.read_version(spark, f"{sink}/totals", "level string, patient_count long")
        assert {r.level: r.patient_count for r in totals.collect() if r.patient_count} == {"Low": 2, "High": 1}
        sink += "/patients"
    got = {r.patient_id: (r.level, r.line_no) for r in jobs.read_current(spark, sink, PATIENT_LAYOUT).collect()}
    assert got == {"P1": ("Low", 1), "P2": ("Low", 4), "P3": ("High", 6)}
