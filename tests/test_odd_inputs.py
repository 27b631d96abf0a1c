"""Inputs that are valid but unusual, or damaged, must give complete answers; all rows are made up for the tests."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from cohortline.operators.quality import approx_distinct_by
from cohortline.operators.sequence import slice_cuts
from cohortline.plans import archives, checks
from cohortline.sources import csvtext
from cohortline.spec import PATIENT_LAYOUT


def _damaged(names):
    """An archive whose first member has a wrong checksum."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        for name in names:
            z.writestr(name, "Patient Id,Age\nP1,4\n")
    data = bytearray(buffer.getvalue())
    data[data.index(b"P1,4")] ^= 1
    return bytes(data)


def test_damaged_members_and_archives_are_reported(spark, tmp_path):
    rows = [(1, _damaged(["a.csv", "b.csv"])), (2, b"no archive")]
    records, reports = archives.parse_archives(spark.createDataFrame(rows, "archive_id long, content binary"), PATIENT_LAYOUT, str(tmp_path / "parsed"))
    found = {(r.source_id, r.member_name): (r.kind, r.problem) for r in reports.collect()}
    assert found == {(1, "a.csv"): ("member", "unreadable_member"), (1, "b.csv"): ("member", "missing_headers"), (2, None): ("archive", "not_zip")}
    assert {r.member_name for r in records.collect()} == {"b.csv"}


def test_archives_without_records_give_an_empty_result(spark, tmp_path):
    table = spark.createDataFrame([(2, b"no archive")], "archive_id long, content binary")
    records, reports = archives.parse_archives(table, PATIENT_LAYOUT, str(tmp_path / "parsed"))
    assert (records.count(), reports.count()) == (0, 1)


def test_a_lone_carriage_return_stays_in_its_field():
    headers = PATIENT_LAYOUT.raw_headers
    data = (",".join(headers) + "\r\n" + ",".join(["P\r1", *["2"] * (len(headers) - 1)]) + "\r\n").encode()
    record = list(csvtext.parse_file(1, "a.csv", lambda: io.BytesIO(data), PATIENT_LAYOUT))[1]
    assert record["field_count"] == len(headers) and record[PATIENT_LAYOUT.names[0]] == "P\r1"


def _tables(spark, small, root, rows):
    rows.write.parquet(f"{root}/survey_rows.parquet")
    spark.read.parquet(f"{small}/field_specs.parquet").write.parquet(f"{root}/field_specs.parquet")


def test_quarantine_of_clean_rows_is_empty(spark, small, tmp_path):
    bad = checks.quarantine_invalid_rows(spark, small).select("batch_id", "line_no").distinct()
    good = spark.read.parquet(f"{small}/survey_rows.parquet").join(bad, ["batch_id", "line_no"], "left_anti")
    _tables(spark, small, tmp_path, good)
    assert checks.quarantine_invalid_rows(spark, str(tmp_path)).count() == 0


def test_sites_with_only_missing_keys_have_an_estimate(spark):
    rows = spark.createDataFrame([("a", None), ("b", "k")], "site string, key string").withColumn("ingested_at", F.current_timestamp())
    assert {r.site: round(r.approx_distinct_keys) for r in approx_distinct_by(rows, ["site"], "key").collect()} == {"a": 0, "b": 1}


def test_slices_at_many_shuffle_partitions(spark):
    rows = spark.range(100).select(F.lit("k").alias("key"), F.col("id").alias("at"))
    [(key, cuts)] = slice_cuts(rows, "key", "at", partitions=30_000)
    assert key == "k" and 90 <= len(cuts) <= 100
