"""A folder of ZIP exports to both staged tables; all files are made up for the test."""

import os
import zipfile

from cohortline.plans.transform import extract_transform_job
from cohortline.spec import PATIENT_LAYOUT

RAW = PATIENT_LAYOUT.raw_headers


def _export(headers, *keys):
    lines = [headers] + [[k if h == "Patient Id" else "3" for h in headers] for k in keys]
    return "\n".join(map(",".join, lines))


def _zip(path, members):
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)


def test_usable_members_are_staged_and_the_others_reported(spark, tmp_path):
    source, out = tmp_path / "in", str(tmp_path / "out")
    _zip(source / "a.zip", {"one.csv": _export(RAW, "P1", "P2", ""), "notes.txt": "no survey", "short.csv": _export(RAW[:-1], "P9")})
    _zip(source / "site 2" / "a.zip", {"dir/two.CSV": _export(RAW[::-1], "P2", " P2")})
    _zip(source / "damaged.zip", {"kept.csv": _export(RAW, "P3"), "damaged.csv": _export(RAW, "P8", "marked")})
    data = (source / "damaged.zip").read_bytes()
    (source / "damaged.zip").write_bytes(data.replace(b"marked", b"changed"[:6], 1))  # deliberately corrupted for the test
    _zip(source / "empty.zip", {})
    (source / "cut.zip").write_bytes(data[: len(data) // 2])
    (source / "no bytes+%.zip").write_bytes(b"")
    before = {p: p.read_bytes() for p in source.rglob("*.zip")}

    for keys in (["P1", "P2", "P3", " P2"], ["P1", "P2", " P2"]):
        got = extract_transform_job(spark, str(source), out)
        assert got.columns == PATIENT_LAYOUT.feature_names
        assert sorted(r.patient_id for r in got.collect()) == sorted(keys)
        report = {(r.archive_name, r.member_name, r.problem) for r in spark.read.parquet(f"{out}/reports/unusable").collect()}
        expected = {("a.zip", "short.csv", "missing_headers"), ("damaged.zip", "damaged.csv", "unreadable_member"), ("empty.zip", None, "no_members"), ("cut.zip", None, "not_zip"), ("no bytes+%.zip", None, "not_zip")}
        assert report == {e for e in expected if (source / e[0]).exists()}
        assert all(p.read_bytes() == b for p, b in before.items() if p.exists())
        if (source / "damaged.zip").exists():
            os.remove(source / "damaged.zip")


def test_folder_without_records_gives_empty_tables(spark, tmp_path):
    _zip(tmp_path / "in" / "a.zip", {"readme.txt": "x"})
    assert extract_transform_job(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 0
    assert spark.read.parquet(str(tmp_path / "out" / "stage1" / "patients")).columns == PATIENT_LAYOUT.names
