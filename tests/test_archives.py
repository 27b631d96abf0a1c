import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from cohortline.plans import archives as plans
from cohortline.sources import archives as zips
from cohortline.sources import csvtext
from cohortline.spec import PATIENT_LAYOUT

RAW = PATIENT_LAYOUT.raw_headers
NAMES = PATIENT_LAYOUT.names


def _row(key, level="Low", age="40"):
    vals = {n: str((i % 7) + 1) for i, n in enumerate(NAMES)}
    vals.update(patient_id=key, level=level, age=age)
    return vals


def _csv(headers, rows, newline="\n", bom=False):
    def q(v):
        if v is None:
            return ""
        if any(c in v for c in ',"\n\r'):
            return '"' + v.replace('"', '""') + '"'
        return v

    text = newline.join([",".join(q(h) for h in headers)] + [",".join(q(v) for v in r) for r in rows]) + newline
    data = text.encode("utf-8")
    return (csvtext.BOM + data) if bom else data


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            if data is None:
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)
    return buf.getvalue()


@pytest.fixture(scope="module")
def archive_frame(spark):
    # made-up survey exports for the test, with the dirt real exports carry
    reordered = [RAW[-1].upper()] + [h.lower() for h in RAW[:-1]]
    r1, r2 = _row("P1"), _row("P2 ", level="High", age=" 33 ")
    note = 'said "hi", then\nleft'
    rows_a = [[r["level"]] + [r[n] for n in NAMES[:-1]] for r in (r1, r2)]
    headers_a = ["index"] + reordered + ["Clinic Note"]
    body_a = [["0"] + rows_a[0] + [note], ["1"] + rows_a[1] + [""]]
    csv_a = _csv(headers_a, body_a, newline="\r\n", bom=True)
    csv_a = csv_a.replace(b"\r\n\"1\"", b"\r\n\r\n\"1\"") + b"5,Low\r\n"
    missing = [h for h in RAW if h != "Snoring"]
    csv_b = _csv(missing, [[r1[n] for n in NAMES if n != "snoring"]])
    a1 = _zip([("exports/", None), ("exports/site a export.CSV", csv_a), ("readme.txt", b"hello")])
    a2 = _zip([])
    a3 = a1[: len(a1) // 2]
    a4 = _zip([("readme.txt", b"nothing here")])
    a5 = _zip([("b.csv", csv_b)])
    return spark.createDataFrame(
        [(1, "a1.zip", "S01", a1), (2, "a2.zip", "S02", a2), (3, "a3.zip", "S03", a3),
         (4, "a4.zip", "S04", a4), (5, "a5.zip", "S05", a5)],
        "archive_id long, archive_name string, site_code string, content binary",
    )


def test_archive_problems(archive_frame):
    listing = zips.expand_archives(archive_frame, with_content=False)
    got = {r[0]: r[1] for r in zips.archive_problems(listing).collect()}
    assert got == {2: "no_members", 3: "not_zip", 4: "no_csv"}


def test_expand_members(archive_frame):
    rows = zips.expand_archives(archive_frame).where(F.col("member_name").isNotNull()).collect()
    names = sorted((r.archive_id, r.member_name) for r in rows)
    assert names == [(1, "exports/site a export.CSV"), (1, "readme.txt"), (4, "readme.txt"), (5, "b.csv")]
    readme = [r for r in rows if r.archive_id == 1 and r.member_name == "readme.txt"][0]
    assert bytes(readme.content) == b"hello" and readme.byte_size == 5


def test_parse_binds_by_name(archive_frame, tmp_path):
    recs, files = plans.parse_archives(archive_frame, PATIENT_LAYOUT, str(tmp_path / "parsed"))
    good = recs.where(F.col("problem").isNull()).orderBy("record_no").collect()
    assert [r.record_no for r in good] == [1, 2, 3]
    first, second, short = good
    assert first.patient_id == "P1" and first.level == "Low" and first.export_index == "0"
    assert second.patient_id == "P2 " and second.age == " 33 " and second.level == "High"
    assert short.export_index == "5" and short.level == "Low" and short.patient_id is None and short.field_count == 2
    assert first.field_count == 27 and first.expected == 27
    report = {r.member_name: r for r in files.collect()}
    a = report["exports/site a export.CSV"]
    assert a.has_bom and a.crlf and a.case_differs and a.reordered
    assert list(a.missing_headers) == [] and list(a.extra_headers) == ["index", "Clinic Note"]
    b = report["b.csv"]
    assert b.problem == "missing_headers" and list(b.missing_headers) == ["Snoring"]
    assert recs.where(F.col("member_name") == "b.csv").where(F.col("problem").isNull()).count() == 0


def test_member_files_round_trip(spark, archive_frame, tmp_path):
    members = zips.expand_archives(archive_frame).where(F.col("content").isNotNull())
    root = str(tmp_path / "files")
    written = {r.member_name: r.path for r in zips.write_member_files(members, root).collect() if r.archive_id == 1}
    with open(written["readme.txt"], "rb") as fh:
        assert fh.read() == b"hello"
    assert written["exports/site a export.CSV"] == f"{root}/1/exports/site a export.CSV"
    assert os.path.exists(written["exports/site a export.CSV"])


def test_unsafe_member_names_are_not_written(spark, tmp_path):
    df = spark.createDataFrame([(9, "../escape.csv", b"x"), (9, "/abs.csv", b"y")],
                               "archive_id long, member_name string, content binary")
    rows = zips.write_member_files(df, str(tmp_path / "out")).collect()
    assert all(r.path is None for r in rows)
    assert not os.path.exists(tmp_path / "escape.csv")


def test_odd_member_names_are_written_apart(spark, tmp_path):
    names = ["a:b.csv", "a%3Ab.csv", "c\\d.csv", "..notes.csv"]
    df = spark.createDataFrame([(9, n, n.encode()) for n in names], "archive_id long, member_name string, content binary")
    for row in zips.write_member_files(df, str(tmp_path / "out")).collect():
        with open(row.path, "rb") as fh:
            assert fh.read() == row.member_name.encode()


def test_rerun_leaves_out_files_of_removed_archives(spark, tmp_path):
    def archive(name):
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as zf:
            zf.writestr(name, b"x")
        return data.getvalue()

    rows = [(1, "one.zip", archive("a.csv")), (2, "two.zip", archive("b.csv"))]
    for kept in (rows, rows[:1]):
        df = spark.createDataFrame(kept, "archive_id long, archive_name string, content binary")
        df.write.mode("overwrite").parquet(str(tmp_path / "survey_archives.parquet"))
        members = plans.extract_job(spark, str(tmp_path))
        out = members.inputFiles()[0].split("/members/")[0].removeprefix("file:")
        out = "/" + out.lstrip("/")
        assert sorted(n for n in os.listdir(f"{out}/files")) == [str(r[0]) for r in kept]


def test_queries_on_landed_archives(spark, medium):
    recs = plans.archive_to_records(spark, medium)
    assert recs.columns[:3] == ["archive_id", "member_name", "record_no"]
    assert recs.count() > 0
    bad = plans.unreadable_archives(spark, medium).collect()
    assert {r.problem for r in bad} <= {"not_zip", "no_members", "no_csv"}
    drift = plans.header_drift_report(spark, medium)
    assert drift.where(F.col("missing_headers").isNull()).count() == 0
    mal = plans.malformed_lines(spark, medium)
    assert mal.where(F.col("field_count") == F.col("expected")).count() == 0
    ext = plans.extract_job(spark, medium)
    first = sorted((r.archive_id, r.member_name, r.byte_size) for r in ext.select("archive_id", "member_name", "byte_size").collect())
    assert ext.where(F.length("content") != F.col("byte_size")).count() == 0
    again = plans.extract_job(spark, medium)
    assert sorted((r.archive_id, r.member_name, r.byte_size) for r in again.select("archive_id", "member_name", "byte_size").collect()) == first


def _brute_force(archives, layout):
    """Records, malformed lines and header findings of every archive, parsed one by one in Python."""
    import csv as pycsv

    raw = layout.raw_headers
    want = {h.lower(): i for i, h in enumerate(raw)}
    records, malformed, headers = [], [], {}
    for row in archives.select("archive_id", "content").collect():
        try:
            zf = zipfile.ZipFile(io.BytesIO(bytes(row.content)))
            infos = [i for i in zf.infolist() if not i.is_dir()]
        except zipfile.BadZipFile:
            continue
        for info in infos:
            if not info.filename.lower().endswith(".csv"):
                continue
            data = zf.read(info)
            text = data.decode("utf-8-sig")
            rows = [r for r in pycsv.reader(io.StringIO(text, newline="")) if r]
            head, body = rows[0], rows[1:]
            pos = {}
            for p, h in enumerate(head):
                i = want.get(h.lower())
                if i is not None and i not in pos:
                    pos[i] = p
            missing = [raw[i] for i in range(len(raw)) if i not in pos]
            headers[(row.archive_id, info.filename)] = (data.startswith(csvtext.BOM), missing)
            for n, rec in enumerate(body, start=1):
                if len(rec) != len(head):
                    malformed.append((row.archive_id, info.filename, n, len(rec), len(head)))
                if not missing:
                    vals = [rec[pos[i]] if pos[i] < len(rec) else None for i in range(len(raw))]
                    records.append((row.archive_id, info.filename, n, *[v if v != "" else None for v in vals]))
    return records, malformed, headers


@pytest.mark.parametrize("fixture", ["medium", "odd"])
def test_archive_queries_match_brute_force(spark, request, fixture):
    from collections import Counter

    medium = request.getfixturevalue(fixture)
    t = plans.SurveyTables(spark, medium)
    records, malformed, headers = _brute_force(t.archives, t.layout)
    got = Counter(tuple(r) for r in plans.archive_to_records(spark, medium).collect())
    assert got == Counter(records)
    assert sorted(tuple(r) for r in plans.malformed_lines(spark, medium).collect()) == sorted(malformed)
    drift = {(r.archive_id, r.member_name): (r.has_bom, list(r.missing_headers))
             for r in plans.header_drift_report(spark, medium).collect()}
    assert drift == headers


def test_member_over_size_cap_is_reported(archive_frame):
    rows = zips.expand_archives(archive_frame, max_member_bytes=3).where(F.col("archive_id") == 4).collect()
    assert [(r.member_name, r.problem, r.content) for r in rows] == [("readme.txt", "too_large", None)]


def test_damaged_members_are_reported_and_leave_no_file(spark, tmp_path):
    data = bytearray(_zip([("whole.csv", b"x,y\n" * 50), ("damaged.csv", b"p,q\n" * 50)]))
    data[data.rindex(b"p,q\n")] = 0  # a deliberately corrupted byte for the test
    spark.createDataFrame([(1, "a.zip", bytes(data)), (2, "b.zip", b"no archive")], "archive_id long, archive_name string, content binary").write.parquet(str(tmp_path / "survey_archives.parquet"))
    got = {r.member_name: r.content for r in plans.extract_job(spark, str(tmp_path)).collect()}
    assert got == {"whole.csv": b"x,y\n" * 50, "damaged.csv": None}
    out = plans.SurveyTables(spark, str(tmp_path)).output_dir("extract")
    problems = spark.read.parquet(f"{out}/problems").collect()
    assert sorted((r.archive_id, r.member_name or "", r.problem) for r in problems) == [(1, "damaged.csv", "unreadable_member"), (2, "", "not_zip")]
    paths = {r.member_name: r.path for r in spark.read.parquet(f"{out}/files").collect()}
    assert paths["damaged.csv"] is None and os.listdir(os.path.dirname(paths["whole.csv"])) == ["whole.csv"]


def test_member_over_one_gigabyte_gives_all_its_records(spark, tmp_path):
    """The file lies in a folder; its long notes are made up for the test."""
    note, n = b"n" * (1 << 20), 1100
    folder = tmp_path / "with space"
    folder.mkdir()
    with zipfile.ZipFile(folder / "large.zip", "w", zipfile.ZIP_DEFLATED, compresslevel=1) as zf, zf.open("large.csv", "w", force_zip64=True) as out:
        out.write(",".join([*RAW, "Clinic Note"]).encode() + b"\n")
        for i in range(n):
            out.write(f"P{i},{',5' * 23},Low,".replace(",,", ",").encode() + note + b"\n")
    archives = zips.read_archive_files(spark, str(tmp_path))
    assert [r.archive_name for r in archives.collect()] == ["large.zip"]
    records, files = plans.parse_archives(archives, PATIENT_LAYOUT, str(tmp_path / "parsed"))
    assert records.where("problem IS NULL AND age = '5' AND level = 'Low'").select("patient_id").distinct().count() == n
    assert [r.problem for r in files.collect()] == [None]
