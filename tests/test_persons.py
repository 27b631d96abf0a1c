"""Unified persons, erasure and archived patients against brute-force versions."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortline.operators.identity import normalize_key_text
from cohortline.operators.persons import PLACEHOLDERS
from cohortline.plans import archives, patients, persons
from cohortline.plans.tables import SurveyTables
from cohortline.sources.parquet import read_stage
from cohortline.spec import PATIENT_LAYOUT
from tests.compare import spark_rows

NOBODY = {"", *map(normalize_key_text, PLACEHOLDERS)}
ANSWERS = [f for f in PATIENT_LAYOUT.fields if not f.is_key]


def whole_number(text):
    text = (text or "").strip(" ")
    digits = text[1:] if text[:1] in ("+", "-") else text
    return int(text) if digits.isascii() and digits.isdigit() and -(2**31) <= int(text) < 2**31 else None


def usable(field, text):
    if not field.is_integer:
        return {"low": "Low", "medium": "Medium", "high": "High"}.get((text or "").strip(" ").lower())
    low, high = {"age": (0, 120), "gender": (1, 2)}.get(field.name, (1, 8))
    value = whole_number(text)
    return value if value is not None and low <= value <= high else None


@pytest.mark.parametrize("fixture", ["small", "odd"])
def test_persons_match_brute_force(spark, request, fixture):
    tables = request.getfixturevalue(fixture)
    want = {}
    for r in sorted(SurveyTables(spark, tables).rows.collect(), key=lambda r: (r.ingested_at, r.batch_id, r.line_no)):
        person = normalize_key_text(r.patient_id)
        if person is None or person in NOBODY:
            continue
        forms, answers = want.setdefault(person, (set(), {}))
        forms.add(r.patient_id)
        answers["seen"] = r.ingested_at
        answers.update({f.name: v for f in ANSWERS if (v := usable(f, r[f.name])) is not None})
    got = persons.unified_patients(spark, tables).collect()
    assert {tuple(r) for r in got} == {(p, len(forms), a["seen"], *[a.get(f.name) for f in ANSWERS]) for p, (forms, a) in want.items()}
    assert len(got) == len(want)


def test_erased_people_leave_all_tables(spark, odd):
    t = SurveyTables(spark, odd)
    rows = t.rows.collect()
    keys = sorted({r.patient_id for r in rows if r.patient_id})[::7]
    asked = [(k,) for k in [*keys, " " + keys[0].lower(), "nobody-here", "p01", " ", None]]
    requests = spark.createDataFrame(asked, "patient_id string")
    got = {r.normalized_key: r for r in persons.erase_patients(spark, odd, requests).collect()}
    wanted = {normalize_key_text(k) for k, in asked if k} - {""}
    assert set(got) == wanted
    persons_of = [(normalize_key_text(r.patient_id), r) for r in rows]
    landed = defaultdict(list)
    for person, r in persons_of:
        landed[person].append(r.patient_id)
    for key, r in got.items():
        forms = landed.get(key, [])
        assert (r.row_count, r.key_forms) == (len(forms), sorted(set(forms)))
        assert r.status == ("refused" if key in NOBODY else "erased" if forms else "not_found")
    gone = wanted - NOBODY
    left = SurveyTables(spark, t.output_dir("erasure"))
    kept = [r for person, r in persons_of if person not in gone]
    assert sorted(map(str, left.rows.collect())) == sorted(map(str, kept))
    for stage in (("stage1", "patients"), ("stage2", "patients_features")):
        assert read_stage(spark, t.output_dir("transform"), *stage).count() == len({r.patient_id for r in kept} - {None})
    again = persons.erase_patients(spark, left.root, requests).collect()
    assert {r.status for r in again} <= {"not_found", "refused"}


@pytest.mark.parametrize("fixture", ["small", "odd"])
def test_latest_of_lines_and_archived_records(spark, request, fixture):
    tables = request.getfixturevalue(fixture)
    t = SurveyTables(spark, tables)
    received = {r.archive_id: r.received_at for r in t.archives.select("archive_id", "received_at").collect()}
    ranked = [((r.ingested_at, 1, r.batch_id, "", r.line_no), r) for r in t.rows.collect()]
    ranked += [((received[r.archive_id], 0, r.archive_id, r.member_name.encode().decode("latin-1"), r.record_no), r) for r in archives.archive_to_records(spark, tables).collect()]
    latest = {r.patient_id: (place, r) for place, r in sorted(ranked, key=lambda x: x[0]) if r.patient_id is not None}
    conformed = lambda r: [whole_number(r[f.name]) if f.is_integer else r[f.name] for f in ANSWERS]
    want = {(k, *conformed(r), "landed" if p[1] else "archived", p[2], p[0]) for k, (p, r) in latest.items()}
    got = persons.archive_backfill(spark, tables).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_without_archives_only_landed_patients_remain(spark, small, tmp_path):
    t = SurveyTables(spark, small)
    for name, table in (("survey_rows", t.rows), ("field_specs", t.table("field_specs")), ("survey_archives", t.archives.limit(0))):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = persons.archive_backfill(spark, str(tmp_path))
    assert spark_rows(got.select(*t.layout.names)) == spark_rows(patients.latest_patient_rows(spark, small).select(*t.layout.names))
    assert got.where(F.col("source") != "landed").count() == 0


def test_answers_take_a_byte_and_gaps_keep_earlier_ones(spark):
    import datetime as dt

    from cohortline.operators.persons import unify_persons, usable_answers

    # lines made up for the test, all of one person: every answer usable, then two gaps, then a gap under another spelling
    lines = []
    for n, (key, score, gaps) in enumerate([("K7", "1", {}), ("K7", "2", {"age": "-1", "level": "?"}), (" k07", "1", {"level": None, "smoking": "9"})]):
        values = {f.name: score if f.is_integer else "high " for f in PATIENT_LAYOUT.fields} | {PATIENT_LAYOUT.key: key} | gaps
        lines.append((1, n, dt.datetime(2026, 1, 1 + n), *[values[c] for c in PATIENT_LAYOUT.names]))
    rows = spark.createDataFrame(lines, "batch_id long, line_no int, ingested_at timestamp, " + ", ".join(f"{c} string" for c in PATIENT_LAYOUT.names))
    assert rows.select(usable_answers(PATIENT_LAYOUT).alias("a")).dtypes == [("a", "array<tinyint>")]
    (person,) = unify_persons(rows, PATIENT_LAYOUT).collect()
    assert (person.person_key, person.key_forms, person.age, person.smoking, person.obesity, person.level) == ("K7", 2, 1, 2, 1, "High")
