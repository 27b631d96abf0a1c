"""Lines that are packed for sorting and shuffling keep every value."""

import datetime as dt

from cohortline.functions.conform import conform_columns, pack_lines, packed_value
from cohortline.operators.current import latest_rows
from cohortline.operators.sequence import ordered_neighbors
from cohortline.spec import PATIENT_LAYOUT as LAYOUT

# Answers made up for the test: a digit, a byte's limits and beyond, texts that are no integers, none.
ANSWERS = {"4": 4, " +07 ": 7, "127": 127, "-128": -128, "128": 128, "-2147483648": -2147483648, "2147483648": None, "4\n": None, "x": None, "": None, None: None}


def _lines(spark):
    ints = [f.name for f in LAYOUT.fields if f.is_integer]
    rows = []
    for n, text in enumerate(ANSWERS):
        values = {f.name: "3" if f.is_integer else "High" for f in LAYOUT.fields} | {LAYOUT.key: f"K{n}", ints[n % len(ints)]: text}
        rows.append((1, n, dt.datetime(2026, 1, 1), *[values[c] for c in LAYOUT.names]))
    return spark.createDataFrame(rows, "batch_id long, line_no int, ingested_at timestamp, " + ", ".join(f"{c} string" for c in LAYOUT.names)), ints


def test_packed_values_come_back(spark):
    lines, ints = _lines(spark)
    found = {r[LAYOUT.key]: r for r in latest_rows(lines, LAYOUT).collect()}
    for n, value in enumerate(ANSWERS.values()):
        expected = {c: 3 for c in ints} | {ints[n % len(ints)]: value}
        assert {c: found[f"K{n}"][c] for c in ints} == expected
        assert found[f"K{n}"]["level"] == "High"


def test_only_lines_with_wide_integers_keep_them_at_full_width(spark):
    lines, _ = _lines(spark)
    packed = pack_lines(lines, LAYOUT, ["line_no"])
    wide = {r.line_no for r in packed.where("packed.wide IS NOT NULL").collect()}
    assert wide == {n for n, v in enumerate(ANSWERS.values()) if v is not None and not -128 <= v <= 127}
    assert packed.select(packed_value("packed", LAYOUT, "age")).schema["age"].dataType.simpleString() == "int"


def test_conformed_values_are_packed_like_their_text(spark):
    lines, _ = _lines(spark)
    conformed = lines.select("line_no", *conform_columns(LAYOUT.fields))
    packed = [{r.line_no: r.packed for r in pack_lines(x, LAYOUT, ["line_no"]).collect()} for x in (lines, conformed)]
    assert packed[0] == packed[1]


def test_keys_in_one_slice_are_shuffled_once(spark):
    lines, _ = _lines(spark)
    neighbours = ordered_neighbors(lines, LAYOUT.key, ["ingested_at", "batch_id", "line_no"], ["level"], cuts=[])
    plan = neighbours._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
