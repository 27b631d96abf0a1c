import unicodedata

import pytest
from pyspark.sql import functions as F

from cohortline.operators import identity
from cohortline.plans import identity as plans
from tests.compare import assert_same, duck

CASES = [
    "duplicate_conflicts", "suspected_duplicate_patients", "level_change_report",
    "score_drift_by_measure", "patient_history_scd2",
]


@pytest.mark.parametrize("name", CASES)
def test_against_sql(spark, odd, name):
    df = getattr(plans, name)(spark, odd)
    assert_same(df, duck(odd), getattr(plans, name.upper() + "_SQL"))


def test_normalize_key_text():
    n = identity.normalize_key_text
    assert n(" p007 ") == "P7"
    assert n("P 1") == "P 1"
    assert n("Ｐ123") == "P123"
    assert n("000") == "0"
    assert n("A00B010") == "A0B10"
    assert n("   ") == ""


def _union_find(pairs):
    """Smallest member of each connected set of the linked pairs, by plain union-find."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def _python_variants(rows):
    counts = {}
    for r in rows:
        if r is not None:
            counts[r] = counts.get(r, 0) + 1
    groups = {}
    for k, c in counts.items():
        nk = identity.normalize_key_text(k)
        if nk:
            groups.setdefault(nk, []).append((k, c))
    return {
        nk: (sorted(k for k, _ in ks), sum(c for _, c in ks)) for nk, ks in groups.items() if len(ks) >= 2
    }


def test_key_variant_collisions(spark, odd):
    got = {r[0]: (list(r[1]), r[2]) for r in plans.key_variant_collisions(spark, odd).collect()}
    keys = [r[0] for r in plans.SurveyTables(spark, odd).rows.select("patient_id").collect()]
    assert got == _python_variants(keys)


def test_components_match_union_find(spark, odd):
    t = plans.SurveyTables(spark, odd)
    from cohortline.operators.current import latest_rows

    keys = sorted({r[0] for r in t.rows.select("patient_id").collect() if r[0] is not None})
    links = []
    by_norm = {}
    for k in keys:
        nk = identity.normalize_key_text(k)
        if nk:
            by_norm.setdefault(nk, []).append(k)
    profiles = {}
    cur = latest_rows(t.rows, t.layout).collect()
    for r in cur:
        prof = tuple(r[c] for c in t.layout.non_key_names)
        if all(v is not None for v in prof):
            profiles.setdefault(prof, []).append(r["patient_id"])
    for group in list(by_norm.values()) + list(profiles.values()):
        links += [(group[0], g) for g in group[1:]]
    label = _union_find(links)
    sizes = {}
    for k, lab in label.items():
        sizes[lab] = sizes.get(lab, 0) + 1
    want = {k: (lab, sizes[lab]) for k, lab in label.items() if sizes[lab] >= 2}
    got = {r[0]: (r[1], r[2]) for r in plans.duplicate_patient_components(spark, odd).collect()}
    assert got == want


def test_components_on_a_chain(spark):
    # a path a-b-c-d-e built from overlapping groups must become one component
    members = spark.createDataFrame(
        [("e", "g1"), ("d", "g1"), ("d", "g2"), ("c", "g2"), ("c", "g3"), ("b", "g3"), ("b", "g4"), ("a", "g4"),
         ("x", "g5"), ("y", "g5"), ("z", "g6")],
        "node string, group string",
    )
    got = {r[0]: r[1] for r in identity.connected_components(members).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x", "z": "z"}


def test_neighbors_across_partitions(spark):
    from cohortline.operators.sequence import ordered_neighbors

    # one hot key spread over many range partitions, plus small keys
    rows = [("hot", i, i * 10) for i in range(500)] + [(f"k{i}", 0, i) for i in range(50)] + [("two", 1, 5), ("two", 2, 6)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    out = ordered_neighbors(df, "k", ["t"], ["v"], partitions=16).collect()
    by = {(r.k, r.t): r for r in out}
    for i in range(500):
        r = by[("hot", i)]
        assert r.pos == i + 1
        assert (r.prev.v if r.prev else None) == ((i - 1) * 10 if i else None)
        assert (r.next.v if r.next else None) == ((i + 1) * 10 if i < 499 else None)
    assert by[("two", 1)].next.v == 6 and by[("two", 2)].prev.v == 5 and by[("two", 2)].pos == 2
    assert by[("k3", 0)].prev is None and by[("k3", 0)].next is None


def test_history_extension_appends_only(spark, odd, tmp_path):
    from cohortline.operators import history

    t = plans.SurveyTables(spark, odd)
    lines = history.distinct_lines(t.rows, t.layout)
    cut = lines.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    early = lines.where(F.unix_micros("ingested_at") <= cut)
    late = lines.where(F.unix_micros("ingested_at") > cut)
    path = str(tmp_path / "history")
    history.write_history(history.versions(early, t.layout), path)
    closed_before = spark.read.parquet(f"{path}/is_current=false").collect()
    history.extend_history(path, late, t.layout)
    full = history.versions(lines, t.layout)
    got = history.read_history(spark, path).select(*full.columns)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    closed_after = spark.read.parquet(f"{path}/is_current=false")
    assert closed_after.count() >= len(closed_before)
    assert unicodedata.is_normalized("NFKC", "P1")


def test_long_chain_settles_in_few_rounds(spark):
    # 300 nodes linked pairwise in a line; plain propagation would need ~300 rounds
    n = 300
    members = spark.createDataFrame(
        [(f"n{i:04d}", f"g{i}") for i in range(n - 1)] + [(f"n{i + 1:04d}", f"g{i}") for i in range(n - 1)],
        "node string, group string",
    )
    got = identity.connected_components(members).collect()
    assert len(got) == n and {r.label for r in got} == {"n0000"}


def test_components_read_current_patients_once(spark):
    from cohortline.spec import PATIENT_LAYOUT as layout

    # answers made up for the test: a and b share a profile, P7 and p07 a normalized key, c stands alone
    ages = {"a": 30, "b": 30, "P7": 40, "p07": 41, "c": 50}
    schema = ", ".join(f"{f.name} {'int' if f.is_integer else 'string'}" for f in layout.fields)
    answers = lambda key, age: tuple({layout.key: key, "age": age, "level": "Low"}.get(c, 2) for c in layout.names)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    current = spark.createDataFrame([answers(*a) for a in ages.items()], schema).mapInPandas(counted, schema)
    got = {tuple(r) for r in identity.identity_components(current, layout).collect()}
    assert got == {("a", "a", 2), ("b", "a", 2), ("P7", "P7", 2), ("p07", "P7", 2)}
    assert read.value == len(ages)
