import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortline.functions.conform import declared_length, to_int
from cohortline.operators.identity import normalize_key_text

TEXT = st.text(alphabet=" +-0123456789.aNA\t\n\r\u00a0\uff30", max_size=14)


def python_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT, st.integers(-(2 ** 33), 2 ** 33).map(str)), min_size=1, max_size=60))
def test_to_int_matches_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(to_int("x")).collect()]
    assert got == [python_int(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=60)), min_size=1, max_size=40))
def test_declared_length_counts_code_points(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(declared_length("x")).collect()]
    assert got == [None if v is None else len(v.rstrip(" ")) for v in values]


@given(st.text(alphabet="Pp0123456789 -\u00a0\u3000\uff30\uff50\uff10\uff11", max_size=30))
def test_normalized_keys_are_stable(key):
    once = normalize_key_text(key)
    assert normalize_key_text(once) == once
    assert once == once.strip()
