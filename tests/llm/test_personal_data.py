"""Strict spans against Python's regular expressions; the names and numbers are made up for the test."""

import random
import re
import time

from cohortline.llm.personal_data import KINDS, find_personal_data

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute(text):
    spans = []
    for k, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            checks = [True, all(int(p) <= 255 for p in m.group().split(".")) if k == 1 else False, 13 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15]
            if checks[k]:
                spans.append((k, m.start(), m.end()))
    return spans


def made_up_texts(n=500):
    rng = random.Random(11)
    parts = ["a.b@c.de", "@", "x@y", ".", " ", "-", "+1 (269) 555-3296", "4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "256.1.1.1", "é😀", "0", "12", "345", "+", "(", ")", "at", "_", "q%w@e-r.t.u", "\n", "001.002.003.004"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(n)]


def test_strict_spans_match_plain_patterns(spark):
    texts = made_up_texts() + [None, "", "1 " * 20000, "a" * 50000 + "@", "+1" * 3000, "Call +1 (269) 555-3296 4524132264652876 now"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[0], None, None), (0, texts[0], "x", 1)]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, strict string, kind int")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [tuple(s) for s in r.strict] == brute(texts[r.doc_id or 0]), texts[r.doc_id or 0]
        for a in r.added:
            assert not any(a.start < s.stop and s.start < a.stop for s in r.strict)


def test_number_that_runs_into_another_is_added(spark):
    rng = random.Random(2)
    number = lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"reach us at {number()} today, version {i}.0.1" for i in range(400)] + [f"reach us at {number()} 4524132264652871 today" for _ in range(10)]
    texts += [f"order 1234-{rng.randrange(100, 999)}-{rng.randrange(1000, 9999)} shipped" for _ in range(400)]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all([KINDS[a.kind] for a in got[i].added] == ["phone"] for i in range(400, 410))
    assert not any(got[i].added for i in range(410, 810))


def test_national_numbers_and_spelled_out_addresses_are_added(spark):
    rng = random.Random(3)
    digits = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"please call {digits()} today" for _ in range(200)] + [f"write to name{i} (at) host{i} (dot) org today" for i in range(200)]
    texts += [f"order {digits()} shipped" for _ in range(200)] + [f"write to name{i}@host.org, or +1 {digits()} today" for i in range(200)]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all([texts[i][a.start : a.stop] for a in got[i].added] == [texts[i][12:-6]] for i in range(200))
    assert all([texts[i][a.start : a.stop] for a in got[i].added] == [texts[i][9:-6]] for i in range(200, 400))
    assert not any(got[i].added for i in range(400, 800))


def test_rare_kind_beside_a_frequent_one(spark):
    order = lambda i: " ".join(f"order {200 + (i + j) % 700}-555-{1000 + j} shipped" for j in range(50))
    texts = [f"write to name{i} (at) host{i} (dot) org today" for i in range(30)] + [order(i) for i in range(400)]
    got = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), sample=400).collect()}
    assert all([KINDS[a.kind] for a in got[i].added] == ["email"] for i in range(30))
    assert not any(got[i].added for i in range(30, 430))


def test_no_rows(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_text_with_very_many_addresses(spark):
    """The addresses are made up for the test."""
    text = " ".join(f"name{i}@host{i % 7}.org" for i in range(50000))
    started = time.perf_counter()
    got = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(s) for s in got.strict] == brute(text) and not got.added
    assert time.perf_counter() - started < 120
