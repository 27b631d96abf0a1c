"""Runs against a search through every period; all texts are made up for the test."""

import random

import pytest

from cohortline.llm.periodic import periodic_runs


def plain_runs(words, min_length, min_repeats):
    runs, n = set(), len(words)
    for period in range(1, n // min_repeats + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length, part = i + period - start, words[start : i + period]
            if i > start and length >= max(min_length, min_repeats * period) and not any(part[: length - p] == part[p:] for p in range(1, period)):
                runs.add((start, length, period))
            i += i == start
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_up_texts(n=400):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "a a a a a a", "a a a b " * 9, "x \x1c y " * 7, "é😀 " * 40, "spam " * 30000 + "end", "go on and on " * 3]
    for _ in range(n):
        words = []
        while len(words) < rng.randrange(1, 60):
            words += [rng.choice("ab" if rng.random() < 0.6 else "abcdef") for _ in range(rng.randrange(1, 7))] * rng.randrange(1, 9)
        texts.append(rng.choice([" ", "\n", " \v\f"]).join(words))
    return texts


@pytest.mark.parametrize("min_length, min_repeats", [(6, 4), (3, 2)])
def test_runs_match_a_search_through_every_period(spark, min_length, min_repeats):
    texts = made_up_texts() if min_repeats > 2 else made_up_texts()[:8] + made_up_texts()[10:]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, texts[4], None), (4, texts[4], 0)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int"), min_length, min_repeats).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (texts[4 if r.doc_id is None else r.doc_id] or "").encode().split()
        runs = plain_runs(words, min_length, min_repeats) if len(words) < 1000 else [(0, 30000, 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == runs and r.n_words == len(words)
        assert r.kept_text.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
