"""Passage search against brute force on small made-up corpora."""

import random
import re

import numpy as np
import pytest

from cohortline.llm import phrase_index
from cohortline.llm.phrase_index import FmIndex, find_phrases, suffix_array

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def test_index_finds_and_locates_all_occurrences():
    rng = np.random.default_rng(0)
    symbols = np.append(rng.integers(1, 5, 500), 0)
    assert suffix_array(symbols).tolist() == sorted(range(501), key=lambda i: symbols[i:].tolist())
    index = FmIndex(symbols, step=7)
    phrases = np.array([[1, 2, 3], [4, 4, 0], [3, 0, 0], [9, 1, 1]])
    sizes = np.array([3, 2, 1, 3])
    low, high = index.find(phrases, sizes)
    for p, n, i, j in zip(phrases, sizes, low, high):
        want = [k for k in range(501 - n) if (symbols[k : k + n] == p[:n]).all()]
        assert sorted(index.locate(np.arange(i, j))) == want


def brute(text, items, size):
    w = WORD.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item, passage in items:
        p = WORD.findall((passage or "").translate(LOWER))
        for k in range(max(1, len(p) - size + 1) if p else 0):
            x = p[k : k + size]
            for i in range(len(w) - len(x) + 1):
                if w[i : i + len(x)] == x:
                    hit.update(range(i, i + len(x)))
                    found.add(str(item))
    return len(w), hit, sorted(found)


@pytest.mark.parametrize("block_bytes", [4 << 20, 200])
def test_spans_match_brute_force(spark, block_bytes):
    rng = random.Random(5)
    vocabulary = ["Ab", "cd", "é", "x9", "the", "ÉÉ", "of"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 5, 8, 14])))) for i in range(12)] + [(90, None), (91, "..."), (3, "the of of")]
    docs = []
    for i in range(80):
        parts = rng.choices(vocabulary + ["other", "zz"], k=rng.randrange(60))
        if i % 3 == 0:
            parts[5:5] = [rng.choice(items[:12])[1].upper(), rng.choice(items[:12])[1]]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(parts), "x"))
    docs += [(100, None, None), (101, "", "x"), docs[0], (None, items[0][1], "x"), (102, "the of of " * 3000, None)]
    got = find_phrases(spark.createDataFrame(docs, "doc_id long, text string, items string"), spark.createDataFrame(items, "item_id long, text string"), 5, block_bytes).collect()
    seen = sorted((str(r.doc_id), r.n_words, [i for s in r.spans for i in range(s.start, s.stop)], list(r["items"])) for r in got)
    want = []
    for i, text, _ in docs:
        n, hit, found = brute(text, items, 5)
        want.append((str(i), n, sorted(hit), found))
    for a, b in zip(seen, sorted(want), strict=True):
        assert a == b


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.spans, list(r["items"])) for r in find_phrases(docs, items).collect()] == [(3, [], [])]
    assert find_phrases(docs.limit(0), items).count() == 0


def test_a_large_benchmark_writes_no_document_text(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(phrase_index, "fresh_dir", lambda *_: str(tmp_path / "found"))
    docs = spark.createDataFrame([(1, "one two three " + "filler " * 9), (2, "none of it")], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"{w} two three") for i, w in enumerate(["one", "six", "ten", "two"])], "item_id long, text string")
    got = {r.doc_id: list(r["items"]) for r in find_phrases(docs, items, 3, block_bytes=8).collect()}
    assert got == {1: ["0"], 2: []}
    assert set(spark.read.parquet(str(tmp_path / "found")).columns) == {"digest", "spans", "items"}
