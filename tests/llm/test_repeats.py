"""Repeated byte strings against brute force on small made-up corpora."""

import random
from collections import Counter

import numpy as np

from cohortline.llm.repeats import remove_repeats, repeated_by_hash, repeated_starts


def test_repeats_of_one_text():
    rng = np.random.default_rng(4)
    for length in (8, 20, 31):
        for _ in range(30):
            block = rng.integers(1, 4, 60)
            parts = [np.concatenate((rng.integers(1, 4, rng.integers(40)), block[rng.integers(30) :], [0])) for _ in range(5)] + [np.full(50, 2), [0]]
            symbols = np.concatenate(parts).astype(np.uint16)
            strings = [tuple(symbols[i : i + length]) for i in range(len(symbols))]
            seen = Counter(strings)
            assert repeated_starts(symbols, length).tolist() == [len(s) == length and 0 not in s and seen[s] > 1 for s in strings]


def test_window_hashes_agree_with_the_transform():
    rng = random.Random(6)
    texts = ["".join(rng.choices("ab", k=rng.randrange(8, 60))).encode() for _ in range(50)]
    symbols = np.concatenate([np.append(np.frombuffer(t, np.uint8).astype(np.uint16) + 1, 0) for t in texts])
    assert repeated_by_hash(texts, 12).tolist() == repeated_starts(symbols.astype(np.uint16), 12).tolist()


def brute(docs, length):
    seen = Counter((t or "").encode()[k : k + length] for i, t, _ in docs if i is not None for k in range(len((t or "").encode()) - length + 1))
    out = []
    for i, t, _ in docs:
        t = (t or "").encode()
        gone = {j for k in range(len(t) - length + 1) if i is not None and seen[t[k : k + length]] > 1 for j in range(k, k + length)}
        out.append((str(i), len(t), sorted(gone), bytes(b for j, b in enumerate(t) if j not in gone)))
    return sorted(out)


def test_removed_bytes_match_brute_force(spark):
    rng = random.Random(8)
    letters = "abé "
    text = lambda n: "".join(rng.choices(letters, k=n))
    shared = [text(rng.choice([25, 38, 40, 45, 100, 300])) for _ in range(12)]
    docs = [(i, text(rng.randrange(90)) + "".join(rng.choice(shared) + text(rng.randrange(30)) for _ in range(rng.randrange(4))), "x") for i in range(120)]
    docs += [(500, None, None), (501, "", "x"), docs[0], (None, docs[1][1], "x"), (502, docs[2][1], "x"), (503, "ab" * 3000, "x"), (504, "\0" * 90, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, spans string").repartition(5)
    got = remove_repeats(table, length=40, seed=8).collect()
    assert sorted((str(r.doc_id), r.n_bytes, [j for s in r.spans for j in range(s.start, s.stop)], bytes(r.kept)) for r in got) == brute(docs, 40)
    assert all(a.stop < b.start for r in got for a, b in zip(r.spans, r.spans[1:]))


def test_repeats_of_an_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
