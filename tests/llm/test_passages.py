"""Shared passages against brute force on small made-up corpora."""

import random

from cohortline.llm.passages import shared_passages


def made_up_docs(seed=7):
    rng = random.Random(seed)
    vocabulary = ["Ab", "cd", "é", "x9", "the", "ÉÉ", "of", "to", "in", "on"]
    shared = [rng.choices(vocabulary, k=rng.choice([6, 7, 9, 30, 90])) for _ in range(12)]
    docs = []
    for i in rng.sample(range(300), 150):
        parts = rng.choices(vocabulary, k=rng.randrange(50))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(parts) + 1)
            parts[at:at] = rng.choice(shared)
        docs.append((i, rng.choice([" ", "\n", " \t"]).join(parts), "x"))
    return docs + [(900, None, None), (901, "", "x"), docs[0], (902, "same " * 5000, "x"), (903, "same " * 40, "x"), (None, docs[1][1], "x"), (904, docs[1][1], None)]


def brute(docs, size):
    first = {}
    for i, text, _ in docs:
        w = (text or "").encode().split()
        for k in range(len(w) - size + 1):
            if i is not None:
                first[tuple(w[k : k + size])] = min(i, first.get(tuple(w[k : k + size]), i))
    out = []
    for i, text, _ in docs:
        w = (text or "").encode().split()
        gone = {j for k in range(len(w) - size + 1) if i is not None and first[tuple(w[k : k + size])] < i for j in range(k, k + size)}
        out.append((str(i), len(w), sorted(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return sorted(out)


def test_removed_words_match_brute_force(spark):
    docs = made_up_docs()
    table = spark.createDataFrame(docs, "doc_id long, text string, spans string").repartition(6)
    got = shared_passages(table, min_words=7, seed_words=3).collect()
    assert sorted((str(r.doc_id), r.n_words, [j for s in r.spans for j in range(s.start, s.stop)], r.kept_text) for r in got) == brute(docs, 7)


def test_passages_of_an_empty_table(spark):
    assert shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
