"""Near and exact duplicates against brute-force versions on small made-up corpora."""

import hashlib
import random

import xxhash
from pyspark.sql import types as T

from cohortline.llm.components import connected_components
from cohortline.llm.exact_dedup import build_directory, exact_duplicates
from cohortline.llm.simhash import simhash_near_duplicates

SCHEMA = "text string, doc_id long, lang string, fingerprint string, key int"


def made_up_rows(seed=1, n=120):
    rng = random.Random(seed)
    words = ["ab", "Cd", "ef", "été", "x1", "gh"]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 40, 200]))) for _ in range(n // 3)]
    rows = []
    for i in range(n):
        text = rng.choice(base)
        if rng.random() < 0.4:
            text = text.replace(" ", rng.choice(["\n", "  ", " "]), 1).upper() if rng.random() < 0.5 else text + " " + rng.choice(words)
        rows.append((text, i, "en", "clash", i))
    rows += [(None, n, None, None, None), ("", n + 1, "en", "", 0), (" \t", n + 2, "en", "", 0), rows[0]]
    rows += [("word " * 30000, n + 3, "en", "", 0), ("　 É", n + 4, None, "", 0)]
    return rows


def brute_fingerprint(text, k=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    rows = made_up_rows()
    got = simhash_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {r[1]: brute_fingerprint(r[0]) for r in rows}
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got} == {(i, prints[i], find(i)) for i in prints}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5000, 5000), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(201)}, **{1000 + i: 1000 for i in range(300)}}


def test_exact_groups_match_a_dictionary(spark):
    rows = made_up_rows(seed=2)
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), bucket_bytes=500).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r[0] or "").encode().lower(), []).append(r[1])
    want = sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(t).hexdigest()) for t, ids in groups.items() for i in ids)
    assert sorted(map(tuple, got)) == want


def test_directory_splits_only_overfull_buckets():
    even = build_directory({i: 10 for i in range(16)}, 4, 40)
    assert even.tolist() == [i // 4 for i in range(16)]
    hot = build_directory({5: 1000, 12: 1}, 4, 40)
    assert hot.tolist() == [0] * 4 + [1, 2] + [3] * 2 + [4] * 8


def test_duplicates_of_an_empty_table(spark):
    empty = spark.createDataFrame([], T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())]))
    assert simhash_near_duplicates(empty).count() == 0
    assert exact_duplicates(empty).count() == 0
