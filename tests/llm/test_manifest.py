"""Digests and proofs against a plain tree in Python; all rows are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cohortline.llm import manifest as m

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, tree string"


def plain_digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return plain_digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def plain_tree(nodes):
    """Root, and the pair of neighbours of each node at every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append((nodes[i - 1], "") if i % 2 else ("", (nodes + [""])[i + 1]))
        nodes, at = [plain_digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], paths


def plain_proofs(rows):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for lang in langs:
        leaves = sorted((r[0] is not None, r[0] or 0, plain_leaf(r)) for r in rows if r[2] == lang)
        trees.append((leaves, *plain_tree([leaf for _, _, leaf in leaves])))
    root, tops = plain_tree([subroot for _, subroot, _ in trees])
    return root, sorted(
        (known, doc_id, leaf, subroot, path + top) for (leaves, subroot, paths), top in zip(trees, tops) for (known, doc_id, leaf), path in zip(leaves, paths)
    )


def made_up_rows():
    rows = [(i, f"s{i % 3}", ["en", "de", "é", "😀", None, ""][min(i % 11, 5)], i * 7, "word " * (i % 13)) for i in range(90)]
    rows += [(None, None, None, None, None), (None, "s", "en", 1, ""), rows[3], rows[3], (5, "s", "en", 2, "another text under an id in use"), (200, "s", "one", 3, "x" * 300000)]
    return [r + ("clash", "clash") for r in rows]


@pytest.mark.parametrize("span", [2, 10])
def test_proofs_match_a_plain_tree(spark, monkeypatch, span):
    monkeypatch.setattr(m, "SPAN", span)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = m.build_manifest(docs, keep=("source",))
    got = m.prove(manifest, docs).withColumn("folded", m.folded("leaf", "path")).collect()
    root, want = plain_proofs(rows)
    assert manifest.root == root and all(r.root == r.folded == root for r in got)
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.leaf, r.subroot, [tuple(s) for s in r.path]) for r in got) == want
    some = m.prove(manifest, spark.createDataFrame([(7,), (7,), (999,)], "doc_id long")).collect()
    assert [(r.doc_id, r.kept.source) for r in some] == [(7, "s1")]


def test_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    changed = m.row_digest(*[F.col(f) + 1 if f == "n_chars" else f for f in m.FIELDS])
    manifest = m.build_manifest(docs.withColumn("changed", changed), keep=("changed",))
    got = m.prove(manifest, docs).select("doc_id", (m.folded("kept.changed", "path") == F.col("root")).alias("same"), (F.col("kept.changed") == F.col("leaf")).alias("unchanged")).collect()
    assert len(got) == docs.count() and all(r.same == r.unchanged for r in got) and sum(r.same for r in got) == 1


@pytest.mark.parametrize("n", [0, 1])
def test_tables_without_a_tree(spark, n):
    docs = spark.createDataFrame(made_up_rows()[:n], SCHEMA)
    manifest = m.build_manifest(docs)
    got = m.prove(manifest, docs).collect()
    assert [(r.leaf, r.path) for r in got] == [(manifest.root, [])] * n and (manifest.root is None) == (n == 0)
