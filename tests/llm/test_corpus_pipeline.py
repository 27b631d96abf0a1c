"""Stages of the corpus pipeline on rows with repeated and missing ids; the texts are made up for the test."""

import random

import corpus_pipeline


def test_rows_are_judged_one_by_one(spark, tmp_path):
    rng = random.Random(4)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    copied, near, clean, leaked, unnamed = text(), text(), text(), text(), text()
    spark.createDataFrame([("b1", leaked)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, copied)] * 5 + [(2, near), (2, near.replace(" ", "  ", 1)), (3, clean), (3, "123"), (4, leaked), (4, text()), (None, unnamed), (None, unnamed), (None, "456"), (None, leaked)]
    rows += [(100 + i, text()) for i in range(20)]
    docs = spark.createDataFrame([(i, t, None if t == clean else "en", 7) for i, t in rows], "doc_id long, text string, lang string, _row int")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
    assert {(r["lang"], r["_row"]) for r in docs.collect()} == {("en", 7)}
    got = sorted((r.doc_id or 0, " ".join(r.text.split())) for r in docs.collect())
    assert got == sorted([(1, copied), (2, near), (3, clean), (4, rows[10][1]), (0, unnamed), *rows[15:]])
