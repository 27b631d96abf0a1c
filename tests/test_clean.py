import pytest
from pyspark.sql import functions as F
from cohortline.operators.clean import dedup, drop_optional, rename_columns, require_keys, select_features


def test_rename_ignores_case_and_chains(spark):
    df = spark.createDataFrame([(1, 2, 3)], "AGE int, x int, keep int")
    out = rename_columns(df, {"Age": "age", "x": "y", "y": "z", "absent": "never"})
    assert out.columns == ["age", "z", "keep"]


def test_drop_optional_ignores_case_and_absence(spark):
    df = spark.createDataFrame([(1, 2)], "Index int, v int")
    assert drop_optional(df, "index").columns == ["v"]
    assert drop_optional(df, "nothing").columns == ["Index", "v"]


def test_require_keys_keeps_null_values(spark):
    df = spark.createDataFrame([("a", None), (None, 1), ("b", 2)], "k string, v int")
    assert sorted(map(tuple, require_keys(df, ["k"]).collect())) == [("a", None), ("b", 2)]


def test_select_features_rejects_missing(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert select_features(df, ["b", "a"]).columns == ["b", "a"]
    with pytest.raises(ValueError):
        select_features(df, ["a", "c"])


def test_ordered_dedup_ignores_partitioning(spark):
    rows = [("k1", 3, "c"), ("k1", None, "n"), ("k1", 1, "a"), ("k2", 2, "b"), (None, 0, "z"), (None, 5, "y")]
    df = spark.createDataFrame(rows, "k string, idx int, v string")
    order = [F.col("idx").asc_nulls_last()]
    one = sorted(map(tuple, dedup(df.repartition(1), ["k"], order).collect()), key=str)
    seven = sorted(map(tuple, dedup(df.repartition(7), ["k"], order).collect()), key=str)
    assert one == seven
    assert ("k1", 1, "a") in one and ("k2", 2, "b") in one and (None, 0, "z") in one
    assert len(dedup(df, ["k"]).collect()) == 3


def test_stage_overwrite_replaces_rows_and_schema(spark, tmp_path):
    from cohortline.sources.parquet import read_stage, write_stage

    root = str(tmp_path)
    write_stage(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), root, "stage1", "t")
    write_stage(spark.createDataFrame([(3.5,)], "w double"), root, "stage1", "t")
    again = read_stage(spark, root, "stage1", "t")
    assert again.columns == ["w"] and again.count() == 1
    write_stage(spark.createDataFrame([], "k int"), root, "stage2", "empty")
    assert read_stage(spark, root, "stage2", "empty").count() == 0
    with pytest.raises(Exception):
        read_stage(spark, root, "stage3", "missing").count()
