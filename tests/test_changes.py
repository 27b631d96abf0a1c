from pyspark.sql import types as T

from cohortline.streaming import changes

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def _table(spark, root, before=None):
    return sorted(map(tuple, changes.read_changes(spark, root, SCHEMA, before).groupBy("k").max("v").collect()))


def test_replays_and_compaction_give_the_same_table(spark, tmp_path):
    root = str(tmp_path / "table")
    assert changes.last_epoch(spark, root) == 0 and _table(spark, root) == []

    def commit(epoch, rows):
        changes.commit_changes(spark.createDataFrame(rows, SCHEMA), root, epoch)

    commit(1, [("a", 1), ("b", 1)])
    commit(2, [("b", 2), ("c", 2)])
    want = [("a", 1), ("b", 2), ("c", 2)]
    assert _table(spark, root) == want and _table(spark, root, before=2) == [("a", 1), ("b", 1)]
    commit(2, [("b", 2), ("c", 2)])  # the same commit runs again after a failure
    assert _table(spark, root) == want
    changes.compact(spark.createDataFrame(want, SCHEMA), root)
    assert _table(spark, root) == want and changes.read_changes(spark, root, SCHEMA).count() == 3
    commit(3, [("a", 3)])
    assert _table(spark, root) == [("a", 3), *want[1:]] and changes.last_epoch(spark, root) == 3
