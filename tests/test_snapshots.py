from cohortline.streaming import snapshots

SCHEMA = "k string, v long"


def test_replayed_epoch_reads_only_earlier_versions(spark, tmp_path):
    root = str(tmp_path / "table")
    assert snapshots.last_committed(spark, root) is None
    assert snapshots.read_version(spark, root, SCHEMA).count() == 0

    def upsert(epoch, rows):
        prev = snapshots.read_version(spark, root, SCHEMA, before=epoch)
        fresh = spark.createDataFrame(rows, SCHEMA)
        merged = prev.join(fresh, "k", "left_anti").unionByName(fresh)
        snapshots.commit_version(merged, root, epoch)

    upsert(1, [("a", 1), ("b", 1)])
    upsert(2, [("b", 2), ("c", 2)])
    first = sorted(map(tuple, snapshots.read_version(spark, root, SCHEMA).collect()))
    # the same micro-batch runs again after a failure: same version, same table
    upsert(2, [("b", 2), ("c", 2)])
    again = sorted(map(tuple, snapshots.read_version(spark, root, SCHEMA).collect()))
    assert first == again == [("a", 1), ("b", 2), ("c", 2)]
    assert snapshots.last_committed(spark, root) == 2
    assert snapshots.last_committed(spark, root, before=2) == 1
