"""Exact duplicates through an extendible-hash index whose buckets are owned by tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.llm.texts import chunks, id_and_text
from cohortline.session import fresh_dir

_INDEX_COLUMNS = ["text_sha256", "keep_id", "keep_row", "group_size"]
_INDEX = "text_sha256 binary, keep_id long, keep_row long, group_size long"


def build_directory(sizes: dict[int, int], depth: int, bucket_bytes: int) -> np.ndarray:
    """Bucket number of each of the ``2**depth`` key prefixes.

    Starts with one bucket for all keys.  While a bucket holds more than
    ``bucket_bytes`` it is split by one more bit of the key, and the directory
    doubles when that bit is new, up to ``depth`` bits.  Buckets are numbered
    in key order, so neighbouring numbers are neighbouring key ranges.
    """
    held = np.zeros(1 << depth, np.int64)
    for prefix, size in sizes.items():
        held[prefix] = size
    local = np.zeros(1, np.int8)
    for bits in range(depth):
        per_slot = held.reshape(1 << bits, -1).sum(axis=1)
        overfull = (local == bits) & (per_slot > bucket_bytes)
        if not overfull.any() and not (local == bits).any():
            break
        local = np.repeat(local + overfull, 2)
    bits = int(np.log2(len(local)))
    slots = np.arange(len(local)) >> (bits - local)
    new = np.concatenate(([True], (local[1:] != local[:-1]) | (slots[1:] != slots[:-1])))
    return np.repeat(np.cumsum(new) - 1, 1 << (depth - bits)).astype(np.int32)


def exact_duplicates(docs: DataFrame, bucket_bytes: int = 8 << 20, depth: int = 16, row_col: str | None = None) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z; the largest ``doc_id`` of a group stays.

    Keys are XXH64 hashes of the normalised text.  The bytes held under each
    key prefix decide the directory of buckets (at most ``2**depth`` numbers
    on the driver, whatever the input).  Texts then go to the task that owns
    their bucket, which chains the different texts of one key and compares
    their bytes.  Copies that meet in one batch of a map task travel as one
    row, so a text that makes up much of the table does not pile up with its
    owner; owners read their rows in key order and hold one chain at a time.
    Owners write what they found to index files in the shared checkpoint
    folder, and every row looks its group up there.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``
    (rows), ``kept`` and ``text_sha256`` (of the normalised text).  A NULL text
    counts as empty.  Repeated rows with one ``doc_id`` cannot be told apart
    and stay together; rows without ``doc_id`` stay only if no copy has one.
    ``row_col`` names a column that is unique to each row: then exactly one row
    of a group stays, the largest by ``doc_id`` and then by that column, which
    the result has as ``row``.
    """
    spark = docs.sparkSession
    source = id_and_text(docs, row_col=row_col)
    folder = fresh_dir(spark, "text_index")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, part in chunks(batches):
            lower = [t.lower() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array([xxhash.xxh64_intdigest(t) >> (64 - depth) for t in lower], pa.int32()),
                    pa.array([hashlib.sha256(t).digest() for t in lower], pa.binary()),
                    pa.array([len(t) + 64 for t in lower], pa.int64()),
                    _rows_of(part),
                ],
                ["doc_id", "prefix", "text_sha256", "size", "row"],
            )

    source.mapInArrow(digest, "doc_id long, prefix int, text_sha256 binary, size long, row long").write.parquet(f"{folder}/rows")
    rows = spark.read.schema("doc_id long, prefix int, text_sha256 binary, size long, row long").parquet(f"{folder}/rows")
    held = rows.groupBy("prefix").agg(F.sum("size")).collect()
    directory = build_directory(dict(map(tuple, held)), depth, bucket_bytes)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, part in chunks(batches, 16 << 20):
            found: dict[bytes, list] = {}
            for i, t, row in zip(ids, texts, _rows_of(part).to_pylist()):
                last = (i is not None, i, row)
                group = found.setdefault(t.lower(), [last, 0])
                group[0] = max(group[0], last)
                group[1] += 1
            keys = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(directory[(keys >> np.uint64(64 - depth)).astype(np.int64)], pa.int32()),
                    pa.array(keys.view(np.int64), pa.int64()),
                    pa.array(list(found), pa.binary()),
                    pa.array([g[0][1] for g in found.values()], pa.int64()),
                    pa.array([g[0][2] for g in found.values()], pa.int64()),
                    pa.array([g[1] for g in found.values()], pa.int64()),
                ],
                ["bucket", "key", "text", "doc_id", "row", "copies"],
            )

    routed = source.mapInArrow(route, "bucket int, key long, text binary, doc_id long, row long, copies long")
    owned = routed.repartition("bucket").sortWithinPartitions("bucket", "key")
    owned.mapInArrow(_own, _INDEX).write.parquet(f"{folder}/groups")
    groups = spark.read.schema(_INDEX).parquet(f"{folder}/groups")
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & F.col("row").eqNullSafe(F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"), *(["row"] if row_col else []),
    )


def _rows_of(part: pa.RecordBatch) -> pa.Array:
    """The rows' own numbers, or NULLs if they have none."""
    return part.column("row") if "row" in part.schema.names else pa.nulls(part.num_rows, pa.int64())


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read rows in key order; chain the different texts of a key and settle each text's group."""
    key, chain, done = None, {}, []

    def settled() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))], _INDEX_COLUMNS)

    for batch in batches:
        for k, text, doc_id, row, copies in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "doc_id", "row", "copies"))):
            if k != key:
                done += [(hashlib.sha256(t).digest(), *g[0][1:], g[1]) for t, g in chain.items()]
                key, chain = k, {}
            last = (doc_id is not None, doc_id, row)
            group = chain.setdefault(text, [last, 0])
            group[0] = max(group[0], last)
            group[1] += copies
        if done:
            yield settled()
            done = []
    done += [(hashlib.sha256(t).digest(), *g[0][1:], g[1]) for t, g in chain.items()]
    if done:
        yield settled()
