"""Passages that documents share, found by joining winnowed seeds and extending them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.llm.hashing import RangeHashes, winnow, words
from cohortline.llm.texts import chunks, id_and_text

_KEY_BYTES = 7
_SEEDS = "bucket int, doc_ids array<long>, starts array<int>, sizes array<int>, extensions binary"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def later_copies(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Which entries have a key that an entry with a smaller document id has, too."""
    if not len(keys):
        return np.zeros(0, bool)
    order = np.argsort(keys)
    new = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0)))
    first = np.minimum.reduceat(doc_ids[order], new)
    out = np.empty(len(keys), bool)
    out[order] = doc_ids[order] > np.repeat(first, np.diff(np.append(new, len(keys))))
    return out


def _runs(on: np.ndarray, *parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of consecutive numbers in ``on`` that agree in all ``parts``."""
    cut = np.diff(on) != 1
    for p in parts:
        cut |= np.diff(p[on]) != 0
    first = np.flatnonzero(np.concatenate(([len(on) > 0], cut)))
    return on[first], np.diff(np.append(first, len(on)))


def shared_passages(docs: DataFrame, min_words: int = 13, seed_words: int = 5) -> DataFrame:
    """Remove every passage of ``min_words`` words that a document with a smaller id has, too.

    Seeds are runs of ``seed_words`` words picked by winnowing: the smallest
    hash in each stretch of ``min_words`` words.  Equal stretches pick the same
    seed, so documents that share a passage meet at a common seed.  A seed
    travels with the hash of each extension of it, to the left and right, to
    the full length.  The task that gets all rows of a seed keeps, for each
    extension, the document with the smallest id and marks it in all others;
    overlapping marks join into the maximal repeat.  Repeats within one chunk
    of a map task are settled there and leave one copy to send, so copies of
    one text do not pile up with a task.

    Words are runs of bytes other than ASCII white space.  Returns one row per
    input row: ``doc_id``, ``n_words``, ``spans`` (removed words, end
    exclusive) and ``kept_text``, the other words joined by one space.  A NULL
    text has no words.  Rows without ``doc_id`` keep all words; rows with one
    ``doc_id`` do not count as copies of each other.
    """
    spark = docs.sparkSession
    source = id_and_text(docs)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    seeds = source.mapInArrow(_seeds(min_words, seed_words, 8 * tasks), _SEEDS)
    met = seeds.repartitionById(tasks, F.col("bucket") % tasks).sortWithinPartitions("bucket")
    spans = met.mapInArrow(_extend(min_words), "id long, start int, stop int").groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    joined = source.join(spans.hint("shuffle_hash"), F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_cut, "doc_id long, n_words long, spans array<struct<start:int,stop:int>>, kept_text string")


def _seeds(min_words: int, seed_words: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, part in chunks(batches):
            starts, _, hashes = words(np.frombuffer(b" ".join(texts), np.uint8))
            doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
            first = np.searchsorted(doc, np.arange(len(texts)))
            doc_ids = np.array([i if i is not None else 0 for i in ids], np.int64)
            named = np.array([i is not None for i in ids], bool)
            ranges = RangeHashes(hashes)
            keys, seeds = ranges.windows(min_words), ranges.windows(seed_words)
            n = len(keys)
            seed = winnow(seeds, min_words - seed_words + 1)[:n]
            whole = np.flatnonzero((doc[:n] == doc[min_words - 1 :]) & named[doc[:n]]) if n else np.zeros(0, np.int64)
            settled = later_copies(keys[whole], doc_ids[doc[whole]])

            begin, size = _runs(whole[settled], doc)
            if len(begin):
                yield _row([int(doc_ids[0]) % buckets], [0, len(begin)], doc_ids[doc[begin]], begin - first[doc[begin]], size, pa.nulls(1, pa.binary()))
            begin, size = _runs(whole[~settled], doc, seed)
            if not len(begin):
                continue
            bucket = (seeds[seed[begin]] % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            begin, size, bucket = begin[order], size[order], bucket[order]
            cuts = np.flatnonzero(np.concatenate(([True], np.diff(bucket) != 0, [True])))
            ends = np.concatenate(([0], np.cumsum(size)))
            at = np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)
            data = np.ascontiguousarray(keys[at].view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES])
            extensions = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((ends[cuts] * _KEY_BYTES).astype(np.int32)), pa.py_buffer(data)])
            yield _row(bucket[cuts[:-1]], cuts, doc_ids[doc[begin]], begin - first[doc[begin]], size, extensions)

    return run


def _row(bucket, cuts, doc_ids, starts, sizes, extensions) -> pa.RecordBatch:
    """One row per bucket, holding its seeds' runs as arrays."""
    lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x, t)) for x, t in ((doc_ids, pa.int64()), (starts, pa.int32()), (sizes, pa.int32()))]
    return pa.RecordBatch.from_arrays([pa.array(bucket, pa.int32()), *lists, extensions], ["bucket", "doc_ids", "starts", "sizes", "extensions"])


def _extend(min_words: int):
    def spans(doc_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(starts + sizes + min_words - 1, pa.int32())], ["id", "start", "stop"])

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        doc_ids, starts, sizes = (np.concatenate([r[i] for r in rows]) for i in range(3))
        data = np.frombuffer(b"".join(r[3] for r in rows), np.uint8).reshape(-1, _KEY_BYTES)
        keys = np.zeros((len(data), 8), np.uint8)
        keys[:, :_KEY_BYTES] = data
        run = np.repeat(np.arange(len(sizes)), sizes)
        offset = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found = np.flatnonzero(later_copies(keys.view(np.uint64).ravel(), doc_ids[run]))
        begin, size = _runs(found, run)
        return spans(doc_ids[run[begin]], starts[run[begin]] + offset[begin], size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in batches:
            lists = [batch.column(c) for c in ("doc_ids", "starts", "sizes")]
            for i, b in enumerate(batch.column("bucket").to_pylist()):
                row = [x[i].values.to_numpy(zero_copy_only=False) for x in lists]
                if not batch.column("extensions")[i].is_valid:
                    yield spans(*row)
                    continue
                if b != bucket and held:
                    yield settle(held)
                    held = []
                bucket = b
                held.append((*row, batch.column("extensions")[i].as_py()))
        if held:
            yield settle(held)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts, part in chunks(batches, 16 << 20):
        kept, counts, merged = [], [], []
        for text, spans in zip(texts, part.column("spans").to_pylist()):
            parts, joined = text.split(), []
            for s in sorted(spans or [], key=lambda s: s["start"]):
                if joined and s["start"] <= joined[-1]["stop"]:
                    joined[-1]["stop"] = max(joined[-1]["stop"], s["stop"])
                else:
                    joined.append(s)
            counts.append(len(parts))
            for s in reversed(joined):
                del parts[s["start"] : s["stop"]]
            kept.append(b" ".join(parts))
            merged.append(joined)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(merged, _SPANS), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "spans", "kept_text"],
        )
