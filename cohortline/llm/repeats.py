"""Long byte strings that repeat anywhere in a corpus, found on Burrows-Wheeler transforms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.llm.hashing import RangeHashes, winnow
from cohortline.llm.texts import chunks, id_and_text
from cohortline.session import checkpoint_root, fresh_dir

_PACKED = 7
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of all suffixes, their ranks, and how many of the first 7 symbols each shares with the one before.

    Symbols are bytes plus one; 0 parts strings, and no two zeros are equal:
    they rank by position.
    The first sort compares 7 packed symbols; then the compared length doubles
    for the suffixes that still have equals.
    """
    n = len(symbols)
    padded = np.concatenate((symbols, np.zeros(_PACKED, symbols.dtype))).astype(np.uint64)
    keys, clear = np.zeros(n, np.uint64), np.full(n, _PACKED)
    for i in range(_PACKED):
        part = padded[i : i + n]
        clear[(part == 0) & (clear == _PACKED)] = i
        keys = (keys << np.uint64(9)) | np.where(clear == _PACKED, part, np.uint64(0))
    order = np.argsort(keys, kind="stable")
    sorted_keys, sorted_clear = keys[order], clear[order]
    shared = np.zeros(n, np.int16)
    for i in range(1, _PACKED + 1):
        drop = np.uint64(9 * (_PACKED - i))
        shared[1:] += ((sorted_keys[1:] >> drop) == (sorted_keys[:-1] >> drop)) & (sorted_clear[1:] >= i)
    first = np.concatenate(([True], shared[1:] < _PACKED))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    size = _PACKED
    open_ = np.flatnonzero(~(first & np.append(first[1:], True)))
    while len(open_):
        suffixes = order[open_]
        pairs = rank[suffixes] * n + rank[suffixes + size]
        by = np.argsort(pairs, kind="stable")
        pairs, suffixes = pairs[by], suffixes[by]
        order[open_] = suffixes
        first = np.concatenate(([True], pairs[1:] != pairs[:-1]))
        rank[suffixes] = np.maximum.accumulate(np.where(first, open_, 0))
        open_ = open_[~(first & np.append(first[1:], True))]
        size *= 2
    return order, rank, shared


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """Which positions start a string of ``length`` symbols (no zeros) that also starts elsewhere.

    Common prefixes of neighbouring suffixes are found by increasing value.
    Each round takes the intervals of rows that start with strings of one
    length, extends them backwards through the transform by every symbol
    before them, and gives the end of each new interval that has no value yet
    this length.  Rounds end at ``length``: what has no value by then shares
    at least that much.
    """
    n = len(symbols)
    order, rank, shared = suffix_order(symbols)
    back, first = rank[order - 1], symbols[order]
    bound = np.append(shared < _PACKED, True)
    edges = np.flatnonzero(bound)
    newest = np.append(shared, -1)[edges[1:]] == _PACKED - 1
    low, high = edges[:-1][newest], edges[1:][newest]
    for _ in range(_PACKED, length):
        if not len(low):
            break
        one = high - low == 1
        single = back[low[one]]
        low, high = low[~one], high[~one]
        if len(low):
            sizes = high - low
            interval = np.repeat(np.arange(len(low)), sizes)
            rows = np.arange(len(interval)) + np.repeat(high - np.cumsum(sizes), sizes)
            keys = np.sort(interval * n + back[rows])
            rows = keys % n
            cut = np.flatnonzero(np.concatenate(([True], (np.diff(keys) != 1) | (first[rows[1:]] != first[rows[:-1]]) | (keys[1:] // n != keys[:-1] // n))))
            low, high = rows[cut], rows[np.append(cut[1:], len(rows)) - 1] + 1
        low, high = np.concatenate((single, low)), np.concatenate((single + 1, high))
        new = ~bound[high]
        low, high = low[new], high[new]
        bound[high] = True
    out = np.zeros(n, bool)
    out[order] = ~(bound[:-1] & bound[1:])
    return out


def repeated_by_hash(texts: list[bytes], length: int) -> np.ndarray:
    """The same answer from window hashes, for more texts of one seed than a transform should hold.

    Positions are those of the texts joined with one separator after each.
    """
    each = [RangeHashes(np.frombuffer(t, np.uint8).astype(np.uint64) + np.uint64(1)).windows(length) for t in texts]
    _, inverse, counts = np.unique(np.concatenate(each), return_inverse=True, return_counts=True)
    ends = np.cumsum([len(t) + 1 for t in texts])
    sizes = np.fromiter(map(len, each), np.int64, len(each))
    at = np.arange(sizes.sum()) + np.repeat(ends - np.fromiter(map(len, texts), np.int64, len(texts)) - 1 - np.cumsum(sizes) + sizes, sizes)
    out = np.zeros(ends[-1], bool)
    out[at] = counts[inverse] > 1
    return out


def remove_repeats(docs: DataFrame, length: int = 400, seed: int = 16) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus.

    Winnowing picks a seed of ``seed`` bytes for each such string, by content,
    so equal strings have equal seeds.  Strings whose seed occurs once cannot
    repeat and go no further.  Where all places of a seed have the same
    surroundings, all of its strings repeat.  For other seeds, the texts round
    them go to the task that owns the seed, equal ones from one chunk as one
    row.  Owners join the different surroundings of many seeds into one text
    and find where its repeats begin and end on a Burrows-Wheeler transform.
    Only a seed with more surroundings than one such text may hold is settled
    by window hashes instead.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (maximal
    removed runs, end exclusive) and ``kept`` (the remaining bytes).  A NULL
    text is empty.  Repeated rows are repeats of each other.  Rows without
    ``doc_id`` keep all bytes and count for no other row.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    source = id_and_text(docs)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = fresh_dir(spark, "repeat_seeds")
    columns = "seed long, around long, id long, start int, size int"
    source.where("doc_id IS NOT NULL").mapInArrow(_seeds(length, seed), columns).write.parquet(folder)
    seeds = spark.read.schema(columns).parquet(folder)
    salts = 8
    often = (
        seeds.groupBy("seed").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("mixed")).where(F.col("n") > 1)
        .select("seed", "mixed", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    )
    met = seeds.withColumn("salt", F.pmod(F.hash("id", "start"), F.lit(salts))).join(often, ["seed", "salt"]).select("seed", "id", "start", "size", "mixed").checkpoint()
    places = met.where("mixed").groupBy("id").agg(F.collect_list(F.struct("seed", "start", "size")).alias("places"))
    near = source.join(places.hint("shuffle_hash"), F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "places")
    contexts = near.mapInArrow(_contexts(length), "seed long, ids array<long>, starts array<int>, context binary")
    owned = contexts.repartition(tasks, "seed").sortWithinPartitions("seed")
    whole = met.where("NOT mixed").select("id", "start", (F.col("start") + F.col("size") + length - 1).alias("stop"))
    found = owned.mapInArrow(_settle(length), "id long, start int, stop int").union(whole)
    spans = found.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    joined = source.join(spans.hint("shuffle_hash"), F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_cut, "doc_id long, n_bytes long, spans array<struct<start:int,stop:int>>, kept binary")


def _seeds(length: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, _ in chunks(batches):
            data = np.frombuffer(b"".join(texts), np.uint8)
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            begin = np.cumsum(sizes) - sizes
            ranges = RangeHashes(data.astype(np.uint64) + np.uint64(1))
            hashes = ranges.windows(seed)
            at = winnow(hashes, length - seed + 1)
            strings = np.maximum(0, sizes - length + 1)
            doc = np.repeat(np.arange(len(texts)), strings)
            starts = np.arange(len(doc)) - np.repeat(np.cumsum(strings) - strings, strings)
            picked = at[begin[doc] + starts]
            cut = np.flatnonzero(np.concatenate(([len(doc) > 0], (np.diff(picked) != 0) | (np.diff(doc) != 0))))
            size = np.diff(np.append(cut, len(doc)))
            first = begin[doc[cut]] + starts[cut]
            around = ranges(first, first + size + length - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[picked[cut]].view(np.int64)), pa.array(around.view(np.int64)), pa.array(np.array(ids, np.int64)[doc[cut]]), pa.array(starts[cut], pa.int32()), pa.array(size, pa.int32())],
                ["seed", "around", "id", "start", "size"],
            )

    return run


def _contexts(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, part in chunks(batches):
            found: dict[tuple[int, bytes], tuple[list, list]] = {}
            for doc_id, text, places in zip(ids, texts, part.column("places").to_pylist()):
                for p in places or []:
                    group = found.setdefault((p["seed"], text[p["start"] : p["start"] + p["size"] + length - 1]), ([], []))
                    group[0].append(doc_id)
                    group[1].append(p["start"])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([k[0] for k in found], pa.int64()),
                    pa.array([g[0] for g in found.values()], pa.list_(pa.int64())),
                    pa.array([g[1] for g in found.values()], pa.list_(pa.int32())),
                    pa.array([k[1] for k in found], pa.binary()),
                ],
                ["seed", "ids", "starts", "context"],
            )

    return run


def _settle(length: int, batch_bytes: int = 1 << 18):
    def runs(texts: list[tuple[bytes, list]], transform: bool) -> Iterator[tuple]:
        """Removed runs in those of the texts that stand in one place."""
        stops = np.cumsum([len(c) + 1 for c, _ in texts])
        if transform:
            symbols = np.frombuffer(b"".join(c + b"\0" for c, _ in texts), np.uint8).astype(np.uint16) + 1
            symbols[stops - 1] = 0
            on = np.flatnonzero(repeated_starts(symbols, length))
        else:
            on = np.flatnonzero(repeated_by_hash([c for c, _ in texts], length))
        text = np.searchsorted(stops, on, side="right")
        cut = np.flatnonzero(np.concatenate(([len(on) > 0], (np.diff(on) != 1) | (np.diff(text) != 0))))
        last = np.append(cut[1:], len(on))[: len(cut)] - 1
        for k, a, b in zip(text[cut].tolist(), on[cut].tolist(), on[last].tolist()):
            context, places = texts[k]
            if len(places) == 1:
                offset = places[0][1] - (int(stops[k]) - len(context) - 1)
                yield places[0][0], a + offset, b + offset + length

    def settled(seeds: list[dict[bytes, list]]) -> pa.RecordBatch:
        """Removed runs at all places of some seeds, given each one's different surroundings and their places."""
        out = [(i, s, s + len(c)) for g in seeds for c, places in g.items() if len(places) > 1 for i, s in places]
        large = [sum(map(len, g)) > 4 * batch_bytes for g in seeds]
        for g, over in zip(seeds, large):
            if over:
                out += runs(list(g.items()), transform=False)
        if several := [x for g, over in zip(seeds, large) if len(g) > 1 and not over for x in g.items()]:
            out += runs(several, transform=True)
        columns = list(zip(*out)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())], ["id", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed, groups, held = None, [], 0
        for batch in batches:
            for s, ids, starts, context in zip(*(c.to_pylist() for c in batch.columns)):
                if s != seed:
                    if held > batch_bytes:
                        yield settled(groups)
                        groups, held = [], 0
                    seed = s
                    groups.append({})
                groups[-1].setdefault(context, []).extend(zip(ids, starts))
                held += len(context)
        yield settled(groups)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts, part in chunks(batches, 16 << 20):
        kept, merged = [], []
        for text, spans in zip(texts, part.column("spans").to_pylist()):
            joined, parts, at = [], [], 0
            for s in sorted(spans or [], key=lambda s: s["start"]):
                if joined and s["start"] <= joined[-1]["stop"]:
                    joined[-1]["stop"] = max(joined[-1]["stop"], s["stop"])
                else:
                    joined.append(s)
            for s in joined:
                parts.append(text[at : s["start"]])
                at = s["stop"]
            kept.append(b"".join((*parts, text[at:])))
            merged.append(joined)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array(merged, _SPANS), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "spans", "kept"],
        )
