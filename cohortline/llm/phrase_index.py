"""Benchmark passages in documents, found through an FM-index of each shard of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.llm.hashing import words
from cohortline.llm.texts import chunks, id_and_text
from cohortline.session import fresh_dir

#: Bytes that part words once A-Z is lower-cased: all ASCII but digits and letters.
_SEPARATOR = ~np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
_FOUND = "spans array<struct<start:int,stop:int>>, items array<string>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the compared length until every rank is single."""
    n, size = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        later = np.zeros(n, np.int64)
        later[: max(0, n - size)] = rank[size:] + 1
        keys = rank * (n + 1) + later
        order = np.argsort(keys, kind="stable")
        rank[order] = np.cumsum(np.concatenate(([0], np.diff(keys[order]) != 0)))
        if n == 0 or rank[order[-1]] == n - 1:
            return order
        size *= 2


class FmIndex:
    """Burrows-Wheeler transform of a shard as a wavelet matrix, with every ``step``-th text position kept.

    The last symbol must be a 0 that stands nowhere else.
    """

    def __init__(self, symbols: np.ndarray, step: int = 16):
        order = suffix_array(symbols)
        column = symbols[order - 1]
        self.below = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        self.levels = []
        for bit in reversed(range(int(symbols.max()).bit_length() or 1)):
            ones = (column >> bit) & 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones))).astype(np.int32), len(ones) - int(ones.sum())))
            column = np.concatenate((column[ones == 0], column[ones == 1]))
        kept = order % step == 0
        self.kept, self.kept_before, self.positions = kept, np.cumsum(kept) - 1, order[kept]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before its row."""
        first = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            high = (symbol >> bit) & 1 == 1
            row = np.where(high, zeros + ones[row], row - ones[row])
            first = np.where(high, zeros + ones[first], first - ones[first])
        return row - first

    def symbol(self, row: np.ndarray) -> np.ndarray:
        found = np.zeros_like(row)
        for _, ones, zeros in self.levels:
            high = ones[row + 1] - ones[row]
            found = found * 2 + high
            row = np.where(high == 1, zeros + ones[row], row - ones[row])
        return found

    def find(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that start with each phrase, by backward search from its last symbol."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.below[-1])
        for i in reversed(range(phrases.shape[1])):
            on = np.flatnonzero((i < sizes) & (low < high))
            symbol = phrases[on, i]
            known = symbol < len(self.below) - 1
            high[on[~known]] = low[on[~known]]
            on, symbol = on[known], symbol[known]
            low[on], high[on] = self.below[symbol] + self.rank(symbol, low[on]), self.below[symbol] + self.rank(symbol, high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: step back through the text until a kept position comes up."""
        found, steps, on = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(on):
            done = self.kept[rows]
            found[on[done]] = self.positions[self.kept_before[rows[done]]] + steps
            on, rows = on[~done], rows[~done]
            symbol = self.symbol(rows)
            rows, steps = self.below[symbol] + self.rank(symbol, rows), steps + 1
        return found


class Phrases:
    """Windows of ``size`` words of some items; an item of fewer words is one window."""

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        windows: dict[tuple, set[str]] = {}
        for item, text in items:
            hashes = words(np.frombuffer(text.lower(), np.uint8), _SEPARATOR)[2].tolist()
            for i in range(max(1, len(hashes) - size + 1) if hashes else 0):
                windows.setdefault(tuple(hashes[i : i + size]), set()).add(item)
        self.items = list(windows.values())
        self.sizes = np.array([len(w) for w in windows], np.int64)
        self.vocabulary = np.unique(np.array([h for w in windows for h in w], np.uint64))
        self.symbols = np.zeros((len(windows), size), np.int64)
        for row, w in enumerate(windows):
            self.symbols[row, : len(w)] = np.searchsorted(self.vocabulary, np.array(w, np.uint64)) + 2

    def occurrences(self, hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows that occur in a shard, given its words' hashes and documents, and the word each starts at.

        Only runs of known words within a document can hold a window, so the
        index is built over those that are long enough, parted by symbol 1.
        """
        none = np.zeros(0, np.int64)
        if not len(self.sizes) or not len(hashes):
            return none, none
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        new_run = known & np.concatenate(([True], ~known[:-1] | (doc[1:] != doc[:-1])))
        run = np.cumsum(new_run) - 1
        long_run = np.bincount(run[known], minlength=1) >= self.sizes.min()
        place = np.flatnonzero(known & long_run[run])
        if not len(place):
            return none, none
        spot = np.arange(len(place)) + np.cumsum(np.concatenate(([0], np.diff(run[place]) != 0)))
        symbols = np.ones(spot[-1] + 3, np.int64)
        symbols[spot], symbols[-1] = at[place] + 2, 0
        origin = np.zeros(len(symbols), np.int64)
        origin[spot] = place
        index = FmIndex(symbols)
        low, high = index.find(self.symbols, self.sizes)
        window = np.repeat(np.arange(len(low)), high - low)
        rows = np.arange(len(window)) - np.repeat(np.cumsum(high - low) - high, high - low)
        return window, origin[index.locate(rows)]


def find_phrases(docs: DataFrame, benchmark: DataFrame, size: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """Word spans of each document that lie in a passage of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters after
    lower-casing A-Z.  A passage is ``size`` consecutive words of an item, or
    the whole of a shorter item.  Every task builds an FM-index for each shard
    of its texts and searches all passages in it.  Items are taken in blocks of
    about ``block_bytes``, so what the tasks are given stays small for any
    benchmark.  With several blocks the documents are read once for each, and
    only the spans and items found are written, under the digest of the text
    they belong to; the last pass merges them.

    Returns one row per input row: ``doc_id``, ``n_words``, ``spans`` (merged,
    in words, end exclusive) and ``items``, the ids of the items found, sorted
    as strings.  NULL texts have no words; items without an id are searched
    but not listed; repeated rows each get the same answer.
    """
    spark = docs.sparkSession
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1

    def phrases(block: int) -> Phrases:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        return Phrases([(r.item, bytes(r.text)) for r in rows], size)

    source = id_and_text(docs)
    if blocks == 1:
        return source.mapInArrow(_search(phrases(0)), f"doc_id long, n_words long, {_FOUND}")
    source = source.withColumn("digest", F.unhex(F.sha2("text", 256)))
    folder, columns = fresh_dir(spark, "phrases"), f"doc_id long, n_words long, {_FOUND}, digest binary"
    for block in range(1, blocks):
        hits = source.mapInArrow(_search(phrases(block)), columns).where(F.size("spans") > 0)
        hits.select("digest", "spans", "items").write.mode("append").parquet(folder)
    written = spark.read.schema(f"digest binary, {_FOUND}").parquet(folder)
    others = written.groupBy("digest").agg(F.flatten(F.collect_set("spans")).alias("more_spans"), F.flatten(F.collect_set("items")).alias("more_items"))
    found = source.mapInArrow(_search(phrases(0)), columns).join(others, "digest", "left")
    return found.select("doc_id", "n_words", "spans", "items", "more_spans", "more_items").mapInArrow(_merge, f"doc_id long, n_words long, {_FOUND}")


def _search(phrases: Phrases):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, part in chunks(batches):
            data = np.frombuffer(b" ".join(t.lower() for t in texts), np.uint8)
            starts, _, hashes = words(data, _SEPARATOR)
            ends = np.cumsum([len(t) + 1 for t in texts])
            doc = np.searchsorted(ends, starts, side="right")
            n_words = np.bincount(doc, minlength=len(texts))
            first = np.cumsum(n_words) - n_words
            window, place = phrases.occurrences(hashes, doc)
            edges = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(edges, place, 1)
            np.add.at(edges, place + phrases.sizes[window], -1)
            items: list[set] = [set() for _ in texts]
            for w, d in set(zip(window.tolist(), doc[place].tolist())):
                items[d].update(phrases.items[w])
            hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
            cut = np.concatenate(([True], (np.diff(hit) != 1) | (np.diff(doc[hit]) != 0), [True])) if len(hit) else np.zeros(1, bool)
            spans_of: list[list] = [[] for _ in texts]
            for i, j in zip(hit[cut[:-1]].tolist(), hit[cut[1:]].tolist()):
                spans_of[doc[i]].append({"start": i - first[doc[i]], "stop": j + 1 - first[doc[i]]})
            columns = {"doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(n_words, pa.int64()), **_found(spans_of, items)}
            if "digest" in part.schema.names:
                columns["digest"] = part.column("digest")
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _found(spans: list[list], items: list[set]) -> dict[str, pa.Array]:
    return {"spans": pa.array(spans, _SPANS), "items": pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))}


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add what other blocks of the benchmark found in the same text."""
    for batch in batches:
        spans, items, more_spans, more_items = (batch.column(c).to_pylist() for c in ("spans", "items", "more_spans", "more_items"))
        merged: list[list] = []
        for own, more in zip(spans, more_spans):
            joined: list[dict] = []
            for s in sorted(own + (more or []), key=lambda s: s["start"]):
                if joined and s["start"] <= joined[-1]["stop"]:
                    joined[-1]["stop"] = max(joined[-1]["stop"], s["stop"])
                else:
                    joined.append(s)
            merged.append(joined)
        both = [{*own, *(more or [])} for own, more in zip(items, more_items)]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": batch.column("n_words"), **_found(merged, both)})
