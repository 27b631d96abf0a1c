"""Periodic runs: stretches of words in which a shorter stretch repeats several times over."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortline.llm.texts import chunks, id_and_text

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _sorted_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Order of all suffixes by prefix doubling, and which of them share their first words with the one before.

    The number of those words comes last: ``least``, or a little less.

    ``words`` holds a number below its length for each word, and each text ends
    with a number of its own.  Suffixes that are told apart leave the sorting.
    """
    n, width, known = len(words), 1, 0
    rank, order, slots = words, np.arange(n), np.arange(n)
    shared = np.zeros(n, bool)
    while len(slots):
        at = order[slots]
        keys = rank[at] * n + rank[np.minimum(at + width, n - 1)]
        by_key = np.argsort(keys)
        order[slots], keys = at[by_key], keys[by_key]
        width *= 2
        starts = np.append(True, keys[1:] != keys[:-1])
        rank = rank.copy() if width == 2 else rank
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(starts, np.arange(len(slots)), 0))]
        if width <= least:
            shared, known = np.zeros(n, bool), width
            shared[slots] = ~starts
        slots = slots[~starts | ~np.append(starts[1:], True)]
    return order, shared, known


def _common_prefixes(words: list[int], order: np.ndarray, shared: np.ndarray, known: int) -> dict[int, int]:
    """Words that each suffix in ``shared`` has in common with the one before it, by position in the text."""
    slots = np.flatnonzero(shared)
    places, others = order[slots], order[slots - 1]
    in_text = np.argsort(places)
    lengths, last, length = {}, -2, 0
    for i, j in zip(places[in_text].tolist(), others[in_text].tolist()):
        length = max(length - 1, known) if i == last + 1 else known
        while words[i + length] == words[j + length]:
            length += 1
        lengths[i], last = length, i
    return lengths


def find_runs(words: list[int], min_length: int, min_repeats: int) -> dict[tuple[int, int], int]:
    """Smallest period of each run, by its start and end.

    Visits the tree of common prefixes from the leaves up.  A node keeps the
    places where its words stand, and the same places by the word to their
    left.  Two places from different children with different words to their
    left are a maximal pair.  If the common words are long enough for their
    distance, both places together are a run.  Within a run all places have
    the same word to their left and are passed over at once.
    """
    runs: dict[tuple[int, int], int] = {}

    def merge(big: tuple, small: tuple, length: int) -> tuple:
        if len(big[0]) < len(small[0]):
            big, small = small, big
        places, by_left = big
        reach = length // (min_repeats - 1)
        for i in small[0]:
            lo, hi = bisect_left(places, i - reach), bisect_right(places, i + reach)
            same = by_left.get(words[i - 1], ()) if lo < hi else ()
            k = bisect_left(same, places[lo]) if same else 0
            while lo < hi:
                if k + hi - lo <= len(same) and same[k + hi - lo - 1] == places[hi - 1]:
                    break
                skip = bisect_left(range(hi - lo), True, key=lambda t: k + t >= len(same) or same[k + t] != places[lo + t])
                lo, k = lo + skip, k + skip
                first, period = min(i, places[lo]), abs(i - places[lo])
                if period + length >= min_length:
                    run = first, first + period + length
                    runs[run] = min(period, runs.get(run, period))
                lo += 1
        for i in small[0]:
            insort(places, i)
            insort(by_left.setdefault(words[i - 1], []), i)
        return big

    least = min(max(min_length - p, (min_repeats - 1) * p) for p in range(1, min_length + 1))
    order, shared, known = _sorted_suffixes(np.array(words, np.int64), least)
    lengths = _common_prefixes(words, order, shared, known)
    slots = np.flatnonzero(shared | np.append(shared[1:], False))
    places = order[slots].tolist()
    after = [lengths[i] if s else 0 for i, s in zip(places[1:], shared[slots[1:]].tolist())] + [0]
    open_: list[tuple[int, tuple]] = []
    for i, length in zip(places, after):
        if length < least and not open_:
            continue
        node = [i], {words[i - 1]: [i]}
        while open_ and open_[-1][0] >= max(length, least):
            depth, other = open_.pop()
            node = merge(other, node, depth)
        if length >= least:
            open_.append((length, node))
    return runs


def periodic_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """Runs in every whole text, and the text with each run cut to its first period.

    A run is a stretch of at least ``min_length`` (3 or more) words that holds its smallest
    period at least ``min_repeats`` (2 or more) times and that no neighbouring
    word extends.  Words are parted by ASCII white space.

    Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (``start``,
    ``length`` and ``period`` in words, by start, then period) and
    ``kept_text``, the words outside the repetitions joined by one space.  NULL
    and empty texts have no words; repeated rows each get their own result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, _ in chunks(batches):
            split = [t.split() for t in texts]
            numbers: list[int] = []
            starts = []
            for words in split:  # a word's number is the place where it first stands in its text
                starts.append(len(numbers) + 1)
                numbers.append(len(numbers))
                numbers.extend(map({}.setdefault, words, count(len(numbers))))
            numbers.append(len(numbers))
            found: list[list[tuple[int, int, int]]] = [[] for _ in split]
            for (start, stop), period in sorted(find_runs(numbers, min_length, min_repeats).items(), key=lambda r: (r[0][0], r[1])):
                doc = bisect_right(starts, start) - 1
                found[doc].append((start - starts[doc], stop - start, period))
            kept = [b" ".join(_kept(words, runs)) for words, runs in zip(split, found)]
            columns = [
                pa.array(ids, pa.int64()), pa.array(map(len, split), pa.int64()),
                pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found], pa.list_(_RUN)), pa.array(kept, pa.binary()).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "kept_text"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, kept_text string")


def _kept(words: list[bytes], runs: list[tuple[int, int, int]]) -> Iterator[bytes]:
    """Words that no run contains after its first period."""
    if not runs:
        return iter(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return (w for w, n in zip(words, np.cumsum(edges).tolist()) if not n)
