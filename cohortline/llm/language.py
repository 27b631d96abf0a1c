"""Language identification by prediction by partial matching over bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.llm.texts import chunks, id_and_text

UNDETERMINED = "und"
_LETTER = re.compile(rb"[A-Za-z]")


class ContextTree:
    """Counts of the bytes that follow each context of 0 to ``order`` bytes in one language's texts.

    Order m is two sorted arrays: the contexts with their total and their
    number of different next bytes, and the contexts with each next byte and
    its count.  The counts are frozen once built.
    """

    def __init__(self, texts: list[bytes], order: int):
        self.levels = []
        grams = np.concatenate([_grams(b"\n" * order + t, order) for t in texts])
        for m in range(order + 1):
            seen, counts = np.unique(grams & np.uint64((1 << 8 * (m + 1)) - 1), return_counts=True)
            contexts, first = np.unique(seen >> np.uint64(8), return_index=True)
            totals = np.add.reduceat(counts, first) if len(first) else counts
            self.levels.append((seen, counts, contexts, totals, np.diff(np.append(first, len(seen)))))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits that encode the last byte of each gram after the bytes before it.

        Starts at the longest context.  A byte seen there costs its share of
        the context's count plus its different next bytes; otherwise an escape
        costs the share of the latter and the next shorter context decides.
        Below the empty context every byte costs 8 bits.
        """
        bits, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for m in range(len(self.levels) - 1, -1, -1):
            seen, counts, contexts, totals, distinct = self.levels[m]
            if not len(seen) or not len(open_):
                continue
            keys = grams[open_] & np.uint64((1 << 8 * (m + 1)) - 1)
            at = np.minimum(np.searchsorted(contexts, keys >> np.uint64(8)), len(contexts) - 1)
            known = contexts[at] == keys >> np.uint64(8)
            gram = np.minimum(np.searchsorted(seen, keys), len(seen) - 1)
            hit = seen[gram] == keys
            share = np.where(hit, counts[gram], distinct[at]) / (totals[at] + distinct[at])
            bits[open_] += np.where(known, -np.log2(share), 0)
            open_ = open_[~hit]
        bits[open_] += 8
        return bits


def _grams(data: bytes, order: int) -> np.ndarray:
    """Each byte from position ``order`` on, packed behind the ``order`` bytes before it."""
    a = np.frombuffer(data, np.uint8).astype(np.uint64)
    n = max(0, len(a) - order)
    out = np.zeros(n, np.uint64)
    for i in range(order + 1):
        out = (out << np.uint64(8)) | a[i : i + n]
    return out


class LanguageModel:
    """One context tree per language; code lengths are remembered by gram in a table of fixed size."""

    def __init__(self, texts: dict[str, list[bytes]], order: int = 3):
        self.order, self.languages = order, sorted(texts)
        self.trees = [ContextTree(texts[k], order) for k in self.languages]

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """Exact code length of each text (rows) in each language (columns)."""
        if not hasattr(self, "keys"):
            self.keys = np.full(1 << 20, np.uint64(2**64 - 1))
            self.costs = np.zeros((len(self.trees), 1 << 20))
        grams = _grams(b"".join(b"\n" * self.order + t for t in texts), self.order)
        slots = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
        missed = np.flatnonzero(self.keys[slots] != grams)
        new, inverse = np.unique(grams[missed], return_inverse=True)
        at = ((new * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.cumsum(sizes + self.order) - sizes - self.order
        out = np.zeros((len(texts), len(self.trees)))
        for k, tree in enumerate(self.trees):
            computed = tree.code_lengths(new)
            each = self.costs[k][slots]
            each[missed] = computed[inverse]
            self.costs[k][at] = computed
            sums = np.concatenate(([0], np.cumsum(each)))
            out[:, k] = sums[starts + sizes] - sums[starts]
        self.keys[at] = new
        for k, tree in enumerate(self.trees):  # where two new grams share a slot, the last one written holds it
            self.costs[k][at] = tree.code_lengths(self.keys[at])
        return out


def train_language_model(labelled: DataFrame, docs_per_language: int = 300, max_bytes: int = 32768, order: int = 3) -> LanguageModel:
    """Fit a model on at most ``docs_per_language`` texts of each ``lang``, of up to ``max_bytes`` each.

    A language with longer texts only is learned from its shortest ones, as long as
    they hold no more bytes than the others' may.  The sample is the rows with
    the smallest hash of their id, so it does not depend on partitioning; it is
    drawn without the texts, which are fetched afterwards.  Rows without text or
    ``lang`` are left out.
    """
    marks = labelled.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0)).select(
        "lang", "text", F.xxhash64("doc_id").alias("by_id"), F.xxhash64("text").alias("by_text"), F.octet_length("text").cast("long").alias("size")
    )
    smallest = Window.partitionBy("lang").orderBy(F.greatest(F.col("size") - max_bytes, F.lit(0)), "by_id", "by_text")
    ranked = marks.select("lang", "by_id", "by_text", "size", F.row_number().over(smallest).alias("n")).where(F.col("n") <= docs_per_language)
    before = F.sum("size").over(Window.partitionBy("lang").orderBy("n")) - F.col("size")
    drawn = ranked.withColumn("before", before).where(F.col("before") < docs_per_language * max_bytes).select("lang", "by_id", "by_text").distinct()
    ranked = marks.join(F.broadcast(drawn), ["lang", "by_id", "by_text"]).select("lang", F.col("text").cast("binary").alias("text")).distinct()
    texts: dict[str, list[bytes]] = {}
    for row in ranked.collect():
        texts.setdefault(row.lang, []).append(bytes(row.text))
    return LanguageModel(texts, order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language in which each whole text has the shortest code.

    Returns one row per input row: ``doc_id``, ``lang_pred`` and ``score``, the
    probability of that language if all are equally likely beforehand.  A text
    that is NULL or has no letter, and any text under a model without
    languages, gets ``und`` and score 0.  Ties go to the first language in
    alphabetical order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, _ in chunks(batches):
            names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            if model.languages:
                bits = model.bits(texts)
                best = bits.argmin(axis=1)
                odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                for i, t in enumerate(texts):
                    if _LETTER.search(t) or any(map(str.isalpha, t.decode("utf-8", "replace"))):
                        names[i], scores[i] = model.languages[best[i]], 1 / odds[i]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, lang_pred string, score double")
