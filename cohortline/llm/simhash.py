"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.llm.components import connected_components
from cohortline.llm.texts import chunks, id_and_text


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text: a bit is 1 if it is 1 in over half of the shingles' XXH64 hashes (seed 42).

    A-Z is lower-cased and words are runs of bytes other than ASCII white
    space.  A text with fewer words than a shingle is one shingle; a text
    without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], 42) for i, j in spans), np.uint64, n).astype(">u8")
    ones = np.zeros(64, np.int64)
    for block in np.array_split(hashes, n // 65536 + 1):
        ones += np.unpackbits(block.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, row_col: str | None = None) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long) of every row, and ``row`` if it has a ``row_col``; a NULL text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, part in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64()), *([part.column("row")] if row_col else [])],
                ["doc_id", "fingerprint", *(["row"] if row_col else [])],
            )

    return id_and_text(docs, row_col=row_col).mapInArrow(run, "doc_id long, fingerprint long" + ", row long" * bool(row_col))


def simhash_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, row_col: str | None = None) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` differing bits.

    Every distinct fingerprint emits all values within half the distance of
    itself.  Two fingerprints are within the distance exactly if they emit a
    common value, and everything that emits one value lies within the distance
    of each other, so linking each emitter to the smallest one of its value
    loses no link.  A value has at most 65 emitters at distance 2, however
    many copies a document has.  The distance must be even.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (signed long)
    and ``component_id``, the smallest ``doc_id`` reachable.  Texts without
    words (empty or NULL) have fingerprint zero and are linked like others.
    Repeated rows are linked to each other; a row without ``doc_id`` keeps a
    NULL id and never names a component that has another id.  ``row_col`` names
    a column that is unique to each row: the result then has it as ``row``, and
    ``kept`` marks one row of each component, the smallest by ``doc_id`` and
    then by that column.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    prints = fingerprints(docs, shingle_words, row_col).checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row") if row_col else F.col("doc_id")
    groups = prints.groupBy("fingerprint").agg(F.min(first).alias("first"))

    masks = [0]
    for _ in range(max_distance // 2):
        masks = sorted({m ^ bit for m in masks for bit in [0, *(1 << i for i in range(64))]})
    ball = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])
    fp = F.col("fingerprint")
    emitted = groups.select(fp, F.explode(ball).alias("mask")).select(fp, fp.bitwiseXOR(F.col("mask")).alias("variant"))
    met = emitted.repartition("variant").groupBy("variant").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    links = (
        met.select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .distinct()
    )
    roots = connected_components(links)
    placed = groups.join(roots, groups.fingerprint == roots.node, "left").select(fp, "first", F.coalesce("root", "fingerprint").alias("root"))
    names = placed.groupBy("root").agg(F.min("first").alias("first"))
    named = placed.drop("first").join(names, "root").select(fp, "first")
    found = prints.join(named, "fingerprint")
    if not row_col:
        return found.select("doc_id", "fingerprint", F.col("first").alias("component_id"))
    return found.select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"), "row", (F.col("row") == F.col("first.row")).alias("kept"))
