"""Texts of a table as bytes, in chunks of bounded size, for operators that run numpy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.session import ship_package

#: Rows reach Python in Arrow batches of about this many bytes; a longer text is a batch of its own.
BATCH_BYTES = 4 << 20


def id_and_text(table: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """The id as long and the text's UTF-8 bytes (NULL counts as empty); other columns are left out of the scan.

    Bounds the session's Arrow batches by ``BATCH_BYTES``: each is held several
    times over, by the executor and by its Python worker.  With
    ``row_col`` that column follows as ``row``.
    """
    ship_package(table.sparkSession)
    table.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return table.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit("").cast("binary")).alias("text"),
        *([F.col(row_col).cast("long").alias("row")] if row_col else []),
    )


def chunks(batches: Iterator[pa.RecordBatch], max_bytes: int = 1 << 20) -> Iterator[tuple[list, list[bytes], pa.RecordBatch]]:
    """Cut Arrow batches into runs of rows whose texts hold about ``max_bytes``; a longer text is a run of its own.

    Yields the ids, the texts and the rows themselves.  Memory that Arrow has
    freed goes back to the system after each batch, since workers live on.
    """
    for batch in batches:
        texts = batch.column("text")
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32 if texts.type == pa.binary() else np.int64)[texts.offset : texts.offset + len(texts) + 1]) if len(texts) else []
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield _rows(batch, start, i)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield _rows(batch, start, batch.num_rows)
        pa.default_memory_pool().release_unused()


def _rows(batch: pa.RecordBatch, start: int, stop: int) -> tuple[list, list[bytes], pa.RecordBatch]:
    part = batch.slice(start, stop - start)
    return part.column("doc_id").to_pylist(), part.column("text").to_pylist(), part
