"""Current patients from two sources: landed lines and records of archived exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.conform import conform_columns
from cohortline.spec import Layout


def latest_of_both(lines: DataFrame, records: DataFrame, layout: Layout) -> DataFrame:
    """One conformed row per non-NULL key: its latest line or record, as a whole.

    A line's time is ``ingested_at``, a record's ``received_at``.  At equal
    times a line wins over a record, then the greatest (batch, line number) or
    (archive, member name, record number).  The pick is a combinable ``max``,
    so a key with very many rows is reduced in the map tasks.  Columns: the
    layout, ``source`` (``landed`` or ``archived``), ``source_id`` (batch or
    archive) and ``seen_at``.
    """
    values = F.struct(*layout.non_key_names).alias("values")

    def ranked(rows: DataFrame, time: str, landed: bool, source_id: str, member, number: str) -> DataFrame:
        place = (F.col(time).alias("seen_at"), F.lit(landed).alias("landed"), F.col(source_id).cast("long").alias("source_id"))
        return rows.select(layout.key, F.struct(*place, member.alias("member"), F.col(number).cast("long").alias("number"), values).alias("row"))

    both = ranked(lines, "ingested_at", True, "batch_id", F.lit(""), "line_no").unionByName(
        ranked(records, "received_at", False, "archive_id", F.col("member_name"), "record_no")
    )
    latest = both.where(F.col(layout.key).isNotNull()).groupBy(layout.key).agg(F.max("row").alias("row"))
    flat = latest.select(layout.key, "row.values.*", F.when(F.col("row.landed"), "landed").otherwise("archived").alias("source"), "row.source_id", "row.seen_at")
    return flat.select(*conform_columns(layout.fields), "source", "source_id", "seen_at")
