"""Current patients: the latest landed line per key, at any moment.

The survivor per key is picked with ``max(struct(order..., values...))``.  That
is an ordinary combinable aggregate: every map task reduces its rows to one
per key before the shuffle, so a placeholder key held by a third of all rows
costs no more than any other key.  Lines are conformed and packed before the
reduction: an answer then takes a byte instead of its text in every sort and shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.conform import pack_lines, packed_value, to_int
from cohortline.spec import Layout

# Landing order of lines: a later ingestion wins, then a later batch, then a later line.
LINE_ORDER = ("ingested_at", "batch_id", "line_no")


def latest_struct(layout: Layout, order: Sequence[str] = LINE_ORDER, extra: Sequence[str] = ()) -> Column:
    """Struct whose maximum is the latest line: order fields first, then the raw values."""
    value_cols = [n for n in layout.names if n not in order] + [c for c in extra if c not in order]
    return F.struct(*[F.col(c) for c in order], *[F.col(c) for c in value_cols])


def _conformed_survivor(reduced: DataFrame, layout: Layout, src: str, provenance: Sequence[str]) -> list[Column]:
    cols = []
    for f in layout.fields:
        c = F.col(f"{src}.{f.name}")
        cols.append((to_int(c) if f.is_integer else c).alias(f.name))
    cols += [F.col(f"{src}.{p}").alias(p) for p in provenance]
    return cols


def latest_rows(rows: DataFrame, layout: Layout, provenance: Sequence[str] = ("batch_id", "line_no", "ingested_at")) -> DataFrame:
    """One conformed row per non-NULL key: the line with the greatest (ingested_at, batch_id, line_no).

    Keys compare exactly.  Columns: the layout in ordinal order, then
    ``provenance`` (by default batch_id, line_no, ingested_at).
    """
    return _one_line(rows, layout, F.max, provenance)


def first_rows(rows: DataFrame, layout: Layout, provenance: Sequence[str] = LINE_ORDER) -> DataFrame:
    """One conformed row per non-NULL key: its first landed line, by the same order."""
    return _one_line(rows, layout, F.min, provenance)


def _one_line(rows: DataFrame, layout: Layout, pick: Callable[[Column], Column], provenance: Sequence[str]) -> DataFrame:
    lines = pack_lines(rows.where(F.col(layout.key).isNotNull()), layout, [layout.key, *LINE_ORDER])
    reduced = lines.groupBy(layout.key).agg(pick(F.struct(*LINE_ORDER, "packed")).alias("_s"))
    values = [F.col(n) if n == layout.key else packed_value("_s.packed", layout, n) for n in layout.names]
    return reduced.select(*values, *[F.col(f"_s.{c}").alias(c) for c in provenance])


def rows_as_of(rows: DataFrame, as_of) -> DataFrame:
    """Lines landed at or before ``as_of`` (the filter reaches the Parquet scan)."""
    return rows.where(F.col("ingested_at") <= F.lit(as_of).cast("timestamp"))


def patients_as_of(rows: DataFrame, layout: Layout, as_of) -> DataFrame:
    """The current-patients table as it stood at ``as_of``."""
    return latest_rows(rows_as_of(rows, as_of), layout)


def change_feed(rows: DataFrame, layout: Layout, t1, t2) -> DataFrame:
    """Keys inserted or changed between the snapshots at ``t1`` and ``t2``.

    Both snapshots come out of one aggregation: the latest line up to each
    moment is a ``max`` over a filtered struct, so the table is scanned and
    shuffled once.
    """
    key = layout.key
    s = latest_struct(layout)
    ts = F.col("ingested_at")
    lo, hi = F.lit(t1).cast("timestamp"), F.lit(t2).cast("timestamp")
    reduced = (
        rows.where(F.col(key).isNotNull() & (ts <= hi))
        .groupBy(key)
        .agg(F.max(F.when(ts <= lo, s)).alias("_a"), F.max(s).alias("_b"))
    )
    same = None
    for f in layout.fields:
        if f.is_key:
            continue
        a, b = F.col(f"_a.{f.name}"), F.col(f"_b.{f.name}")
        if f.is_integer:
            a, b = to_int(a), to_int(b)
        eq = a.eqNullSafe(b)
        same = eq if same is None else same & eq
    change = F.when(F.col("_a").isNull(), F.lit("insert")).when(~same, F.lit("update"))
    out = reduced.select(change.alias("change"), *_conformed_survivor(reduced, layout, "_b", ["ingested_at"]))
    return out.where(F.col("change").isNotNull()).withColumnRenamed("ingested_at", "changed_at")
