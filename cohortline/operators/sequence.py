"""Ordered neighbours within a key, without putting a hot key into one task.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to a
single task; a placeholder key that holds a third of all rows would then be
sorted and scanned by one core.  Here each key is cut into consecutive
*slices* of its order: keys holding more than 1/n of the rows (at most n such
keys exist) are cut at approximate quantiles of their leading order column,
every other key is a single slice.  Neighbours are found inside each
(key, slice) window, and the seams between slices are stitched with a small
table of the first and last row of every slice.  The cut points are computed
once and collected (at most n keys times n - 1 points), so every later pass
sees the same slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_long(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long")
    return c.cast("long")


# Most slices of one key, whatever the number of shuffle partitions.
MAX_SLICES = 2000


def _hot_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """Keys that may hold more than 1/n of the rows, from a bounded frequent-items sketch.

    Which keys are cut only changes how work is spread, never the result, so
    an estimate is enough; at most n keys come back.  ``n`` is at most
    ``MAX_SLICES``, which keeps the sketch within what Spark allows.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    top = df.agg(F.expr(f"approx_top_k({key}, {n}, {max(10_000, 40 * n)})").alias("_t"))
    key_type = df.schema[key].dataType
    hot = top.select(F.explode("_t").alias("_e")).where(F.col("_e.count") * F.lit(n) > total)
    return hot.select(F.col("_e.item").cast(key_type).alias(key))


def slice_cuts(df: DataFrame, key: str, lead_col: str, partitions: int | None = None) -> list[tuple]:
    """(key, sorted cut points) for keys holding more than 1/n of the rows; at most n keys.

    Cut points are approximate quantiles of ``lead_col``; any cut points give
    the same neighbours, so they can be reused for a subset of the rows.
    """
    spark = df.sparkSession
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    n = min(n, MAX_SLICES)
    fractions = [i / n for i in range(1, n)]
    if not fractions:
        return []
    dtype = df.schema[lead_col].dataType
    hot = _hot_keys(df, key, n)
    rows = (
        df.join(F.broadcast(hot), key, "left_semi")
        .groupBy(key)
        .agg(F.percentile_approx(_as_long(F.col(lead_col), dtype), fractions, 10_000).alias("_cuts"))
        .collect()
    )
    return [(r[0], sorted(set(r[1]))) for r in rows]


def ordered_neighbors(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                      partitions: int | None = None, prev_col: str = "prev", next_col: str = "next",
                      pos_col: str = "pos", cuts: list[tuple] | None = None) -> DataFrame:
    """Add the previous and next row (as structs of ``carry``) and the 1-based position within ``key``.

    ``order`` must be unique within a key.  ``prev`` is NULL on a key's first
    row and ``next`` on its last.  ``cuts`` (from :func:`slice_cuts`) may be
    passed to reuse the slices of an earlier pass over a superset of rows.
    """
    spark = df.sparkSession
    lead_col = order[0]
    dtype = df.schema[lead_col].dataType
    if cuts is None:
        cuts = slice_cuts(df, key, lead_col, partitions)
    lead = _as_long(F.col(lead_col), dtype)
    if cuts:
        key_type = df.schema[key].dataType
        cut_df = spark.createDataFrame(
            cuts,
            T.StructType([T.StructField("_ck", key_type), T.StructField("_cuts", T.ArrayType(T.LongType()))]),
        )
        sliced = df.join(F.broadcast(cut_df), F.col(key).eqNullSafe(F.col("_ck")), "left").withColumn(
            "_slice", F.coalesce(F.size(F.filter("_cuts", lambda b: b < lead)), F.lit(0))
        ).drop("_ck", "_cuts")
    else:
        sliced = df.withColumn("_slice", F.lit(0))

    payload = F.struct(*[F.col(c) for c in carry])
    base = sliced.withColumn("_val", payload)
    w = Window.partitionBy(key, "_slice").orderBy(*order)
    local = (
        base.withColumn("_lprev", F.lag("_val").over(w))
        .withColumn("_lnext", F.lead("_val").over(w))
        .withColumn("_lpos", F.row_number().over(w))
    )
    off = F.lit(0)
    if cuts:  # only keys that were cut have seams, a few thousand slices each at most
        ordered_val = F.struct(*[F.col(o) for o in order], F.col("_val").alias("_val"))
        cut = base.join(F.broadcast(cut_df.select(F.col("_ck").alias(key))), key, "left_semi")
        slices = cut.groupBy(key, "_slice").agg(
            F.min(ordered_val).alias("_first"), F.max(ordered_val).alias("_last"), F.count(F.lit(1)).alias("_n")
        )
        ws = Window.partitionBy(key).orderBy("_slice")
        seams = slices.select(
            key, "_slice",
            F.lag("_last").over(ws)["_val"].alias("_sprev"),
            F.lead("_first").over(ws)["_val"].alias("_snext"),
            F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        )
        local = local.join(F.broadcast(seams), [key, "_slice"], "left")
        local = local.withColumns({"_lprev": F.coalesce("_lprev", "_sprev"), "_lnext": F.coalesce("_lnext", "_snext")})
        off = F.coalesce("_off", F.lit(0))
    out = local.withColumns({prev_col: F.col("_lprev"), next_col: F.col("_lnext"), pos_col: (F.col("_lpos") + off).cast("long")})
    return out.drop("_val", "_slice", "_lprev", "_lnext", "_lpos", "_sprev", "_snext", "_off")
