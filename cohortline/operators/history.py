"""Per-patient history: level changes, answer drift between resubmissions, SCD2 versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.conform import canonical_level, level_rank, pack_lines, packed_value
from cohortline.operators.current import LINE_ORDER
from cohortline.operators.sequence import ordered_neighbors, slice_cuts
from cohortline.session import checkpoint_root
from cohortline.spec import Layout


def distinct_lines(rows: DataFrame, layout: Layout) -> DataFrame:
    """Lines with a key, exact copies counted once, values conformed, with their landing order."""
    key = layout.key
    lines = pack_lines(rows.where(F.col(key).isNotNull()), layout, [*LINE_ORDER, key]).dropDuplicates(["batch_id", "line_no"])
    return lines.select(*LINE_ORDER, *[F.col(key) if n == key else packed_value("packed", layout, n) for n in layout.names])


def level_changes(rows: DataFrame, layout: Layout) -> DataFrame:
    """Keys whose first and latest landed lines carry different known levels.

    First and latest come from ``min``/``max`` over (order, level) structs, a
    combinable aggregate.
    """
    key = layout.key
    s = F.struct(*[F.col(c) for c in LINE_ORDER], canonical_level("level", None).alias("lvl"))
    ends = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(s).alias("_f"), F.max(s).alias("_l"))
    first, last = F.col("_f.lvl"), F.col("_l.lvl")
    out = ends.where(first.isNotNull() & last.isNotNull() & (first != last))
    return out.select(
        key, first.alias("first_level"), last.alias("latest_level"),
        F.col("_f.ingested_at").alias("first_at"), F.col("_l.ingested_at").alias("latest_at"),
        F.when(level_rank(last) > level_rank(first), F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def answer_drift(lines: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """(measure, n_pairs, n_changed, mean_abs_change) over consecutive lines of each key.

    The lines are checkpointed first, so the ordered pass does not recompute
    the de-duplication before it.
    """
    checkpoint_root(lines.sparkSession)
    lines = lines.checkpoint()
    paired = ordered_neighbors(lines, key, LINE_ORDER, measures).where(F.col("prev").isNotNull())
    long = paired.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"prev.{m}").alias("a"), F.col(m).alias("b"))
        for m in measures
    ])).alias("_d")).select("_d.*").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    agg = long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(F.when(F.col("a") != F.col("b"), F.lit(1))).alias("n_changed"),
        F.avg(F.abs(F.col("b").cast("long") - F.col("a").cast("long"))).cast("double").alias("mean_abs_change"),
    )
    names = lines.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    return F.broadcast(names).join(agg, "measure", "left").select(
        "measure",
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        F.coalesce("n_changed", F.lit(0)).cast("long").alias("n_changed"),
        "mean_abs_change",
    )


def versions(lines: DataFrame, layout: Layout) -> DataFrame:
    """SCD2 history: one row per run of identical non-key values in a key's ordered lines.

    A line starts a version when its values differ from the previous line's
    (NULL equals NULL), even if they match an older version.  Columns: key,
    the non-key values, version, valid_from, valid_to, is_current.  Both
    passes over a key's lines use :func:`ordered_neighbors`, so a hot key is
    spread over many tasks.
    """
    return versions_from(lines.withColumn("_base", F.lit(None).cast("int")), layout, seeded=False)


def write_history(history: DataFrame, path: str) -> str:
    """Write a history table split into closed (is_current=false) and current versions."""
    history.write.mode("overwrite").partitionBy("is_current").parquet(path)
    return path


def read_history(spark, path: str) -> DataFrame:
    """Read a history table written by :func:`write_history`, with a boolean is_current."""
    return spark.read.parquet(path).withColumn("is_current", F.col("is_current").cast("boolean"))


def extend_history(history_path: str, new_lines: DataFrame, layout: Layout) -> DataFrame:
    """Extend a written history with lines landed after it, appending closed versions only.

    ``new_lines`` are distinct conformed lines (see :func:`distinct_lines`)
    that land after every version already in the table.  The current version
    of each key is re-examined with them: closed versions are appended to the
    ``is_current=false`` part, which is never rewritten, and the
    ``is_current=true`` part is replaced.  Returns the new current versions.
    """
    spark = new_lines.sparkSession
    checkpoint_root(spark)
    key = layout.key
    values = layout.non_key_names
    current = spark.read.parquet(f"{history_path}/is_current=true")
    seed = current.select(
        key, *values, F.col("valid_from").alias("ingested_at"),
        F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast("int").alias("line_no"),
        F.col("version").alias("_base"),
    )
    fresh = new_lines.select(key, *values, *LINE_ORDER, F.lit(None).cast("int").alias("_base"))
    merged = versions_from(seed.unionByName(fresh), layout, seeded=True).checkpoint()
    closed = merged.where(~F.col("is_current")).drop("is_current")
    closed.write.mode("append").parquet(f"{history_path}/is_current=false")
    now = merged.where(F.col("is_current")).drop("is_current")
    now.write.mode("overwrite").parquet(f"{history_path}/is_current=true")
    return spark.read.parquet(f"{history_path}/is_current=true")


def versions_from(lines: DataFrame, layout: Layout, seeded: bool = True) -> DataFrame:
    """Versions of lines that may start with a seed row carrying its version number in ``_base``.

    The lines and the version starts are checkpointed (reliably, to the
    checkpoint folder), so each of the two ordered passes reads them instead
    of recomputing the de-duplication before it.
    """
    key = layout.key
    values = layout.non_key_names
    checkpoint_root(lines.sparkSession)
    lines = pack_lines(lines, layout, [key, *LINE_ORDER, "_base"]).checkpoint()
    cuts = slice_cuts(lines, key, LINE_ORDER[0])
    n1 = ordered_neighbors(lines, key, LINE_ORDER, ["packed"], cuts=cuts)
    starts = n1.where(F.col("prev").isNull() | (F.col("prev.packed") != F.col("packed"))).select(key, "packed", *LINE_ORDER, "_base")
    starts = starts.checkpoint()
    n2 = ordered_neighbors(starts, key, LINE_ORDER, ["ingested_at"], cuts=cuts)
    if seeded:
        base = starts.groupBy(key).agg(F.max("_base").alias("_b0"))
        n2 = n2.join(base, key, "left")
        version = (F.col("pos") - 1 + F.coalesce(F.col("_b0"), F.lit(1))).cast("int")
    else:
        version = F.col("pos").cast("int")
    return n2.select(
        key, *[packed_value("packed", layout, v) for v in values], version.alias("version"),
        F.col("ingested_at").alias("valid_from"),
        F.col("next.ingested_at").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )

