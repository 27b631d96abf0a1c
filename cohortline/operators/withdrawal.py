"""Withdraw deliveries: give each patient back the line that stood before them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.conform import to_int
from cohortline.operators.current import latest_struct
from cohortline.spec import Layout


def latest_with_and_without(rows: DataFrame, withdrawn: DataFrame, layout: Layout) -> DataFrame:
    """The latest line per key among all lines (``before``) and among those outside ``withdrawn`` batches (``after``).

    Both come out of one combinable aggregate, so the lines are read and shuffled once.
    """
    flags = withdrawn.select("batch_id").distinct().withColumn("_out", F.lit(True))
    line = latest_struct(layout)
    keyed = rows.where(F.col(layout.key).isNotNull()).join(flags, "batch_id", "left")
    return keyed.groupBy(layout.key).agg(F.max(line).alias("before"), F.max(F.when(F.col("_out").isNull(), line)).alias("after"))


def _values(layout: Layout) -> list:
    fields = [f for f in layout.fields if not f.is_key]
    return [(to_int(f"after.{f.name}") if f.is_integer else F.col(f"after.{f.name}")).alias(f.name) for f in fields]


def remaining_patients(both: DataFrame, layout: Layout) -> DataFrame:
    """The current patients after the withdrawal, conformed, with the provenance of their line."""
    return both.where("after IS NOT NULL").select(layout.key, *_values(layout), *[F.col(f"after.{c}").alias(c) for c in ("batch_id", "line_no", "ingested_at")])


def withdrawal_report(both: DataFrame, layout: Layout) -> DataFrame:
    """One row per key whose latest line was withdrawn, with the values it has now, if any are left."""
    lost = ~F.col("before.batch_id").eqNullSafe(F.col("after.batch_id"))
    return both.where(lost).select(
        layout.key, F.when(F.col("after").isNull(), "removed").otherwise("restored").alias("action"),
        F.col("before.batch_id").alias("withdrawn_batch_id"), F.col("after.batch_id").alias("restored_batch_id"), *_values(layout),
    )
