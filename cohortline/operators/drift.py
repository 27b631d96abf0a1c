"""How the distribution of whole-number features shifts from one month to the next."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def feature_drift(rows: DataFrame, month: str, features: Sequence[str], threshold: float = 0.1) -> DataFrame:
    """Largest gap between the cumulative distributions of each feature in neighbouring months.

    ``rows`` has a date column ``month``; months without rows are passed over.
    Rows are first counted by month, feature and value, and each month's counts
    serve twice: for the month itself, and against the next one.  The gap is a
    difference of exact products, divided once, so ``drifted`` compares it with
    ``threshold`` exactly.  Returns ``month``, ``feature``, ``previous_month``,
    ``new_patients`` (rows of the month), ``null_share``, ``shift`` and
    ``drifted``; the last two are NULL where either month has no values.
    """
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("long").alias("value")) for f in features])).alias("v")
    counts = rows.select(F.col(month).alias("month"), values).groupBy("month", "v.feature", "v.value").agg(F.count("*").alias("n"))
    totals = counts.groupBy("month", "feature").agg(F.sum("n").alias("new_patients"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("known"))
    by_month = Window.partitionBy("feature").orderBy("month")
    months = totals.withColumns({
        "previous_month": F.lag("month").over(by_month), "previous_known": F.lag("known").over(by_month), "next_month": F.lead("month").over(by_month),
    })

    known = counts.where("value IS NOT NULL").join(months.select("month", "feature", "next_month"), ["month", "feature"])
    own = known.select("month", "feature", "value", F.col("n").alias("now"), F.lit(0).cast("long").alias("then"))
    earlier = known.where("next_month IS NOT NULL").select(F.col("next_month").alias("month"), "feature", "value", F.lit(0).cast("long").alias("now"), F.col("n").alias("then"))
    up_to = Window.partitionBy("month", "feature").orderBy("value")
    sums = own.unionByName(earlier).groupBy("month", "feature", "value").agg(F.sum("now").alias("now"), F.sum("then").alias("then")).withColumns(
        {"now": F.sum("now").over(up_to).cast(_EXACT), "then": F.sum("then").over(up_to).cast(_EXACT)}
    )
    gap = F.abs(F.col("now") * F.col("previous_known") - F.col("then") * F.col("known"))
    gaps = sums.join(months, ["month", "feature"]).groupBy("month", "feature").agg(F.max(gap).alias("gap"))

    both = F.col("known").cast(_EXACT) * F.col("previous_known")
    part = Decimal(str(threshold)).as_integer_ratio()
    return months.join(gaps, ["month", "feature"], "left").select(
        "month", "feature", "previous_month", "new_patients", ((F.col("new_patients") - F.col("known")) / F.col("new_patients")).alias("null_share"),
        F.when(both > 0, F.col("gap").cast("double") / both.cast("double")).alias("shift"),
        F.when(both > 0, F.col("gap") * part[1] > both * part[0]).alias("drifted"),
    )
