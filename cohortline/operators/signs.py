"""Smallest combinations of flags that nearly always go with an outcome."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def smallest_signs(df: DataFrame, flags: dict[str, Column], outcome: Column, min_share: float, min_precision: float) -> DataFrame:
    """Sets of ``flags`` that enough rows have and that nearly always go with ``outcome``, without any smaller such set.

    A set is a sign if at least ``min_share`` percent of all rows have all of
    its flags, whatever else they have, and at least ``min_precision`` percent of
    these have the outcome.  Rows are first counted by the exact set they have,
    a bit per flag, which leaves at most 2**flags rows for the rest; a dozen
    flags are fine, thirty are not.  A NULL flag or outcome counts as false.
    Returns ``flags`` (names in the given order), ``n`` and ``n_outcome``.
    """
    names, sets = list(flags), 1 << len(flags)
    held = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(flags.values())), F.lit(0))
    counts = df.select(held.alias("held"), outcome.alias("case")).groupBy("held").agg(F.count("*").alias("n"), F.count_if("case").alias("cases"))
    counts = counts.withColumn("total", F.sum("n").over(Window.partitionBy(F.lit(0))))
    subsets = F.filter(F.sequence(F.lit(1), F.lit(sets - 1)), lambda s: s.bitwiseAND(F.col("held")) == s)
    supported = counts.select(F.explode(subsets).alias("sign"), "n", "cases", "total").groupBy("sign").agg(F.sum("n").alias("n"), F.sum("cases").alias("cases"), F.max("total").alias("total"))
    signs = supported.where((F.col("n") * 100 >= F.col("total") * min_share) & (F.col("cases") * 100 >= F.col("n") * min_precision))
    larger = F.filter(F.sequence(F.lit(1), F.lit(sets - 1)), lambda s: (s.bitwiseAND(F.col("sign")) == F.col("sign")) & (s != F.col("sign")))
    smallest = signs.join(signs.select(F.explode(larger).alias("sign")).distinct(), "sign", "left_anti")
    return smallest.select(_names("sign", names).alias("flags"), "n", F.col("cases").alias("n_outcome"))


def _names(bits: str, names: Sequence[str]) -> Column:
    return F.array_compact(F.array(*[F.when(F.col(bits).bitwiseAND(F.lit(1 << i)) != 0, F.lit(n)) for i, n in enumerate(names)]))
