"""Hold back people who stand out in a group that is too small."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def large_groups(rows: DataFrame, dims: Sequence[str], k: int) -> DataFrame:
    """The rows whose values in ``dims`` at least ``k`` rows share, themselves included; NULL equals NULL.

    Groups are counted before they meet the rows, so a large group is never gathered in one task.
    """
    counts = rows.groupBy(*dims).count().where(F.col("count") >= k).select(*[F.col(d).alias(f"_{d}") for d in dims])
    same = reduce(lambda a, b: a & b, [F.col(d).eqNullSafe(F.col(f"_{d}")) for d in dims])
    return rows.join(counts, same, "left_semi")
