"""Cleaning operators: rename, drop, require keys, de-duplicate, conform, project.

Each takes and returns a DataFrame, so they chain with ``df.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.conform import to_int
from cohortline.spec import Layout


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an explicit map, matching names ignoring case.

    Names absent from the frame are ignored and unmapped columns stay.  Renames
    chain in map order, so a->b followed by b->c gives c.
    """
    for old, new in mapping.items():
        match = [c for c in df.columns if c.lower() == old.lower()]
        if match:
            df = df.withColumnsRenamed({m: new for m in match})
    return df


def drop_optional(df: DataFrame, *names: str) -> DataFrame:
    """Drop the named columns when present (names match ignoring case)."""
    return df.drop(*names)


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key columns are all non-NULL; other NULLs are kept."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def dedup(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """Keep one whole row per key.

    Without an order any row may survive (a hash aggregate with map-side
    combine).  With an order the first row by it survives; Spark plans the
    ``row_number() == 1`` filter with a partial group limit before the shuffle,
    so a hot key sends one row per map task.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def select_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project onto named columns in the given order; a missing one is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"feature columns missing: {missing}")
    return df.select(*columns)


def conform(df: DataFrame, layout: Layout, keep: Iterable[str] = (), errors: str | None = "cast_errors") -> DataFrame:
    """Give rows the declared names, order and types of a layout.

    Integer fields become int (NULL when the text does not conform); text
    fields stay untouched.  ``keep`` columns go first, unchanged.  When
    ``errors`` is set, that column lists the fields whose non-NULL text failed,
    in layout order joined by ',', or is NULL.  Each field is conformed once;
    the error list compares the conformed value with the raw text.
    """
    keep = list(keep)
    ints = [f.name for f in layout.fields if f.is_integer]
    staged = df.select(
        *[F.col(c) for c in keep],
        *[F.col(f.name).alias(f"_raw_{f.name}") for f in layout.fields if f.is_integer and errors],
        *[(to_int(f.name) if f.is_integer else F.col(f.name)).alias(f.name) for f in layout.fields],
    )
    cols = [F.col(c) for c in keep] + [F.col(f.name) for f in layout.fields]
    if errors:
        flags = [F.when(F.col(f"_raw_{n}").isNotNull() & F.col(n).isNull(), F.lit(n)) for n in ints]
        joined = F.concat_ws(",", *flags)
        cols.append(F.when(joined != "", joined).alias(errors))
    return staged.select(*cols)
