"""Declared table rules checked in Spark before anything is loaded.

A relational table would enforce these on insert: primary key (non-NULL,
unique), allowed values (CHECK ... IN), maximum length (VARCHAR(n)) and
declared types.  Checking them here lets a job refuse or quarantine rows
before a load instead of discovering the problem half way through it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.conform import cast_failed, declared_length
from cohortline.spec import Layout


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(*keys, row_count, reason): NULL key groups and keys held by more than one row.

    A counting aggregate with map-side combine, so a hot key costs one row per
    map task in the shuffle.
    """
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    reason = F.when(any_null, F.lit("null_key")).otherwise(F.lit("duplicate_key"))
    return counted.where(any_null | (F.col("row_count") > 1)).select(*keys, "row_count", reason.alias("reason"))


def outside_domain(c: str | Column, allowed: Iterable[str]) -> Column:
    """True when the value is non-NULL and not exactly one of ``allowed`` (case and spaces matter)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~c.isin(list(allowed))


def too_long(c: str | Column, n: int) -> Column:
    """True when the text is longer than ``n`` code points once trailing spaces are dropped."""
    return declared_length(c) > F.lit(n)


def domain_violations(df: DataFrame, column: str, allowed: Iterable[str]) -> DataFrame:
    """Rows whose ``column`` lies outside ``allowed``; NULL passes."""
    return df.where(outside_domain(column, allowed))


def length_violations(df: DataFrame, column: str, n: int, length_col: str = "key_length") -> DataFrame:
    """Rows whose ``column`` exceeds ``n`` characters, with the measured length."""
    return df.withColumn(length_col, declared_length(column)).where(F.col(length_col) > F.lit(n))


def rule_reasons(layout: Layout) -> Column:
    """Array of broken rules of a landed row, in a fixed order.

    null_key, key_too_long, level_not_allowed (for each field with allowed
    values: ``<field>_not_allowed``), then ``not_integer:<field>`` for every
    integer field whose text does not conform, in layout order.
    """
    key = layout.key
    checks = [F.when(F.col(key).isNull(), F.lit("null_key"))]
    for name, n in layout.length_checks:
        label = "key_too_long" if name == key else f"{name}_too_long"
        checks.append(F.when(too_long(name, n), F.lit(label)))
    for name, allowed in layout.domain_checks:
        checks.append(F.when(outside_domain(name, allowed), F.lit(f"{name}_not_allowed")))
    for f in layout.fields:
        if f.is_integer:
            checks.append(F.when(cast_failed(f.name), F.lit(f"not_integer:{f.name}")))
    return F.array_compact(F.array(*checks))


def rule_flags(layout: Layout) -> dict[str, Column]:
    """One 0/1 flag per rule family: null_key, key_too_long, level_not_allowed, not_integer."""
    key = layout.key
    flags = {"null_key": F.col(key).isNull()}
    for name, n in layout.length_checks:
        flags["key_too_long" if name == key else f"{name}_too_long"] = F.coalesce(too_long(name, n), F.lit(False))
    for name, allowed in layout.domain_checks:
        flags[f"{name}_not_allowed"] = outside_domain(name, allowed)
    bad = None
    for f in layout.fields:
        if f.is_integer:
            c = cast_failed(f.name)
            bad = c if bad is None else bad | c
    flags["not_integer"] = bad
    return {k: v.cast("int") for k, v in flags.items()}
