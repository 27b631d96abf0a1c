"""Column expressions that conform landed text to declared types.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.spec import LEVEL_ORDER, Layout

# An integer field: an optional sign and ASCII digits, once leading and
# trailing U+0020 spaces are removed.  A final line break is not part of it.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: str | Column) -> Column:
    """Text to 32-bit int; NULL unless it is a signed digit string in range.

    Most answers are a single digit, which needs no pattern.
    """
    c = _col(c).cast("string")
    t = F.trim(c)
    digit = (F.octet_length(c) == 1) & c.between("0", "9")
    return F.when(digit, F.ascii(c) - F.lit(ord("0"))).when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def cast_failed(c: str | Column) -> Column:
    """True when non-NULL text does not conform as an int."""
    return _col(c).isNotNull() & to_int(c).isNull()


def declared_length(c: str | Column) -> Column:
    """Length in code points after dropping trailing U+0020 spaces, as a VARCHAR stores it."""
    return F.length(F.rtrim(_col(c)))


def canonical_level(c: str | Column, unknown: str | None = "Unknown") -> Column:
    """Low / Medium / High when the text, trimmed and case-folded, names one; else ``unknown``."""
    t = F.lower(F.trim(_col(c)))
    expr = None
    for name in LEVEL_ORDER:
        cond = t == name.lower()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(unknown))


def level_rank(c: str | Column) -> Column:
    """1, 2, 3 for canonical Low, Medium, High; NULL otherwise."""
    c = _col(c)
    expr = None
    for i, name in enumerate(LEVEL_ORDER, start=1):
        expr = F.when(c == name, F.lit(i)) if expr is None else expr.when(c == name, F.lit(i))
    return expr


def conform_columns(layout_fields, source=None) -> list[Column]:
    """Declared columns of a layout: integer fields through :func:`to_int`, text untouched."""
    out = []
    for f in layout_fields:
        src = F.col(f.name) if source is None else F.col(f"{source}.{f.name}")
        out.append((to_int(src) if f.is_integer else src).alias(f.name))
    return out


def pack_lines(lines: DataFrame, layout: Layout, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns and the conformed non-key values as one small struct ``packed``.

    Made for lines that are sorted and shuffled in large numbers: integers take
    a byte each in ``small``, and a line with one that does not fit a byte has
    all of them in ``wide`` as well.  Structs are equal exactly when all values
    are and sort like the values; :func:`packed_value` gives a value back.
    ``lines`` may hold landed text or values that were conformed before.
    """
    texts = [f.name for f in layout.fields if not f.is_integer and not f.is_key]
    names = [f.name for f in layout.fields if f.is_integer]
    if all(lines.schema[n].dataType == T.IntegerType() for n in names):
        ints = F.array(*names).cast("array<int>")
    else:
        ints = F.transform(F.array(*[F.col(n).cast("string") for n in names]).cast("array<string>"), to_int)
    staged = lines.select(*keep, *[F.col(c).alias(f"_text_{c}") for c in texts], ints.alias("_ints"))
    clip = lambda v: F.when(v > 127, 127).when(v < -128, -128).otherwise(v).cast("tinyint")
    wide = F.when(F.exists("_ints", lambda v: (v > 127) | (v < -128)), F.col("_ints"))
    return staged.select(*keep, F.struct(F.transform("_ints", clip).alias("small"), wide.alias("wide"), *[F.col(f"_text_{c}").alias(c) for c in texts]).alias("packed"))


def packed_value(packed: str, layout: Layout, name: str) -> Column:
    """The value of field ``name`` in a struct made by :func:`pack_lines`."""
    ints = [f.name for f in layout.fields if f.is_integer]
    if name not in ints:
        return F.col(f"{packed}.{name}").alias(name)
    at = F.lit(ints.index(name))
    small, wide = F.get(f"{packed}.small", at).cast("int"), F.get(f"{packed}.wide", at)
    return F.when(F.col(f"{packed}.wide").isNull(), small).otherwise(wide).alias(name)
