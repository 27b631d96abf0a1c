"""Build pandas batches for ``mapInPandas`` outputs with Arrow-friendly column types."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import types as T

_OBJECT_TYPES = (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType, T.BooleanType)


def batch_frame(rows: Sequence[dict], schema: T.StructType) -> pd.DataFrame:
    """A pandas frame of ``rows`` in schema order; absent keys become NULL.

    Text, binary, boolean and nested columns are object columns holding None
    for NULL, so an all-NULL column is not mistaken for a float column.
    """
    data = {}
    for f in schema.fields:
        values = [r.get(f.name) for r in rows]
        if isinstance(f.dataType, _OBJECT_TYPES):
            data[f.name] = pd.Series(values, dtype=object)
        elif isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType)):
            data[f.name] = pd.array(values, dtype="Int64" if isinstance(f.dataType, T.LongType) else "Int32")
        else:
            data[f.name] = pd.Series(values)
    return pd.DataFrame(data)
