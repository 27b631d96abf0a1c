"""Stage 1 and stage 2 of the transform: the patients table and the feature table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.conform import pack_lines, packed_value, to_int
from cohortline.operators.clean import require_keys, select_features
from cohortline.operators.current import LINE_ORDER
from cohortline.sources.parquet import read_stage, write_stage
from cohortline.spec import Layout

STAGE1 = ("stage1", "patients")
STAGE2 = ("stage2", "patients_features")


def clean_records(records: DataFrame, layout: Layout, order: Sequence[str] = LINE_ORDER, one_per_key: bool = False) -> DataFrame:
    """One conformed row per non-NULL key, in layout order.

    Keys compare exactly (no trimming or case folding).  The survivor is the
    greatest row by the ``order`` columns that the records have (for landed
    lines: latest ingestion, batch, line), then by the conformed values, so
    reruns pick the same row.  The pick is a combinable ``max`` aggregate, reduced per
    map task before the shuffle.  Lines are conformed and packed before it.
    Records known to be ``one_per_key`` need no pick, so they are neither sorted nor shuffled.
    """
    key = layout.key
    if one_per_key:
        declared = lambda f: records.schema[f.name].dataType == f.spark_type
        return require_keys(records, [key]).select(*[F.col(f.name) if declared(f) else to_int(f.name).alias(f.name) for f in layout.fields])
    order = [c for c in order if c in records.columns]
    lines = pack_lines(require_keys(records, [key]), layout, [key, *order])
    reduced = lines.groupBy(key).agg(F.max(F.struct(*order, "packed")).alias("_s"))
    return reduced.select(*[F.col(key) if n == key else packed_value("_s.packed", layout, n) for n in layout.names])


def clean_stage(records: DataFrame, layout: Layout, root: str, order: Sequence[str] = LINE_ORDER, one_per_key: bool = False) -> int:
    """Stage 1: write ``<root>/stage1/patients`` from raw text records, replacing it; return the rows written."""
    return write_stage(clean_records(records, layout, order, one_per_key), root, *STAGE1)


def feature_stage(spark: SparkSession, layout: Layout, root: str) -> int:
    """Stage 2: read stage 1 as written and write its feature projection; return the rows written.

    Reading the written table back (instead of recomputing it) means stage 2
    never disagrees with stage 1 and the transform shuffles the input once.
    """
    patients = read_stage(spark, root, *STAGE1)
    return write_stage(select_features(patients, layout.feature_names), root, *STAGE2)


def run_stages(spark: SparkSession, records: DataFrame, layout: Layout, root: str,
               order: Sequence[str] = LINE_ORDER, one_per_key: bool = False) -> DataFrame:
    """Run both stages; report (stage, table_name, row_count) of the written tables."""
    counts = {STAGE1: clean_stage(records, layout, root, order, one_per_key), STAGE2: feature_stage(spark, layout, root)}
    return written_report(spark, counts)


def written_report(spark: SparkSession, counts: Mapping[tuple[str, str], int]) -> DataFrame:
    """(stage, table_name, row_count) of the written stage tables, without reading them again."""
    stages, names = zip(*counts)
    return spark.createDataFrame(pa.table({"stage": stages, "table_name": names, "row_count": pa.array(counts.values(), pa.int64())}))
