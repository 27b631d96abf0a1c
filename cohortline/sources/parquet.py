"""Parquet tables: named input tables and the two pipeline stages."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortline.spec import Layout, load_layout


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_layout(spark: SparkSession, root: str) -> Layout:
    """The declared patient layout stored as ``field_specs`` beside the landed tables."""
    return load_layout(spark, table_path(root, "field_specs"))


def stage_path(root: str, stage: str, name: str) -> str:
    return f"{root.rstrip('/')}/{stage}/{name}"


def write_stage(df: DataFrame, root: str, stage: str, name: str) -> int:
    """Replace ``<root>/<stage>/<name>`` with an unpartitioned Parquet table; return the rows written, counted on the way."""
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(stage_path(root, stage, name))
    return written.get["rows"]


def read_stage(spark: SparkSession, root: str, stage: str, name: str) -> DataFrame:
    """Read a staged table with the schema stored in its files."""
    return spark.read.parquet(stage_path(root, stage, name))


@contextmanager
def open_writers(spark: SparkSession, n: int) -> Iterator[None]:
    """Let each task write up to ``n`` partition folders side by side.

    Otherwise Spark sorts the rows of a task by folder before it writes them, and
    a well compressed split takes many times its size in memory there.  Spark
    also begins to sort once the limit is reached, so it is set one higher.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, n + 1)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
