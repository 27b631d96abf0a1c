"""Folders of CSV exports.

``read_survey_csv`` binds every file's fields by its own header, so files with
reordered or differently cased columns give the same records, and a file
lacking a declared header fails the read.  Only the first record of each file
is read in Python; parsing stays in the JVM.  ``read_csv_inferred`` is the plain
Spark reader with type inference, for callers that want Spark's guesses.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.operators.clean import drop_optional, rename_columns
from cohortline.session import fresh_dir, ship_package
from cohortline.sources.archives import list_files, open_file
from cohortline.sources.csvtext import INDEX_HEADER, csv_rows
from cohortline.spec import Layout

CSV_NAMES = "*.[cC][sS][vV]"


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """(file, header) of every CSV file under ``path``: the fields of its first record, none if it has no record."""
    ship_package(spark)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            headers = []
            for name in pdf["file"]:
                with open_file(name) as file:
                    headers.append(next(filter(None, csv_rows(file)), []))
            yield pd.DataFrame({"file": pdf["file"], "header": pd.Series(headers, dtype=object)})

    return list_files(spark, path, CSV_NAMES).mapInPandas(run, "file string, header array<string>")


def read_survey_csv(spark: SparkSession, path: str, layout: Layout, provenance: bool = False) -> DataFrame:
    """Text records of every CSV file under ``path``, bound by header name.

    The headers of all files are read first, into a table with one row per
    file.  Spark's own CSV reader then parses the files (multi-line records,
    doubled quotes, CRLF, byte-order marks, blank lines) as wide as the widest
    header, and each declared field is picked by the position of its raw
    header in the record's file, matched ignoring case.  Columns:
    ``export_index`` (the optional ``index`` column) and the layout fields,
    verbatim, empty fields NULL.  With ``provenance`` the file path and a number
    that grows with the records of a file come first, as ``source_file`` and
    ``record_no``.  A file lacking a declared header, or without any record,
    raises an error.
    """
    place = lambda raw: F.array_position(F.transform("header", F.lower), raw.lower()).cast("int")
    positions = F.struct(*[place(f.raw_header).alias(f.name) for f in layout.fields], place(INDEX_HEADER).alias("_index"))
    folder = fresh_dir(spark, "csv_headers")
    read_headers(spark, path).select("file", F.size("header").alias("width"), positions.alias("at")).write.parquet(folder)
    headers = spark.read.parquet(folder)
    lacking = F.least(*[F.col(f"at.{f.name}") for f in layout.fields]) == 0
    width, unfit, example = headers.agg(F.max("width"), F.count(F.when(lacking, 1)), F.min(F.when(lacking, F.col("file")))).first()
    if unfit:
        raise ValueError(f"CSV files without the declared headers: {unfit}, such as {example}")

    columns = [f"_c{i}" for i in range(width or 1)]
    raw = (
        spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
        .option("header", True).option("multiLine", True).option("escape", '"')
        .option("mode", "PERMISSIVE").option("recursiveFileLookup", True).option("pathGlobFilter", CSV_NAMES)
        .csv(path)
        .select(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("record_no"), F.array(*columns).alias("fields"))
    )

    out = ["export_index", *layout.names]
    at = F.array(*[F.col(f"at.{c}") for c in ["_index", *layout.names]])
    value = lambda i: F.nullif(F.get("fields", i - 1), F.lit(""))
    # One expression for all fields: written out field by field, the generated code is too long for the JVM to compile.
    # Keys stand apart, so that a filter on them does not bind the other fields a second time.
    bound = raw.join(headers.select("file", at.alias("at")), "file").withColumn("values", F.transform("at", value))
    source = [F.col("file").alias("source_file"), "record_no"] if provenance else []
    field = lambda i, c: value(F.get("at", F.lit(i))) if c == layout.key else F.get("values", F.lit(i))
    return bound.select(*source, *[field(i, c).alias(c) for i, c in enumerate(out)])


def read_csv_inferred(spark: SparkSession, path: str, rename: Mapping[str, str] | None = None,
                      drop: tuple[str, ...] = ("index",)) -> DataFrame:
    """Spark's CSV reader with a header and inferred types, then renamed and trimmed of ``drop``.

    Inference reads the files an extra time and may turn a numeric column
    into a string (one 'NA') or merge keys such as '007' and '7'; use
    :func:`read_survey_csv` when values must stay as written.
    """
    df = spark.read.csv(path, header=True, inferSchema=True, multiLine=True, escape='"')
    if rename:
        df = rename_columns(df, rename)
    return drop_optional(df, *drop)
