"""From raw documents to token ids: five operators in a row, each over all that the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.exact_dedup import exact_duplicates
from cohortline.llm.language import UNDETERMINED, identify_languages, train_language_model
from cohortline.llm.phrase_index import find_phrases
from cohortline.llm.pieces import encode_pieces, read_model
from cohortline.llm.queries import held_out
from cohortline.llm.simhash import simhash_near_duplicates
from cohortline.session import fresh_dir
from cohortline.sources.parquet import read_table


#: Marks the column that numbers the rows from the first stage on: ids may be missing, or stand on several rows.
NUMBERS_ROWS = "numbers_rows"


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a written number for each row, and the name of that column, which no other one has."""
    for field in docs.schema:
        if NUMBERS_ROWS in field.metadata:
            return docs, field.name
    row = "_row"
    while row.lower() in map(str.lower, docs.columns):
        row = "_" + row
    folder = fresh_dir(docs.sparkSession, "numbered_documents")
    docs.withColumn(row, F.monotonically_increasing_id()).withMetadata(row, {NUMBERS_ROWS: True}).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder), row


def _by_row(docs: DataFrame, row: str) -> DataFrame:
    """Texts under their row numbers, for operators that judge each text by itself."""
    return docs.select(F.col(row).alias("doc_id"), "text")


def _written(rows: DataFrame) -> DataFrame:
    """A few columns of some rows, written so that Spark knows their size and moves the texts only if they are too many to send to every task."""
    folder = fresh_dir(rows.sparkSession, "judged_documents")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _without(docs: DataFrame, row: str, dropped: DataFrame, number: str) -> DataFrame:
    """Documents whose row number is not in column ``number`` of ``dropped``."""
    return docs.join(_written(dropped.select(F.col(number).alias(row))), row, "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told; the others get their language where ``lang`` is missing."""
    docs, row = _numbered(docs)
    found = identify_languages(_by_row(docs, row), train_language_model(docs.where(~held_out())))
    unlabelled = docs.where("lang IS NULL").select(F.col(row).alias("doc_id"), F.lit(True).alias("unlabelled"))
    matters = (F.col("lang_pred") == UNDETERMINED) | F.col("unlabelled")
    judged = _written(found.join(unlabelled, "doc_id", "left").where(matters).select("doc_id", "lang_pred"))
    told = docs.alias("d").join(judged.alias("j"), F.col(f"d.{row}") == F.col("j.doc_id"), "left").where(F.coalesce(F.col("j.lang_pred") != UNDETERMINED, F.lit(True)))
    return told.select(*[F.coalesce("d.lang", "j.lang_pred").alias(c) if c == "lang" else F.col(f"d.`{c}`") for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    docs, row = _numbered(docs)
    return _without(docs, row, exact_duplicates(docs, row_col=row).where(~F.col("kept")), "row")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of linked fingerprints."""
    docs, row = _numbered(docs)
    return _without(docs, row, simhash_near_duplicates(docs, row_col=row).where(~F.col("kept")), "row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    docs, row = _numbered(docs)
    found = find_phrases(_by_row(docs, row), read_table(spark, tables_dir, "benchmark"))
    return _without(docs, row, found.where(F.size("spans") > 0), "doc_id")


def to_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_pieces(docs, model, decoded=True)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written to the shared folder and read by the next."""
    docs = read_table(spark, tables_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
