"""The corpus operators applied to the tables of one folder, reduced to counts and digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.chat import rotate_perspectives
from cohortline.llm.exact_dedup import exact_duplicates
from cohortline.llm.language import identify_languages, train_language_model
from cohortline.llm.pages import extract_main_text
from cohortline.llm.passages import shared_passages
from cohortline.llm.personal_data import KINDS, find_personal_data
from cohortline.llm.phrase_index import find_phrases
from cohortline.llm.pieces import encode_pieces, read_model
from cohortline.llm.repeats import remove_repeats
from cohortline.llm.simhash import simhash_near_duplicates
from cohortline.llm.urls import filter_urls
from cohortline.sources.parquet import read_table


def _covered(spans: str) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as each of its participants would learn it."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document repeats from earlier ones in passages of 13 words or more."""
    found = shared_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", _covered("spans").alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def piece_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text that they decode to."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_pieces(read_table(spark, tables_dir, "documents"), model, decoded=True)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = simhash_near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document, and the one that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in a benchmark passage, and the items they come from."""
    found = find_phrases(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = _covered("spans")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated")
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by the checksum of its id is kept from training, and so is one without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document in strings of 400 bytes that also start elsewhere in the corpus."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", _covered("spans").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts and places of strict formats, and all places with the added ones."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")
    counts = [F.size(F.filter("strict", lambda s: s["kind"] == i)).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(places(F.col("strict")), 256).alias("base_sha256"), places(F.array_sort(F.concat("strict", "added"))).alias("spans"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every web page, by rule or by wording."""
    found = filter_urls(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "host", "path", "rule", F.when(F.col("blocked"), "block").otherwise("allow").alias("verdict"))
