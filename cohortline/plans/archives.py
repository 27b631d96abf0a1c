"""Zipped survey exports: extract, parse and inspect archives.

Each public function takes a SparkSession and the folder of landed tables
(whose ``survey_archives`` table holds the downloaded ZIP bytes) and returns a
DataFrame.  Archives are parsed once per run into a staged Parquet table of
records and per-file reports, which the answers are read from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.sources import archives as zips
from cohortline.sources import csvtext
from cohortline.spec import Layout
from cohortline.plans.tables import SurveyTables


def parse_archives(archives: DataFrame, layout: Layout, staged: str) -> tuple[DataFrame, DataFrame]:
    """Expand archives, parse their *.csv members and stage the result under ``staged``.

    Returns (records, files): records bound by header name, and one report
    row per CSV member (header findings and problems, also of members whose bytes
    cannot be read) and per archive that holds no file or is no ZIP.  Staging writes the
    parse once, so every later reader sees the same records and the archive
    bytes are not decompressed again.
    """
    members = zips.list_members(archives).where(F.col("member_name").isNull() | zips.is_csv_name())
    spread = zips.spread_files(members, f"{staged}_members") if "path" in archives.columns else zips.spread_members(members)
    parsed = csvtext.parse_csv_members(spread, layout)
    parsed.write.mode("overwrite").partitionBy("kind").parquet(staged)
    staged_rows = archives.sparkSession.read.schema(csvtext.parsed_schema(layout)).parquet(staged)
    return staged_rows.where("kind = 'record'"), staged_rows.where("kind != 'record'")


def _records_columns(layout: Layout):
    return [F.col("source_id").alias("archive_id"), "member_name", "record_no", *layout.names]


def _parsed(t: SurveyTables):
    return parse_archives(t.archives, t.layout, t.run_dir("archives", "parsed"))


def archive_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text records of every CSV member of the readable archives, bound by header name.

    Members lacking a declared header give no records; they are written to
    ``bad_members`` beside the parsed records, and unreadable archives to
    ``unreadable``.
    """
    t = SurveyTables(spark, tables_dir)
    recs, files = _parsed(t)
    out = t.output_dir("archives")
    files.where(F.col("problem").isNotNull() & F.col("member_name").isNotNull()).select(
        F.col("source_id").alias("archive_id"), "member_name", "problem", "missing_headers"
    ).write.mode("overwrite").parquet(f"{out}/bad_members")
    unreadable_archives(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/unreadable")
    return recs.where(F.col("problem").isNull()).select(*_records_columns(t.layout))


def unreadable_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives that yield no survey file: not a ZIP, no file member, or no *.csv member."""
    t = SurveyTables(spark, tables_dir)
    listing = zips.expand_archives(t.archives, with_content=False)
    problems = zips.archive_problems(listing)
    return problems.join(t.archives.select("archive_id", "archive_name", "site_code"), "archive_id").select(
        "archive_id", "archive_name", "site_code", "problem"
    )


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header of every CSV member against the declared raw headers."""
    t = SurveyTables(spark, tables_dir)
    _, files = _parsed(t)
    empty = F.array().cast("array<string>")
    return files.where("kind = 'member'").select(
        F.col("source_id").alias("archive_id"), "member_name",
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"), F.coalesce("crlf", F.lit(False)).alias("crlf"),
        F.coalesce("missing_headers", empty).alias("missing_headers"),
        F.coalesce("extra_headers", empty).alias("extra_headers"),
        F.coalesce("case_differs", F.lit(False)).alias("case_differs"),
        F.coalesce("reordered", F.lit(False)).alias("reordered"),
    )


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV records whose field count differs from their header's."""
    t = SurveyTables(spark, tables_dir)
    recs, _ = _parsed(t)
    return recs.where(F.col("field_count") != F.col("expected")).select(
        F.col("source_id").alias("archive_id"), "member_name", "record_no", "field_count", "expected"
    )


def extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand every readable archive into its file members and write them out.

    Member bytes of any size go to ``<run>/files/<archive_id>/<member path>``,
    the member table to ``<run>/members``, where ``<run>`` is a folder of this
    run's own, so files of archives that have left the input are not carried
    along.  The job's output folder always shows the newest run: ``files`` has
    the path of each written member, and ``problems`` the archives that do not
    open and the members that are damaged or too large for a value.  Input
    archives are only read.  Returns (archive_id, archive_name, member_name,
    byte_size, content).
    """
    t = SurveyTables(spark, tables_dir)
    run, out = t.run_dir("extract"), t.output_dir("extract")
    zips.spread_members(zips.list_members(t.archives)).write.parquet(f"{run}/listed")
    listed = spark.read.parquet(f"{run}/listed")
    names = t.archives.select("archive_id", "archive_name")
    zips.read_members(listed).join(names, "archive_id").write.parquet(f"{run}/members")
    written = spark.read.parquet(f"{run}/members")
    zips.write_member_files(listed, f"{run}/files").write.mode("overwrite").parquet(f"{out}/files")
    problems = written.where("problem IS NOT NULL AND problem != 'no_members'")
    problems.select("archive_id", "member_name", "problem").write.mode("overwrite").parquet(f"{out}/problems")
    return written.where("member_name IS NOT NULL").select("archive_id", "archive_name", "member_name", "byte_size", "content")
