"""The transform job: a folder of CSV exports to the stage 1 and stage 2 tables.

Run as ``python -m cohortline.plans.transform <input_dir> <output_root>``;
``spark-submit`` works the same way.  The job reads every CSV file under the
input folder with fields bound by header name, writes
``<output_root>/stage1/patients`` and ``<output_root>/stage2/patients_features``
(replacing earlier contents) and prints one line per written table.

``extract_transform_job`` does the same for a folder of downloaded ZIP files.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortline.plans.archives import parse_archives
from cohortline.plans.stages import STAGE2, run_stages
from cohortline.session import ship_package
from cohortline.sources.archives import read_archive_files
from cohortline.sources.csvfiles import read_survey_csv
from cohortline.sources.parquet import read_stage
from cohortline.spec import PATIENT_LAYOUT, Layout

USAGE = "usage: transform <input_dir> <output_root>"


def transform_job(spark: SparkSession, args: Sequence[str], layout: Layout = PATIENT_LAYOUT) -> DataFrame:
    """Run both stages over the CSV exports in ``args[0]``, writing under ``args[1]``.

    Any other number of arguments is rejected before work starts.  Among the
    records of one key the last record of the last file (by path) survives,
    so a rerun gives the same tables.  Returns (stage, table_name, row_count).
    """
    if len(args) != 2:
        raise ValueError(USAGE)
    input_dir, output_root = args
    records = read_survey_csv(spark, input_dir, layout, provenance=True)
    return run_stages(spark, records, layout, output_root, order=("source_file", "record_no"))


def stage_archives(spark: SparkSession, archives: DataFrame, root: str, layout: Layout = PATIENT_LAYOUT) -> DataFrame:
    """Run both stages over the CSV members of ``archives``, writing under ``root``.

    ``<root>/reports/unusable`` lists what gave no records, with the reason:
    archives that do not open or are empty, damaged members, and members that
    lack a declared header.  The last record of a key survives, by archive,
    member and place in it.  Returns (stage, table_name, row_count).
    """
    ship_package(spark)
    records, files = parse_archives(archives, layout, f"{root}/parsed")
    names = archives.select("archive_id", "archive_name").distinct()
    unusable = files.where("problem IS NOT NULL").withColumnRenamed("source_id", "archive_id").join(names, "archive_id", "left")
    unusable.select("archive_id", "archive_name", "member_name", "problem", "missing_headers").write.mode("overwrite").parquet(f"{root}/reports/unusable")
    usable = records.where("problem IS NULL").select("source_id", "member_name", "record_no", *layout.names)
    return run_stages(spark, usable, layout, root, order=("source_id", "member_name", "record_no"))


def extract_transform_job(spark: SparkSession, input_dir: str, output_root: str, layout: Layout = PATIENT_LAYOUT) -> DataFrame:
    """Turn a folder of downloaded ZIP exports into both staged tables; returns the feature table as written.

    Every file under ``input_dir`` counts as an archive and is only read.  Files and
    members without usable records are reported (see :func:`stage_archives`)
    and do not stop the job; without any record both tables are empty.  A rerun
    replaces both tables and the report.
    """
    stage_archives(spark, read_archive_files(spark, input_dir), output_root, layout)
    return read_stage(spark, output_root, *STAGE2)


def main(argv: Sequence[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if len(argv) != 2:
        print(USAGE, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("cohortline-transform").getOrCreate()
    for row in transform_job(spark, argv).collect():
        print(f"{row.stage}\t{row.table_name}\t{row.row_count}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
