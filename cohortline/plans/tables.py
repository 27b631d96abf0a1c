"""Access to the landed survey tables in one folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortline.session import dataset_tag, fresh_dir, ship_package, work_dir
from cohortline.sources.parquet import read_layout, read_table
from cohortline.spec import Layout


@dataclass
class SurveyTables:
    """The landed tables of one survey feed: survey_rows, survey_batches,
    survey_archives, screening_sites and field_specs, as Parquet in ``root``."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        ship_package(self.spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def rows(self) -> DataFrame:
        """Landed lines; the session's split size decides how many tasks read them."""
        return self.table("survey_rows")

    @property
    def batches(self) -> DataFrame:
        return self.table("survey_batches")

    @property
    def archives(self) -> DataFrame:
        return self.table("survey_archives")

    @property
    def sites(self) -> DataFrame:
        return self.table("screening_sites")

    @cached_property
    def layout(self) -> Layout:
        return read_layout(self.spark, self.root)

    def output_dir(self, *parts: str) -> str:
        """Stable output folder of a job over these tables (reruns replace it)."""
        return work_dir(self.spark, *parts, dataset_tag(self.root))

    def run_dir(self, *parts: str) -> str:
        """Fresh folder for one run (stream checkpoints and sinks)."""
        return fresh_dir(self.spark, *parts, dataset_tag(self.root))
