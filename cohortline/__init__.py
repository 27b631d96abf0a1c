"""cohortline: batch and streaming ETL for risk-factor survey exports on Spark.

The package turns raw survey files (plain or zipped CSV, or already-landed
lines) into typed, de-duplicated patient tables, checks them against a declared
layout, writes Parquet stages, loads relational tables over JDBC and computes
the aggregate tables that dashboards read.  Every operator is a function of
DataFrames; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
