"""Relational targets over JDBC: plain replacing loads, declared loads and verification.

Writes go through Spark's JDBC data source, one connection and transaction
per partition, with ``batchsize`` rows per INSERT batch.  The password lives
only in the connection properties handed to Spark; reports and errors show
the target with the password masked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.operators.constraints import outside_domain, too_long
from cohortline.spec import Layout

REPORT_SCHEMA = "table_name string, status string, row_count long, error string"


@dataclass(frozen=True)
class JdbcTarget:
    """Where tables load: a JDBC URL, connection properties and write tuning."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    batchsize: int = 10_000
    num_partitions: int | None = None
    extra: tuple[tuple[str, str], ...] = ()

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, "batchsize": str(self.batchsize)}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver:
            opts["driver"] = self.driver
        if self.num_partitions:
            opts["numPartitions"] = str(self.num_partitions)
        opts.update(dict(self.extra))
        return opts

    def redact(self, text: str) -> str:
        """``text`` with the password replaced, for logs and reports."""
        return text.replace(self.password, "****") if self.password else text


def write_table(df: DataFrame, target: JdbcTarget, table: str, mode: str = "overwrite", truncate: bool = False) -> None:
    """Write ``df`` to ``table``.

    ``overwrite`` drops and recreates the table from the DataFrame schema
    (losing any declared constraints) unless ``truncate`` keeps it and only
    deletes its rows.
    """
    writer = df.write.format("jdbc").options(**target.options()).option("dbtable", table).mode(mode)
    if truncate:
        writer = writer.option("truncate", "true")
    writer.save()


def read_table(spark: SparkSession, target: JdbcTarget, table: str, push_down: bool = True) -> DataFrame:
    reader = spark.read.format("jdbc").options(**target.options()).option("dbtable", table)
    if not push_down:
        reader = reader.option("pushDownPredicate", "false")
    return reader.load()


def count_rows(spark: SparkSession, target: JdbcTarget, table: str) -> int:
    """Row count computed by the database (the query is pushed down whole)."""
    q = f"SELECT COUNT(*) AS n FROM {table}"
    return int(spark.read.format("jdbc").options(**target.options()).option("query", q).load().first()[0])


def run_statement(spark: SparkSession, target: JdbcTarget, statement: str) -> None:
    """Run one SQL statement on the target through a one-row JDBC read's session-init hook."""
    (spark.read.format("jdbc").options(**target.options()).option("query", "SELECT 1 AS one")
     .option("sessionInitStatement", statement).load().collect())


def load_tables(spark: SparkSession, root: str, pairs: Sequence[tuple[str, str]], target: JdbcTarget,
                exists=None) -> DataFrame:
    """Replace each database table with its staged Parquet table; report every pair.

    ``pairs`` are (relative Parquet path under ``root``, table name), loaded
    in order.  A missing ``root`` fails before any load; a failed pair is
    reported ('failed', NULL count, the error with the password masked) and
    the next pair still loads.
    """
    if exists is None:
        exists = _path_exists(spark)
    if not exists(root):
        raise FileNotFoundError(f"stage root not found: {root}")
    report = []
    for rel, table in pairs:
        try:
            df = spark.read.parquet(f"{root.rstrip('/')}/{rel}")
            write_table(df, target, table)
            report.append((table, "loaded", count_rows(spark, target, table), None))
        except Exception as e:
            report.append((table, "failed", None, target.redact(_first_line(e))))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def declared_ddl(table: str, layout: Layout, columns: Sequence[str] | None = None) -> str:
    """CREATE TABLE IF NOT EXISTS with the layout's types, key, length limit and allowed values."""
    cols = columns or layout.names
    parts = []
    for name in cols:
        f = layout.field(name)
        sql_type = f.sql_type
        parts.append(f"{name} {sql_type}" + (" PRIMARY KEY" if f.is_key else ""))
        if f.allowed_values:
            allowed = ", ".join("'" + v.replace("'", "''") + "'" for v in f.allowed_values)
            parts[-1] += f" CHECK ({name} IN ({allowed}))"
    return f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(parts)})"


def declared_violations(df: DataFrame, layout: Layout) -> DataFrame:
    """Rows breaking the declaration: NULL or repeated key, key over its length, value outside its set."""
    key = layout.key
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    flagged = df.join(counts, key, "left")
    bad = F.col(key).isNull() | (F.coalesce(F.col("_n"), F.lit(1)) > 1)
    for name, n in layout.length_checks:
        if name in df.columns:
            bad = bad | F.coalesce(too_long(name, n), F.lit(False))
    for name, allowed in layout.domain_checks:
        if name in df.columns:
            bad = bad | outside_domain(name, allowed)
    return flagged.where(bad).drop("_n")


def load_declared(spark: SparkSession, df: DataFrame, target: JdbcTarget, table: str, layout: Layout) -> tuple:
    """Validate, then create the declared table if absent and replace its rows keeping the declaration.

    A table with any violating row is not touched: status 'refused' with the
    number of violating rows.  Returns (table_name, status, row_count, violations).
    """
    violations = declared_violations(df, layout).count()
    if violations:
        return (table, "refused", None, violations)
    run_statement(spark, target, declared_ddl(table, layout, df.columns))
    write_table(df, target, table, mode="overwrite", truncate=True)
    return (table, "loaded", count_rows(spark, target, table), 0)


def compare_tables(staged: DataFrame, loaded: DataFrame, table: str) -> DataFrame:
    """(table_name, staged_rows, loaded_rows, missing_rows, extra_rows, matches), rows compared whole.

    Rows are multisets (``exceptAll``), so a row loaded twice counts as extra
    and NULL equals NULL.  Only the four counts come back to the driver.
    """
    loaded = loaded.select(*staged.columns)
    n_staged = staged.count()
    n_loaded = loaded.count()
    missing = staged.exceptAll(loaded).count()
    extra = loaded.exceptAll(staged).count()
    return staged.sparkSession.createDataFrame(
        [(table, n_staged, n_loaded, missing, extra, missing == 0 and extra == 0)],
        "table_name string, staged_rows long, loaded_rows long, missing_rows long, extra_rows long, matches boolean",
    )


def _first_line(e: Exception) -> str:
    text = str(e).strip().splitlines()
    return text[0] if text else type(e).__name__


def _path_exists(spark: SparkSession):
    def exists(path: str) -> bool:
        try:
            spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).limit(0).collect()
            return True
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return False
            raise
    return exists
