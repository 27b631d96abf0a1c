"""Take in deliveries run by run, several pending runs at once, and say what each one changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.conform import pack_lines, packed_value
from cohortline.operators.current import LINE_ORDER
from cohortline.spec import Layout


def steps_by_run(before: DataFrame, lines: DataFrame, layout: Layout) -> DataFrame:
    """What each run makes of each key: one row per key and run, with the key's latest line after that run.

    ``before`` has the latest line per key so far, ``lines`` the new ones with
    their ``run_date``.  Besides the conformed line a step has ``run_date`` (NULL
    for keys as they were before), the number of ``lines`` the run brought,
    whether the key was ``inserted`` or ``updated``, and whether the step is the
    ``latest`` one of its key.  Lines without a key only count as lines.

    Lines are shuffled by key and batch before they are sorted, so a task sorts
    its share of them and not a whole file split, and a key with very many lines
    is spread over its batches.  At most one row per batch is left of a key
    when all its rows meet.
    """
    key, line = layout.key, F.struct(*LINE_ORDER, "packed").alias("line")
    fresh = pack_lines(lines, layout, [key, "run_date", *LINE_ORDER]).repartition(key, "batch_id")
    per_batch = fresh.groupBy(key, "batch_id", "run_date").agg(F.max(line).alias("line"), F.count_distinct("line_no").alias("lines"))
    known = pack_lines(before, layout, [key, *LINE_ORDER]).select(key, F.lit(None).cast("date").alias("run_date"), line, F.lit(0).cast("long").alias("lines"))
    both = per_batch.drop("batch_id").unionByName(known).repartition(key)
    per_run = both.groupBy(key, "run_date").agg(F.max("line").alias("line"), F.sum("lines").alias("lines"))

    runs, keyed = Window.partitionBy(key).orderBy(F.col("run_date").asc_nulls_first()), F.col(key).isNotNull()
    steps = per_run.withColumns({
        "earlier": F.max("line").over(runs.rowsBetween(Window.unboundedPreceding, -1)),
        "now": F.max("line").over(runs.rowsBetween(Window.unboundedPreceding, 0)),
        "latest": keyed & F.lead(F.lit(True)).over(runs).isNull(),
    })
    new = F.col("earlier").isNull()
    changed = {"inserted": keyed & new & F.col("run_date").isNotNull(), "updated": keyed & ~new & (F.col("earlier.packed") != F.col("now.packed"))}
    values = [F.col(n) if n == key else packed_value("now.packed", layout, n) for n in layout.names]
    return steps.select("run_date", "lines", *[c.alias(n) for n, c in changed.items()], "latest", *[f"now.{c}" for c in LINE_ORDER], *values)


def changes_by_run(steps: DataFrame) -> DataFrame:
    """``run_date``, ``lines``, ``inserted_patients`` and ``updated_patients`` of the runs in ``steps`` that brought lines."""
    return steps.where("run_date IS NOT NULL").groupBy("run_date").agg(
        F.sum("lines").alias("lines"), F.count_if("inserted").alias("inserted_patients"), F.count_if("updated").alias("updated_patients"))


def latest_lines(steps: DataFrame, layout: Layout) -> DataFrame:
    """The latest line per key after all ``steps``; a table without steps holds only such lines."""
    latest = steps.where("latest") if "latest" in steps.columns else steps
    return latest.select(*LINE_ORDER, *layout.names)
