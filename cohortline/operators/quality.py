"""Intake quality reports over landed lines.

Row-level rules come from :mod:`cohortline.operators.constraints`.  Counts per
line are reduced first (``groupBy(batch_id, line_no)``), so repeated copies of
a line are recognised without a per-batch distinct count, and every later
aggregate is combinable on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.conform import declared_length, to_int
from cohortline.functions.time import utc_date
from cohortline.operators.constraints import rule_flags, rule_reasons
from cohortline.sources.parquet import open_writers
from cohortline.spec import Layout

LINE = ["batch_id", "line_no"]


def with_reasons(rows: DataFrame, layout: Layout, column: str = "reasons") -> DataFrame:
    return rows.withColumn(column, rule_reasons(layout))


def split_quarantine(rows: DataFrame, layout: Layout, path: str) -> tuple[str, str]:
    """Write accepted and quarantined rows in one pass, as ``route=accepted|quarantine``.

    Every input row lands in exactly one part, with all raw fields; quarantined
    rows also carry their reasons.  Each task keeps a file of both parts open, so
    lines are not sorted by part first.  Returns the two folders.
    """
    routed = with_reasons(rows, layout).withColumn(
        "route", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("accepted"))
    )
    with open_writers(rows.sparkSession, 2):
        routed.write.mode("overwrite").partitionBy("route").parquet(path)
    return f"{path}/route=accepted", f"{path}/route=quarantine"


def quarantined(rows: DataFrame, layout: Layout) -> DataFrame:
    """(batch_id, line_no, patient_id, reasons) of rows breaking at least one rule."""
    r = with_reasons(rows, layout)
    return r.where(F.size("reasons") > 0).select("batch_id", "line_no", layout.key, "reasons")


def _per_line(rows: DataFrame, layout: Layout) -> DataFrame:
    """One row per (batch_id, line_no): copies, and the rule flags (copies are identical)."""
    flags = rule_flags(layout)
    return rows.groupBy(*LINE).agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.max(v).alias(k) for k, v in flags.items()],
    )


def validation_counts(rows: DataFrame, batches: DataFrame, layout: Layout) -> DataFrame:
    """(batch_id, site_code, rule, violations) for every batch and rule with a violation."""
    lines = _per_line(rows, layout)
    rules = [k for k in rule_flags(layout)]
    per_batch = lines.groupBy("batch_id").agg(
        *[F.sum(F.col(r) * F.col("copies")).alias(r) for r in rules],
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_line"),
    )
    names = rules + ["repeated_line"]
    stacked = per_batch.select(
        "batch_id",
        F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("violations")) for n in names])).alias("v"),
    ).select("batch_id", "v.rule", "v.violations").where(F.col("violations") > 0)
    return stacked.join(batches.select("batch_id", "site_code"), "batch_id", "left").select(
        "batch_id", "site_code", "rule", "violations"
    )


def reconcile_batches(batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Declared against landed lines, one row per delivered batch."""
    per_line = rows.groupBy(*LINE).agg(F.count(F.lit(1)).alias("copies"))
    per_batch = per_line.groupBy("batch_id").agg(
        F.sum("copies").alias("landed_rows"), F.count(F.lit(1)).alias("distinct_lines")
    )
    j = batches.select("batch_id", "site_code", "declared_rows").join(per_batch, "batch_id", "left")
    landed = F.coalesce("landed_rows", F.lit(0)).cast("long")
    distinct = F.coalesce("distinct_lines", F.lit(0)).cast("long")
    status = (
        F.when(distinct == 0, F.lit("missing"))
        .when(F.col("declared_rows").isNull(), F.lit("unknown"))
        .when(F.col("declared_rows") == distinct, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select(
        "batch_id", "site_code", "declared_rows",
        landed.alias("landed_rows"), distinct.alias("distinct_lines"),
        (landed - distinct).alias("repeated_rows"), status.alias("status"),
    )


def heavy_keys(rows: DataFrame, key: str, threshold: float = 0.01) -> DataFrame:
    """(key, row_count, share) of keys holding at least ``threshold`` of the non-NULL-key rows.

    The total is a scalar subquery, so no join with a one-row table is needed.
    """
    keyed = rows.where(F.col(key).isNotNull())
    total = keyed.agg(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col("row_count") >= F.lit(threshold) * total).select(
        key, "row_count", (F.col("row_count") / total).cast("double").alias("share")
    )


def approx_heavy_keys(rows: DataFrame, key: str, threshold: float = 0.01, max_items: int = 10_000) -> DataFrame:
    """(key, estimated_count) of keys likely to hold ``threshold`` of the rows, in one bounded pass.

    Uses the frequent-items sketch of ``approx_top_k`` (mergeable, ``max_items``
    counters per partial aggregate).  Its count error is at most about
    3.5 / ``max_items`` of the rows, so keys are kept when their estimate
    reaches three quarters of the threshold: every key at the threshold is
    reported and none below half of it.
    """
    keyed = rows.where(F.col(key).isNotNull())
    cut = 0.75 * threshold
    k = int(1 / cut) + 1
    total = keyed.agg(F.count(F.lit(1))).scalar()
    top = keyed.agg(F.expr(f"approx_top_k({key}, {k}, {max_items})").alias("top"))
    return (
        top.select(F.explode("top").alias("t"))
        .select(F.col("t.item").alias(key), F.col("t.count").cast("long").alias("estimated_count"))
        .where(F.col("estimated_count") >= F.lit(cut) * total)
    )


def approx_distinct_by(rows: DataFrame, group: Sequence[str], key: str, day_col: str = "ingested_at",
                       lg_k: int = 14, dims: DataFrame | None = None, via: str = "batch_id") -> DataFrame:
    """Approximate distinct non-NULL ``key`` per group from mergeable per-day HLL sketches.

    With ``dims``, rows are first sketched per (``via``, day); only those
    sketches are joined to ``dims`` for the group columns and unioned per
    group, so the join sees one row per batch and day instead of one per line.
    """
    keyed = rows  # the sketch leaves NULL keys out, and a group of only those has an estimate of 0
    day = utc_date(day_col).alias("_day")
    if dims is None:
        daily = keyed.groupBy(*group, day).agg(F.hll_sketch_agg(key, lg_k).alias("_sk"))
    else:
        per_via = keyed.groupBy(via, day).agg(F.hll_sketch_agg(key, lg_k).alias("_sk"))
        daily = per_via.join(dims.select(via, *group), via).groupBy(*group, "_day").agg(
            F.hll_union_agg("_sk").alias("_sk"))
    return daily.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sk")).cast("double").alias("approx_distinct_keys")
    )


def column_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: fill, exact distinct count, blanks, integer conformity and range, longest text.

    Values are unpivoted and counted per (column, value) first, which the map
    side combines; the per-column summary then runs over distinct values only.
    """
    pairs = rows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("p")
    ).select("p.column_name", "p.value").where(F.col("value").isNotNull())
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    iv = to_int("value")
    summary = per_value.groupBy("column_name").agg(
        F.sum("n").alias("non_null"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum(F.when(F.trim("value") == "", F.col("n")).otherwise(0)).alias("blank"),
        F.sum(F.when(iv.isNotNull(), F.col("n")).otherwise(0)).alias("integer_values"),
        F.min(iv).alias("min_integer"),
        F.max(iv).alias("max_integer"),
        F.max(F.length("value")).alias("max_length"),
    )
    spark = rows.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    out = F.broadcast(names).join(summary, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        F.coalesce("blank", F.lit(0)).cast("long").alias("blank"),
        F.coalesce("integer_values", F.lit(0)).cast("long").alias("integer_values"),
        "min_integer", "max_integer", F.col("max_length").cast("int").alias("max_length"),
    )


def site_scorecard(rows: DataFrame, batches: DataFrame, sites: DataFrame, layout: Layout,
                   heavy: DataFrame) -> DataFrame:
    """Per sending site: landed, repeated, quarantined and heavy-key rows, and the quarantine share.

    ``heavy`` holds the reported heavy keys; at most 1/threshold keys can
    qualify, so it is broadcast.  Counts are reduced per line, then per
    batch, before the join with the batch table.
    """
    key = layout.key
    hk = F.broadcast(heavy.select(F.col(key).alias("_hk")).distinct())
    flagged = (
        rows.select(*LINE, key, (F.size(rule_reasons(layout)) > 0).cast("int").alias("_q"))
        .join(hk, F.col(key) == F.col("_hk"), "left")
        .withColumn("_h", F.col("_hk").isNotNull().cast("int"))
    )
    per_line = flagged.groupBy(*LINE).agg(
        F.count(F.lit(1)).alias("copies"), F.max("_q").alias("_q"), F.max("_h").alias("_h")
    )
    per_batch = per_line.groupBy("batch_id").agg(
        F.sum("copies").alias("landed_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.col("copies") * F.col("_q")).alias("quarantined_rows"),
        F.sum(F.col("copies") * F.col("_h")).alias("heavy_key_rows"),
    )
    with_site = per_batch.join(batches.select("batch_id", "site_code"), "batch_id", "left")
    per_site = with_site.groupBy("site_code").agg(
        *[F.sum(c).alias(c) for c in ("landed_rows", "repeated_rows", "quarantined_rows", "heavy_key_rows")]
    )
    return per_site.join(sites.select("site_code", "site_name"), "site_code", "left").select(
        "site_code", "site_name",
        F.col("landed_rows").cast("long"), F.col("repeated_rows").cast("long"),
        F.col("quarantined_rows").cast("long"), F.col("heavy_key_rows").cast("long"),
        (F.col("quarantined_rows") / F.col("landed_rows")).cast("double").alias("quarantine_share"),
    )


def landed_schema_names(rows: DataFrame, layout: Layout) -> list[str]:
    """Raw text fields of landed lines: the optional export index, then the layout fields."""
    names = [c for c in rows.columns if c == "export_index"]
    return names + [n for n in layout.names if n in rows.columns]



# Key texts that site software writes when no id was entered, compared ignoring case.
BLANK_LIKE_KEYS = ("-", "null", "n/a")


def key_hygiene(rows: DataFrame, batches: DataFrame, layout: Layout, heavy: DataFrame, normalize) -> DataFrame:
    """Per site: how landed keys are typed.

    Counts rows whose key is NULL or blank-like (empty after trimming white
    space, or a placeholder text such as '-', 'NULL' or 'n/a'), a heavy key
    (``heavy``, at most 1/threshold keys, broadcast), padded with white space
    (including no-break and ideographic spaces), spelled in a non-canonical
    form (``normalize`` gives another text), or over the declared length.
    Rows are first reduced per (batch_id, key), normalisation runs once per
    distinct key, and per-batch sums are joined to the batch table.
    """
    key = layout.key
    limit = layout.key_field.max_length
    per_key = rows.groupBy("batch_id", key).agg(F.count(F.lit(1)).alias("n"))
    keys = per_key.select(key).where(F.col(key).isNotNull()).distinct()
    canon = keys.withColumn("_norm", normalize(F.col(key)))
    hk = F.broadcast(heavy.select(F.col(key).alias("_hk")).distinct())
    k = F.col(key)
    stripped = F.regexp_replace(k, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    blank = k.isNull() | (stripped == "") | F.lower(stripped).isin(list(BLANK_LIKE_KEYS))
    flagged = (
        per_key.join(canon, key, "left").join(hk, k == F.col("_hk"), "left")
        .select(
            "batch_id", "n",
            blank.cast("int").alias("_blank"),
            F.col("_hk").isNotNull().cast("int").alias("_heavy"),
            (k.isNotNull() & (stripped != k)).cast("int").alias("_padded"),
            (k.isNotNull() & ~blank & (F.col("_norm") != k)).cast("int").alias("_variant"),
            F.coalesce(declared_length(k) > F.lit(limit), F.lit(False)).cast("int").alias("_long"),
        )
    )
    issue = (F.col("_blank") + F.col("_heavy") + F.col("_padded") + F.col("_variant") + F.col("_long")) > 0
    per_batch = flagged.groupBy("batch_id").agg(
        F.sum("n").alias("landed_rows"),
        F.sum(F.col("n") * F.col("_blank")).alias("blank_like_rows"),
        F.sum(F.col("n") * F.col("_heavy")).alias("placeholder_rows"),
        F.sum(F.col("n") * F.col("_padded")).alias("padded_rows"),
        F.sum(F.col("n") * F.col("_variant")).alias("variant_rows"),
        F.sum(F.col("n") * F.col("_long")).alias("over_length_rows"),
        F.sum(F.when(~issue, F.col("n")).otherwise(0)).alias("clean_rows"),
    )
    counts = ["landed_rows", "blank_like_rows", "placeholder_rows", "padded_rows", "variant_rows",
              "over_length_rows", "clean_rows"]
    per_site = per_batch.join(batches.select("batch_id", "site_code"), "batch_id", "left").groupBy("site_code").agg(
        *[F.sum(c).cast("long").alias(c) for c in counts]
    )
    return per_site.withColumn("clean_share", (F.col("clean_rows") / F.col("landed_rows")).cast("double"))

