"""Patient identity: conflicting resubmissions, key variants, duplicate profiles, components."""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.session import checkpoint_root, fresh_dir
from cohortline.spec import Layout

_DIGIT_RUN = re.compile(r"[0-9]+")


def normalize_key_text(key: str | None) -> str | None:
    """NFKC form, surrounding white space removed, upper case, leading zeros of digit runs dropped."""
    if key is None:
        return None
    s = unicodedata.normalize("NFKC", key).strip().upper()
    return _DIGIT_RUN.sub(lambda m: m.group(0).lstrip("0") or "0", s)


@F.pandas_udf(T.StringType())
def normalize_key(keys: pd.Series) -> pd.Series:
    """Vectorised :func:`normalize_key_text` (Arrow batches)."""
    return keys.map(normalize_key_text)


def field_conflicts(rows: DataFrame, layout: Layout) -> DataFrame:
    """(key, line_count, differing_columns) for keys whose distinct lines disagree in a raw field.

    Lines are distinct (batch_id, line_no) pairs.  A field differs when it has
    two texts, or a text and a NULL, across the key's lines; min, max and a
    NULL count per field are combinable aggregates, so a hot key is reduced
    on the map side.
    """
    key = layout.key
    fields = layout.non_key_names
    lines = rows.where(F.col(key).isNotNull()).dropDuplicates(["batch_id", "line_no"])
    aggs = [F.count(F.lit(1)).alias("line_count")]
    for i, f in enumerate(fields):
        aggs += [F.min(f).alias(f"mn{i}"), F.max(f).alias(f"mx{i}"), F.count(f).alias(f"nn{i}")]
    per_key = lines.groupBy(key).agg(*aggs).where(F.col("line_count") >= 2)
    flags = []
    for i, f in enumerate(fields):
        differs = (F.col(f"mn{i}") != F.col(f"mx{i}")) | (
            (F.col(f"nn{i}") > 0) & (F.col(f"nn{i}") < F.col("line_count"))
        )
        flags.append(F.when(differs, F.lit(f)))
    out = per_key.select(key, "line_count", F.array_compact(F.array(*flags)).alias("differing_columns"))
    return out.where(F.size("differing_columns") > 0)


def key_variants(rows: DataFrame, key: str) -> DataFrame:
    """(normalized_key, variants, row_count) for normalized keys reached from two or more raw keys.

    Rows are counted per raw key first, so normalisation runs once per
    distinct key, not per row.
    """
    per_key = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    normed = per_key.withColumn("normalized_key", normalize_key(F.col(key))).where(F.col("normalized_key") != "")
    grouped = normed.groupBy("normalized_key").agg(
        F.count(F.lit(1)).alias("_k"), F.array_sort(F.collect_list(key)).alias("variants"), F.sum("n").alias("row_count")
    )
    return grouped.where(F.col("_k") >= 2).select("normalized_key", "variants", F.col("row_count").cast("long"))


def profile_columns(layout: Layout) -> list[str]:
    """The non-key declared values that make up a survey profile."""
    return layout.non_key_names


def shared_profiles(current: DataFrame, layout: Layout) -> DataFrame:
    """(first_key, patient_ids, group_size) of complete profiles shared by two or more keys."""
    key = layout.key
    prof = profile_columns(layout)
    complete = None
    for c in prof:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    groups = current.where(complete).groupBy(*prof).agg(
        F.min(key).alias("first_key"), F.array_sort(F.collect_list(key)).alias("patient_ids"),
        F.count(F.lit(1)).alias("group_size"),
    )
    return groups.where(F.col("group_size") >= 2).select("first_key", "patient_ids", "group_size")


def connected_components(members: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``members`` lists (node, group) memberships; nodes sharing a group are
    linked.  Groups are never expanded into node pairs: each round takes the
    minimum label per group, then the minimum over a node's groups, both
    combinable aggregates, and then lets each node adopt its label's label
    (pointer jumping), so a chain of length L settles in about log L rounds.
    Labels only decrease, so the loop ends at the unique fixed point; every
    round is checkpointed to keep the plan short.
    Returns (node, label) for nodes that belong to some group.
    """
    spark = members.sparkSession
    checkpoint_root(spark)
    m = members.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct().checkpoint()
    labels = m.select("n").distinct().withColumn("label", F.col("n")).checkpoint()
    changed = True
    while changed:
        glabel = m.join(labels, "n").groupBy("g").agg(F.min("label").alias("gl"))
        spread = m.join(glabel, "g").groupBy("n").agg(F.min("gl").alias("nl")).join(labels, "n")
        step = spread.select("n", F.least("nl", "label").alias("label"), F.col("label").alias("_old"))
        # pointer jumping: a node's label is a node of the same component, so take its label too
        hop = labels.select(F.col("n").alias("label"), F.col("label").alias("_hop"))
        new = step.join(hop, "label", "left").select(
            "n", F.least("label", F.coalesce("_hop", "label")).alias("label"), "_old"
        ).withColumn("_c", F.col("label") < F.col("_old")).checkpoint()
        changed = new.where("_c").limit(1).count()
        labels = new.select("n", "label")
    return labels.select(F.col("n").alias(node), "label")


def identity_components(current: DataFrame, layout: Layout) -> DataFrame:
    """(key, component_id, component_size) for keys linked to at least one other key.

    ``current`` has one row per key.  Links: equal non-empty normalized keys, or
    equal complete current profiles.  What may link keys is written once, as
    short texts, and read to count the groups and again to take those of two or more.
    """
    spark, key, prof = current.sparkSession, layout.key, profile_columns(layout)
    profile = F.to_json(F.array(*[F.col(c).cast("string") for c in prof]))
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in prof])
    found = current.select(F.col(key).alias("node"), F.when(complete, profile).alias("_p")).withColumn("_nk", normalize_key("node"))
    groups = F.array_compact(F.array(F.when(F.col("_nk") != "", F.concat(F.lit("n:"), "_nk")), F.concat(F.lit("p:"), "_p")))
    folder = fresh_dir(spark, "identity")
    found.select("node", F.explode(groups).alias("group")).write.parquet(folder)
    members = spark.read.parquet(folder)
    shared = members.groupBy("group").count().where("count >= 2")
    labels = connected_components(members.join(shared, "group", "left_semi"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").where(F.col("component_size") >= 2).select(
        F.col("node").alias(key), F.col("label").alias("component_id"), "component_size"
    )

