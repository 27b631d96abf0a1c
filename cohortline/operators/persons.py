"""Persons behind patient keys: one record for all spellings of a key, and erasing people on request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.functions.conform import canonical_level, level_rank, to_int
from cohortline.operators.current import LINE_ORDER
from cohortline.operators.identity import normalize_key, normalize_key_text
from cohortline.spec import LEVEL_ORDER, Field, Layout

#: Keys that site software enters where the patient is not known.
PLACEHOLDERS = ("P1", "-", "NULL", "N/A")
_RANGES = {"age": (0, 120), "gender": (1, 2)}
_SCORES = (1, 8)


def usable_answers(layout: Layout) -> Column:
    """A byte per answer in layout order, NULL where it is outside its scale; a level counts by its rank."""
    fields = [f for f in layout.fields if not f.is_key]
    level = lambda f: level_rank(canonical_level(f.name, unknown=None)).cast("string")
    texts = F.array(*[F.col(f.name).cast("string") if f.is_integer else level(f) for f in fields])
    scales = F.array(*[F.struct(*map(F.lit, _RANGES.get(f.name, _SCORES))) for f in fields])
    return F.zip_with(F.transform(texts, to_int), scales, lambda v, s: F.when(v.between(s["col1"], s["col2"]), v.cast("tinyint")))


def unify_persons(rows: DataFrame, layout: Layout, placeholders: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """One row per normalized key, with each answer from the latest line on which it is usable.

    Lines are reduced per raw key first, so a key with very many lines reaches
    its reducer as one row per map task, and keys are normalized once each.
    Most lines have only usable answers; of these the latest stays as a whole
    (``_whole``), and only answers of other lines are carried one by one.
    NULL keys, keys with nothing left once normalized and ``placeholders`` stand
    for nobody.  Columns: ``person_key``, ``key_forms`` (distinct raw keys),
    ``last_seen_at`` and the answers in layout order, NULL where none was usable.
    """
    answers = [f for f in layout.fields if not f.is_key]
    lines = rows.where(F.col(layout.key).isNotNull()).select(layout.key, *LINE_ORDER, usable_answers(layout).alias("_usable"))
    lines = lines.withColumn("_gaps", F.exists("_usable", lambda v: v.isNull()))
    latest = [F.max(F.when(~F.col("_gaps"), F.struct(*LINE_ORDER, "_usable"))).alias("_whole")]
    for i, f in enumerate(answers):
        value = F.get("_usable", F.lit(i))
        latest.append(F.max(F.when(F.col("_gaps") & value.isNotNull(), F.struct(*LINE_ORDER, value.alias("value")))).alias(f.name))
    per_key = lines.groupBy(layout.key).agg(F.max("ingested_at").alias("last_seen_at"), *latest)
    nobody = ["", *map(normalize_key_text, placeholders)]
    named = per_key.withColumn("person_key", normalize_key(layout.key)).where(~F.col("person_key").isin(nobody))
    persons = named.groupBy("person_key").agg(
        F.count("*").alias("key_forms"), *[F.max(c).alias(c) for c in ("last_seen_at", "_whole", *[f.name for f in answers])]
    )

    def answer(i: int, f: Field) -> Column:
        whole = F.struct(*[F.col(f"_whole.{c}") for c in LINE_ORDER], F.get("_whole._usable", F.lit(i)).alias("value"))
        value = F.greatest(F.when(F.col("_whole").isNotNull(), whole), F.col(f.name))["value"].cast("int")
        return (value if f.is_integer else F.get(F.array(*map(F.lit, LEVEL_ORDER)), value - 1)).alias(f.name)

    return persons.select("person_key", "key_forms", "last_seen_at", *[answer(i, f) for i, f in enumerate(answers)])


def erasure_report(rows: DataFrame, requests: DataFrame, key: str, placeholders: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """What erasing the requested keys takes away: one row per distinct normalized key.

    Keys match in their normalized form; requests that are NULL or have nothing
    left once normalized are ignored.  Returns ``normalized_key``, ``status``
    (``refused`` for placeholders, which stand for many people, ``not_found``
    or ``erased``), ``row_count`` and ``key_forms``, the raw keys in order.
    """
    forms = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n")).withColumn("normalized_key", normalize_key(key))
    asked = requests.select(key).where(F.col(key).isNotNull()).distinct().select(normalize_key(key).alias("normalized_key"))
    found = asked.where("normalized_key != ''").distinct().join(forms, "normalized_key", "left").groupBy("normalized_key").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"), F.array_sort(F.collect_list(key)).alias("key_forms")
    )
    refused = F.col("normalized_key").isin([normalize_key_text(p) for p in placeholders])
    status = F.when(refused, "refused").when(F.col("row_count") == 0, "not_found").otherwise("erased")
    return found.select("normalized_key", status.alias("status"), "row_count", "key_forms")


def without_erased(rows: DataFrame, report: DataFrame, key: str) -> DataFrame:
    """All rows but those of erased people, exact copies and rows without a key included."""
    erased = report.where("status = 'erased'").select(F.explode("key_forms").alias(key))
    return rows.join(erased, key, "left_anti").select(*rows.columns)
