"""Dialogues rendered once per participant, as that participant would learn them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rotate_perspectives(turns: DataFrame, block_turns: int = 1024) -> DataFrame:
    """Render every conversation from the side of each of its participants.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``.
    In the dialogue of one participant that one speaks as ``assistant``, the
    others as ``user`` with their name, and ``system`` turns stay as they are.
    Only the participant's own turns are to be learned.

    Returns one row per participant and turn: ``conv_id``, ``speaker`` (whose
    dialogue it is), ``turn``, ``role``, ``name``, ``rendered``, ``start`` and
    ``stop`` (its code points in the whole dialogue, which is the rows joined
    by ``start``) and ``learn_from``, where the masked-in part begins, up to
    ``stop`` (NULL: nothing to learn).  A dialogue is never gathered in one
    row or task: offsets come from sums over blocks of ``block_turns`` turn
    numbers.

    Turns with equal numbers are ordered by role and text, turns without a
    number come last, repeated rows are repeated turns.  A NULL role speaks as
    ``unknown``, a NULL text is empty, rows without ``conv_id`` belong to no
    dialogue, and a conversation of system turns only has none.  Markers inside
    a text or a rendered name are broken up, and line breaks in such a name are
    spaces, so that neither can end a turn.
    """
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("name"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"),
    )
    speakers = said.where(F.col("name") != "system").select("conv_id", F.col("name").alias("speaker")).distinct()
    own, system = F.col("name") == F.col("speaker"), F.col("name") == "system"
    role = F.when(system, "system").when(own, "assistant").otherwise("user")
    shown = F.replace(F.regexp_replace("name", r"\R", " "), F.lit("<|"), F.lit("< |"))
    head = F.concat(F.lit("<|im_start|>"), role, F.when(role == "user", F.concat(F.lit(" name="), shown)).otherwise(""), F.lit("\n"))
    rendered = said.join(speakers, "conv_id").select(
        "conv_id", "speaker", "turn", role.alias("role"), "name", F.concat(head, "text", F.lit("<|im_end|>\n")).alias("rendered"), F.length(head).alias("head"),
        F.coalesce(F.floor(F.col("turn") / block_turns), F.lit(2**62)).alias("block"),
    )
    dialogue = ["conv_id", "speaker"]
    in_block = Window.partitionBy(*dialogue, "block").orderBy(F.col("turn").asc_nulls_last(), "name", "rendered").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*dialogue).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("rendered").cast("long")
    blocks = rendered.groupBy(*dialogue, "block").agg(F.sum(size).alias("size")).select(*dialogue, "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    stop = F.col("offset") + F.col("so_far")
    return (
        rendered.withColumn("so_far", F.sum(size).over(in_block))
        .join(blocks, [*dialogue, "block"])
        .select(
            *dialogue, "turn", "role", "name", "rendered", (stop - size).alias("start"), stop.alias("stop"),
            F.when(F.col("role") == "assistant", stop - size + F.col("head")).alias("learn_from"),
        )
    )
