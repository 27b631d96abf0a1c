"""A Merkle manifest of a table: one digest that stands for all rows, and short proofs for single ones.

The nodes are content-addressed.  A record leads from a digest to the digests
up to ``SPAN`` levels below it, from which the levels between follow.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.session import fresh_dir

#: Levels that one record spans: it has at most ``2 ** SPAN`` children.
SPAN = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<left:string,right:string>>"


@dataclass(frozen=True)
class Manifest:
    """Digest of a whole table, and the folder with its leaves and records."""

    root: str | None
    folder: str
    tree_rounds: int
    top_rounds: int


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, in lowercase hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: str | Column) -> Column:
    """Digest of a row: each value behind its length in bytes and a colon, or ``-`` for NULL."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: str | Column, path: str | Column) -> Column:
    """Root that follows from a leaf and the siblings on its path."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, step: digest(step["left"], node, step["right"]))


def _levels(children: Column, height: Column) -> Column:
    """The children and the ``height`` levels above them; every two neighbours have a parent, and so has a last single one."""

    def parents(nodes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2)), lambda i: digest(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(""))))

    rounds = F.slice(F.sequence(F.lit(1), F.lit(SPAN)), F.lit(1), height)
    return F.aggregate(rounds, F.array(children), lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))


def _siblings(levels: Column, place: Column) -> Column:
    """What stands to the left and right of the nodes from child number ``place`` up to the top level, which is left out."""

    def step(level: Column) -> Column:
        nodes, i = F.get(levels, level), F.call_function("shiftright", place, level)
        beside = F.coalesce(F.get(nodes, i.bitwiseXOR(F.lit(1))), F.lit(""))
        return F.struct(F.when(i % 2 == 1, beside).otherwise("").alias("left"), F.when(i % 2 == 0, beside).otherwise("").alias("right"))

    return F.transform(F.slice(F.sequence(F.lit(0), F.lit(SPAN - 1)), F.lit(1), F.size(levels) - 1), step)


def _ranked(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Nodes with their ``rank`` in their tree, from 0, and the tree's ``size``.

    The rows are written in order.  Counts of each tree in each part of that
    table say how many stand before it, so no tree has to fit into one task.
    """
    spark = nodes.sparkSession
    spread = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    spread.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
    ordered = spark.read.parquet(f"{folder}/ordered").withColumn("part", F.shiftright("row", 33))
    counts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    counts.select("tree", "part", (F.col("first") - before).alias("shift"), F.sum("n").over(tree).alias("size")).write.parquet(f"{folder}/shifts")
    shifts = spark.read.parquet(f"{folder}/shifts")
    return ordered.join(shifts, ["tree", "part"]).withColumn("rank", F.col("row") - F.col("shift")).drop("row", "part", "shift")


def _grow(nodes: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Write the records above ranked nodes, round by round; returns the root of each tree and the number of rounds."""
    spark = nodes.sparkSession
    roots = nodes.where("size = 1").select("tree", "digest")
    most, rounds = nodes.agg(F.max("size")).first()[0] or 0, 0
    while most > 1 or not rounds:
        in_order = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda c: c["digest"])
        blocks = nodes.where("size > 1").groupBy("tree", F.shiftright("rank", SPAN).alias("rank"), "size").agg(in_order.alias("children"))
        height = F.when(F.col("size") > 1 << SPAN, SPAN).otherwise(F.length(F.bin(F.col("size") - 1)))
        top = F.get(F.element_at(_levels(F.col("children"), height), -1), F.lit(0))
        size = F.shiftright(F.col("size") + ((1 << SPAN) - 1), SPAN)
        blocks.select("tree", "rank", size.alias("size"), top.alias("digest"), "children", height.alias("height")).write.parquet(f"{folder}/{rounds}")
        nodes = spark.read.parquet(f"{folder}/{rounds}").select("tree", "rank", "size", "digest")
        roots = roots.unionByName(nodes.where("size = 1").select("tree", "digest"))
        most, rounds = -(-most // (1 << SPAN)), rounds + 1
    return roots, rounds


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, by: str = "lang", keep: tuple[str, ...] = ()) -> Manifest:
    """Write the manifest of ``docs``: a tree for each value of ``by``, and one over their roots.

    A leaf is the digest of a row's ``fields``.  The leaves of a tree ascend by
    ``doc_id`` (NULL first, equal ids by digest), the trees by ``by`` (NULL
    first, then by bytes).  Rows that repeat are leaves of their own.
    The columns of ``keep`` stay beside the leaves.  An empty table has no root.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit(""))
    kept = F.struct(*keep) if keep else F.lit(None).cast("string")
    docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), row_digest(*fields).alias("digest"), kept.alias("kept")).write.parquet(f"{folder}/rows")
    leaves = _ranked(spark.read.parquet(f"{folder}/rows"), ["doc_id", "digest"], f"{folder}/leaves")
    leaves.write.parquet(f"{folder}/ranked")
    subroots, tree_rounds = _grow(spark.read.parquet(f"{folder}/ranked"), f"{folder}/trees")
    tops = _ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"], f"{folder}/tops")
    roots, top_rounds = _grow(tops, f"{folder}/top")
    tops.select("rank", F.col("name").alias("tree")).write.parquet(f"{folder}/names")
    root = roots.first()
    return Manifest(root and root.digest, folder, tree_rounds, top_rounds)


def _records(spark: SparkSession, path: str) -> DataFrame:
    """Digest-to-children records of one height; equal nodes share one."""
    return spark.read.parquet(path).groupBy("digest").agg(F.first("children").alias("children"), F.first("height").alias("height"))


def _opened(use: Callable[[Column], Column]) -> Column:
    """``use`` of the levels of a record, which are worked out once."""
    return F.get(F.transform(F.array(_levels(F.col("children"), F.col("height"))), use), F.lit(0))


def _descend(found: DataFrame, folder: str, rounds: int, last: int) -> DataFrame:
    """Open the nodes ``found``, from the highest records down to round ``last``.

    At each step ``rank`` gets one more digit of base ``2 ** SPAN``, and
    ``path`` the children that were not selected.  A node without a record at
    one height waits for a lower one.
    """
    moving = ("digest", "rank", "path")
    for height in range(rounds - 1, last - 1, -1):
        met = found.join(_records(found.sparkSession, f"{folder}/{height}"), "digest", "left")
        place = lambda i: (F.shiftleft("rank", SPAN) + i).alias("rank")
        child = lambda levels: lambda c, i: F.struct(c.alias("digest"), place(i), F.concat("path", F.array(_siblings(levels, i))).alias("path"))
        below = _opened(lambda levels: F.transform(F.get(levels, F.lit(0)), child(levels)))
        stays = F.array(F.struct(*moving))
        found = met.select(*[c for c in found.columns if c not in moving], F.inline(F.when(F.col("children").isNull(), stays).otherwise(below)))
    return found


def prove(manifest: Manifest, wanted: DataFrame) -> DataFrame:
    """Proofs that leaves belong to the manifest: the siblings on the way from each one up to the root.

    Requests for the leaves whose ``doc_id`` is in ``wanted`` (NULL finds the
    leaves without one) descend from the root by the digits of their rank.
    Those with the same digits go together, until the last record parts them.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of its tree), ``root``, ``path``
    (from the leaf up; each step has what stands ``left`` and ``right``, empty
    if nothing does) and ``kept`` (what the manifest keeps beside the leaf).
    """
    spark, folder = wanted.sparkSession, manifest.folder
    start = spark.range(1).select(F.lit(manifest.root).cast("string").alias("digest"), F.lit(0).cast("long").alias("rank"), F.array().cast(f"array<{_STEPS}>").alias("path"))
    tops = _descend(start, f"{folder}/top", manifest.top_rounds, 0).join(spark.read.parquet(f"{folder}/names"), "rank")
    blocks = _descend(tops.select("tree", F.col("digest").alias("subroot"), "digest", F.lit(0).cast("long").alias("rank"), "path"), f"{folder}/trees", manifest.tree_rounds, 1)

    leaves = spark.read.parquet(f"{folder}/ranked")
    ids = wanted.select(F.col("doc_id").cast("long").alias("id")).distinct()
    place = F.col("rank").bitwiseAND((1 << SPAN) - 1).cast("int")
    requests = leaves.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").groupBy("tree", F.shiftright("rank", SPAN).alias("rank")).agg(
        F.collect_list(F.struct(place.alias("place"), "doc_id", F.col("digest").alias("leaf"), "kept")).alias("requests")
    )
    met = blocks.join(requests, ["tree", "rank"]).join(_records(spark, f"{folder}/trees/0"), "digest", "left")

    def proof(request: Column, siblings: Column) -> Column:
        path = F.flatten(F.reverse(F.concat("path", F.array(siblings))))
        return F.struct(request["doc_id"].alias("doc_id"), request["leaf"].alias("leaf"), F.col("subroot"), F.lit(manifest.root).cast("string").alias("root"), path.alias("path"), request["kept"].alias("kept"))

    alone = F.transform("requests", lambda r: proof(r, F.array().cast(_STEPS)))
    among = _opened(lambda levels: F.transform("requests", lambda r: proof(r, _siblings(levels, r["place"]))))
    return met.select(F.inline(F.when(F.col("children").isNull(), alone).otherwise(among)))
