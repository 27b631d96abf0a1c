"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.session import checkpoint_root


def connected_components(links: DataFrame, salts: int = 8) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two long columns ``a`` and ``b``; NULL ends and self links
    are ignored, repeated links are harmless.  Returns ``node`` and ``root``,
    one row per node that has a link; an empty table gives an empty result.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then every node and its smaller
    neighbours move to the smallest of them.  The links shrink to stars round
    each root in a number of steps that grows with the logarithm of the
    longest path.  A node's smallest neighbour is a combinable aggregate, and
    joins back to the links go by node and salt, so a node with very many
    links is spread over ``salts`` tasks.  Each round is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    links = (
        links.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while (now := _digest(links)) != seen:
        seen = now
        both = links.union(links.select(b.alias("a"), a.alias("b")))
        large = _with_smallest(both, salts).where((b > a) & (b != F.col("m"))).select(b.alias("a"), F.col("m").alias("b")).distinct()
        joined = _with_smallest(large, salts)
        small = joined.where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        links = small.union(joined.select(a, F.col("m").alias("b"))).distinct().checkpoint()
    return links.select(a.alias("node"), b.alias("root")).union(links.select(b, b).distinct())


def _with_smallest(links: DataFrame, salts: int) -> DataFrame:
    """Each link with ``m``, the smallest of its node ``a`` and that node's neighbours."""
    smallest = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return links.withColumn("salt", F.pmod(F.hash("b"), F.lit(salts))).join(smallest, ["a", "salt"]).drop("salt")


def _digest(links: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a round changed anything."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
