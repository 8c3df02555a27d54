"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.tasks import durable


def _jump(parent: DataFrame) -> DataFrame:
    """Each node's parent replaced by that parent's own parent."""
    above = parent.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
    return (parent.join(above, "parent", "left")
            .select("node", F.coalesce("grandparent", "parent").alias("parent")))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; ``root`` is its component's smallest node.

    Each round hangs every node under its smallest neighbour, follows parents twice, and
    keeps the links between different parents. Stars vanish in one round.
    A chain along which ids rise loses about four nodes a round, so long ones take many rounds.
    Nulls and self-links are ignored; an empty table gives an empty result.
    """
    links = durable(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                    .distinct())
    roots = None
    while roots is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("parent"))
        parent = durable(_jump(_jump(parent)))
        if roots is None:
            roots = parent.withColumnRenamed("parent", "root")
        else:
            step = parent.withColumnRenamed("node", "root")
            roots = roots.join(step, "root", "left").select("node", F.coalesce("parent", "root").alias("root"))
        of_a = parent.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        of_b = parent.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        links = durable(links.join(of_a, "a").join(of_b, "b").where("pa != pb")
                        .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct())
    return roots
