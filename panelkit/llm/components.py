"""Connected components of a graph given as a table of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.tables import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or all other smaller) neighbours to the least node around it.

    The least neighbour is an aggregate and comes back by a join, so no node's neighbours meet in one task.
    """
    if large:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = links.join(least, "a")
    if large:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.where("least < a").select("a", F.col("least").alias("b"))
    return moved.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(own).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node leads to one other at most, which leads nowhere itself."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n")).where("up > 1 OR (up = 1 AND n > 1)").count() == 0


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node: the least node of its component.

    ``links`` has two columns of node ids. Each round halves long chains; the table of every round is stored,
    so a lost executor repeats one round at most.
    """
    a, b = links.columns
    now = stored(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "components")
    while not _settled(now):
        now = stored(_star(_star(now, large=True), large=False), "components")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b")).distinct()


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups``, (node, root) of every node, after ``links``, (a, b) between nodes, have joined some of them.

    Only links between groups are followed, so links found earlier cost nothing again.
    """
    one, other = (groups.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root")) for side in "ab")
    between = links.join(one, "a").join(other, "b").select("a_root", "b_root")
    moved = components(between).select(F.col("node").alias("root"), F.col("root").alias("least"))
    return groups.join(moved, "root", "left").select("node", F.coalesce("least", "root").alias("root"))
