"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import save


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest of them and the node.

    With ``larger_only`` every node passes on its larger neighbours, else
    itself and its smaller ones.  Minima are combined where rows are read, so a
    node with very many links costs no single task.
    """
    if larger_only:
        links = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = save(links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "smallest")
    joined = links.join(smallest, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        smallest.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has links: node, component (the smallest node reachable).

    ``links`` has the columns a and b, in either order, repeated or not; nulls
    and links of a node with itself are ignored.  Links are moved towards the
    smallest nodes by turns until each component is a star.
    """
    stars = save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "links")
    while stars.join(stars.select(F.col("a").alias("b")).distinct(), "b", "left_semi").head(1) \
            or stars.groupBy("a").count().where("count > 1").head(1):
        stars = save(_to_smallest(stars, larger_only=True).where("a <> b").distinct(), "links")
        stars = save(_to_smallest(stars, larger_only=False).where("a <> b").distinct(), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
