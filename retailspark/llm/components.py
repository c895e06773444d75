"""Connected components of a graph whose links never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that ``links`` (``a``, ``b``) join to a
    smaller one; all other nodes are roots.

    Every node with a smaller neighbour hooks onto the smallest, chains of hooks
    are shortened by jumping, and the links are drawn again between the roots
    until none is left.
    """
    found = None
    links = _between(links, "a", "b")
    while not links.isEmpty():
        hooked = _shortened(links.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root"))
        if found is None:
            found = hooked
        else:
            moved = found.join(hooked.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left")
            found = stored(moved.select("node", F.coalesce("next", "root").alias("root")).unionByName(hooked))
        by_a = hooked.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        by_b = hooked.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        links = _between(links.join(by_a, "a", "left").join(by_b, "b", "left").select(
            F.coalesce("root_a", "a").alias("x"), F.coalesce("root_b", "b").alias("y")), "x", "y")
    return found if found is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _between(links: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links from the larger to the smaller node, without loops."""
    return stored(links.filter(F.col(a) != F.col(b))
                       .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())


def _shortened(hooks: DataFrame) -> DataFrame:
    """Follow chains of hooks to their ends; each round doubles the jump."""
    hooks = stored(hooks)
    while True:
        onward = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = stored(hooks.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"),
                                                                       F.col("next").isNotNull().alias("moved")))
        hooks = jumped.select("node", "root")
        if jumped.filter("moved").isEmpty():
            return hooks
