"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.llm.common import settle


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    met = both.where("b > a").join(least, "a")
    return met.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    met = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return met.where("a > b").union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node of `links`, whose columns are a and b.

    component is the smallest node reachable. Links may repeat, run either way
    or join a node to itself; nodes that only link to themselves are absent.
    Large-star and small-star steps alternate until no link changes. Groups are
    only ever reduced to their minimum, so a hub with very many links stays
    spread over tasks. Links with a null end are dropped.
    """
    downward = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = settle(downward.distinct(), "links")
    state = None
    for _ in range(max_rounds):
        now = settle(_small_star(_large_star(now)), "links")
        was, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == was:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    roots = now.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
