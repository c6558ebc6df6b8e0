"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, small: bool) -> DataFrame:
    """Point each node's neighbours at the lowest node it sees.

    Large stars move the higher neighbours, small stars the node itself and
    its lower neighbours. Neither changes the components.
    """
    if small:
        seen = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    else:
        seen = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = seen.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    moved = seen.join(lowest, "u")
    moved = moved.where("v != low" if small else "v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    if small:
        moved = moved.unionByName(lowest.where("u != low").select("u", F.col("low").alias("v")))
    return moved.where("u != v").distinct()


def _state(links: DataFrame) -> tuple:
    """Count and hash sum: equal for equal sets of links."""
    mark: Column = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mark)).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component): the smallest node reachable over links, itself included.

    Every node of a link appears once; nodes are compared as their type orders
    them. Links with a null end or to oneself are ignored. Large and small
    stars alternate until no link changes, so a chain of n nodes takes about
    log(n) rounds. Each round is checkpointed to the session's checkpoint folder.
    """
    links = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while (now := _state(links)) != before:
        before = now
        links = _stars(_stars(links, small=False), small=True).checkpoint()
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
