"""Connected components of links between long ids.

Alternates two steps over the link table until it stops changing: every node
hands its larger neighbours, then its smaller ones, to the smallest node it
knows. A chain of n nodes settles in about log(n) rounds, and a component
ends as a star around its smallest id. Groups are never gathered: each step
is a minimum per node joined back to the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travel_cover.session import cut_lineage, drop_intermediate, write_intermediate


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(links: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours `keep` selects, and the node itself, to the
    smallest node of the neighbourhood."""
    lows = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    if keep == "larger":
        moved = links.filter("b > a").join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = links.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lows.select("a", F.col("low").alias("b"))
        )
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), component being
    the smallest id reachable. Nulls and links of a node to itself are
    ignored; no links give an empty table."""
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a != b")
    current, folder = write_intermediate(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        larger = _to_smallest(_both_ways(current), "larger")
        downwards = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        following, next_folder = write_intermediate(_to_smallest(downwards, "smaller"))
        state = following.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        drop_intermediate(folder)
        current, folder = following, next_folder
        if state == seen:
            break
        seen = state
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = cut_lineage(stars.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
    drop_intermediate(folder)
    return result
