"""Connected components of link tables, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wordcast.storage import materialize


def _around_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _below_smallest(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    below = links.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return below.union(smallest)


def components(links: DataFrame) -> DataFrame:
    """Component of every node of an undirected link table.

    ``links`` has two long columns; their names do not matter. Null ends,
    repeated links and links of a node to itself are ignored. Returns
    ``node, component``: one row for each node with at least one link, where
    ``component`` is the smallest node reachable from it. Each round halves
    the distances at least, is pre-aggregated before its shuffles, and is
    written to the shared folder, so a lost executor repeats one round only.
    """
    first, second = (F.col(name) for name in links.columns[:2])
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    links = materialize(links.where("a > b").distinct(), "links")
    print_of = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(now) == print_of:
            break
        print_of = tuple(now)
        if not now[0]:
            break
        links = materialize(_below_smallest(_around_smallest(links).distinct()).distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
