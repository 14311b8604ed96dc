"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hirescope.llm.storage import written


def _pointed(near: DataFrame, least: Column, keep: Column) -> DataFrame:
    """Link the kept neighbours of every node to the smallest node around it."""
    smallest = near.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", least)
    linked = near.where(keep).join(smallest, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return linked.unionByName(smallest.select("node", F.col("least").alias("other"))).where("node <> other").distinct()


def _contracted(links: DataFrame, per_task: int = 100_000) -> DataFrame:
    """Replace the links that one task reads by stars around the smallest node of each part they connect.

    Tasks read about ``per_task`` links, however many there are, so this only
    shortens the paths; it needn't find whole components.
    """

    def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        root: dict[int, int] = {}

        def find(node: int) -> int:
            while (up := root.setdefault(node, node)) != node:
                root[node] = root[up]
                node = root[node]
            return node

        def stars() -> pd.DataFrame:
            return pd.DataFrame([(n, r) for n in root if (r := find(n)) != n], columns=["node", "other"], dtype="int64")

        for batch in batches:
            for a, b in zip(batch["node"].tolist(), batch["other"].tolist(), strict=True):
                a, b = find(a), find(b)
                root[max(a, b)] = min(a, b)
            if len(root) > 1_000_000:
                yield stars()
                root.clear()
        yield stars()

    return links.coalesce(links.count() // per_task + 1).mapInPandas(contract, "node long, other long")


def _state(links: DataFrame) -> Row:
    """Equal for equal links."""
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and the smallest node it is connected with, ``component``, for every node with an edge.

    Two steps take turns until nothing changes: each node links its larger
    neighbours to the smallest node around it, then its smaller ones. Edges
    never become more, and a graph of n nodes settles in about log(n) rounds;
    contracting the links of each task first saves some of them.
    """
    links = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
             .where("node <> other").distinct())
    links = written(_contracted(written(links, "links")), "links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _pointed(both, F.least("node", "least"), F.col("other") > F.col("node"))
        links = written(_pointed(larger, F.col("least"), F.lit(True)), "links")
        now = _state(links)
        if now == state:
            return links.withColumnRenamed("other", "component").unionByName(
                links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        state = now
