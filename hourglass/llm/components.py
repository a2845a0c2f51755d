"""Connected components of a graph whose links are spread over a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.sources.sinks import materialize


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between `a` and `b` as (node, smallest node that it reaches), without that node."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for x, y in zip(a.tolist(), b.tolist()):
        x, y = top(x), top(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    nodes = [x for x in parent if parent[x] != x]
    return np.array(nodes, np.int64), np.array([top(x) for x in nodes], np.int64)


def _turned(links: DataFrame, smallest: DataFrame) -> DataFrame:
    return links.join(smallest, "a")


def components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node that each node of `links` (a, b) reaches, for every node
    but the smallest of its component.

    In each round every node hangs its larger, then its smaller neighbours on the smallest one
    around it, which halves distances or better. The minima are written as a table before links
    are joined with them, so that adaptive execution can split a node with many links.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "smallest")
        links = materialize(_turned(both, smallest).where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct(), "links")
        smallest = materialize(links.groupBy("a").agg(F.min("b").alias("to")), "smallest")
        moved = _turned(links, smallest).where("b <> to").select(F.col("b").alias("a"), F.col("to").alias("b"))
        links = materialize(moved.unionByName(smallest.select("a", F.col("to").alias("b"))).distinct(), "links")
