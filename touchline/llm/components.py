"""Connected components of a graph given as pairs of node ids.

Each partition first reduces its own pairs to a forest of stars, which removes
nearly all pairs of a dense group before anything is shuffled. The stars are
then merged by alternating large-star and small-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014) until nothing changes.
Every step is a grouped minimum and a join; nothing is gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.rows import stored
from touchline.session import checkpoint_root


def _local_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs (node, smallest node reachable within this partition)."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        top = x
        while root.setdefault(top, top) != top:
            top = root[top]
        while root[x] != top:
            root[x], x = top, root[x]
        return top

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    stars = [(x, find(x)) for x in list(root)]
    yield pd.DataFrame([s for s in stars if s[0] != s[1]], columns=["a", "b"], dtype="int64")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "component-least")
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them; edges have a > b."""
    least = stored(edges.groupBy("a").agg(F.min("b").alias("least")), "component-least")
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def component_labels(pairs: DataFrame) -> DataFrame:
    """For pairs of longs (a, b): one row (node, component) per node, component being its smallest node.

    Pairs of a node with itself and repeated pairs are allowed; nodes that only
    occur in such self-pairs are left out, like nodes without any pair.
    """
    checkpoint_root(pairs.sparkSession)
    edges = pairs.select("a", "b").mapInPandas(_local_stars, "a long, b long").checkpoint()
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        edges = _small_star(_large_star(edges)).checkpoint()
