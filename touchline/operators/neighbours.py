"""The nearest neighbours of every point, within groups.

Points are sorted into cells around pivots, each point with its nearest pivot. How
near the k-th neighbour must be follows from the point's own cell, or, if that has
too few points, from a pivot: its k nearest points lie within their distance to it
plus the pivot's own distance. A point then visits only the cells that reach into
that circle, by the triangle inequality and by the plane halfway between two pivots
(Lu, Shen, Chen and Ooi, "Efficient processing of k nearest neighbor joins using
MapReduce", 2012), and brings back only what lies in it. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import checkpoint_root

#: Pivots are picked so that a cell has about so many points, and up to a largest number for each group.
CELL_POINTS = 500
MAX_PIVOTS = 512
_PAIRS = 1 << 20  # distances held at a time


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All distances between the rows of ``a`` and ``b``, from differences, so that equal rows are at 0."""
    return np.sqrt(sum((a[:, i, None] - b[None, :, i]) ** 2 for i in range(a.shape[1])))


def _blocks(asking: pd.DataFrame, inside: np.ndarray) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """A few rows of ``asking`` at a time, with their distances to the points ``inside``."""
    step = max(1, _PAIRS // len(inside))
    for at in range(0, len(asking), step):
        part = asking.iloc[at : at + step]
        yield part, _distances(np.stack(part["x"]), inside)


def _cells_in_reach(
    x: np.ndarray, own: np.ndarray, within: np.ndarray, pivots: np.ndarray, inner: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How near the neighbours of each point ``x`` of the cells ``own`` must be, and (row, cell) of all cells that may hold them.

    They are known to lie ``within`` some distance; ``inner`` is that of each pivot's
    own neighbours, and ``edges`` that of the farthest point of its cell.
    """
    away = _distances(x, pivots)
    within = np.minimum((away + inner).min(axis=1), within) * (1 + 1e-9)
    # How far the plane between the own pivot and each other one is, a little less for rounding.
    between = np.maximum(_distances(pivots, pivots)[own], 1e-300)
    plane = (away**2 * (1 - 1e-12) - away[np.arange(len(own)), own][:, None] ** 2) / (2 * between)
    row, cell = np.nonzero((np.maximum(away - edges, plane) <= within[:, None]) & np.isfinite(edges))
    return within, row, cell


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """For ``points`` (id long, grp string, x array<double>): (id, place, neighbour, distance), ``place`` from 1 to ``k``.

    Neighbours are other points of the same group, nearest first, ties by smaller
    id. Ids are unique; groups of k or fewer points give fewer places.
    """
    checkpoint_root(points.sparkSession)
    points = points.checkpoint()
    share = F.least(F.lit(MAX_PIVOTS), F.ceil(F.col("n") / CELL_POINTS))
    picked = points.withColumn("nth", F.row_number().over(Window.partitionBy("grp").orderBy(F.xxhash64("id"), "id"))).where(F.col("nth") <= MAX_PIVOTS)
    sizes = points.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
    pivots: dict[str, np.ndarray] = {
        row.grp: np.array(row.xs) for row in picked.join(sizes, "grp").where(F.col("nth") <= share).groupBy("grp").agg(F.collect_list("x").alias("xs")).collect()}

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for grp, part in batch.groupby("grp"):
                away = _distances(np.stack(part["x"]), pivots[grp])
                yield part.assign(cell=away.argmin(axis=1), away=away.min(axis=1))

    cells = points.mapInPandas(assign, "id long, grp string, x array<double>, cell int, away double").checkpoint()
    # The point itself is among the k + 1 nearest of a pivot.
    rank = F.row_number().over(Window.partitionBy("grp", "cell").orderBy("away"))
    kth = cells.withColumn("rank", rank).where(F.col("rank") <= k + 1).groupBy("grp", "cell").agg(
        F.when(F.max("rank") == k + 1, F.max("away")).alias("kth"))
    edge = cells.groupBy("grp", "cell").agg(F.max("away").alias("edge"))
    reach: dict[str, tuple[np.ndarray, np.ndarray]] = {g: (np.full(len(p), np.inf), np.full(len(p), -np.inf)) for g, p in pivots.items()}
    for row in edge.join(kth, ["grp", "cell"]).collect():  # at most MAX_PIVOTS rows a group
        reach[row.grp][0][row.cell] = np.inf if row.kth is None else row.kth
        reach[row.grp][1][row.cell] = row.edge

    def circle(inside: pd.DataFrame) -> pd.DataFrame:
        if len(inside) <= k:
            return inside.assign(within=np.inf)
        # The point itself, at 0, is among the k + 1 nearest.
        return inside.assign(within=np.concatenate([np.partition(apart, k, axis=1)[:, k] for _, apart in _blocks(inside, np.stack(inside["x"]))]))

    circles = cells.select("id", "grp", "x", "cell").groupBy("grp", "cell").applyInPandas(
        circle, "id long, grp string, x array<double>, cell int, within double")

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for grp, part in batch.groupby("grp"):
                within, row, cell = _cells_in_reach(np.stack(part["x"]), part["cell"].to_numpy(), part["within"].to_numpy(), pivots[grp], *reach[grp])
                yield part.assign(within=within).iloc[row][["id", "grp", "x", "within"]].assign(cell=cell)

    visits = circles.mapInPandas(visit, "id long, grp string, x array<double>, within double, cell int")

    def search(asking: pd.DataFrame, inside: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"id": [], "neighbour": [], "distance": []})]
        inside = inside.sort_values("id")
        ids = inside["id"].to_numpy()
        for part, apart in _blocks(asking, np.stack(inside["x"])):
            own = part["id"].to_numpy()
            apart[own[:, None] == ids[None]] = np.inf
            near = np.argsort(apart, axis=1, kind="stable")[:, :k]
            distance = np.take_along_axis(apart, near, axis=1)
            row, at = np.nonzero((distance <= part["within"].to_numpy()[:, None]) & np.isfinite(distance))
            out.append(pd.DataFrame({"id": own[row], "neighbour": ids[near[row, at]], "distance": distance[row, at]}))
        return pd.concat(out[1:] or out)

    found = visits.groupBy("grp", "cell").cogroup(cells.select("id", "grp", "x", "cell").groupBy("grp", "cell")).applyInPandas(
        search, "id long, neighbour long, distance double")
    order = Window.partitionBy("id").orderBy("distance", "neighbour")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("id", "place", "neighbour", "distance")
