"""Hard negatives: vectors that score nearly as high with an anchor as its positives, under another label.

Scores are integer inner products of vectors whose components are scaled and
rounded down. The best ones are found with Fagin's threshold algorithm (Fagin,
Lotem and Naor, 2001). A block of vectors keeps one list per dimension, sorted by
that component. An anchor reads all lists from the end that its own sign favours,
scores each vector it meets there in full, and knows from the last values read a
*threshold* that no vector still unread exceeds. It stops once the threshold is
strictly below the k-th best score found, so ties are never lost.

Anchors and vectors are dealt into blocks of bounded size, and every block of
anchors meets every block of vectors in a task of its own; the best of all blocks
are then ranked together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.rows import stored

SCALE = 256
#: Larger components could make scores that no long holds.
MAX_COMPONENT = 1 << 18
BLOCK_ROWS = 8192
_FIRST_DEPTH = 64
_ANY = (-(1 << 62), 1 << 62)


class SortedLists:
    """Vectors (rows of ``x``, integers) with the order of the rows by each component, from both ends."""

    def __init__(self, x: np.ndarray):
        self.x, self.as_floats, self.largest = x, x.astype(np.float64), np.abs(x).max(initial=0)
        upwards = np.argsort(x.T, axis=1, kind="stable").astype(np.int32)
        self.lists = np.stack([upwards[:, ::-1], upwards])

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window (low, high): rows among ``allowed`` scoring inside it, and their scores.

        The ``k`` highest are among them, and every row that ties with the k-th.
        """
        rows, dims = self.x.shape
        # Floats multiply faster and are exact up to 53 bits.
        x = self.as_floats if int(self.largest) * int(np.abs(anchor).sum()) < 1 << 53 else self.x
        scores, met = np.zeros(rows, dtype=np.int64), np.zeros(rows, dtype=bool)
        dim, side = np.arange(dims), (anchor < 0).astype(int)
        at, depth = 0, min(_FIRST_DEPTH, rows)
        while True:
            read = self.lists[side, dim, at:depth]
            new = np.zeros(rows, dtype=bool)
            new[read] = True
            places = np.flatnonzero(new & ~met)
            met[places] = True
            # Past a quarter of the rows, scoring all of them is faster than picking some.
            scores[places] = (x @ anchor)[places] if 4 * len(places) > rows else x[places] @ anchor
            # A vector not met yet has at best the last value read in every list.
            threshold = int(self.x[read[:, -1], dim] @ anchor)
            last = met.all()
            if last or all(threshold < high for _, high in windows):
                found = [np.flatnonzero(met & allowed & (scores >= low) & (scores <= high)) for low, high in windows]
                if last or all(threshold < low or (len(hits) >= k and threshold < np.partition(scores[hits], -k)[-k])
                               for (low, _), hits in zip(windows, found)):
                    return [(hits, scores[hits]) for hits in found]
            at, depth = depth, min(4 * depth, rows)


def usable_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, x) of the rows that can be scored, ``x`` being the components times ``scale``, rounded down.

    Left out are rows whose id, label, vector or any component is null, and
    vectors with components that are not finite or reach ``MAX_COMPONENT``.
    """
    x = F.col("embedding")
    fits = F.forall(x, lambda c: F.coalesce(F.abs(c) < MAX_COMPONENT, F.lit(False)))
    scaled = F.transform(x, lambda c: F.floor(c.cast("double") * scale))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits).select("vec_id", "label", scaled.alias("x"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _best_rows(queries: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Per query (vec_id, label, x, lows, highs) and window: the ``k`` best rows of the same or of other labels.

    Returns (anchor_id, nth, row_id, score, place), ``nth`` being the window's position.
    """
    blocks, parts = (-(-max(df.count(), 1) // BLOCK_ROWS) for df in (rows, queries))
    deal = lambda df, n: F.pmod(F.xxhash64("vec_id", "x"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("part", deal(queries, parts)).select("*", every(blocks).alias("block"))
    right = rows.withColumn("block", deal(rows, blocks)).select("*", every(parts).alias("part"))

    def search(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(candidates):
            width = max(anchors["x"].map(len).max(), candidates["x"].map(len).max())
            lists, ids, labels = SortedLists(_matrix(candidates["x"], width)), candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
            for anchor_id, label, x, lows, highs in zip(anchors["vec_id"], anchors["label"], _matrix(anchors["x"], width), anchors["lows"], anchors["highs"]):
                allowed = (labels == label) & (ids != anchor_id) if same_label else labels != label
                for nth, (hits, scores) in enumerate(lists.best(x, allowed, list(zip(lows.tolist(), highs.tolist())), k)):
                    first = np.lexsort((ids[hits], -scores))[:k]
                    out += [(anchor_id, nth, i, s) for i, s in zip(ids[hits][first].tolist(), scores[first].tolist())]
        return pd.DataFrame(out, columns=["anchor_id", "nth", "row_id", "score"])

    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInPandas(
        search, "anchor_id long, nth int, row_id long, score long")
    order = Window.partitionBy("anchor_id", "nth").orderBy(F.desc("score"), "row_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
    scale: int = SCALE,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` within a range of the positive's score.

    ``vectors`` has vec_id, embedding and an integer label; ``anchors`` is a
    condition on vec_id. Positives share the anchor's label, negatives don't and
    score between ``low_percent`` and ``high_percent`` of the positive. Ties go to
    the smaller id. Shorter vectors count as filled with zeros. Rows
    that :func:`usable_vectors` leaves out take no part. Ids are expected to be
    unique: of an anchor's repeated rows one is used, and none is its own positive.
    """
    rows = stored(usable_vectors(vectors, scale), "negative-rows")
    asked = rows.where(anchors).dropDuplicates(["vec_id"])
    everything = asked.withColumns({"lows": F.array(F.lit(_ANY[0])), "highs": F.array(F.lit(_ANY[1]))})
    best = stored(_best_rows(stored(everything, "negative-anchors"), rows, True, positives).select(
        "anchor_id", (F.col("place") - 1).alias("nth"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"),
    ), "negative-positives")

    # Whole scores s with low% * p <= 100 s <= high% * p.
    share = lambda percent: F.col("positive_score").cast("decimal(20,0)") * percent / 100
    low, high = F.ceil(share(low_percent)).cast("long"), F.floor(share(high_percent)).cast("long")
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("nth", low.alias("low"), high.alias("high")))).alias("windows"))
    ranges = everything.drop("lows", "highs").join(windows, "vec_id").select(
        "vec_id", "label", "x", F.col("windows.low").alias("lows"), F.col("windows.high").alias("highs"))
    found = _best_rows(stored(ranges, "negative-windows"), rows, False, negatives)
    return found.join(best, ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("row_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
