"""Ridge regression with many unknowns, solved on sparse rows.

Finds the intercept h and the coefficients x that minimise

    sum over observations i of (y_i - h - sum_j a_ij x_j)^2  +  penalty * sum_j x_j^2

by conjugate gradients (Hestenes and Stiefel, 1952). The matrix of all pairs of
unknowns is never formed: each step multiplies by the given rows and by their
transpose. The rows are dealt into blocks once and stay there. A step sends each
block the values of its own unknowns and observations, and their sums come back, so
rows that share them should share a block. The intercept is taken out by centring,
which needs only the sum of each column. Each step is checkpointed, so a lost executor
costs at most one, and sends one small aggregate to the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.linear import NoConvergence
from touchline.session import checkpoint_root

BLOCK_ROWS = 100_000


def _packed(rows: pd.DataFrame) -> pd.DataFrame:
    """A block as one row: its observations and unknowns, and where in these lists each coefficient belongs."""
    i, at_i = np.unique(rows["i"], return_inverse=True)
    j, at_j = np.unique(rows["j"], return_inverse=True)
    return pd.DataFrame({"block": rows["block"].iloc[:1], "i": [i], "j": [j], "at_i": [at_i], "at_j": [at_j], "a": [rows["a"].to_numpy()]})


def _times(to: str, by: str):
    """For a block and the values v of all its ``by``: the sum of a * v for each ``to``."""
    def run(block: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        b = block.iloc[0]
        v = values.sort_values(by)["v"].to_numpy()
        return pd.DataFrame({"block": b["block"], to: b[to], "v": np.bincount(b[f"at_{to}"], b["a"] * v[b[f"at_{by}"]], len(b[to]))})
    return run


def _blocks(rows: DataFrame) -> DataFrame:
    """``rows`` in packed blocks of about ``BLOCK_ROWS``: those of a ``near`` together, unless it has more than that."""
    sizes = rows.groupBy("near").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    count = -(-(sizes.agg(F.sum("n")).first()[0] or 1) // BLOCK_ROWS)
    large = sizes.where(F.col("n") > BLOCK_ROWS).select("near", F.ceil(F.col("n") / BLOCK_ROWS).alias("shares"))
    share = F.pmod(F.xxhash64("i"), F.coalesce("shares", F.lit(1)))
    dealt = rows.join(large, "near", "left").select(F.pmod(F.xxhash64("near", share), F.lit(count)).alias("block"), "i", "j", "a")
    packed = dealt.groupBy("block").applyInPandas(
        _packed, "block long, i array<long>, j array<long>, at_i array<int>, at_j array<int>, a array<double>")
    # Held by block, so that they stay in place while values are sent to them.
    return packed.repartition("block").sortWithinPartitions("block").persist(StorageLevel.MEMORY_AND_DISK)


def ridge(rows: DataFrame, targets: DataFrame, penalty: float, tol: float = 1e-9, max_iter: int = 500) -> DataFrame:
    """Coefficients (j, x) for ``rows`` (i long, j long, a, near), one per observation and unknown, and ``targets`` (i, y).

    Every i of ``rows`` is in ``targets``, once. ``near`` is any value that rows with
    common observations and unknowns tend to share; it has no part in the result.
    Stops when the gradient has fallen to ``tol`` of its first size; raises
    :class:`NoConvergence` after ``max_iter`` steps.
    """
    checkpoint_root(rows.sparkSession)
    blocks = _blocks(rows.select("i", "j", F.col("a").cast("double").alias("a"), "near"))
    n, mean = targets.agg(F.count(F.lit(1)), F.avg(F.col("y").cast("double"))).first()

    def times(values: DataFrame, to: str, by: str) -> DataFrame:
        """Sums for each ``to``, with the blocks that hold it, from ``values`` (by, v, blocks)."""
        sent = values.select(F.explode("blocks").alias("block"), by, "v")
        parts = blocks.groupBy("block").cogroup(sent.groupBy("block")).applyInPandas(_times(to, by), f"block long, {to} long, v double")
        return parts.groupBy(to).agg(F.sum("v").alias("v"), F.collect_list("block").alias("blocks"))

    def sums(df: DataFrame, **products) -> dict[str, float]:
        row = df.agg(*[F.sum(e).alias(k) for k, e in products.items()]).first()
        return {k: row[k] or 0.0 for k in products}

    col = F.col
    try:
        held = blocks.select("block", F.explode("i").alias("i")).groupBy("i").agg(F.collect_list("block").alias("blocks"))
        ones = times(held.withColumn("v", F.lit(1.0)), "j", "i").withColumnRenamed("v", "s")
        known = held.join(targets.select("i", (F.col("y") - F.lit(mean)).alias("v")), "i")
        first = ones.join(times(known, "j", "i").select("j", F.col("v").alias("r")), "j")
        # s: column sums, x: solution, r: what is left of the gradient, p: search direction.
        state = first.select("j", "blocks", "s", F.lit(0.0).alias("x"), "r", col("r").alias("p")).checkpoint()
        at = sums(state, rr=col("r") * col("r"), sp=col("s") * col("p"))
        rr, sp, start = at["rr"], at["sp"], at["rr"]
        for _ in range(max_iter):
            if rr <= tol * tol * start:
                return state.select("j", "x")
            fitted = times(state.select("j", "blocks", col("p").alias("v")), "i", "j")
            product = times(fitted, "j", "i").select("j", col("v").alias("q"))
            state = state.join(product, "j").withColumn("q", col("q") - F.lit(sp / n) * col("s") + F.lit(penalty) * col("p")).checkpoint()
            # Sums of the next step follow from this one's, so one aggregate is enough.
            at = sums(state, pq=col("p") * col("q"), rr=col("r") * col("r"), rq=col("r") * col("q"), qq=col("q") * col("q"),
                      sr=col("s") * col("r"), sq=col("s") * col("q"), sp=col("s") * col("p"))
            alpha = at["rr"] / at["pq"]
            rr = max(0.0, at["rr"] - 2 * alpha * at["rq"] + alpha * alpha * at["qq"])
            beta = rr / at["rr"]
            sp = at["sr"] - alpha * at["sq"] + beta * at["sp"]
            left = col("r") - F.lit(alpha) * col("q")
            state = state.select("j", "blocks", "s", (col("x") + F.lit(alpha) * col("p")).alias("x"), left.alias("r"), (left + F.lit(beta) * col("p")).alias("p"))
        raise NoConvergence(f"no convergence in {max_iter} steps")
    finally:
        blocks.unpersist()
