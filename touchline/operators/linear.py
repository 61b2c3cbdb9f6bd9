"""Solving sparse linear systems whose unknowns are rows of a DataFrame.

Ratings such as Colley's or a ranking by stationary distribution are the
solution of ``A x = b`` with one unknown per club. ``A`` is given as a
diagonal (``id, d``) plus sparse entries (``i, j, a``), ``b`` as (``id, b``).
The solver is BiCGSTAB (van der Vorst, 1992) with the diagonal as a Jacobi
preconditioner; it handles non-symmetric systems. Every vector lives in one
DataFrame keyed by ``id``; a matrix-vector product is a join of the entries
with the vector on ``j`` and a sum by ``i``. Only the scalar inner products
of each iteration reach the driver. The iteration state is checkpointed to
the shared checkpoint folder once per iteration (intermediate states of an
iteration are persisted), so lineage stays short and a lost executor costs at
most one iteration.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import checkpoint_root


ROWS_PER_PARTITION = 100_000


class NoConvergence(RuntimeError):
    pass


def _partitions_for(spark, rows: int) -> int:
    """Partitions for ``rows`` vector or matrix rows: about 100k each, at most the default parallelism."""
    return max(1, min(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PARTITION)))


def _apply(entries: DataFrame, state: DataFrame, vec: str, out: str) -> DataFrame:
    """state + column ``out`` = A @ state[vec] (diagonal from state column ``d``)."""
    products = (
        entries.join(state.select(F.col("id").alias("j"), F.col(vec).alias("_v")), "j")
        .groupBy("i")
        .agg(F.sum(F.col("a") * F.col("_v")).alias("_off"))
        .withColumnRenamed("i", "id")
    )
    joined = state.join(products, "id", "left")
    return joined.withColumn(out, F.col("d") * F.col(vec) + F.coalesce(F.col("_off"), F.lit(0.0))).drop("_off")


def _sums(df: DataFrame, **exprs) -> dict[str, float]:
    row = df.agg(*[F.sum(e).alias(k) for k, e in exprs.items()]).first()
    return {k: float(row[k] or 0.0) for k in exprs}


def solve(
    diagonal: DataFrame, entries: DataFrame, rhs: DataFrame, tol: float = 1e-12, max_iter: int = 1000
) -> DataFrame:
    """Solve ``(diag(d) + entries) x = b``; returns (id, x).

    ``diagonal`` must list every unknown (ids absent from ``rhs`` get b = 0).
    Raises :class:`NoConvergence` if the relative residual does not fall below
    ``tol`` within ``max_iter`` iterations.
    """
    spark = diagonal.sparkSession
    checkpoint_root(spark)
    col = F.col
    a = entries.select("i", "j", col("a").cast("double").alias("a"))
    # Vectors and entries are small next to the data they come from: keep
    # their partition count proportional to their size, not to the session's
    # shuffle partitions, so each iteration runs few, well-filled tasks.
    a = a.repartition(_partitions_for(spark, a.count())).persist(StorageLevel.MEMORY_AND_DISK)
    state = (
        diagonal.select("id", col("d").cast("double").alias("d"))
        .join(rhs.select("id", col("b").cast("double").alias("b")), "id", "left")
        .select(
            "id",
            "d",
            F.coalesce(col("b"), F.lit(0.0)).alias("b"),
            F.lit(0.0).alias("x"),
            F.coalesce(col("b"), F.lit(0.0)).alias("r"),
            F.coalesce(col("b"), F.lit(0.0)).alias("rh"),
            F.lit(0.0).alias("p"),
            F.lit(0.0).alias("v"),
        )
    )
    width = _partitions_for(spark, state.count())
    state = state.repartition(width).checkpoint(eager=True)
    norms = _sums(state, bb=col("b") * col("b"))
    b_norm = math.sqrt(norms["bb"])
    if b_norm == 0.0:
        a.unpersist()
        return state.select("id", F.lit(0.0).alias("x"))
    rho = alpha = omega = 1.0
    rho_new = norms["bb"]  # (rh, r) with r = rh = b
    held: list[DataFrame] = []

    def hold(df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        held.append(df)
        return df

    def release() -> None:
        while held:
            held.pop().unpersist()

    try:
        for _ in range(max_iter):
            beta = (rho_new / rho) * (alpha / omega)
            state = state.withColumn("p", col("r") + F.lit(beta) * (col("p") - F.lit(omega) * col("v")))
            state = state.withColumn("y", col("p") / col("d"))
            state = hold(_apply(a, state, "y", "v").repartition(width))
            rv = _sums(state, rv=col("rh") * col("v"))["rv"]
            if rv == 0.0:
                raise NoConvergence("breakdown: (r0, v) = 0")
            alpha = rho_new / rv
            state = state.withColumn("x", col("x") + F.lit(alpha) * col("y"))
            state = state.withColumn("s", col("r") - F.lit(alpha) * col("v"))
            state = state.withColumn("z", col("s") / col("d"))
            state = hold(_apply(a, state, "z", "t").repartition(width))
            ts = _sums(state, ts=col("t") * col("s"), tt=col("t") * col("t"), ss=col("s") * col("s"))
            if math.sqrt(ts["ss"]) <= tol * b_norm:
                return state.select("id", "x").checkpoint(eager=True)
            omega = ts["ts"] / ts["tt"]
            state = state.withColumn("x", col("x") + F.lit(omega) * col("z"))
            state = state.withColumn("r", col("s") - F.lit(omega) * col("t"))
            # One reliable checkpoint per iteration cuts the lineage; the
            # persisted intermediate states of the iteration are then dropped.
            state = state.drop("y", "s", "z", "t").checkpoint(eager=True)
            release()
            rr = _sums(state, rr=col("r") * col("r"), rhr=col("rh") * col("r"))
            if math.sqrt(rr["rr"]) <= tol * b_norm:
                return state.select("id", "x")
            rho, rho_new = rho_new, rr["rhr"]
        raise NoConvergence(f"no convergence in {max_iter} iterations")
    finally:
        release()
        a.unpersist()
