"""Near-duplicate vectors: pairs of the same label with a cosine of ``MIN_COSINE`` or more.

Vectors get binary codes by iterative quantisation (Gong and Lazebnik, 2011):
principal directions, turned by a learned rotation so that signs lose little and
bits are balanced. The codes are stored in one hash table per segment; each code
looks up every value within one bit of its own in each table. Matches that are
near in all bits are reranked with the original vectors in double precision, so
no pair below the threshold is linked.

The search finds nearly all pairs above it. Vectors that share a common direction
have less telling signs, so codes are made as long as they need to be: words of
64 bits, each from further rotations, are added until the tables find ``RECALL``
of test pairs made at the very threshold.

Copies of a vector are collapsed first and take part in the search once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.components import component_labels
from touchline.llm.rows import first_by_hash, stored
from touchline.sources.tables import read_table

MIN_COSINE = 0.98
BITS = 64
SEGMENTS = 4
#: The rotation is learned from at most so many distinct vectors.
LEARNING_SAMPLE = 5000
#: Share of pairs at the threshold that the tables must find, in codes of at most so many words.
RECALL = 0.96
MAX_WORDS = 16


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Unit rows of ``width`` numbers; shorter vectors are filled with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector[:width]
    out /= np.abs(out).max(axis=1, keepdims=True).clip(1e-300)
    return out / np.linalg.norm(out, axis=1, keepdims=True).clip(1e-300)


def learned_rotations(unit: np.ndarray, rounds: int = 40) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(centre, projection) such that the signs of ``(x - centre) @ projection`` quantise ``unit`` well.

    Each result has ``BITS`` more columns than the one before. Directions in which
    the vectors do not differ are left out, so every bit tells vectors apart.
    """
    centre = unit.mean(axis=0)
    _, spread, directions = np.linalg.svd(unit - centre, full_matrices=False)
    basis = directions[: max(1, min(BITS, int((spread > 1e-6 * spread[0]).sum())))].T
    projected = (unit - centre) @ basis
    random = np.random.default_rng(0)
    columns = np.zeros((unit.shape[1], 0))
    for words in range(1, MAX_WORDS + 1):
        while columns.shape[1] < words * BITS:
            rotation = np.linalg.qr(random.normal(size=(basis.shape[1],) * 2))[0]
            for _ in range(rounds):
                left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
                rotation = (left @ right).T
            columns = np.hstack([columns, basis @ rotation])
        yield centre, columns[:, : words * BITS]


def binary_codes(unit: np.ndarray, centre: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """One row of 64-bit words per vector."""
    signs = (unit - centre) @ projection >= 0
    return np.packbits(signs, axis=1).view(">u8").astype(np.uint64).view(np.int64)


def pairs_at(unit: np.ndarray, cosine: float) -> np.ndarray:
    """For each vector one at exactly ``cosine``: by turns off in any direction and towards another vector."""
    random = np.random.default_rng(1)
    lean = unit[random.permutation(len(unit))] - unit
    lean[::2] = random.normal(size=lean[::2].shape)
    lean -= (lean * unit).sum(axis=1, keepdims=True) * unit
    lean /= np.linalg.norm(lean, axis=1, keepdims=True).clip(1e-300)
    return cosine * unit + np.sqrt(max(0.0, 1 - cosine**2)) * lean


def fit_codes(unit: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray, int]:
    """(centre, projection, bits in which near pairs may differ) for the shortest codes that find enough pairs."""
    partners = pairs_at(unit, min_cosine)
    for centre, projection in learned_rotations(unit):
        differ = binary_codes(unit, centre, projection) ^ binary_codes(partners, centre, projection)
        segments = np.bitwise_count(differ.view(np.uint16))
        total = segments.sum(axis=1, dtype=int)
        bound = int(np.quantile(total, 0.995, method="higher"))
        if ((segments.min(axis=1) <= 1) & (total <= bound)).mean() >= RECALL:
            break
    return centre, projection, bound


def _usable(vector: Column) -> Column:
    """Whether all components are finite numbers and one is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_pairs(classes: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct vectors in ``classes`` (id, label, vector) that are near each other."""
    width = classes.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = first_by_hash(classes, F.xxhash64("vector"), LEARNING_SAMPLE, "id").select("vector").toPandas()
    if len(sample) < 2:
        return classes.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    centre, projection, max_bits = fit_codes(_matrix(sample["vector"], width), min_cosine)

    @F.pandas_udf("array<long>")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            yield pd.Series(list(binary_codes(_matrix(vectors, width), centre, projection)))

    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series((_matrix(a, width) * _matrix(b, width)).sum(axis=1))

    codes = stored(classes.select("id", "label", code("vector").alias("code")), "vector-codes")
    step = BITS // SEGMENTS
    places = [(word, shift) for word in range(projection.shape[1] // BITS) for shift in range(0, BITS, step)]

    def segment(words: Column, word: int, shift: int) -> Column:
        return F.shiftrightunsigned(words[word], shift).bitwiseAND(F.lit((1 << step) - 1))

    keys = F.explode(F.array(*[segment(F.col("code"), *at).bitwiseOR(F.lit(i << step)) for i, at in enumerate(places)]))
    masks = F.explode(F.array(*[F.lit(mask).cast("long") for mask in [0, *(1 << bit for bit in range(step))]]))
    table = codes.select("label", keys.alias("key"), F.col("id").alias("b"), F.col("code").alias("code_b"))
    lookups = codes.select("label", keys.alias("own"), F.col("id").alias("a"), "code").select(
        "label", "a", "code", "own", masks.alias("mask")).select("label", "a", "code", F.col("own").bitwiseXOR(F.col("mask")).alias("key"))
    differ = F.zip_with("code", "code_b", lambda x, y: x.bitwiseXOR(y))
    # Both sides hold many rows per code, which the planner's estimates leave out: it would broadcast them.
    met = lookups.join(table.hint("merge"), ["label", "key"]).where("a < b").select("a", "b", "key", differ.alias("differ"))
    near = sum(F.bit_count(F.col("differ")[word]) for word in range(projection.shape[1] // BITS)) <= max_bits
    # Of the tables in which a pair meets, only the first reports it.
    first = F.coalesce(*[F.when(F.bit_count(segment(F.col("differ"), *at)) <= 1, i) for i, at in enumerate(places)])
    found = met.where(near & (first == F.shiftright("key", step))).select("a", "b")
    left = classes.select(F.col("id").alias("a"), F.col("vector").alias("va"))
    right = classes.select(F.col("id").alias("b"), F.col("vector").alias("vb"))
    both = found.join(left, "a").join(right, "b").where(F.size("va") == F.size("vb"))
    return both.where(cosine("va", "vb") >= min_cosine).select("a", "b")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per row of (vec_id, label, embedding): vec_id, n_links, component_id and kept.

    Rows with a null label, and vectors that are null, empty, zero or hold a
    null or non-finite component, link with nothing; nor do vectors of different
    lengths. Repeated rows count as links of each other. ``component_id`` is the
    smallest id that links reach (nulls skipped).
    """
    keys = F.when(F.col("label").isNotNull() & _usable(F.col("embedding")), F.struct(
        F.xxhash64("label", "embedding").alias("x"), F.xxhash64("embedding", F.lit(1), "label").alias("y")))
    rows = vectors.select("vec_id", "label", "embedding", keys.alias("key"))
    grouped = rows.where("key IS NOT NULL").groupBy("key").agg(
        F.first("label").alias("label"), F.first("embedding").alias("vector"), F.min("vec_id").alias("first_id"), F.count("*").alias("n"))
    classes = stored(grouped.withColumn("id", F.monotonically_increasing_id()), "vector-classes")
    pairs = stored(near_pairs(classes, min_cosine), "vector-pairs")
    size = classes.select(F.col("id").alias("b"), "n")
    links = pairs.union(pairs.select("b", "a")).join(size, "b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("linked"))
    groups = stored(classes.select("id", "key", "first_id", "n").join(links, "id", "left").join(
        component_labels(pairs).withColumnRenamed("node", "id"), "id", "left"
    ).withColumn("component", F.coalesce("component", "id")), "vector-groups")
    firsts = stored(groups.groupBy("component").agg(F.min("first_id").alias("component_id")), "vector-firsts")
    by_key = stored(groups.join(firsts, "component").select(
        F.col("key").alias("of"), "component_id", (F.coalesce("linked", F.lit(0)) + F.col("n") - 1).alias("n_links")), "vector-members")
    component = F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.select("vec_id", "key").join(by_key, F.col("key") == F.col("of"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def near_duplicate_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus's embeddings."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "label", "embedding"]))
