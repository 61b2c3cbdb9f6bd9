"""Mixing sources to target weights without repeating any source too often.

Each source should get words in proportion to its weight, but none may be read
more than ``max_epochs`` times. This is capped water-filling: sources whose
share exceeds their cap are clamped, and the excess goes to the others by
weight, until no share is above its cap.

A source's target then becomes whole repetitions of all its documents plus a
rest. The rest is counted off from documents in the order of a seeded hash, the
last one in part, so the words counted equal the target and the same documents
are chosen on every run. The place where the rest ends is found from sums per
range of hashes, then per smaller range within that one, and so on, so no task
orders more than a small part of a source.

The mixed corpus itself holds only whole documents: the one at which the rest
ends is in it if at least half of it belongs to the rest. A source may therefore
miss its target by up to half a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.rows import stored
from touchline.operators.ranking import with_positions
from touchline.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
WEIGHTS = (5, 2, 1)
SEED = 20
#: Leading bits of a hash that name its range, from wide ranges to single hashes.
_RANGE_BITS = (10, 20, 63)


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, total: int, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to (source, source_size, weight): shares of ``total`` by weight, capped at ``max_epochs`` sizes.

    If all caps together are below ``total``, every source gets its cap.
    """
    cap = F.col("source_size") * max_epochs
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        now = sources.agg(
            F.count_if(full).alias("clamped"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0)).alias("given"),
            F.sum(F.when(~full, F.col("weight"))).alias("open_weight"),
        ).first()
        if now.clamped == clamped or not now.open_weight:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap).cast("double")
                                      if now.open_weight else cap.cast("double"))
        clamped, level = now.clamped, (total - now.given) / now.open_weight


def _order(doc_id: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 1)


def plan_mix(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Per source of (doc_id, source, size): its target, whole repetitions, and where the rest ends.

    Sources take ``weights`` in turn, by code point, null last. ``cut`` is the
    hash of the document that is read in part: ``part`` of the ``cut_size``
    words of all rows with that hash.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    place = with_positions(totals, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    sources = stored(place.select("source", "source_size", weight.cast("double").alias("weight")), "mix-weights")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    words, size = F.round("target").cast("long"), F.col("source_size")
    targets = stored(fill_targets(sources, total, max_epochs).withColumns({
        "repeats": F.when(size > 0, F.floor(words / size)).otherwise(0).cast("long"),
        "rest": F.when(size > 0, words % size).otherwise(0).cast("long"),
    }), "mix-targets")

    hashed = sizes.where("size > 0").select("source", "size", _order(F.col("doc_id"), seed).alias("hash"))
    # Per source: the range in which its rest ends, and how much of the rest lies in that range.
    cuts = targets.select(F.col("source").alias("of"), F.lit(0).cast("long").alias("cut"), F.col("rest").alias("part"))
    upto = F.sum("n").over(Window.partitionBy("of").orderBy("range"))
    for outer, bits in zip((0, *_RANGE_BITS), _RANGE_BITS):
        here = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("hash", 63 - outer) == F.col("cut"))
        sums = hashed.join(cuts, here).groupBy("of", "part", F.shiftright("hash", 63 - bits).alias("range")).agg(F.sum("size").alias("n"))
        ends = sums.withColumn("upto", upto).where("upto - n <= part AND part < upto")
        cuts = stored(ends.select("of", F.col("range").alias("cut"), F.col("n").alias("cut_size"),
                                  (F.col("part") - F.col("upto") + F.col("n")).alias("part")), "mix-cuts")
    return stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest", "weight"), "mix-plan")


def apply_mix(docs: DataFrame, plan: DataFrame, doc_id: Column, source: Column, size: Column, seed: int = SEED) -> DataFrame:
    """``docs`` with the columns of ``plan`` in ``mix`` and ``extra``, the words read beyond whole repetitions."""
    mixed = docs.join(plan.select(F.struct("*").alias("mix")), source.eqNullSafe(F.col("mix.source")))
    order, cut = _order(doc_id, seed), F.col("mix.cut")
    shared = F.floor(F.col("mix.part") * size / F.col("mix.cut_size"))
    extra = F.when(order < cut, size).when(order == cut, shared).otherwise(0)
    return mixed.withColumn("extra", extra.cast("long"))


def mix_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: rows as they are, repeated documents as repeated rows.

    The document at which a source's rest ends is taken once more if at least
    half of it belongs to the rest. Rows are ordered by id and text, so those
    that share only an id are chosen one by one; equal rows are chosen together.
    Documents without words, which add nothing to the mix, are left out, and so
    is what the mix does not take. Empty tables stay empty.
    """
    packed = docs.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"))
    row = F.xxhash64("doc.doc_id", "doc.text")
    sizes = stored(packed.select(row.alias("doc_id"), "doc.source", "size"), "mix-sizes")
    mixed = apply_mix(packed, plan_mix(sizes, seed=seed), row, F.col("doc.source"), F.col("size"), seed)
    copies = F.col("mix.repeats") + F.when(F.col("extra") * 2 >= F.col("size"), 1).otherwise(0)
    return mixed.where("size > 0").select("doc", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("doc.*")


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the corpus: its words, its source's words and target, and the words the mix takes from it."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "source", "text"])
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    mixed = apply_mix(sizes, plan_mix(sizes), F.col("doc_id"), F.col("source"), F.col("size"))
    taken = F.col("mix.repeats") * F.col("size") + F.col("extra")
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target", taken.alias("taken"))
