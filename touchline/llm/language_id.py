"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts of up to ``ORDER`` bytes is learned. A
text costs, in a language, the sum of the code lengths of its bytes: each byte
is coded in the longest context that has seen it, paying an escape (method C)
for every longer context that has not. The language with the shortest code wins.

The statistics are frozen after learning, so the cost of a byte depends only on
the few bytes before it. The trees are therefore stored as tables from byte
strings to code lengths in all languages at once, and whole batches are scored
by looking up all of their positions together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.rows import stored
from touchline.sources.tables import read_table

ORDER = 4
UNKNOWN = "und"
#: The sample to learn from: at most so many documents of each language, and no more once they have so many characters.
DOCUMENTS_PER_LANGUAGE = 2000
CHARACTERS_PER_LANGUAGE = 600_000
_SECTION = 1 << 20  # positions scored at a time


def _codes(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, each after ``order`` line breaks, and where each text's own bytes start."""
    lead = b"\n" * order
    spelled = [lead + t.lower().encode("utf-8", "replace") for t in texts]
    starts = np.cumsum([0, *map(len, spelled)])[:-1]
    return np.frombuffer(b"".join(spelled), dtype=np.uint8), starts


def _grams(codes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes that end at each position from ``size`` - 1 on, as one integer."""
    out = np.zeros(len(codes) - size + 1, dtype=np.int64)
    for i in range(size):
        out = (out << 8) | codes[i : len(codes) - size + 1 + i]
    return out


@dataclass
class ContextTrees:
    """Per order: byte strings -> code length of their last byte, and contexts -> cost of escaping, by language."""

    languages: list[str]
    known: list[tuple[pd.Index, np.ndarray]]
    escapes: list[tuple[pd.Index, np.ndarray]]

    @classmethod
    def from_counts(cls, counts: pd.DataFrame, order: int = ORDER) -> ContextTrees:
        """From rows (lang, size, gram, n): how often each byte string of 1 to ``order`` + 1 bytes occurs."""
        languages = sorted(counts["lang"].unique())
        known, escapes = [], []
        for size in range(1, order + 2):
            table = counts[counts["size"] == size].pivot_table(
                index="gram", columns="lang", values="n", fill_value=0).reindex(columns=languages, fill_value=0)
            seen, grams = table.to_numpy(dtype=np.float64), table.index.to_numpy(dtype=np.int64)
            contexts, of = np.unique(grams >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            escape = np.where(total > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0)
            if size == 1:
                shorter = np.full_like(seen, 8.0)  # every byte alike
            else:
                index, bits = known[-1]
                shorter = bits[index.get_indexer(grams & ((1 << 8 * (size - 1)) - 1))]
            coded = np.log2(np.maximum(total + kinds, 1)[of]) - np.log2(np.maximum(seen, 1))
            known.append((pd.Index(grams), np.where(seen > 0, coded, escape[of] + shorter).astype(np.float32)))
            escapes.append((pd.Index(contexts), escape.astype(np.float32)))
        return cls(languages, known, escapes)

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each text takes in each language."""
        order = len(self.known) - 1
        codes, starts = _codes(texts, order)
        bits = np.zeros((len(texts), len(self.languages)))
        for at in range(order, len(codes), _SECTION):
            part = codes[at - order : at + _SECTION]
            cost = np.zeros((len(part) - order, len(self.languages)), dtype=np.float32)
            left = np.arange(len(cost))
            grams = _grams(part, order + 1)
            for size in range(order + 1, 0, -1):
                grams = grams & ((1 << 8 * size) - 1)
                index, lengths = self.known[size - 1]
                found = index.get_indexer(grams)
                hit = found >= 0
                cost[left[hit]] += lengths[found[hit]]
                left, grams = left[~hit], grams[~hit]
                contexts, escape = self.escapes[size - 1]
                found = contexts.get_indexer(grams >> 8)
                cost[left[found >= 0]] += escape[found[found >= 0]]
            cost[left] += 8.0
            owner = np.searchsorted(starts, np.arange(at, at + len(cost)), side="right") - 1
            cost[np.arange(at, at + len(cost)) < starts[owner] + order] = 0  # the line breaks put before each text
            firsts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            bits[owner[firsts]] += np.add.reduceat(cost, firsts, axis=0, dtype=np.float64)
        return bits


def learn(docs: DataFrame, documents: int = DOCUMENTS_PER_LANGUAGE, characters: int = CHARACTERS_PER_LANGUAGE,
          order: int = ORDER) -> ContextTrees | None:
    """Trees from the ``text`` and ``lang`` of ``docs``; None if no row has both.

    Learns from a sample bounded by ``documents`` and ``characters`` for each
    language, chosen by a hash of the text; copies of a text count once. The
    trees are bounded by it too.
    """
    texts = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "text", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("hash"))
    hashes = stored(texts.select("lang", "hash", F.length("text").alias("n")), "language-hashes")
    # Only hashes small enough to be among the first are ranked: about twice as many as needed.
    kinds = stored(hashes.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")), "language-sizes")
    small = hashes.join(kinds, "lang").where(F.col("hash") / 2.0**63 < 2.0 * documents / F.col("texts"))
    ranked = Window.partitionBy("lang").orderBy("hash")
    first = small.groupBy("lang", "hash").agg(F.max("n").alias("n")).withColumn(
        "place", F.row_number().over(ranked)).where(F.col("place") <= documents)
    enough = first.withColumn("before", F.sum("n").over(ranked.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
    last = stored(enough.where(F.col("before") < characters).groupBy("lang").agg(F.max("hash").alias("last")), "language-sample")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                codes, starts = _codes(group["text"].tolist(), order)
                own = np.ones(len(codes), dtype=bool)
                for i in range(order):
                    own[starts + i] = False
                for size in range(1, order + 2):
                    grams, n = np.unique(_grams(codes, size)[own[size - 1 :]], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "size": size, "gram": grams, "n": n})

    sample = texts.join(last, "lang").where("hash <= last").groupBy("lang", "hash").agg(F.first("text").alias("text")).select("lang", "text")
    counts = sample.mapInPandas(counted, "lang string, size int, gram long, n long")
    table = counts.groupBy("lang", "size", "gram").agg(F.sum("n").alias("n")).toPandas()
    return ContextTrees.from_counts(table, order) if len(table) else None


def identify(text: Column, trees: ContextTrees | None) -> Column:
    """Struct (lang, score) of each text; ``und`` and 0 for texts without a letter.

    ``score`` is the share of the chosen language when every language starts out alike.
    """

    @F.pandas_udf("lang string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=texts.index)
            some = texts.notna()
            if trees is not None and some.any():
                bits = trees.code_lengths(texts[some].tolist())
                share = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
                out.loc[some, "lang"] = np.array(trees.languages, dtype=object)[bits.argmin(axis=1)]
                out.loc[some, "score"] = 1 / share.sum(axis=1)
            yield out

    return run(F.when(text.rlike(r"\p{L}"), text))


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document of the corpus; a quarter, chosen by id, is never learned from."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "lang", "text"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    trees = learn(docs.where(~held_out))
    guess = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), trees).alias("guess"))
    return guess.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")
