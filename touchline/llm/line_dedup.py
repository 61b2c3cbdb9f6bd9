"""Dropping lines that many documents share, keeping each in one document.

A line's key is the line without white space at its ends and in lower case
(A-Z). Keys long enough and found in enough documents are *common*; a common
line stays only in the document with the largest id and is dropped elsewhere.

Which document keeps a line is settled batch by batch, newest documents first,
against levelled sorted runs of the line hashes already seen (the layout of a
log-structured merge tree). A batch is merge-anti-joined with the runs: hashes
that no run holds are new, and the batch keeps those lines and adds their
hashes as a run of its own. When a level has ``FANOUT`` runs they are compacted
into one run of the next level, so a hash is rewritten a logarithmic number of
times however many batches follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.rows import hashed_bits, may_be_among, placed_rows, stored
from touchline.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCUMENTS = 5
FANOUT = 4
#: More than FANOUT, so that the later batches read compacted runs.
BATCHES = 6


@dataclass
class SortedRuns:
    """Levelled runs of line hashes; ``levels[i]`` holds runs made of about FANOUT**i batches."""

    levels: list[list[DataFrame]] = field(default_factory=list)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose ``key`` is in no run."""
        for run in (run for level in self.levels for run in level):
            lines = lines.join(run.hint("merge"), "key", "left_anti")
        return lines

    def add(self, keys: DataFrame, level: int = 0) -> None:
        """Store ``keys`` (a column ``key``, no repeats, none in a run yet) as a run, compacting full levels."""
        while len(self.levels) <= level:
            self.levels.append([])
        run = stored(keys.select("key").repartition("key").sortWithinPartitions("key"), f"line-run-{level}")
        self.levels[level].append(run)
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self.add(reduce(DataFrame.unionAll, full), level + 1)


def line_keys(rows: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """From (row, doc_id, text): one row (row, doc_id, key, positions) per document and key of ``min_chars`` or more.

    ``key`` is a 128-bit hash and ``positions`` are the 0-based lines that have it.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple] = []
            for file, place, doc_id, text in zip(batch["file"], batch["at"], batch["doc_id"], batch["text"]):
                places: dict[bytes, list[int]] = {}
                # For bytes, lower() and strip() know A-Z and ASCII white space only.
                for at, line in enumerate((text or b"").lower().split(b"\n")):
                    line = line.strip()
                    if len(line) >= min_chars and len(line.decode("utf-8", "replace")) >= min_chars:
                        places.setdefault(xxhash.xxh3_128_digest(line), []).append(at)
                found += [(file, place, doc_id, key, at) for key, at in places.items()]
            out = pd.DataFrame(found, columns=["file", "at", "doc_id", "key", "positions"])
            yield out.astype({"doc_id": "Int64"})

    texts = rows.select("row.*", F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    found = texts.mapInPandas(hashed, "file long, at long, doc_id long, key binary, positions array<int>")
    return found.select(F.struct("file", "at").alias("row"), "doc_id", "key", "positions")


def keepers(lines: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(key, row) of the document that keeps each key of ``lines``: the largest doc_id, then the largest row."""
    cuts = lines.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    cuts = sorted(set(cuts))
    runs, kept = SortedRuns(), []
    for low, high in reversed(list(zip([None, *cuts], [*cuts, None]))):
        if kept:
            runs.add(kept[-1])
        inside = F.lit(True) if high is None else F.coalesce(F.col("doc_id") <= high, F.lit(True))
        batch = lines.where(inside if low is None else inside & (F.col("doc_id") > low))
        newest = stored(batch.groupBy("key").agg(F.max(F.struct("doc_id", "row")).alias("last")), "line-newest")
        kept.append(stored(runs.unseen(newest).select("key", F.col("last.row").alias("row")), "line-keepers"))
    return reduce(DataFrame.unionAll, kept)


def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def cut(text: str, places: np.ndarray) -> str:
        gone = set(places.tolist())
        return "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)

    return pd.Series([t if d is None else cut(t, d) for t, d in zip(texts, dropped)], dtype=object)


def drop_common_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES
) -> DataFrame:
    """Columns ``doc`` (a struct of the row as given), ``kept_text``, ``n_lines`` and ``n_dropped`` per row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``. Null and empty texts have one empty
    line and keep their value. Null ids count as smallest; of rows that repeat
    an id one keeps the line. A text that loses all lines becomes empty.
    """
    rows = placed_rows(docs, "line-docs")
    lines = stored(line_keys(rows.select("row", "doc.doc_id", "doc.text"), min_chars), "line-keys")
    common = lines.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_documents)
    shared = stored(lines.join(stored(common.select("key"), "line-common"), "key"), "line-shared")
    dropped = shared.join(keepers(shared, batches), ["key", "row"], "left_anti")
    by_row = stored(dropped.groupBy("row").agg(F.flatten(F.collect_list("positions")).alias("places")), "line-drops")
    # Texts that lose nothing stay where they are; only the others are dealt out to meet their places.
    moved = may_be_among(F.xxhash64("row"), hashed_bits(by_row, F.xxhash64("row")))
    marked = rows.withColumn("moved", moved)
    # Merged, not broadcast, however few the places are: finding and rewriting texts both run in Python, and in one
    # task they would keep two Python workers busy for every core.
    cut = marked.where("moved").join(by_row.hint("merge"), "row", "left")
    text, touched = F.col("doc.text"), F.col("places").isNotNull()
    rewritten = F.pandas_udf(_without_lines, "string")(F.when(touched, text), "places")
    line_breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    n_lines = F.coalesce(line_breaks + 1, F.lit(1)).cast("long").alias("n_lines")
    return cut.select(
        "doc", F.when(touched, rewritten).otherwise(text).alias("kept_text"), n_lines,
        F.when(touched, F.size("places")).otherwise(0).cast("long").alias("n_dropped"),
    ).unionAll(marked.where("NOT moved").select("doc", text.alias("kept_text"), n_lines, F.lit(0).cast("long").alias("n_dropped")))


def without_common_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with common lines dropped from ``text`` and ``n_chars`` adjusted; rows and columns unchanged."""
    doc = F.col("doc").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.when(F.col("n_dropped") == 0, F.col("doc.n_chars")).otherwise(
            F.length("kept_text").cast("long")))
    return drop_common_lines(docs).select(doc.alias("doc")).select("doc.*")


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the corpus: lines before, lines dropped, SHA-256 of the text that stays."""
    result = drop_common_lines(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    digest = F.sha2(F.coalesce("kept_text", F.lit("")).cast("binary"), 256)
    return result.select("doc.doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
