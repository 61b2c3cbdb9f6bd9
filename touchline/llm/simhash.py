"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in few bits.

A text is lower-cased (A-Z), cut into words and into shingles of a few words;
bit i of its fingerprint is set when over half of the shingle hashes have bit i
set. Texts are linked when their fingerprints differ in at most ``max_bits``
bits, and groups are the connected components of those links.

Links are found by multi-index hashing (Norouzi, Punjani and Fleet, 2012). The
fingerprint is cut into segments; two fingerprints within ``max_bits`` bits must
have a segment in which they differ by at most ``max_bits // segments`` bits.
So every fingerprint is stored once per segment, each segment is looked up with
all values in that small Hamming ball, and matches are kept when the complete
distance is small enough. No link is missed.

Equal fingerprints are collapsed before the search, so a text copied a million
times is one row in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.components import component_labels
from touchline.llm.rows import numbered_rows, stored, values
from touchline.sources.tables import read_table

HASH_SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_OFFSETS = (np.arange(8) * 256).astype(np.int64)
_CHUNK = 1 << 18  # shingles hashed at a time, which bounds the memory a very long text takes


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text as an unsigned 64-bit integer; 0 without words."""
    words = (text or b"").lower().split()  # for bytes: A-Z only, and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    counts = np.zeros(2048, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at : at + _CHUNK].tolist(), ends[at : at + _CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
        counts += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048)
    ones = counts.reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits((2 * ones > len(starts)).ravel()).tobytes(), "big")


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Fingerprint column (a signed long holding the 64 bits); null and empty texts give 0."""

    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            prints = np.fromiter((fingerprint(t, shingle_words) for t in values(texts)), np.uint64, len(texts))
            yield pa.array(prints.view(np.int64))

    return run(text.cast("binary"))


def _segments(count: int) -> list[tuple[int, int]]:
    """(shift, width) of ``count`` segments that together cover 64 bits."""
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _ball(width: int, radius: int) -> list[int]:
    """Every mask of up to ``radius`` set bits among ``width``."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def segments_for(fingerprints: int, max_bits: int = 4) -> int:
    """Two or three segments, whichever gives fewer rows for so many distinct fingerprints.

    Three need few lookups, but their chance matches grow with the table; two need
    many lookups and hardly have any. The links found are the same.
    """
    def rows(segments: int) -> float:
        return sum(len(_ball(width, max_bits // segments)) * (1 + fingerprints / 2**width) for _, width in _segments(segments))

    return min((3, 2), key=rows)


def linked_fingerprints(prints: DataFrame, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct longs in ``prints.fp`` that differ in at most ``max_bits`` bits.

    ``segments`` is 2 or more; few segments mean long lists of values to look
    up, many segments mean many chance matches for each of them.
    """
    radius = max_bits // segments
    stored, probes = [], []
    for i, (shift, width) in enumerate(_segments(segments)):
        value = F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1))
        # The segment's number sits above its bits, so that one long is the whole join key.
        stored.append(value.bitwiseOR(F.lit(i << 58)))
        probes += [stored[-1].bitwiseXOR(F.lit(mask)) for mask in _ball(width, radius)]
    table = prints.select(F.explode(F.array(*stored)).alias("key"), F.col("fp").alias("b"))
    lookups = prints.select(F.explode(F.array(*probes)).alias("key"), F.col("fp").alias("a"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return lookups.join(table, "key").where((F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Per row of ``docs``: its id, ``fp`` and ``component_id``, the smallest id among its near-duplicates.

    Texts without words (null, empty, white space) have fingerprint 0 and are
    linked like any other. Null ids are skipped in the minimum; a group that has
    no other id gets a null component. Repeated rows each return a row.
    """
    prints = stored(docs.select(id_col, simhash(F.col(text_col), shingle_words).alias("fp")), "simhash")
    classes = prints.groupBy("fp").agg(F.min(id_col).alias("first_id"))
    distinct = classes.select("fp")
    labels = component_labels(linked_fingerprints(distinct, max_bits, segments_for(distinct.count(), max_bits)))
    groups = stored(classes.join(labels.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    ), "simhash-groups")
    firsts = stored(groups.groupBy("component").agg(F.min("first_id").alias("component_id")), "simhash-firsts")
    members = stored(groups.join(firsts, "component").select("fp", "component_id"), "simhash-members")
    return prints.join(members, "fp").select(id_col, "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the first in stored order; columns unchanged."""
    rows = numbered_rows(docs, "simhash-docs")
    texts = rows.select("row", F.col("doc.text").alias("text"))
    groups = near_duplicates(texts, "row", "text", shingle_words, max_bits)
    copies = stored(groups.where("row != component_id").select("row"), "simhash-copies")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def simhash_near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus: doc_id, fingerprint (16 hex digits), component_id."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
