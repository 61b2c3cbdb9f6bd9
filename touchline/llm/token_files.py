"""Token ids in Parquet files that can be read in part.

A token file holds one row per document in ascending id order: ``doc_id``,
``n_tokens`` and ``ids``. Ids are dictionary-encoded (Parquet falls back to delta
encoding where a dictionary would not pay), row groups are small enough to
skip, and page indexes let a reader fetch a few documents or only the counts.

Files cover disjoint ranges of document ids, so the position of a document in
the whole stream of ids follows from the counts alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from touchline.llm.bpe import TextEncoder, printable_bytes, read_vocabulary
from touchline.llm.rows import stored
from touchline.session import work_dir
from touchline.sources.tables import read_table

END_ID = 2
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


@lru_cache(1)
def _library_encoder(vocabulary: str) -> TextEncoder:
    """Encodes words with the tokenizers library's own model, each distinct word once."""
    tokenizer = Tokenizer.from_str(vocabulary)
    model, written = tokenizer.model, {b: c for c, b in printable_bytes().items()}  # a table for str.translate
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}

    def encode_word(word: str) -> list[int]:
        if word.isascii() and word.isprintable():  # of these bytes only the space is written differently
            return [t.id for t in model.tokenize(word.replace(" ", written[32]))]
        return [t.id for t in model.tokenize(word.encode().decode("latin-1").translate(written))]

    return TextEncoder(special, encode_word, remembered=700_000, section=1 << 24)


def library_ids(text: Column, vocabulary: str, end_id: int | None = None) -> Column:
    """Ids (array<int>) of ``text``, followed by ``end_id`` if given; null and empty texts have no other ids."""

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _library_encoder(vocabulary)
        for texts in batches:
            yield from encoder.sections(texts)

    return run(text) if end_id is None else F.concat(run(text), F.array(F.lit(end_id)))


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int | None = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) into new token files at ``path``; null ids come first, repeated ids stay together."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.select("doc_id", library_ids(F.col("text"), vocabulary, end_id).alias("ids"))
    encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids").write.options(**FILE_OPTIONS).parquet(path)


@F.arrow_udf(LongType())
def ids_crc32(lists: pa.Array) -> pa.Array:
    """CRC-32 of the ids of each row as little-endian unsigned 32-bit integers."""
    values, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def with_starts(spark: SparkSession, path: str, **columns: Column) -> DataFrame:
    """doc_id, n_tokens and ``columns`` of every row of the token files, with ``start``, the ids before it in all files."""
    rows = spark.read.parquet(path).select(
        "doc_id", F.col("n_tokens").cast("long"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("at"), *[c.alias(name) for name, c in columns.items()])
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(F.struct("doc_id")).alias("first"), F.sum("n_tokens").alias("n"))
    # One row per file: the ids in all files before it.
    before = F.sum("n").over(Window.orderBy("first")) - F.col("n")
    offsets = stored(files.select("file", before.alias("before")), "token-offsets")
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("at")) - F.col("n_tokens")
    numbered = rows.withColumn("inside", inside).join(offsets, "file")
    return numbered.select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", *columns)


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as token files and returns, from those files, each document's place, size and checksum."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), path, read_vocabulary())
    return with_starts(spark, path, ids_crc32=ids_crc32("ids"))
