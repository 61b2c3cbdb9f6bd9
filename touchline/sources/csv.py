"""CSV in and out, the way the raw feeds are delivered.

Files carry a header row; columns are bound by header *name*, never by
position, and each file of a folder by its own header, so a feed may reorder or
add columns from one file to the next. Reading keeps text exactly as
stored: surrounding spaces survive, a quoted empty field ("") stays empty text
and an unquoted empty field is NULL. Quotes inside fields are doubled (RFC
4180). A path may name a folder of part files or a single file, with or
without an extension.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Unquoted empty fields are parsed as this marker and then read as NULL, which
# keeps them apart from quoted empty text. NUL never occurs in football text.
_NULL_MARK = "\u0000"

READ_OPTIONS = {"header": "true", "escape": '"', "nullValue": _NULL_MARK, "mode": "PERMISSIVE"}
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class MissingColumnsError(ValueError):
    """A raw file's header lacks columns the table requires."""


def _files_alike(spark: SparkSession, path: str, infer: bool) -> dict[tuple[str, bool], list[str]]:
    """(header line, whether cells may hold line breaks) -> files. The driver gets one row per file.

    A quoted cell that runs over a line break leaves an odd number of quotes on its first line.
    With ``infer`` one such file counts for all, so files with one header are read, and typed, together.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = {r.file: r.broken for r in lines.groupBy("file").agg(F.max(quotes % 2 == 1).alias("broken")).collect()}
    if infer:
        broken = dict.fromkeys(broken, any(broken.values()))
    firsts = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header")).collect()
    groups: dict[tuple[str, bool], list[str]] = defaultdict(list)
    for row in sorted(firsts):
        groups[row.header, broken[row.file]].append(unquote(row.file))
    return groups


def read_csv(
    spark: SparkSession,
    path: str,
    infer: bool = True,
    text_columns: Iterable[str] = (),
    options: dict[str, str] | None = None,
    required: Iterable[str] = (),
) -> DataFrame:
    """Read a CSV file or folder, each file by its own header row; see :func:`_read_alike` for the options.

    Columns that some files lack are NULL there, except that a file without one
    of the ``required`` columns raises :class:`MissingColumnsError`. Cells may
    hold line breaks: one task reads such a file, while all others are read in splits.
    """
    text_columns = list(text_columns)
    groups = _files_alike(spark, path, infer)
    if len(groups) < 2:
        groups = {kind: [path] for kind in groups} or {("", False): [path]}
    frames = []
    for (_, broken), files in groups.items():
        how = {"multiLine": str(broken).lower(), **(options or {})}
        frames.append(_read_alike(spark, files, infer, text_columns, how))
        missing = [c for c in required if c not in frames[-1].columns]
        if missing:
            raise MissingColumnsError(f"{files[0]}: header lacks required columns {missing}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _read_alike(
    spark: SparkSession,
    path: list[str],
    infer: bool,
    text_columns: Iterable[str],
    options: dict[str, str] | None,
) -> DataFrame:
    """Read CSV files that share one header row.

    ``infer`` takes column types from the values (one extra pass over the
    data); otherwise every column is text. ``text_columns`` are kept as text
    even when their values look numeric: the inferred schema is adjusted and
    the files are read again with it, with ``enforceSchema=false`` so the
    header names are checked against the schema instead of trusted by position.
    """
    opts = {**READ_OPTIONS, **(options or {})}
    reader = spark.read.options(**opts)
    df = reader.option("inferSchema", "true" if infer else "false").csv(path)
    keep_text = set(text_columns)
    if infer and keep_text & set(df.columns):
        fields = [
            StructField(f.name, StringType() if f.name in keep_text else f.dataType, True)
            for f in df.schema.fields
        ]
        df = reader.option("enforceSchema", "false").schema(StructType(fields)).csv(path)
    return df


def write_csv(df: DataFrame, path: str, options: dict[str, str] | None = None) -> None:
    """Write ``df`` as a new folder of CSV part files with a header row (fails if ``path`` exists)."""
    df.write.mode("errorifexists").options(**{**WRITE_OPTIONS, **(options or {})}).csv(path)
