"""Licence notices in texts, found by votes for diagonals.

A licence is known by *templates*: short phrases that must stand as they are, and
passages that may differ a little. Every run of ``GRAM_WORDS`` words of a text is
looked up among the runs of all templates. A hit at word i of the text and word j of
the template votes for the diagonal i - j, which is where the template would begin.
Votes are added up per diagonal; for passages, neighbouring diagonals are merged,
as an inserted or missing word shifts all that follows. A place counts when enough
of the template's runs are found there.

Everything here is built from Spark's own functions. Only hits leave the scan of a
text, a fraction of its words. Texts are known by their content, so copies of one
text share their hits, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.rows import stored
from touchline.sources.tables import read_table

GRAM_WORDS = 2
#: Passages may have so many words inserted or missing at a place.
SHIFT = 3
#: ASCII letters and digits, and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Template:
    """``text`` (lower-case words, GRAM_WORDS to 64 of them) stands for licence ``label``.

    ``share`` of its runs of words must be found; 1 means the exact phrase.
    """

    label: str
    text: str
    share: float = 1.0


PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)
#: The usual names and the opening words of common licences.
TEMPLATES = PHRASES + (
    Template("apache", "apache license"),
    Template("apache", "you may not use this file except in compliance with the license", 0.7),
    Template("bsd", "bsd license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 0.7),
    Template("cc", "creative commons attribution"),
    Template("mit", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", 0.7),
    Template("mpl", "mozilla public license"),
)


def _words(text: Column) -> Column:
    """The words of ``text``, A-Z in lower case."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.regexp_extract_all(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER)), F.lit(WORD), F.lit(0))


def content_id(text: Column) -> Column:
    """The SHA-256 of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def _template_grams(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """(template, place, bit, gram) of every run of words of every template."""
    rows = []
    for number, template in enumerate(templates):
        words = template.text.split()
        if not GRAM_WORDS <= len(words) <= 64:
            raise ValueError(f"a template has {GRAM_WORDS} to 64 words: {template.text}")
        rows += [F.struct(F.lit(number).alias("template"), F.lit(at).alias("place"), F.lit(1 << at).cast("long").alias("bit"), F.array(*map(F.lit, words[at : at + GRAM_WORDS])).alias("gram"))
                 for at in range(len(words) - GRAM_WORDS + 1)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _diagonals(texts: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Votes per distinct text, template and diagonal: (content, template, start, found, n_words).

    ``found`` has a bit for each run of the template. Every text with a word also
    has a row without a template, which tells its ``n_words`` from the same scan.
    """
    words = texts.where("text IS NOT NULL").select(content_id(F.col("text")).alias("content"), _words(F.col("text")).alias("words"))
    shifted = [F.slice("words", i + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{i}") for i in range(GRAM_WORDS)]
    runs = words.select("content", F.size("words").alias("n_words"), F.posexplode(F.arrays_zip(*shifted)).alias("at", "run"))
    own = [F.col(f"run.w{i}") for i in range(GRAM_WORDS)]
    theirs = [F.col("gram")[i] for i in range(GRAM_WORDS)]
    known = _template_grams(texts.sparkSession, templates).select("template", "place", "bit", "gram", F.xxhash64(*theirs).alias("hash"))
    same = F.xxhash64(*own) == F.col("hash")
    for a, b in zip(own, theirs):
        same &= a == b
    # The templates are part of the call, a few hundred runs at most, so they fit every task.
    hits = runs.join(F.broadcast(known), same, "left").where("template IS NOT NULL OR at = 0")
    # Copies of a text set the same bits again.
    votes = hits.groupBy("content", "template", (F.col("at") - F.col("place")).alias("start"))
    return stored(votes.agg(F.bit_or("bit").alias("found"), F.max("n_words").alias("n_words")), "licence-diagonals")


def licence_places(texts: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Where licences stand in the texts of column ``text``: (content, template, label, start, share).

    ``content`` is the text's :func:`content_id`, ``template`` the position in
    ``templates``, ``start`` the 0-based word where the template begins (for a
    passage with changes: would begin, which may be before the text) and ``share``
    the part of its runs found there. Null and empty texts have none.
    """
    return _places(_diagonals(texts, templates), templates)


def _places(diagonals: DataFrame, templates: Sequence[Template]) -> DataFrame:
    sizes = F.array(*[F.lit(len(t.text.split()) - GRAM_WORDS + 1) for t in templates])[F.col("template")]
    needed = F.array(*[F.lit(float(t.share)) for t in templates])[F.col("template")]
    exact = needed == 1.0
    order = Window.partitionBy("content", "template").orderBy("start")
    merged = F.when(exact, F.col("found")).otherwise(F.bit_or("found").over(order.rangeBetween(0, SHIFT)))
    voted = diagonals.where("template IS NOT NULL").select("*", (F.bit_count(merged) / sizes).alias("share")).where(F.col("share") >= needed)
    # Of neighbouring diagonals that all count, the best one is the place.
    best = F.max(F.struct("share", (-F.col("start")).alias("first"))).over(order.rangeBetween(-SHIFT, SHIFT))
    places = voted.withColumn("best", best).where(exact | (F.col("best") == F.struct("share", (-F.col("start")).alias("first"))))
    labels = F.array(*[F.lit(t.label) for t in templates])[F.col("template")]
    return places.select("content", "template", labels.alias("label"), "start", "share")


def scan_licences(docs: DataFrame, templates: Sequence[Template] = TEMPLATES, phrases: Sequence[Template] = PHRASES) -> DataFrame:
    """Licences per row of ``docs`` (doc_id, text).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` count only the
    templates that are among ``phrases``; ``labels`` has those of all templates,
    and ``score`` is the highest share found, 0 without any. Repeated rows and
    null ids each return a row.
    """
    diagonals = _diagonals(docs.select("text"), templates)
    places = _places(diagonals, templates)
    start = F.when(F.col("template").isin([i for i, t in enumerate(templates) if t in phrases]), F.col("start").cast("long"))
    listed = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    found = places.groupBy("content").agg(
        F.count(start).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        listed(F.when(start.isNotNull(), F.col("label"))).alias("base_labels"), listed("label").alias("labels"), F.max("share").alias("score"))
    sizes = diagonals.groupBy("content").agg(F.max("n_words").cast("long").alias("n_words"))
    by_content = stored(sizes.join(found, "content", "left"), "licence-texts")
    rows = docs.select("doc_id", content_id(F.col("text")).alias("content"))
    return rows.join(by_content, "content", "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"), F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def licence_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of every document of the corpus."""
    return scan_licences(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
