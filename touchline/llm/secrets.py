"""Finding secrets in every version of every file, scanning each content once.

Histories hold the same content under many paths and versions. A *blob* is a
content, addressed by its SHA-256. The ledger records for every blob which rules
(by name and version) it was scanned with and what they found; a run scans only
blobs and rules the ledger lacks, and joins findings back to all paths.

Positions are 0-based code points, end exclusive. Everything here is built from
Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.rows import stored
from touchline.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` has ``min_chars`` or more characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
INCREMENTS = 2


def blob_id(text: Column) -> Column:
    """Content address; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def _hits(text: Column, rule: Rule) -> Column:
    """(kind, step, size, value_size) of each match: characters since the match before, its length, that of its group."""
    # \\G lets each step start only where the one before ended, which keeps the search linear.
    steps = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?){rule.pattern}"), F.lit(0))
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    found = F.transform(F.arrays_zip(steps.alias("a"), whole.alias("b"), value.alias("c")), lambda x: F.struct(
        F.lit(rule.kind).alias("kind"), F.length(x["a"]).alias("step"), F.length(x["b"]).alias("size"),
        F.length(x["c"]).alias("value_size")))
    return F.when(text.rlike(rule.pattern), found)


def scan_new(texts: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger entries (blob, rules, spans) for the blobs and rules of ``texts.text`` that ``ledger`` lacks.

    ``spans`` are (start, place, kind, end), ``place`` being the rule's position
    in ``rules``. Append the result to the ledger; several entries of one blob add up.
    """
    blobs = texts.select(blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    names = F.array(*[F.lit(r.name) for r in rules])
    once = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    if ledger is None:
        once = once.withColumn("todo", names)
    else:
        known = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("known"))
        todo = F.array_except(names, F.coalesce("known", F.array().cast("array<string>")))
        once = once.join(known, "blob", "left").withColumn("todo", todo).where(F.size("todo") > 0)
    hits = [F.when(F.array_contains("todo", r.name), _hits(F.col("text"), r)) for r in rules]
    none = F.array().cast("array<struct<kind:string,step:int,size:int,value_size:int>>")
    scanned = stored(once.select("blob", "todo", *[F.coalesce(h, none).alias(f"hits{i}") for i, h in enumerate(hits)]), "secret-hits")

    spans = None
    for place, rule in enumerate(rules):
        each = scanned.select("blob", F.posexplode(f"hits{place}").alias("nth", "hit"))
        end = F.sum("hit.step").over(Window.partitionBy("blob").orderBy("nth"))
        some = each.withColumn("end", end).where(F.col("hit.value_size") >= rule.min_chars).select("blob", F.struct(
            (F.col("end") - F.col("hit.size")).alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), "end",
        ).alias("span"))
        spans = some if spans is None else spans.unionAll(some)
    by_blob = spans.groupBy("blob").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    empty = F.array().cast(by_blob.schema["spans"].dataType)
    return scanned.join(by_blob, "blob", "left").select("blob", F.col("todo").alias("rules"), F.coalesce("spans", empty).alias("spans"))


def scan_by_increments(docs: DataFrame, increments: int = INCREMENTS) -> DataFrame:
    """The ledger of all ``docs`` (doc_id, text), scanned in parts that each skip what the parts before have scanned."""
    ledger = None
    for i in range(increments):
        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(increments)) == i)
        new = stored(scan_new(part, ledger), "secret-ledger")
        ledger = new if ledger is None else ledger.unionAll(new)
    return ledger


def findings(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """``versions`` (which has ``blob``) with the sorted ``spans`` that the ledger holds for it."""
    spans = stored(ledger.groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans")), "secret-spans")
    return versions.join(spans, "blob", "left")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the corpus: secrets by kind, and their places as kind:start:end."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = findings(docs.select("doc_id", blob_id(F.col("text")).alias("blob")), scan_by_increments(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in RULES],
        F.sha2(_listed(F.col("spans")).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )
