"""Document quality from the text and from the site it came from.

A classifier on features of the text's style gives each document a log-odds of
being good. Sites add to that: a page from a host, and from a path on it, whose
documents are mostly good is more likely good itself. Hosts and paths with few
documents say little, so their rates are shrunk towards the level above them
(path to host, host to the whole corpus). How strongly is estimated from the
spread of the rates themselves, which is hierarchical empirical Bayes.

All site statistics are grouped sums over every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.rows import first_by_hash, stored, values
from touchline.sources.tables import read_table

#: The classifier is fitted on at most so many labelled documents.
LABELLED_SAMPLE = 20_000
ACCEPT_FROM = 0.5
_SIGNS = np.frombuffer(b"!#$%&*|?.,;:=/<>{}", dtype=np.uint8)


def style(text: bytes | None) -> np.ndarray | None:
    """Features of a UTF-8 text: sizes, repetition and shares of kinds of bytes; None without words."""
    words = (text or b"").split()
    if not words:
        return None
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    repeats = sum(a == b for a, b in zip(words, words[1:])) / len(words)
    shares = [counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum(), counts[128:].sum(), *counts[_SIGNS]]
    # Square roots spread out small shares, where most of the difference lies.
    return np.concatenate((
        [1.0, np.log1p(len(words)), len(set(words)) / len(words), repeats, np.log(len(text) / len(words))],
        np.sqrt(np.array(shares) / len(text)),
    ))


def style_features(text: Column) -> Column:
    """Features as array<double>; null for texts without words."""

    @F.arrow_udf("array<double>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([style(t) for t in values(texts)], pa.list_(pa.float64()))

    return run(text.cast("binary"))


def fit_logistic(features: np.ndarray, good: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method; the first feature is constant."""
    scale = np.r_[1.0, features[:, 1:].std(axis=0).clip(1e-9)]
    x, weights = features / scale, np.zeros(features.shape[1])
    penalty = np.diag(np.r_[1e-6, np.full(len(weights) - 1, ridge)])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (good - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights / scale


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, level: str, prior: Column) -> DataFrame:
    """Adds ``level``: the rate ``good / n`` of each group, drawn towards ``prior`` as far as its size warrants."""
    # Spread between groups beyond what their sizes explain, by the method of moments.
    noise = F.sum(prior * (1 - prior))
    spread = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - prior, 2)) - noise
    found = groups.agg(noise.alias("noise"), spread.alias("spread"), (F.sum("n") - F.count("*")).alias("n")).first()
    between = max(found.spread or 0.0, 0.0) / max(found.n or 0, 1)
    within = (found.noise or 0.0) / max(groups.count(), 1)
    strength = min(max(within / between - 1, 1.0), 1e6) if between > 0 else 1e6
    return groups.withColumn(level, (F.col("good") + prior * strength) / (F.col("n") + strength))


@dataclass(frozen=True)
class QualityModel:
    """Classifier weights, the corpus-wide rate of good documents, and the rates of hosts and paths."""

    weights: list[float]
    rate: float
    sites: DataFrame  # host, path, site_rate

    def evidence(self, features: Column) -> Column:
        """Log-odds that a document is good by its text alone."""
        terms = F.zip_with(features, F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        return F.greatest(F.lit(-30.0), F.least(F.lit(30.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)))

    def score(self, docs: DataFrame, features: Column, host: Column, path: Column) -> DataFrame:
        """``docs`` with ``quality``, the probability of being good (0 for texts without words)."""
        sites = self.sites.select(F.struct("*").alias("site"))
        joined = docs.join(sites, host.eqNullSafe(F.col("site.host")) & path.eqNullSafe(F.col("site.path")), "left")
        shift = _log_odds(F.coalesce("site.site_rate", F.lit(self.rate))) - _log_odds(F.lit(self.rate))
        posterior = 1 / (1 + F.exp(-(self.evidence(features) + shift)))
        return joined.withColumn("quality", F.when(features.isNotNull(), posterior).otherwise(0.0)).drop("site")


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """From (doc_id, host, path, features) of all documents and (doc_id, quality) of some.

    Without usable labels every text counts as good. With labels of one class
    only, the penalty keeps the weights finite.
    """
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("good"))
    judged = documents.where("features IS NOT NULL").join(known, "doc_id")
    sample = first_by_hash(judged, F.xxhash64("doc_id"), LABELLED_SAMPLE, "features").select("features", "good").toPandas()
    if len(sample):
        weights = fit_logistic(np.vstack(sample["features"]), sample["good"].to_numpy(dtype=float)).tolist()
    else:
        weights = [30.0]
    model = QualityModel(weights, 0.5, documents)
    p = 1 / (1 + F.exp(-model.evidence(F.slice("features", 1, len(weights)))))
    judged = documents.where("features IS NOT NULL").select("host", "path", p.alias("p"))
    paths = stored(judged.groupBy("host", "path").agg(F.sum("p").alias("good"), F.count("*").alias("n")), "quality-paths")
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    rate = min(max(total if total is not None else 0.5, 1e-6), 1 - 1e-6)
    hosts = stored(_shrunk(paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")), "host_rate",
                           F.lit(rate)).select(F.col("host").alias("of"), "host_rate"), "quality-hosts")
    within = stored(paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))), "quality-within")
    bounded = F.least(F.greatest(F.col("site_rate"), F.lit(1e-6)), F.lit(1 - 1e-6))
    sites = _shrunk(within, "site_rate", F.col("host_rate")).select("host", "path", bounded.alias("site_rate"))
    return QualityModel(weights, rate, stored(sites, "quality-sites"))


def _features_of(docs: DataFrame) -> DataFrame:
    """Documents name their source, which serves as host; each language of a source is a path on it."""
    return docs.select("doc_id", F.col("source").alias("host"), F.col("lang").alias("path"), style_features(F.col("text")).alias("features"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, accept_from: float = ACCEPT_FROM) -> DataFrame:
    """The rows of ``docs`` whose quality is ``accept_from`` or more; columns unchanged."""
    model = fit_quality(stored(_features_of(docs), "quality-features"), labels)
    packed = docs.select(F.struct("*").alias("doc"), style_features(F.col("text")).alias("features"))
    scored = model.score(packed, F.col("features"), F.col("doc.source"), F.col("doc.lang"))
    return scored.where(F.col("quality") >= accept_from).select("doc.*")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the corpus: its quality (0 to 1) and whether it is accepted."""
    docs = stored(_features_of(read_table(spark, tables_dir, "documents", ["doc_id", "source", "lang", "text"])), "quality-features")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels", ["doc_id", "quality"]))
    scored = model.score(docs, F.col("features"), F.col("host"), F.col("path"))
    return scored.select("doc_id", "quality", (F.col("quality") >= ACCEPT_FROM).alias("accepted"))
