"""Quality: held-out accuracy on invented good and junk texts, and the effect of sites."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from touchline.llm.quality import _features_of, fit_quality, keep_good_documents

WORDS = "the river runs past an old mill where people meet and talk about weather bread".split()


def text(rng, good):
    words = rng.choices(WORDS, k=rng.randint(20, 60))
    return " ".join(words).capitalize() + "." if good else " ".join(w.upper() + "!!" for w in words)


def corpus(documents, rng, n=400):
    rows, labels = [], []
    for i in range(n):
        good = rng.random() < 0.7
        rows.append((i, text(rng, good), "en", f"site{i % 7}"))
        labels.append((i, int(good), 0))
    return rows, labels


def test_held_out_accuracy(spark, documents):
    rows, labels = corpus(documents, random.Random(3))
    odd = [(900, None, "en", "site1"), (901, " \n", None, None), (None, rows[0][1], None, None)]
    docs = documents(*rows, *odd).withColumn("features", F.lit(1)).withColumn("site", F.lit(2))
    known = spark.createDataFrame(labels[:100] + [(None, 1, 0), (1, None, 0)], "doc_id long, quality int, toxic int")
    kept = keep_good_documents(docs, known)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    good = {i for i, q, _ in labels if q}
    assert len((ids - {None}) ^ good) <= 4
    assert not ids & {900, 901}
    assert keep_good_documents(docs.limit(0), known).count() == 0
    assert keep_good_documents(docs, known.limit(0)).count() == len(rows) + 1  # nothing known against any text


def test_sparse_sites_shrink_towards_the_level_above(spark):
    rng = np.random.default_rng(0)
    rows = []
    for host, rate, n in (("good", 0.95, 400), ("bad", 0.05, 400), ("bad/", 0.5, 1), ("mid", 0.5, 400)):
        for i in range(n):
            good = rng.random() < rate
            rows.append((len(rows), host.strip("/"), "new" if "/" in host else "old", [1.0, float(good)], int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, host string, path string, features array<double>, quality int")
    model = fit_quality(docs.drop("quality"), docs.select("doc_id", "quality"))
    rates = {(r.host, r.path): r.site_rate for r in model.sites.collect()}
    assert rates["good", "old"] > 0.8 > 0.6 > rates["mid", "old"] > 0.4 > 0.2 > rates["bad", "old"]
    assert rates["bad", "new"] < 0.5  # one document says little, its host says more


def test_features_are_null_without_words(documents):
    out = _features_of(documents((1, None), (2, ""), (3, "a"))).collect()
    assert [r.features is None for r in sorted(out, key=lambda r: r.doc_id)] == [True, True, False]
