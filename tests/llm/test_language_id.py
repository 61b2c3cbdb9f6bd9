"""Language identification: exact code lengths on small trees, and held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from touchline.llm.language_id import identify, learn

WORDS = {"en": "the and of with this that from over house water light".split(),
         "de": "der und von mit dieses dass über haus wasser licht straße".split(),
         "fr": "le et de avec cette que où maison été lumière eau".split()}


def sentences(rng, lang, n, k=12):
    return [" ".join(rng.choices(WORDS[lang], k=k)) for _ in range(n)]


def plain_bits(learned, text, order):
    """PPM with escape method C, written out byte by byte."""
    seen = defaultdict(Counter)
    lead = b"\n" * order
    for t in learned:
        b = lead + t.lower().encode()
        for i in range(order, len(b)):
            for k in range(order + 1):
                seen[b[i - k : i]][b[i]] += 1
    b, bits = lead + text.lower().encode(), 0.0
    for i in range(order, len(b)):
        for k in range(order, -1, -1):
            follow = seen.get(b[i - k : i])
            if follow and b[i] in follow:
                bits -= math.log2(follow[b[i]] / (follow.total() + len(follow)))
                break
            if follow:
                bits -= math.log2(len(follow) / (follow.total() + len(follow)))
        else:
            bits += 8
    return bits


def test_code_lengths_are_exact(documents):
    rng = random.Random(1)
    learned = {lang: sentences(rng, lang, 8) for lang in WORDS}
    docs = documents(*[(i, t, lang) for lang in WORDS for i, t in enumerate(learned[lang])])
    trees = learn(docs)
    texts = ["the house", "", "xyz über 漢字!", "été " * 40, "a"]
    got = trees.code_lengths(texts)
    for row, text in zip(got, texts):
        for bits, lang in zip(row, trees.languages):
            assert abs(bits - plain_bits(learned[lang], text, 4)) < 1e-2 + 1e-5 * bits, (text, lang)


def test_held_out_accuracy_and_odd_rows(documents):
    rng = random.Random(2)
    rows = [(i, t, lang) for lang in WORDS for i, t in enumerate(sentences(rng, lang, 60))]
    trees = learn(documents(*rows, (1, None, "en"), (2, "no language", None)))
    new = [(lang, t) for lang in WORDS for t in sentences(rng, lang, 40, 4)]
    docs = documents(*[(i, t, lang) for i, (lang, t) in enumerate(new)], (900, None, "en"), (901, "123 !", "en"), (902, "", "fr"))
    out = docs.select("doc_id", "lang", identify(F.col("text"), trees).alias("g")).select("doc_id", "lang", "g.*").toDF(
        "doc_id", "lang", "pred", "score").collect()
    odd = [r for r in out if r.doc_id >= 900]
    assert {(r.pred, r.score) for r in odd} == {("und", 0.0)}
    scored = [r for r in out if r.doc_id < 900]
    assert sum(r.pred == r.lang for r in scored) / len(scored) > 0.97
    assert all(0 <= r.score <= 1 for r in scored)


def test_nothing_to_learn_from(documents):
    docs = documents((1, "text", None))
    assert learn(docs) is None
    assert docs.select(identify(F.col("text"), None).alias("g")).first().g.lang == "und"
