"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from touchline.llm import phrases
from touchline.llm.phrases import PhraseCounter, PhraseTrie, collocations


def plain(rows, min_count, per_language):
    """rows: (lang, text)."""
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        candidates = {p for p, a in f.items() if a >= min_count and " " in p}
        scored = []
        for p in candidates:
            a, w = f[p], p.split(" ")
            if any(f" {p} " in f" {q} " and len(q) > len(p) and 100 * f[q] >= 80 * a for q in candidates):
                continue
            cuts = [(2000000 * a // (f[" ".join(w[:k])] + f[" ".join(w[k:])]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            scored.append((-score, -a, p.encode(), f[" ".join(w[:k])], f[" ".join(w[k:])]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:per_language], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_texts(seed, n):
    rng = random.Random(seed)
    stock = ["new york city", "New\tYork", "é ü", "the", "of the", "a b c d e", "Straße İ", "x\x1fy", "the the the the"]
    for i in range(n):
        yield rng.choice(["en", "fr", None, "und"]), "".join(rng.choice(stock) + rng.choice([" ", "  ", "\t", ", ", ".", "\n", "\x0b", "!? "])
                                                             for _ in range(rng.randint(0, 60)))


@pytest.fixture
def texts(spark):
    return lambda rows: spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")


def test_equals_counting_every_phrase(spark, texts):
    rows = [*made_up_texts(1, 250), ("en", None), ("en", ""), ("xx", " .. \n"), ("one", "word")]
    got = collocations(texts(rows), min_count=10, per_language=12)
    assert [t for _, t in got.dtypes] == ["string", "bigint", "string"] + ["bigint"] * 5
    want = plain(rows, 10, 12)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 30


def test_long_texts_are_counted_whole(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "_SLICE", 50)
    rng = random.Random(4)
    rows = [("en", " ".join(rng.choices("a b c".split(), k=3000))), ("en", "a,b." * 500), ("fr", "z" * 500)]
    # The small sizes hold in this process, so the counter is driven here and not in a task.
    for least, most in [(1, 1), (2, 2), (3, 4), (1, 3), (4, 4)]:
        counter, got = PhraseCounter(least, most, lambda lang, found: np.ones(len(found), bool), limit=30), Counter()
        batches = [b for lang, text in rows for b in counter.read(lang.encode(), text.encode())] + list(counter.finish())
        for b in batches:
            for r in b.to_pylist():
                got[r["lang"], f"{r['head']} {r['rest']}".rstrip()] += r["n"]
        want = Counter()
        for lang, text in rows:
            for piece in re.split("[.,]", text):
                w = piece.split()
                for words in range(least, most + 1):
                    want.update((lang, " ".join(w[i : i + words])) for i in range(len(w) - words + 1))
        assert got == want


def test_empty_table(texts):
    assert collocations(texts([("en", "a b")]).limit(0)).count() == 0


@pytest.mark.parametrize("words", [1, 2, 3, 4])
def test_trie_bursts_and_spills_its_largest_containers(words):
    trie, rng, want = PhraseTrie(words, burst=8), np.random.default_rng(1), Counter()
    for _ in range(20):
        rows, counts = np.unique(rng.integers(1, 7, size=(150, words)), axis=0, return_counts=True)
        trie.add(list(rows.T), counts)
        want.update(dict(zip(map(tuple, rows.tolist()), counts.tolist())))
    assert trie.size == len(want)
    assert any(type(x) is not dict for x in trie.root.values()) == (words > 2)
    some = list(trie.spill(len(want) // 2))
    assert trie.size <= len(want) // 2
    got = Counter()
    for columns, counts in [*some, *trie.spill(0)]:
        got.update(dict(zip(zip(*[c.tolist() for c in columns]), counts.tolist())))
    assert got == want and trie.size == 0
