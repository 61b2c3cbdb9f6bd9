"""Source mixing: targets against plain water-filling, and the words and documents taken against the targets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from touchline.llm.mixing import apply_mix, fill_targets, mix_documents, plan_mix, word_count


def plain_targets(sizes, weights, epochs=3):
    left, open_, target = sum(sizes), set(range(len(sizes))), {}
    while True:
        share = {i: left * weights[i] / sum(weights[j] for j in open_) for i in open_}
        over = [i for i in open_ if share[i] > epochs * sizes[i]]
        if not over:
            return [target.get(i, share.get(i)) for i in range(len(sizes))]
        for i in over:
            target[i] = epochs * sizes[i]
            left -= target[i]
            open_.remove(i)


def test_targets_equal_plain_water_filling(spark):
    rng = random.Random(1)
    for n in (1, 2, 5, 30):
        sizes = [rng.choice([1, 10, 500, 20000]) for _ in range(n)]
        weights = [float((5, 2, 1)[i % 3]) for i in range(n)]
        df = spark.createDataFrame(list(zip(range(n), sizes, weights)), "source int, source_size long, weight double")
        got = [r.target for r in fill_targets(df, sum(sizes)).orderBy("source").collect()]
        assert all(abs(a - b) < 1e-6 * sum(sizes) for a, b in zip(got, plain_targets(sizes, weights)))


def test_taken_words_meet_the_targets(documents):
    rng = random.Random(8)
    docs = documents(*[(i, "w " * rng.randint(0, 50), None, rng.choice(["a", "b", "b", "b", "c", "é", None])) for i in range(400)],
                     (5, "repeated id", None, "a"), (None, "no id", None, "a"), (None, "no id", None, "a"), (900, None, None, "z"))
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    run = lambda: apply_mix(sizes, plan_mix(sizes), F.col("doc_id"), F.col("source"), F.col("size")).select(
        "doc_id", "source", "size", "mix.target", (F.col("mix.repeats") * F.col("size") + F.col("extra")).alias("taken")).collect()
    rows = run()
    assert len(rows) == 404
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 3 for s in target)
    assert abs(sum(target.values()) - sum(r.size for r in rows)) < 1e-3
    assert sorted(map(str, run())) == sorted(map(str, rows))

    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    words, longest = defaultdict(int), defaultdict(int)
    for r in mixed.select("source", word_count(F.col("text")).alias("size")).collect():
        words[r.source] += r.size
    for r in rows:
        longest[r.source] = max(longest[r.source], r.size)
    assert all(abs(words[s] - target[s]) <= longest[s] / 2 + 1 for s in target)


def test_mixed_documents_are_whole(documents):
    rng = random.Random(3)
    text = lambda: "".join(rng.choice(["word", "é"]) + rng.choice([" ", "  ", "\n", "\n\n\t"]) for _ in range(rng.randint(1, 60)))
    # In "shared" all rows have the same id, and in "long" one document holds nearly all words.
    docs = documents(*[(i, text(), None, "abc"[i % 3]) for i in range(90)], *[(None, text(), None, "shared") for _ in range(60)],
                     (200, "a long\nline  \n" * 400, None, "long"), (201, "short\n", None, "long"))
    given, mixed = docs.collect(), Counter(mix_documents(docs).collect())
    assert set(mixed) <= set(given)
    for source in ("a", "b", "c", "shared"):
        copies = {mixed[r] for r in given if r.source == source}
        assert max(copies) - min(copies) <= 1
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    for plan in plan_mix(sizes).collect():
        of_source = [r for r in given if r.source == plan.source]
        words = sum(mixed[r] * len(r.text.split()) for r in of_source)
        assert abs(words - plan.target) <= max(len(r.text.split()) for r in of_source) / 2 + 1


def test_empty_table(documents):
    assert mix_documents(documents((1, "x")).limit(0)).count() == 0
