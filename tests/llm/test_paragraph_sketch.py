"""Recovered paragraph differences against plain set differences."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from touchline.llm import paragraph_sketch as sketch


def test_peeling_recovers_exactly_what_differs(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(150):
        a = [rng.getrandbits(64) - (1 << 63) for _ in range(rng.choice([0, 1, 5, 30, 200]))]
        rows.append((a, [x for x in a if rng.random() < 0.6] + [rng.getrandbits(63) for _ in range(rng.choice([0, 2, 40]))]))
    df = spark.createDataFrame(rows, "a array<long>, b array<long>")
    for r in df.select("a", "b", sketch.differing_digests(F.col("a"), F.col("b")).alias("d")).collect():
        assert sorted(r.d) == sorted(set(r.a) ^ set(r.b))


def test_digests_that_cannot_be_peeled_are_recovered_too(spark):
    rng = random.Random(2)
    shared = [rng.getrandbits(63) for _ in range(10)]
    # "one" and its twin differ in a bit that chooses neither block nor cell; the crowd all falls into one block.
    one = shared[0] ^ (1 << 40)
    crowd = [rng.getrandbits(31) << 32 for _ in range(1500)]
    rows = [(shared + [one], shared + [one ^ 256]), (shared + [one, one ^ 256], shared), (shared + crowd[:700], shared + crowd[700:])]
    df = spark.createDataFrame(rows, "a array<long>, b array<long>")
    found = df.select("a", "b", sketch.differing_digests(F.col("a"), F.col("b")).alias("d"), sketch.likeness(F.col("a"), F.col("b")).alias("near"))
    for r in found.collect():
        a, b = set(r.a), set(r.b)
        assert sorted(r.d) == sorted(a ^ b)
        assert abs(r.near - len(a & b) / len(a | b)) < 1e-9


def test_salted_cells_part_digests_that_share_theirs(spark):
    df = spark.createDataFrame([([5 << 40], [5 << 40 | 1])], "a array<long>, b array<long>")

    def peeled(salt):
        cells = [sketch._sketch(F.col(c), 256, salt) for c in "ab"]
        return sketch._peeled(F.zip_with(*cells, sketch._minus), 256, salt)

    stuck, parted = df.select(peeled(0), peeled(1)).first()
    assert stuck is None
    assert sorted(parted) == [5 << 40, 5 << 40 | 1]


def test_likeness_equals_shared_over_all_pieces(spark):
    texts = ["", None, "one\ntwo\nthree", "one\ntwo\nfour", "one\none\ntwo\nthree", "x" * 1000, "x" * 900 + "é" * 100, "\n\n"]
    rows = [(i, a, b) for i, a in enumerate(texts) for b in texts]
    df = spark.createDataFrame(rows, "fingerprint_a int, a string, b string").withColumnRenamed("fingerprint_a", "id")
    pieces = lambda t: {line[i : i + 128] for line in (t or "").split("\n") for i in range(0, len(line), 128)}
    both = df.select("id", F.col("a").alias("a"), "b", F.col("a").alias("ta"), F.col("b").alias("tb"))
    for r in sketch.compare_versions(both, "a", ["b"]).collect():
        a, b = pieces(r.ta), pieces(r.tb)
        assert abs(r.near_b - (len(a & b) / len(a | b) if a | b else 1.0)) < 1e-9
        assert (r.fingerprint_a == r.fingerprint_b) == (a == b)


def test_stored_fingerprints_are_compared_without_their_texts(spark):
    lines = [f"line {i}" for i in range(300)]
    versions = ["\n".join(lines), "\n".join(lines[:100] + ["new", "lines"] + lines[102:]), "\n".join(lines[:3]), "", None]
    texts = spark.createDataFrame(list(enumerate(versions)), "id int, text string").withColumn("digests", sketch.digests(F.col("text")))
    for size, alike in ((8, [(0, 1), (2, 3), (2, 4), (3, 4)]), (256, [(0, 1), (0, 2), (1, 3), (2, 4)])):
        rows = texts.select("id", "digests", sketch.fingerprint(F.col("digests"), size).alias("print")).collect()
        pairs = [(i, j, rows[i].print, rows[j].print) for i in range(5) for j in range(5)] + [(0, 0, None, rows[0].print)]
        prints = spark.createDataFrame(pairs, "i int, j int, a string, b string")
        found = prints.select("i", "j", "a", sketch.differing_by_fingerprints(F.col("a"), F.col("b"), size).alias("d")).collect()
        for r in found:
            if r.a is None:
                assert r.d is None
            elif r.d is None:
                assert (r.i, r.j) not in alike and r.i != r.j
            else:
                assert sorted(r.d) == sorted(set(rows[r.i].digests) ^ set(rows[r.j].digests))
