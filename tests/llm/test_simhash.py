"""SimHash groups against a plain all-pairs computation on small corpora."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from touchline.llm.components import component_labels
from touchline.llm.simhash import drop_near_duplicates, fingerprint, linked_fingerprints, near_duplicates, simhash, segments_for


def plain_fingerprint(text, n=4):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(pairs, nodes):
    label = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


ODD_TEXTS = [None, "", " \t\n", "one", "one two three", "ÄÖ É a b c d e f", "a b c d " * 5, "x\x0by\x0cz\x1cq w e"]


def test_fingerprint_equals_the_definition():
    rng = random.Random(5)
    texts = ODD_TEXTS + [" ".join(rng.choices("Red green blue cat DOG x yz".split(), k=k)) for k in range(1, 60)]
    for text in texts:
        assert fingerprint(None if text is None else text.encode(), 4) == plain_fingerprint(text), text


def test_shingle_hash_is_sparks_xxhash64(spark):
    df = spark.createDataFrame([("one two three four",)], "t string").select(F.xxhash64("t"), simhash(F.col("t")))
    a, b = df.first()
    assert a == b  # a single shingle: its hash is the fingerprint


@pytest.mark.parametrize("max_bits,segments", [(4, 3), (3, 4), (5, 2)])
def test_links_equal_all_pairs(spark, max_bits, segments):
    rng = random.Random(7)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for p in list(prints):
        for _ in range(4):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 7))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"), max_bits, segments)
    got = {tuple(r) for r in found.collect()}
    mask = (1 << 64) - 1
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= max_bits}
    assert got == want


def test_components_equal_plain_labels(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    pairs += [(i, i + 1) for i in range(1000, 1100)] + [(2000, i) for i in range(2001, 2100)] + [(5, 5)]
    got = dict(map(tuple, component_labels(spark.createDataFrame(pairs, "a long, b long").repartition(7)).collect()))
    want = plain_components(pairs, {x for p in pairs for x in p})
    assert all(got.get(x, x) == label for x, label in want.items())
    assert component_labels(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_equal_all_pairs(documents):
    rng = random.Random(11)
    base = [rng.choices("abcdefghijklmnopqrstuvwxyz", k=400) for _ in range(6)]
    rows = []
    for i in range(60):
        words = list(base[i % 6])
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(400)] = "changed"
        rows.append((1000 - i, " ".join(words)))
    rows += [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(3, "one"), (None, "one"), (None, "alone and without id")]
    got = [tuple(r) for r in near_duplicates(documents(*rows)).collect()]
    prints = [plain_fingerprint(t) for _, t in rows]
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    label = plain_components(pairs, range(len(rows)))
    firsts = {}
    for k, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            firsts[label[k]] = min(doc_id, firsts.get(label[k], doc_id))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = [(rows[k][0], signed[k], firsts.get(label[k])) for k in range(len(rows))]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_one_row_of_each_group_stays(documents):
    docs = documents((1, "a b c d e"), (2, "A b c d e"), (2, "A b c d e"), (None, "p q r s t"), (4, None), (5, ""))
    docs = docs.withColumn("row", F.lit("kept")).withColumn("doc", F.lit(1))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "") for r in kept.collect()) == ["", "a b c d e", "p q r s t"]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_large_tables_use_fewer_segments():
    assert [segments_for(n) for n in (0, 1000, 10**6, 10**9, 10**12)] == [3, 3, 3, 2, 2]
