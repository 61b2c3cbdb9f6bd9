"""The corpus pipeline on a small invented corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_chain_and_take_effect(spark, documents, tmp_path):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(80):
        good = i % 4 > 0
        words = rng.choices(vocabulary, k=60)
        text = " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)
        rows.append((i, text + "\nThis footer line stands in every single document here", "en", f"s{i % 3}"))
    rows += [(100, rows[1][1], "en", "s1"), (101, None, "en", "s1"), (None, rows[2][1], None, None)]
    rows += [(200, " ".join(rng.choices(vocabulary, k=60)) + rows[0][1][-55:], "en", "s2")]  # keeps the footer
    docs = documents(*rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        sizes.append(docs.count())
    assert sizes[:3] == [63, 63, 61]
    assert sum("footer" in r.text for r in docs.collect()) <= 3
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.where("n_tokens = size(ids) AND n_tokens > 0").count() == sizes[3]
