"""Line dedup against a plain dictionary of lines."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from touchline.llm.line_dedup import SortedRuns, drop_common_lines, keepers, without_common_lines

SPACE = " \t\n\x0b\x0c\r"
LONG = "This line is long enough to count as boilerplate text"


def plain(rows, min_documents=5):
    """Expected (doc_id, kept text, lines, dropped) of rows with distinct ids."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_documents or max(holders[key(x)]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_equals_a_plain_dictionary(documents):
    rng = random.Random(2)
    pool = [f"{i} {'é' * (i % 9)} some words that repeat in many texts {i}" for i in range(25)]
    rows = [(i, "\n".join(rng.choice([f" {x}\r", x.upper().replace("É", "é"), x, "short", ""])
                          for x in rng.choices(pool, k=rng.randint(1, 14)))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "\n\n"), (503, LONG), (504, "x" * 39), (505, "é" * 39), (506, "é" * 40)]
    rows += [(600 + i, "é" * 39 + "\n" + "é" * 40 + "\n" + " " + "y" * 40) for i in range(6)]
    got = drop_common_lines(documents(*rows)).select("doc.doc_id", F.coalesce("kept_text", F.lit("")), "n_lines", "n_dropped")
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_repeated_and_null_ids_keep_one_line(documents):
    docs = documents(*[(7, LONG)] * 3, *[(None, LONG)] * 3).withColumn("row", F.lit("mine")).withColumn("key", F.lit(0))
    out = without_common_lines(docs)
    assert out.columns == docs.columns
    rows = out.collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows if r.text) == [(7, LONG)]
    assert len(rows) == 6 and {r.n_chars for r in rows} == {0, len(LONG)}
    assert without_common_lines(docs.limit(0)).count() == 0


def test_a_text_that_loses_nothing_is_unchanged(documents):
    rows = [(1, None), (2, ""), (3, LONG + "\n" + LONG)]
    assert sorted(((r.doc_id, r.text) for r in without_common_lines(documents(*rows)).collect())) == rows


def test_texts_are_found_and_rewritten_in_separate_tasks(documents, capsys):
    drop_common_lines(documents(*[(i, LONG) for i in range(6)])).explain()
    rewriting, finding = capsys.readouterr().out.split("SortMergeJoin")
    assert "ArrowEvalPython" in rewriting and "Exchange" not in rewriting
    assert "Exchange" in finding.split("ArrowEvalPython")[0]


def test_runs_compact_and_never_repeat_a_key(spark):
    runs = SortedRuns()
    seen = set()
    for start in range(0, 45, 5):
        batch = spark.range(start, start + 12).select(F.encode(F.col("id").cast("string"), "utf-8").alias("key"))
        new = runs.unseen(batch)
        runs.add(new)
        seen |= set(range(start, start + 12))
    stored = [int(bytes(r.key)) for level in runs.levels for run in level for r in run.collect()]
    assert sorted(stored) == sorted(seen)
    assert [len(level) for level in runs.levels] == [1, 2]


def test_later_batches_read_compacted_runs(spark, monkeypatch):
    read, unseen = [], SortedRuns.unseen
    added, add = [], SortedRuns.add
    monkeypatch.setattr(SortedRuns, "unseen", lambda runs, lines: read.append([len(x) for x in runs.levels]) or unseen(runs, lines))
    monkeypatch.setattr(SortedRuns, "add", lambda runs, keys, level=0: added.append(level) or add(runs, keys, level))
    rows = [(i, i, bytes([i % 17]), [0]) for i in range(120)]
    kept = keepers(spark.createDataFrame(rows, "row long, doc_id long, key binary, positions array<int>")).collect()
    assert {bytes(r.key): r.row for r in kept} == {key: row for row, _, key, _ in rows}
    assert len(kept) == 17
    assert read[-1] == [1, 1]
    # No run is made of the last batch, which nothing would read.
    assert added.count(0) == len(read) - 1


def test_keeper_does_not_depend_on_the_number_of_batches(spark):
    rows = [(i, i % 50, f"{i % 7}".encode(), [0]) for i in range(200)]
    lines = spark.createDataFrame(rows, "row long, doc_id long, key binary, positions array<int>")
    results = [sorted((bytes(r.key), r.row) for r in keepers(lines, n).collect()) for n in (1, 3, 8)]
    assert results[0] == results[1] == results[2] and len(results[0]) == 7
