"""Secret scans against plain regular expressions. All credentials here are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from touchline.llm.secrets import RULES, Rule, blob_id, findings, scan_by_increments, scan_new, secret_scan_job

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_spans_equal_plain_regular_expressions(documents):
    rng = random.Random(6)
    parts = ["token=abc ", "secret=token:abcdefgh ", 'API_KEY": "x9/+=-_.zz" ', "AKIA" + "A1" * 8, "AKIAAKIA", "0a" * 12, "0a" * 11,
             "é😀\n", " plain words ", "Password : hunter22", "apikey=", "\x00", "g"]
    texts = [None, "", "x" * 5000] + ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(200)]
    docs = documents(*enumerate(texts), (3, texts[3]), (None, texts[4]))
    ledger = scan_new(docs)
    rows = findings(docs.select("text", blob_id(F.col("text")).alias("blob")), ledger).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert [tuple(s) for s in row.spans] == plain(row.text), row.text
    assert ledger.count() == len(set(t or "" for t in texts))


def test_only_unseen_blobs_and_rules_are_scanned(documents):
    first = documents((1, "token=aaaaaaaa"), (2, "nothing"))
    ledger = scan_new(first)
    assert scan_new(first, ledger).count() == 0
    later = documents((1, "token=aaaaaaaa"), (3, "token=bbbbbbbb"))
    assert scan_new(later, ledger).count() == 1
    wider = (*RULES, Rule("pin", r"pin\d+", version=2))
    again = scan_new(later, ledger, wider).collect()
    assert sorted(r.rules for r in again) == [["assign@1", "access@1", "hex@1", "pin@2"], ["pin@2"]]
    assert scan_new(first.limit(0)).count() == 0


def test_a_table_is_scanned_in_increments(spark, documents, tmp_path, monkeypatch):
    texts = [f"token=aaaaaaa{i % 7}" for i in range(40)] + [f"only here, secret=bbbbbb{i}" for i in range(20)]
    docs = documents(*enumerate(texts), (None, texts[0]))
    assert scan_by_increments(docs).count() == len(set(texts))

    ledgers = []
    monkeypatch.setattr("touchline.llm.secrets.scan_new", lambda part, ledger=None: ledgers.append(ledger) or scan_new(part, ledger))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = secret_scan_job(spark, str(tmp_path)).collect()
    assert len(ledgers) == 2 and ledgers[1].count() > 0
    assert len(rows) == 61
    for r in rows:
        assert r.spans == ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in plain(texts[r.doc_id or 0]))
