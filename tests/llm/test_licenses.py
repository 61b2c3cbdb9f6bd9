"""Licence scans against plain regular expressions and made-up notices."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from touchline.llm.licenses import PHRASES, Template, licence_places, scan_licences

MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"


def plain(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = sorted((i, t.label) for t in PHRASES for i in range(len(words)) if words[i : i + len(t.text.split())] == t.text.split())
    return (doc_id, len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({x for _, x in at})))


def test_phrases_equal_a_plain_search(documents):
    rng = random.Random(3)
    stock = ["cc", "by", "CC-BY", "cc_by", "General", "public", "LICENSE", "all rights", "reserved.", "é", "İ", "general public license", "42", "\n"]
    rows = [(i, "".join(rng.choice(stock) + rng.choice([" ", "  ", "-", "", "\x7f"]) for _ in range(rng.randint(0, 40)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "cc"), (903, "by cc by cc by"), (904, " x " * 200_000 + "all rights reserved"), (None, "cc by")]
    rows += [rows[5]] * 3
    docs = documents(*rows).withColumn("content", F.lit(1)).withColumn("words", F.lit("x"))
    got = [tuple(r)[:6] for r in scan_licences(docs).collect()]
    assert sorted(got, key=str) == sorted((plain(*r) for r in rows), key=str)


@pytest.mark.parametrize("text, found", [
    (MIT, True),
    ("Some words before. " + MIT.replace("hereby ", "").replace("a copy", "one copy"), True),
    (MIT.replace("free of charge", "entirely free of any charge"), True),
    ("Permission is hereby granted to leave early.", False),
    ("free of charge, to any person", False),
])
def test_passages_may_differ_a_little(documents, text, found):
    row = scan_licences(documents((1, text))).first()
    assert (row.labels == "mit") == found and row.base_labels == "" and row.n_base == 0
    assert 0.7 <= row.score <= 1 if found else row.score == 0


def test_a_changed_passage_is_one_place(documents):
    text = f"{MIT.replace('free of', 'free and clear of')} and again {MIT}"
    places = licence_places(documents((1, text)), [Template("mit", MIT.lower().replace(",", ""), 0.7)])
    assert [r.start for r in places.orderBy("start").collect()] == [0, 20]


def test_empty_table_and_bad_templates(documents):
    docs = documents((1, "cc by"))
    assert scan_licences(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        licence_places(docs, [Template("x", "word")])
