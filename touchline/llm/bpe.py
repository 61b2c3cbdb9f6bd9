"""Exact byte-level BPE in one pass over a word, and the way back from ids to text.

Merging pairs by rank needs many passes over a word. The same ids follow from
dynamic programming over its prefixes: BPE gives every prefix exactly one last
token, so it is enough to store that token for each prefix. Candidates for the
last token are the vocabulary entries that end there, which a suffix automaton
(Aho-Corasick over the vocabulary) lists while it reads the word once. The
right one is the one that is *compatible* with the last token of the prefix
before it: merging the bytes of the two must give back these same two tokens.
Back-pointers from the end then spell out the ids.

Texts are cut into words first, as the vocabulary's pre-tokenizer does, and
each worker keeps a bounded memory of words it has already encoded.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import filterfalse

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.tables import read_table

#: How byte-level vocabularies cut text: contractions, then letters, digits or signs with one space before, then space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_DECODED_IDS = 1 << 19  # decoded at a time


def read_vocabulary(path: str | None = None) -> str:
    """The JSON text of a byte-level BPE tokenizer file; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def printable_bytes() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte -> that byte.

    Printable characters of Latin-1 stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens as bytes, the merges that make them, and the special tokens of a tokenizer file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        to_byte = printable_bytes()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = {i: bytes(map(to_byte.__getitem__, t)) for t, i in ids.items() if t not in self.special}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self.rank: dict[int, int] = {i: -1 for i in ids.values()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (ids[left], ids[right]), ids[left + right]
            self.merges[pair] = rank
            if token not in self.parts:
                self.parts[token], self.rank[token] = pair, rank


class PrefixEncoder:
    """Encodes one word by its prefixes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        special = set(vocabulary.special.values())
        self.size = {i: len(b) for i, b in vocabulary.bytes.items()}
        for token, spelled in vocabulary.bytes.items():
            if token not in special:
                self.automaton.add_word(spelled.decode("latin-1"), (len(spelled), token))
        self.automaton.make_automaton()
        self.compatible = lru_cache(1 << 16)(self._compatible)
        self.spelled, self.last = "", [None]  # of the word before: its bytes and the last token of each prefix

    def _compatible(self, left: int, right: int) -> bool:
        """Whether BPE keeps ``left`` and ``right`` apart when they stand next to each other.

        Walks back through the merges that made the two pieces at the border,
        latest first. The border would have been merged if its own merge came
        before the step that used up one of its pieces; among equal merges the
        one further left comes first.
        """
        rank, parts, merges = self.vocabulary.rank, self.vocabulary.parts, self.vocabulary.merges
        before = len(merges)
        while merges.get((left, right), before) >= before:
            if rank[left] > rank[right]:
                before, left = rank[left], parts[left][1]
            elif rank[right] >= 0:
                before, right = rank[right] + 1, parts[right][0]
            else:
                return True
        return False

    def __call__(self, word: str) -> list[int]:
        """The ids of ``word``. A word that starts like the one before it reuses the tokens of that prefix."""
        spelled = word.encode().decode("latin-1")
        shared, most = 0, min(len(spelled), len(self.spelled))
        while shared < most and spelled[shared] == self.spelled[shared]:
            shared += 1
        last = self.last[: shared + 1] + [None] * (len(spelled) - shared)
        for end, (size, token) in self.automaton.iter(spelled):
            if last[end + 1] is None:
                start = end + 1 - size
                if start == 0 or self.compatible(last[start], token):
                    last[end + 1] = token
        self.spelled, self.last = spelled, last
        ids, at = [], len(spelled)
        while at:
            ids.append(last[at])
            at -= self.size[last[at]]
        return ids[::-1]


def _sections(ends: np.ndarray, size: int) -> list[int]:
    """Bounds that cut rows, given the running sum of their sizes, into sections of about ``size``.

    They bound the memory of a step; only a single larger row makes a larger section.
    """
    return sorted({0, *np.flatnonzero(np.diff(ends // size, prepend=0)).tolist(), len(ends)})


class TextEncoder:
    """Cuts a column of texts into words, encodes every word it has not met yet, and joins the ids.

    Arrow cuts the texts at spaces and numbers the distinct pieces; only those
    are cut by the word pattern, each with the space before it. That is exact
    wherever no space that follows white space is followed by white space or
    the end; texts that have such a place, or a special token, are cut by the
    pattern as a whole.

    ``remembered`` words and texts of ``section`` bytes at a time bound the memory.
    """

    def __init__(self, special: dict[str, int], encode_word: Callable[[str], list[int]], remembered: int, section: int):
        self.encode_word, self.remembered, self.section = encode_word, remembered, section
        self.special = {t: np.array([i], dtype="<i4").tobytes() for t, i in special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        self.known: dict[str, bytes] = {}  # word -> ids as int32 bytes

    def _words(self, text: str) -> tuple[list[str], list[bytes]]:
        """The words of ``text`` and the ids of each."""
        words = WORDS.findall(text)
        for word in sorted(set(filterfalse(self.known.__contains__, words))):
            self.known[word] = array("i", self.encode_word(word)).tobytes()
        return words, list(map(self.known.__getitem__, words))

    def _whole(self, text: str) -> bytes:
        parts = self.cut.split(text) if self.special else [text]
        return b"".join(self.special.get(part) or b"".join(self._words(part)[1]) for part in parts)

    def _encode(self, texts: pa.Array) -> pa.Array:
        split = pc.split_pattern(texts, " ")
        coded, ends = split.values.dictionary_encode(), split.offsets.to_numpy()
        pieces, at, firsts = coded.dictionary, coded.indices.to_numpy(), ends[:-1]

        def blank(start: int, stop: int | None) -> np.ndarray:
            """Whether the pieces are empty or have white space there."""
            end = pc.utf8_slice_codeunits(pieces, start, stop)
            return pc.or_(pc.utf8_is_space(end), pc.equal(end, "")).to_numpy(zero_copy_only=False)

        opens = blank(0, 1)
        inexact = np.concatenate(([False], blank(-1, None)[at[:-1]] & opens[at[1:]]))
        inexact[firsts] = False
        whole = np.logical_or.reduceat(inexact, firsts)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)

        # One run of the pattern cuts all pieces: each starts at a word with a space in front.
        words, ids = self._words("".join(pc.binary_join_element_wise(" ", pieces.filter(pa.array(~opens)), "").to_numpy(
            zero_copy_only=False)))
        of_words = id_lists(ids)
        heads = np.flatnonzero(pc.starts_with(pa.array(words, pa.string()), " ").to_numpy(zero_copy_only=False))
        joined = pa.ListArray.from_arrays(pa.array(of_words.offsets.to_numpy()[np.append(heads, len(words))]), of_words.values)
        blanks = [self._whole(" " + p) for p in pieces.filter(pa.array(opens)).to_pylist()]
        starts = [self._whole(texts[i].as_py() if w else pieces[at[a]].as_py()) for i, (a, w) in enumerate(zip(firsts, whole))]
        entries = pa.concat_arrays([joined, id_lists([*blanks, *starts, b""])])

        place = np.empty(len(pieces), dtype=np.int64)
        place[~opens], place[opens] = np.arange(len(joined)), len(joined) + np.arange(len(blanks))
        entry = np.where(np.repeat(whole, np.diff(ends)), len(entries) - 1, place[at])
        entry[firsts] = len(joined) + len(blanks) + np.arange(len(texts))
        lists = entries.take(pa.array(entry))
        return pa.ListArray.from_arrays(pa.array(lists.offsets.to_numpy()[ends]), lists.values)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """The ids (list<int32>) of each text; null and empty texts have none."""
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *self.sections(texts)])

    def sections(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The same, a section at a time."""
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
        bounds = _sections(sizes, self.section)
        for a, b in zip(bounds, bounds[1:]):
            if len(self.known) > self.remembered:
                self.known = {}
            yield self._encode(pc.fill_null(texts.slice(a, b - a), ""))


def id_lists(encoded: list[bytes]) -> pa.Array:
    """A list<int32> array from the int32 bytes of each row."""
    offsets = np.concatenate(([0], np.cumsum([len(e) // 4 for e in encoded]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))


@lru_cache(1)
def _vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


@lru_cache(1)
def _encoder(text: str) -> TextEncoder:
    vocabulary = _vocabulary(text)
    return TextEncoder(vocabulary.special, PrefixEncoder(vocabulary), remembered=100_000, section=1 << 19)


@lru_cache(1)
def _byte_table(text: str) -> pa.Array:
    """The bytes of every token, at the place of its id."""
    spelled = _vocabulary(text).bytes
    return pa.array([spelled.get(i) for i in range(max(spelled) + 1)], pa.large_binary())


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids (array<int>) of ``text``; null and empty texts have none.

    ``vocabulary`` is the JSON text of a byte-level tokenizer file
    (:func:`read_vocabulary`). Strings of special tokens in a text become their ids.
    """

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary)
        for texts in batches:
            yield from encoder.sections(texts)
            pa.default_memory_pool().release_unused()

    return run(text)


def _spell(lists: pa.Array, spelled: pa.Array) -> pa.Array:
    """The texts of lists of ids: the bytes of all tokens, taken one after the other, are those of the texts."""
    tokens = spelled.take(lists.flatten())
    at = np.frombuffer(tokens.buffers()[1], np.int64) if len(tokens) else np.zeros(1, np.int64)
    ends = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())))
    texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(at[ends]), tokens.buffers()[2]])
    try:
        return texts.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:  # not UTF-8
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def decode(ids: Column, vocabulary: str) -> Column:
    """The text that token ids spell; bytes that are not UTF-8 become U+FFFD. Null ids give an empty text."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelled = _byte_table(vocabulary)
        for lists in batches:
            sizes = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(), dtype=np.int64)
            bounds = _sections(sizes, _DECODED_IDS)
            for a, b in zip(bounds, bounds[1:]):
                yield _spell(lists.slice(a, b - a), spelled)
            pa.default_memory_pool().release_unused()

    return run(ids)


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """doc_id, source, n_tokens and ``ids`` of every text of ``docs``."""
    ids = encode(F.col("text"), read_vocabulary(vocabulary_path))
    return docs.select("doc_id", "source", ids.alias("ids")).select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


def bpe_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the corpus: number of tokens, SHA-256 of its ids and of the text decoded from them."""
    vocabulary = read_vocabulary()
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    encoded = docs.select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), vocabulary).cast("binary"), 256).alias("decoded_sha256"),
    )
