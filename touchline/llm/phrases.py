"""Collocations: phrases whose words stand together far more often than their parts do alone.

A text is lower-cased (A-Z), cut into pieces at sentence marks and line breaks,
and into words at blanks. Phrases never cross pieces, and every language has its
own counts.

Phrases are counted by length: single words in a first pass over the texts, pairs of
frequent words in a second, and in a third all longer phrases made of frequent pairs,
which every frequent phrase is. Each task counts
in a HAT-trie (Askitis and Sinha, 2007): hash containers below a shallow trie of
word ids, which burst into one container for each next word when they get large.
A full trie spills its largest containers as sorted runs. The runs of all tasks
are dealt out by the first two words, and each partition merges those of its prefixes.

Frequent phrases reach the tasks as a bitmap of hashed bits, as large for every table. A phrase let through by chance is counted and dropped
when the counts are merged, so results are exact.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.rows import FILTER_BITS, has_bit, hashed_bits, stored
from touchline.sources.tables import read_table

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase goes if a longer one around it has at least this percentage of its count.
COVERED_PERCENT = 80
PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"

_MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")  # pieces end at line breaks, words at spaces
_EDGE = re.compile(b"[ \n]")
_SLICE = 1 << 22  # bytes counted at a time; longer texts are cut between words
_ID_BITS = 21  # so that three ids fit a long
_RUN_ROWS = 200_000
_RUN_COLUMNS = ["lang", "head", "rest", "n"]


def _packed(columns: list[np.ndarray]) -> np.ndarray:
    """Up to three ids in one integer."""
    return reduce(lambda left, right: left << _ID_BITS | right, columns)


class _Node(dict):
    """An inner node of a trie: the containers and nodes below it by word id."""


class PhraseTrie:
    """Counts phrases of ``words`` word ids in hash containers below a shallow trie.

    A container belongs to a first word (to none for single words) and maps the ids
    after it, packed into one integer, to their count. One that grows beyond
    ``burst`` phrases becomes a node with a container for each next word.
    """

    def __init__(self, words: int, burst: int = 4096):
        self.words, self.burst, self.size, self.root = words, burst, 0, _Node()

    def add(self, columns: list[np.ndarray], counts: np.ndarray) -> None:
        """Count distinct phrases; ``columns`` are their first, second, ... ids."""
        first, *rest = columns if self.words > 1 else [np.zeros_like(counts), *columns]
        packed = _packed(rest)
        order = np.lexsort((packed, first))
        self._add(self.root, first[order], packed[order], counts[order], len(rest))

    def _add(self, node: _Node, heads: np.ndarray, rests: np.ndarray, counts: np.ndarray, left: int) -> None:
        starts = np.flatnonzero(np.diff(heads, prepend=-1))
        for head, a, b in zip(heads[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(heads)]):
            below = node.get(head)
            if type(below) is _Node:
                self._add(below, *self._next(rests[a:b], left), counts[a:b], left - 1)
                continue
            new = dict(zip(rests[a:b].tolist(), counts[a:b].tolist()))
            if below is None:
                node[head], before = new, 0
            else:
                before = len(below)
                for both in below.keys() & new.keys():
                    new[both] += below[both]
                below.update(new)
                new = below
            self.size += len(new) - before
            if len(new) > self.burst and left > 1:
                rest, n = np.array(sorted(new.items()), dtype=np.int64).T
                self.size -= len(new)
                node[head] = _Node()
                self._add(node[head], *self._next(rest, left), n, left - 1)

    @staticmethod
    def _next(rests: np.ndarray, left: int) -> tuple[np.ndarray, np.ndarray]:
        """The next ids, and what follows them."""
        below = _ID_BITS * (left - 1)
        return rests >> below, rests & ((1 << below) - 1)

    def _containers(self, node: _Node, path: int, left: int) -> Iterator[tuple[_Node, int, int]]:
        for key, below in node.items():
            if type(below) is _Node:
                yield from self._containers(below, path << _ID_BITS | key, left - 1)
            else:
                yield node, key, (path << _ID_BITS | key) << _ID_BITS * left

    def spill(self, keep: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
        """Take containers out, largest first, until at most ``keep`` phrases are left: columns of ids and counts."""
        tail = _ID_BITS * max(1, self.words - 1)
        rests, counts, paths, sizes = [], [], [], []

        def taken() -> tuple[list[np.ndarray], np.ndarray]:
            # More than three ids take more bits than a long has, so the first one is apart.
            heads, inside = (np.repeat(np.array(c, dtype=np.int64), sizes) for c in ([p >> tail for p in paths], [p & ((1 << tail) - 1) for p in paths]))
            packed = np.array(rests, dtype=np.int64) | inside
            ids = [packed >> _ID_BITS * i & ((1 << _ID_BITS) - 1) for i in reversed(range(max(1, self.words - 1)))]
            return ([heads, *ids] if self.words > 1 else ids), np.array(counts, dtype=np.int64)

        for node, key, path in sorted(self._containers(self.root, 0, max(1, self.words - 1)), key=lambda at: -len(at[0][at[1]])):
            if self.size <= keep:
                break
            container = node.pop(key)
            self.size -= len(container)
            rests += container
            counts += container.values()
            paths.append(path)
            sizes.append(len(container))
            if len(rests) >= _RUN_ROWS:
                yield taken()
                rests, counts, paths, sizes = [], [], [], []
        if rests:
            yield taken()


class PhraseCounter:
    """Counts the phrases of ``least`` to ``most`` words in a stream of texts and emits sorted runs (lang, head, rest, n).

    ``head`` has the first two words of a phrase and ``rest`` the others. ``known(lang, phrases)`` says which phrases of fewer than ``least`` words are
    frequent. About ``limit`` phrases and twice as many words are held at a time.
    """

    def __init__(self, least: int, most: int, known: Callable[[bytes, list[bytes]], np.ndarray], limit: int = 500_000):
        self.least, self.most, self.known, self.limit = least, most, known, limit
        self.waiting: dict[bytes, list[bytes]] = defaultdict(list)  # by language, not counted yet
        self.bytes: dict[bytes, int] = defaultdict(int)
        self.carried: dict[bytes, int] = defaultdict(int)  # words at the start that were counted before
        self.tries: dict[tuple[bytes, int], PhraseTrie] = {}
        self.ids: defaultdict[bytes, int] = defaultdict()
        self.ids.default_factory = lambda: len(self.ids) + 1

    def read(self, lang: bytes, text: bytes) -> Iterator[pa.RecordBatch]:
        text, at = text.lower().translate(_MARKS) + b"\n", 0
        while at < len(text):
            edge = _EDGE.search(text, at + _SLICE)
            end = edge.start() if edge else len(text)
            self.waiting[lang].append(text[at:end])
            self.bytes[lang] += end - at
            at = end
            if self.bytes[lang] >= _SLICE:
                self._count(lang)
                held = sum(trie.size for trie in self.tries.values())
                if len(self.ids) > 2 * self.limit:
                    yield from self._runs(0)
                    self.ids.clear()
                elif held > self.limit:
                    yield from self._runs(0.5)

    def _words(self, lang: bytes) -> np.ndarray:
        """Ids of the words that wait, 0 for breaks and for words in no frequent phrase."""
        joined = b" ".join(self.waiting.pop(lang)).replace(b"\n", b" \n ")
        self.bytes[lang] = 0
        coded = pc.split_pattern(pa.array([joined], pa.large_string()), " ").values.dictionary_encode()
        words = coded.dictionary.cast(pa.large_binary()).to_pylist()
        at = coded.indices.to_numpy()
        if b"" in words:
            at = at[at != words.index(b"")]
        if self.most > 1:
            # What follows may continue the last words.
            tail = at[-self.most + 1 :].tolist()
            self.waiting[lang].append(b" ".join([words[i] for i in tail]))
            self.carried[lang] = len(tail)
        counted = self.known(lang, words) if self.least > 1 else np.ones(len(words), dtype=bool)
        ids = np.zeros(len(words), dtype=np.int64)
        ids[counted] = [self.ids[words[i]] for i in np.flatnonzero(counted).tolist()]
        if b"\n" in words:
            ids[words.index(b"\n")] = 0
        return ids[at]

    def _count(self, lang: bytes) -> None:
        carried = self.carried[lang]
        ids = part = self._words(lang)  # part: the phrase that starts at each word, 0 for none
        spelled = pa.array(list(self.ids), pa.binary()) if self.least > 2 else None
        for size in range(1, self.most + 1):
            if size == 1:
                at = np.flatnonzero(part)
                codes = part[at]
            else:
                at = np.flatnonzero((part[:-1] > 0) & (part[1:] > 0))
                codes = part[at] << 32 | part[at + 1]
            if size == 1 < self.least:
                continue
            same, first = _distinct(codes, at)
            kept = np.arange(1, len(first) + 1)
            columns = [ids[first + i] for i in range(size)]
            if size < self.least:
                kept *= self.known(lang, _spelled(spelled, columns).to_pylist())
            else:
                counts = np.bincount(same[at > carried - size], minlength=len(first))
                some = counts > 0
                trie = self.tries.setdefault((lang, size), PhraseTrie(size))
                trie.add([c[some] for c in columns], counts[some])
            if size < self.most:
                part = np.zeros(max(0, len(part) - (size > 1)), dtype=np.int64)
                part[at] = kept[same]

    def _runs(self, keep: float) -> Iterator[pa.RecordBatch]:
        """Runs, sorted word by word, of what the tries spill when each keeps at most this part of its phrases."""
        spelled = pa.array(list(self.ids), pa.binary())
        rank = np.empty(len(spelled), dtype=np.int64)
        rank[pc.sort_indices(spelled).to_numpy()] = np.arange(len(rank))
        for (lang, _), trie in self.tries.items():
            for columns, counts in trie.spill(int(keep * trie.size)):
                keys = [_packed([rank[c - 1] for c in part]) for part in (columns[:2], columns[2:]) if part]
                order = np.lexsort(keys[::-1])
                columns, none = [c[order] for c in columns], pa.array(np.zeros(len(counts), dtype=np.int64))
                parts = [_spelled(spelled, c) if c else pa.array([b""]).take(none) for c in (columns[:2], columns[2:])]
                yield pa.RecordBatch.from_arrays(
                    [x.cast("string") for x in (pa.array([lang], pa.binary()).take(none), *parts)] + [pa.array(counts[order])], _RUN_COLUMNS)

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Count and emit everything that is left."""
        for lang in list(self.waiting):
            self._count(lang)
        yield from self._runs(0)


def _distinct(codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each code the number of its kind, and a place of each kind."""
    same, kinds = pd.factorize(codes)
    places = np.empty(len(kinds), dtype=np.int64)
    places[same] = at
    return same, places


def _spelled(words: pa.Array, columns: list[np.ndarray]) -> pa.Array:
    """The phrases whose word ids (from 1) stand in ``columns``, words joined by spaces."""
    return pc.binary_join_element_wise(*[words.take(pa.array(c - 1)) for c in columns], b" ")


def _phrase_runs(texts: DataFrame, least: int, most: int, bits: np.ndarray) -> DataFrame:
    """Sorted runs (lang, head, rest, n) of the phrases of ``least`` to ``most`` words; a phrase may be in several runs."""

    def known(lang: bytes, phrases: list[bytes]) -> np.ndarray:
        seed = xxhash.xxh64_intdigest(lang, 42)
        return has_bit(bits, np.array([xxhash.xxh64_intdigest(p, seed) for p in phrases], dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(least, most, known)
        for batch in batches:
            for lang, text in zip(*batch.columns):
                yield from counter.read(lang.as_py(), text.as_py())
        yield from counter.finish()

    return texts.mapInArrow(run, "lang string, head string, rest string, n long")


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to ``max_words`` words found ``min_count`` times or more, and of all words.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty). Returns
    (lang, phrase, words, n) and (lang, n).
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).cast("binary"), F.coalesce("text", F.lit("")).cast("binary"))
    bits, levels, totals = np.zeros(FILTER_BITS // 8, dtype=np.uint8), [], None
    for least, most in [(1, 1), (2, 2), (3, max_words)][:max_words]:
        # Partitions hold whole prefixes of two words, so a common first word is spread over many.
        merged = _phrase_runs(texts, least, most, bits).repartition("lang", "head").groupBy("lang", "head", "rest").agg(F.sum("n").alias("n"))
        phrase = F.when(F.col("rest") == "", F.col("head")).otherwise(F.concat_ws(" ", "head", "rest"))
        level = merged.select("lang", phrase.alias("phrase"), F.size(F.split(phrase, " ")).alias("words"), "n")
        if least == 1:
            level = stored(level, "phrase-words")
            totals = stored(level.groupBy("lang").agg(F.sum("n").alias("n")), "phrase-totals")
        levels.append(stored(level.where(F.col("n") >= min_count), f"phrases-{least}"))
        if most < max_words:
            bits = bits | hashed_bits(levels[-1], F.xxhash64("lang", "phrase"))
    return reduce(DataFrame.unionAll, levels), totals


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, covered_percent: int = COVERED_PERCENT,
    per_language: int = PER_LANGUAGE,
) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut and
    ``n`` all words of the language; ``score`` is 2,000,000 a / (l + r), rounded
    down, so a million means that the parts occur nowhere else. Phrases that mostly
    occur inside one longer phrase are left out. Ties rank by count, then by
    phrase in byte order. Repeated rows count each; an empty table gives no rows.
    """
    phrases, totals = frequent_phrases(docs, min_count, max_words)
    several = phrases.where("words > 1")

    cuts = several.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "rest", F.expr("substring_index(phrase, ' ', k - words)"))
    left = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr("CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r)")
    both = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    weakest = both.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    word = F.split("phrase", " ")
    inner = [(start, size) for size in range(2, max_words) for start in range(1, max_words - size + 2)]
    parts = F.array(*[F.when(F.lit(start + size - 1) <= F.col("words"), F.array_join(F.slice(word, start, size), " ")) for start, size in inner])
    longer = several.where("words > 2").select("lang", F.explode(parts).alias("phrase"), "words", "n")
    longer = longer.where("phrase IS NOT NULL AND size(split(phrase, ' ')) < words")
    around = longer.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    covered = F.expr(f"CAST(100 AS DECIMAL(3,0)) * CAST(around AS DECIMAL(20,0)) >= CAST({covered_percent} AS DECIMAL(3,0)) * CAST(a AS DECIMAL(20,0))")
    own = weakest.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language of the corpus."""
    return collocations(read_table(spark, tables_dir, "documents", ["lang", "text"]))
