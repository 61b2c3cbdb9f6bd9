"""Fingerprints of texts that tell which paragraphs differ between two versions.

A text is cut into paragraphs, and long ones into pieces, whose hashes are its
*digests*. A sketch is an invertible Bloom lookup table (Goodrich and
Mitzenmacher, 2011): every digest is added to one cell in each of three tables,
and a cell holds only a count, the XOR of its digests and the XOR of their
checks. Subtracting the sketches of two versions leaves just the digests that
differ. They are recovered by peeling: a cell with a single digest left gives it
away, it is taken out of its other cells, and so on. If cells remain that cannot
be peeled, the sketch is built again with larger tables, and then with other
cells for every digest, since two digests may share all their cells at any size.
What even that leaves is settled by comparing the digests themselves.

Digests are dealt into blocks with a small sketch each, in proportion to the
size of the texts, so that the work grows with their length. All of it is made
of Spark's own functions and happens within a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = r"[^\n]{1,128}"
#: Cells in each of the three tables of a block: the first attempt, then larger ones.
TABLE_SIZES = (8, 32, 256)
#: Table size and salt of each attempt; a salt other than 0 deals digests to cells anew.
_ATTEMPTS = (*((size, 0) for size in TABLE_SIZES), (TABLE_SIZES[-1], 1))
_PER_BLOCK = 12
_ROUNDS = 12


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def digests(text: Column) -> Column:
    """The distinct paragraph digests of a text (array<long>); null and empty texts have none."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(p)))


def _cell(digest: Column, table: Column | int, size: int, salt: int = 0) -> Column:
    """Which cell of a table a digest falls into; each table reads other bits of it, or of its salted hash."""
    digest = F.xxhash64(digest, F.lit(salt)) if salt else digest
    bits = F.shiftrightunsigned(digest, 32 + 10 * table) if isinstance(table, int) else F.call_function(
        "shiftrightunsigned", digest, F.lit(32) + F.lit(10) * table)
    return bits.bitwiseAND(F.lit(size - 1))


def _sketch(items: Column, size: int, salt: int = 0) -> Column:
    """Cells (n, key, check) of the three tables, one after the other."""
    def cell(members: Column) -> Column:
        return F.struct(
            F.size(members).alias("n"),
            F.aggregate(members, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d)).alias("key"),
            F.aggregate(members, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(F.xxhash64(d))).alias("check"),
        )

    def table(number: int) -> Column:
        places = F.sequence(F.lit(0), F.lit(size - 1))
        return F.transform(places, lambda at: _let(F.filter(items, lambda d: _cell(d, number, size, salt) == at), cell))

    return F.concat(*map(table, range(3)))


def _minus(a: Column, b: Column) -> Column:
    return F.struct((a["n"] - b["n"]).alias("n"), a["key"].bitwiseXOR(b["key"]).alias("key"),
                    a["check"].bitwiseXOR(b["check"]).alias("check"))


def _peeled(cells: Column, size: int, salt: int = 0) -> Column:
    """The digests left in subtracted ``cells``, or null if peeling gets stuck."""
    def single(cell: Column) -> Column:
        return (F.abs(cell["n"]) == 1) & (cell["check"] == F.xxhash64(cell["key"]))

    def without(cells: Column, singles: Column) -> Column:
        def cleared(cell: Column, at: Column) -> Column:
            table, place = F.floor(at / size).cast("int"), (at % size).cast("long")
            return F.aggregate(F.filter(singles, lambda s: _cell(s["key"], table, size, salt) == place), cell, _minus)

        return F.transform(cells, cleared)

    def state(cells: Column, found: Column) -> Column:
        return _let(cells, lambda c: F.struct(
            c.alias("cells"), F.array_distinct(F.filter(c, single)).alias("singles"), found.alias("found")))

    def step(now: Column, _: Column) -> Column:
        after = state(without(now["cells"], now["singles"]), F.concat(now["found"], now["singles"]["key"]))
        return F.when(F.size(now["singles"]) > 0, after).otherwise(now)

    done = F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), state(cells, F.array().cast("array<long>")), step)
    return _let(done, lambda s: F.when(~F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0)), s["found"]))


def _recovered(a: Column, b: Column) -> Column:
    """Differing digests of two small sets, by the first attempt whose sketches can be peeled, else by comparing the sets."""
    def attempt(size: int, salt: int) -> Column:
        return _peeled(F.zip_with(_sketch(a, size, salt), _sketch(b, size, salt), _minus), size, salt)

    return F.coalesce(*[attempt(*each) for each in _ATTEMPTS], F.concat(F.array_except(a, b), F.array_except(b, a)))


def _blocks(items: Column, side: Column) -> Column:
    """``items`` dealt into ``side`` * ``side`` blocks by their bits, in two steps to save comparisons."""
    numbers = F.sequence(F.lit(0).cast("long"), side - 1)

    def dealt(part: Column, shift: int) -> Column:
        return F.transform(numbers, lambda i: F.filter(part, lambda d: F.shiftrightunsigned(d, shift).bitwiseAND(side - 1) == i))

    return F.flatten(F.transform(dealt(items, 0), lambda part: dealt(part, 16)))


def differing_digests(a: Column, b: Column) -> Column:
    """The digests that only one of two digest arrays has, recovered from their subtracted sketches."""
    total = F.size(a) + F.size(b)
    side = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(total / _PER_BLOCK, F.lit(1.0))) / 2)).cast("long")
    pairs = _let(side, lambda s: F.arrays_zip(_blocks(a, s).alias("a"), _blocks(b, s).alias("b")))
    return F.flatten(F.transform(pairs, lambda p: _recovered(p["a"], p["b"])))


def fingerprint(items: Column, size: int = TABLE_SIZES[0]) -> Column:
    """The sketch of a digest array with tables of ``size`` cells as hex: equal for equal texts, and of fixed length."""
    return F.lower(F.array_join(F.transform(_sketch(items, size), lambda c: F.concat(
        F.lpad(F.hex(c["n"]), 8, "0"), F.lpad(F.hex(c["key"]), 16, "0"), F.lpad(F.hex(c["check"]), 16, "0"))), ""))


def differing_by_fingerprints(a: Column, b: Column, size: int = TABLE_SIZES[0]) -> Column:
    """The digests that only one of two texts has, from their stored fingerprints alone.

    Null if a fingerprint is null or too many digests differ (about as many as
    ``size``): then compare fingerprints with larger tables.
    """
    def cell(text: Column, number: Column) -> Column:
        def part(start: int, digits: int) -> Column:
            return F.conv(F.substring(text, number * 40 + start, F.lit(digits)), 16, -10).cast("long")

        return F.struct(part(1, 8).cast("int").alias("n"), part(9, 16).alias("key"), part(25, 16).alias("check"))

    def left(number: Column) -> Column:
        return _minus(cell(a, number), cell(b, number))

    cells = F.transform(F.sequence(F.lit(0), F.lit(3 * size - 1)), left)
    return F.when(a.isNotNull() & b.isNotNull(), _peeled(cells, size))


def likeness(a: Column, b: Column) -> Column:
    """Shared digests over all digests of two digest arrays, from 0 to 1; two empty texts are alike."""
    total = F.size(a) + F.size(b)
    return _let(F.size(differing_digests(a, b)), lambda d: F.when(total == 0, 1.0).otherwise((total - d) / (total + d)))


def compare_versions(texts: DataFrame, text: str, others: list[str]) -> DataFrame:
    """``texts`` with its text columns replaced by ``fingerprint_<name>``, and ``near_<name>`` for each of ``others``."""
    names = [text, *others]
    rest = [c for c in texts.columns if c not in names]
    hashed = texts.select(*rest, *[digests(F.col(c)).alias(c) for c in names])
    return hashed.select(*rest, *[fingerprint(F.col(c)).alias(f"fingerprint_{c}") for c in names],
                         *[likeness(F.col(text), F.col(c)).alias(f"near_{c}") for c in others])
