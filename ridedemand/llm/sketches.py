"""Text fingerprints whose difference tells what changed: invertible Bloom lookup tables over paragraph pieces.

A text is a set of digests, one for each piece of a paragraph (a sentence, or eight words of a longer one); repeats count.  Every
digest is added to one cell in each of three tables; a cell holds a count, the XOR of its digests and the XOR of their
check hashes.  Subtracting two texts' cells cancels what they share.  A cell left with one digest gives it away, which
uncovers others (peeling).

A fingerprint holds three tables of eight cells, enough for about a dozen differences at any text length.  Two stored
fingerprints are compared with ``changes``.  Where they don't peel, ``likeness`` retries with a table as wide as the
texts need; digests that still share a cell there are peeled from three tables of their own, wider ones if those fail.
All of it happens inside a row, so texts of any length cost no shuffle; the work grows with the number of pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = r"(?:[^\s.]+[ \t]+){0,7}\S+\s*"
#: Tables of a sketch, bits that choose a cell at the first, second and third attempt, rounds of peeling.
TABLES, BITS, ROUNDS = 3, (3, 5, 7), 8
CELLS = 2 ** BITS[0]
#: Cells of the wide table for each digest: about one digest in eight then shares its cell with another.
WIDTH = 8


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value worked out once: as a lambda's variable it is not repeated in the expression."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def numbered(found: Column) -> Column:
    """Sorted digests with repeats made distinct: the n-th repeat of a digest becomes the hash of both."""
    begins = F.filter(F.transform(found, lambda d, i: F.when((i == 0) | (F.get(found, i - 1) != d), i)), lambda i: i.isNotNull())
    runs = lambda at: F.transform(at, lambda i, k: F.transform(
        F.sequence(F.lit(0), F.coalesce(F.get(at, k + 1), F.size(found)) - i - 1),
        lambda n: F.when(n == 0, F.get(found, i)).otherwise(F.xxhash64(F.get(found, i), n))))
    return F.flatten(let(begins, runs))


def digests(text: Column) -> Column:
    """Distinct digests of a text's pieces, one for each time a piece occurs; none for a null or empty text."""
    pieces = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p))
    return let(F.sort_array(pieces), lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), found).otherwise(numbered(found)))


def xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d))


def place(digest: Column, table: int, attempt: int = 0) -> Column:
    """The digest's cell in one table: some of its own last bits, or of another hash of it in wider tables."""
    bits = BITS[attempt]
    own = F.xxhash64(digest, F.lit(attempt)) if attempt else digest
    return F.shiftright(own, bits * table).bitwiseAND(F.lit(2 ** bits - 1).cast("long")).cast("int")


def summed(own: Column) -> Column:
    """The cell that holds these digests: their count, XOR and XOR of check hashes."""
    return F.struct(F.size(own).alias("n"), xor(own).alias("d"), xor(F.transform(own, lambda d: F.xxhash64(d))).alias("h"))


def cells(found: Column, attempt: int = 0) -> Column:
    """The tables of a set of digests, one after the other, as an array of (n, d, h)."""
    number = lambda n: F.lit(n).cast("long")

    def one(hashes: Column, table: int) -> Column:
        low, last = BITS[attempt] * table, 2 ** BITS[attempt] - 1
        return F.transform(F.sequence(number(0), number(last << low), number(1 << low)), lambda bits: let(
            F.filter(hashes, lambda d: d.bitwiseAND(number(last << low)) == bits) if not attempt else
            F.filter(hashes, lambda d: F.xxhash64(d, F.lit(attempt)).bitwiseAND(number(last << low)) == bits), summed))
    return F.concat(*(one(found, t) for t in range(TABLES)))


def fingerprint(text: Column, table: Column) -> Column:
    """The digest of the whole text and its cells as hex digits: ``text/n:d:h/n:d:h/...``, an empty cell as nothing."""
    written = F.transform(table, lambda c: F.when(c["n"] == 0, "").otherwise(F.concat_ws(":", F.hex(c["n"]), F.hex(c["d"]), F.hex(c["h"]))))
    return F.lower(F.concat_ws("/", F.hex(F.xxhash64(F.coalesce(text, F.lit("")))), F.array_join(written, "/")))


def read_cells(written: Column) -> Column:
    """The cells of a stored fingerprint."""
    number = lambda part, k: F.coalesce(F.conv(F.get(part, F.lit(k)), 16, -10).cast("long"), F.lit(0).cast("long"))
    return F.transform(F.slice(F.split(written, "/"), 2, TABLES * CELLS), lambda c: let(F.split(c, ":"), lambda part: F.struct(
        number(part, 0).cast("int").alias("n"), number(part, 1).alias("d"), number(part, 2).alias("h"))))


def peel(left: Column, right: Column, attempt: int = 0) -> Column:
    """Digests that only one of two sketches' cells holds, or null where the difference is too large to peel."""
    gone = F.zip_with(left, right, lambda x, y: F.struct(
        (x["n"] - y["n"]).alias("n"), x["d"].bitwiseXOR(y["d"]).alias("d"), x["h"].bitwiseXOR(y["h"]).alias("h")))
    empty = lambda c: (c["n"] == 0) & (c["d"] == 0) & (c["h"] == 0)
    at = lambda d: F.array(*(place(d, t, attempt) + t * 2 ** BITS[attempt] for t in range(TABLES)))

    def take(state: Column) -> Column:
        alone = F.array_distinct(F.transform(
            F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["d"]) == c["h"])),
            lambda c: F.struct(c["n"].alias("n"), c["d"].alias("d"), at(c["d"]).alias("at"))))
        return let(alone, lambda found: F.when(F.size(found) == 0, state).otherwise(F.struct(
            F.transform(state["cells"], lambda c, i: F.aggregate(
                F.filter(found, lambda x: F.array_contains(x["at"], i)), c, lambda s, x: F.struct(
                    (s["n"] - x["n"]).alias("n"), s["d"].bitwiseXOR(x["d"]).alias("d"), s["h"].bitwiseXOR(F.xxhash64(x["d"])).alias("h")))).alias("cells"),
            F.concat(state["found"], F.transform(found, lambda x: x["d"])).alias("found"))))

    start = F.struct(gone.alias("cells"), F.array().cast("array<bigint>").alias("found"))
    # Where no cell is empty, far more digests differ than the tables can give back.
    return let(start, lambda s: F.when(F.exists(s["cells"], empty), F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), s, lambda state, _: take(state),
        lambda state: F.when(F.forall(state["cells"], empty), state["found"]))))


def changes(one: Column, other: Column) -> Column:
    """Digests of the pieces that only one of two stored fingerprints' texts has; null where they are too many."""
    return peel(read_cells(one), read_cells(other))


def differing(one: Column, other: Column) -> Column:
    """How many digests only one of two sets has.

    Digests are put in a wide table by their first bits: in sorted order, the digests of a cell stand together.  A cell
    with several differing digests is peeled.  That fails for about one pair of them in 500, with the next wider tables
    for one in 30,000 of those; what fails three times is compared directly.
    """
    side = lambda found, n: F.transform(found, lambda d: F.struct(d.alias("d"), F.lit(n).alias("side")))
    own = lambda part, n: F.transform(F.filter(part, lambda x: x["side"] == n), lambda x: x["d"])

    def peeled(a: Column, b: Column, attempt: int = 0) -> Column:
        if attempt == len(BITS):
            return F.size(F.array_except(a, b)) + F.size(F.array_except(b, a))
        return let(peel(cells(a, attempt), cells(b, attempt), attempt),
                   lambda found: F.when(found.isNull(), peeled(a, b, attempt + 1)).otherwise(F.size(found)))

    def cell(part: Column) -> Column:
        sides = F.struct(own(part, 0).alias("a"), own(part, 1).alias("b"))
        return let(sides, lambda p: let(F.struct(summed(p["a"]).alias("a"), summed(p["b"]).alias("b")), lambda c: F.when(
            c["a"] == c["b"], 0).otherwise(peeled(p["a"], p["b"]))))

    def table(both: Column) -> Column:
        bits = F.greatest(F.lit(1), F.ceil(F.log2(F.size(both) * WIDTH)).cast("int"))
        first = let(64 - bits, lambda rest: F.transform(both, lambda x: F.call_function("shiftrightunsigned", x["d"], rest)))
        begins = let(first, lambda f: F.filter(F.transform(f, lambda x, i: F.when((i == 0) | (F.get(f, i - 1) != x), i)), lambda i: i.isNotNull()))
        return let(begins, lambda at: F.transform(at, lambda i, k: let(
            F.coalesce(F.get(at, k + 1), F.size(both)) - i,
            lambda n: F.when(n == 1, 1).otherwise(let(F.slice(both, i + 1, n), cell)))))

    return F.aggregate(let(F.sort_array(F.concat(side(one, 0), side(other, 1))), table), F.lit(0), lambda n, more: n + more)


def likeness(one: Column, other: Column, one_cells: Column, other_cells: Column) -> Column:
    """Shared digests of two texts as a share of both sets: 1 for equal or two empty texts, 0 where nothing is shared.

    ``one`` and ``other`` are the texts' digests, the cells those of their fingerprints, which are subtracted first.
    """
    n = let(peel(one_cells, other_cells), lambda found: F.when(found.isNull(), differing(one, other)).otherwise(F.size(found)))
    both = F.size(one) + F.size(other)
    return F.when(both == 0, 1.0).otherwise(1 - n / both)
