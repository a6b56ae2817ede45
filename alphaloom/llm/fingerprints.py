"""Document fingerprints as invertible Bloom lookup sketches.

A text is the set of digests of its paragraphs; long paragraphs are cut at sentence ends.
Each digest is added to one cell of each of three tables, where cells hold a count and the XOR
of their digests.  Subtracting the sketches of two versions leaves only the digests that differ,
and peeling reads them out: a cell with a single digest gives it away, which clears it from two
more cells.  Where peeling gets stuck, both sketches are built again with more cells.
Everything is written in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cells in each of the three tables of one part of a sketch.
SLOTS = 8
#: Digests of both texts together that one part is made for.
LOAD = 13
#: Paragraphs of more characters are cut at some of their sentence ends.  The next letter decides
#: which, so an edit leaves the cuts elsewhere as they are.
LONG_PARAGRAPH = 200
CUT = r"(?<=[.!?]) (?=[A-IÀ-Ý0-4])"
#: Pieces that are longer than ``LONG_PIECE`` even so, such as lists without sentences, are cut after some words.
LONG_PIECE = 600
WORD_CUT = r"(?<=[aeiouAEIOU.|!]) (?=[b-dw-zB-DW-Z])"
#: Rounds of peeling before a part counts as stuck.
ROUNDS = 4
#: Times that a stuck part is built anew, each with twice the cells.
TRIES = 16


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of the paragraphs of a text; none for null and blank texts."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")

    def cut(pieces: Column, longest: int, at: str) -> Column:
        return F.flatten(F.transform(pieces, lambda p: F.when(F.length(p) > longest, F.split(p, at)).otherwise(F.array(p))))

    return F.array_distinct(F.transform(F.filter(cut(cut(lines, LONG_PARAGRAPH, CUT), LONG_PIECE, WORD_CUT), lambda p: F.trim(p) != ""), lambda p: F.xxhash64(p)))


def _given(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value worked out once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _cell(count: Column, digest: Column, check: Column) -> Column:
    return F.struct(count.cast("int").alias("n"), digest.alias("digest"), check.alias("check"))


def _places(digest: Column) -> Column:
    """A bit mask of the cells of a digest, one in each table, chosen by different bits of it."""
    tables = [F.call_function("shiftleft", F.lit(1 << SLOTS * t), F.shiftright(digest, 12 + 16 * t).bitwiseAND(F.lit(SLOTS - 1).cast("long")).cast("int")) for t in range(3)]
    return tables[0].bitwiseOR(tables[1]).bitwiseOR(tables[2])


def sketch(digests: Column) -> Column:
    """The cells of one part of a sketch, table after table."""
    nothing = _cell(F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))
    marked = F.transform(digests, lambda d: F.struct(d.alias("digest"), _places(d).alias("places"), F.xxhash64(d).alias("check")))

    def fill(entries: Column) -> Column:
        def cell(at: Column) -> Column:
            mine = F.filter(entries, lambda e: F.getbit(e["places"], at) == 1)
            return F.aggregate(mine, nothing, lambda c, e: _cell(c["n"] + 1, c["digest"].bitwiseXOR(e["digest"]), c["check"].bitwiseXOR(e["check"])))

        return F.transform(F.sequence(F.lit(0), F.lit(3 * SLOTS - 1)), cell)

    return _given(marked, fill)


def fingerprint(cells: Column) -> Column:
    """The sketch of all paragraphs in one part, as text.  Equal texts have equal fingerprints."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(".", F.hex(c["n"]), F.hex(c["digest"]))), "-")


def _subtract(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: _cell(a["n"] - b["n"], a["digest"].bitwiseXOR(b["digest"]), a["check"].bitwiseXOR(b["check"])))


def _peel(cells: Column) -> Column:
    """Digests read out of subtracted cells; null when cells are left over.

    Each round reads all cells that hold one digest and clears these digests everywhere.
    """

    def step(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == F.xxhash64(c["digest"])))

        def clear(ones: Column) -> Column:
            def rest(c: Column, at: Column) -> Column:
                mine = F.filter(ones, lambda one: F.getbit(one["places"], at) == 1)
                return F.aggregate(mine, c, lambda c, one: _cell(c["n"] - one["n"], c["digest"].bitwiseXOR(one["digest"]), c["check"].bitwiseXOR(one["check"])))

            return F.struct(F.transform(state["cells"], rest).alias("cells"), F.concat(state["found"], F.transform(ones, lambda one: one["digest"])).alias("found"))

        marked = F.transform(F.array_distinct(single), lambda c: F.struct(c["n"].alias("n"), c["digest"].alias("digest"), c["check"].alias("check"), _places(c["digest"]).alias("places")))
        return F.when(F.exists(state["cells"], lambda c: F.abs(c["n"]) == 1), _given(marked, clear)).otherwise(state)

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"))

    def read_out(state: Column) -> Column:
        return F.when(F.forall(state["cells"], lambda c: (c["n"] == 0) & (c["digest"] == 0)), state["found"])

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, read_out)


def _recover(left: Column, right: Column) -> Column:
    def peeled(a: Column, b: Column) -> Column:
        return _peel(_subtract(sketch(a), sketch(b)))

    def recovered(sides: Column, parts: Column) -> Column:
        """Digests read out of one part; where that fails, the part is cut into 2, 4, 8 ... smaller ones."""

        def again(found: Column, k: Column) -> Column:
            cuts = F.call_function("shiftleft", F.lit(1), k)

            def piece(number: Column) -> Column:
                mine = F.struct(*[F.filter(sides[c], lambda d: F.pmod(F.call_function("div", d, parts.cast("long")), cuts) == number).alias(c) for c in ("a", "b")])
                return _given(mine, lambda s: peeled(s["a"], s["b"]))

            return F.when(found.isNotNull(), found).otherwise(F.flatten(F.transform(F.sequence(F.lit(0), cuts - 1), piece)))

        return F.aggregate(F.sequence(F.lit(1), F.lit(TRIES)), peeled(sides["a"], sides["b"]), again)

    def every(parts: Column) -> Column:
        def one(number: Column) -> Column:
            sides = F.struct(*[F.filter(d, lambda x: F.pmod(x, parts) == number).alias(c) for c, d in (("a", left), ("b", right))])
            return _given(sides, lambda s: recovered(s, parts))

        return F.flatten(F.transform(F.sequence(F.lit(0), parts - 1), one))

    return _given(F.ceil((F.size(left) + F.size(right) + 1) / LOAD).cast("int"), every)


def differing_digests(left: Column, right: Column) -> Column:
    """Digests that only one of two texts has, recovered from the difference of their sketches.

    Each text is a struct of its ``digests`` and their sketch, ``cells``.  Where the two sketches
    hold too many differences to be peeled, larger ones are built from the digests.
    """

    def recovered(both: Column) -> Column:
        a, b = both["left"], both["right"]
        return _given(_peel(_subtract(a["cells"], b["cells"])), lambda d: F.when(d.isNotNull(), d).otherwise(_recover(a["digests"], b["digests"])))

    return _given(F.struct(left.alias("left"), right.alias("right")), recovered)


def likeness(left: Column, right: Column) -> Column:
    """Share of common paragraphs among all paragraphs of two texts; 1 when both have none.

    Each text is a struct as in ``differing_digests``.
    """
    total = F.size(left["digests"]) + F.size(right["digests"])
    return _given(F.size(differing_digests(left, right)), lambda d: F.when(total == 0, 1.0).otherwise((total - d) / (total + d)))
