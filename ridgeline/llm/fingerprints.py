"""Fingerprints of documents that show which paragraphs two versions don't share.

A fingerprint is an invertible Bloom lookup table.  Every paragraph is hashed into three
cells, and a cell keeps the number of its paragraphs and the XOR of their digests and of
their check values.  Subtracting one fingerprint from another cancels the shared paragraphs.
A cell left with a single digest gives it away; taking that out of its other two cells
may uncover more, until the cells are empty and every differing digest is known.  If cells
remain, both fingerprints are built again with more cells.

All of it is column expressions and grouping, without Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.sources.stage import stage

BASE_CELLS = 24  # of the smallest fingerprint
_FULL = 0.93  # share of filled cells from which a table can't be read: three cells per digest, 0.82 digests per cell
_PEELS = 40  # rounds; a table that can be emptied needs far fewer
# Letters of scripts written without spaces (Thai, Lao, Myanmar, Khmer, kana, Han): each counts as a word.
_UNSPACED = r"\x{e00}-\x{eff}\x{1000}-\x{109f}\x{1780}-\x{17ff}\x{3040}-\x{30ff}\x{3400}-\x{9fff}\x{f900}-\x{faff}\x{20000}-\x{3ffff}"
_WORD = rf"(?:[^\s{_UNSPACED}]++|[{_UNSPACED}])\s*+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _pieces(line: Column) -> Column:
    """Digests of the paragraphs of one line.

    A paragraph ends after a word whose hash is the least among itself, the two words before
    and the two after it.  No more than these five words decide, so an edit only changes the
    paragraphs next to it.  A paragraph that ends so has at least three words.
    """

    def cut(words: Column) -> Column:
        def starts_at(at: Column) -> Column:
            last = F.get(words, at - 1)
            return (at == 0) | (
                (last < F.get(words, at - 2)) & (last < F.get(words, at - 3))
                & (last <= F.get(words, at)) & (last <= F.coalesce(F.get(words, at + 1), last))
            )

        def digests(starts: Column) -> Column:
            def digest(start: Column, k: Column) -> Column:
                end = F.coalesce(F.get(starts, k + 1), F.size(words))
                return F.xxhash64(F.slice(words, start + 1, end - start))

            return F.transform(starts, digest)

        return _let(F.filter(F.transform(words, lambda _, at: at), starts_at), digests)

    words = F.regexp_extract_all(line, F.lit(_WORD), F.lit(0))
    return _let(F.transform(words, lambda w: F.xxhash64(w)), cut)


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct paragraphs, sorted: lines, cut every few words where their words say so.

    White space around words counts.  A null text counts as empty and has none.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.sort_array(F.array_distinct(F.flatten(F.transform(lines, _pieces))))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def _cells(digest: Column, size: Column) -> list[Column]:
    """The three cells of a digest in a table of ``size`` cells, a multiple of three.

    Cell numbers of a table half as large are those of the large one modulo its size.
    """
    return [(F.pmod(F.xxhash64(digest, F.lit(k)), (size / 3).cast("bigint")) * 3 + k).cast("bigint") for k in range(3)]


def _entries(digests: Column, n: int, size: Column) -> Column:
    """The three single entries of every digest."""

    def three(digest: Column) -> Column:
        return F.array(*[
            F.struct(cell.alias("cell"), F.lit(n).alias("n"), digest.alias("digest"), _check(digest).alias("check"))
            for cell in _cells(digest, size)
        ])

    return F.flatten(F.transform(digests, three))


def _added_up(entries: Column) -> Column:
    """One entry per cell, without empty ones.

    Sorted by cell, the entries of a cell are neighbours, so each cell is a slice; the time grows
    with the number of entries however many cells there are.
    """

    def add(total: Column, entry: Column) -> Column:
        return F.struct(
            entry["cell"].alias("cell"), (total["n"] + entry["n"]).alias("n"),
            total["digest"].bitwiseXOR(entry["digest"]).alias("digest"),
            total["check"].bitwiseXOR(entry["check"]).alias("check"),
        )

    def cells(ordered: Column) -> Column:
        places = F.transform(ordered, lambda _, at: at)
        starts = F.filter(places, lambda at: (at == 0) | (F.get(ordered, at - 1)["cell"] != F.get(ordered, at)["cell"]))

        def sums(starts: Column) -> Column:
            def cell(start: Column, k: Column) -> Column:
                end = F.coalesce(F.get(starts, k + 1), F.size(ordered))
                first = F.get(ordered, start)
                more = F.aggregate(F.slice(ordered, start + 2, end - start - 1), first, add)
                return F.when(end == start + 1, first).otherwise(more)

            return F.transform(starts, cell)

        return _let(starts, sums)

    def by_cell(entries: Column) -> Column:
        # Numbers sort several times faster than structs: the cell above, the entry's place below.
        keys = F.transform(entries, lambda e, at: F.shiftleft(e["cell"], 32).bitwiseOR(at.cast("bigint")))
        return F.transform(F.sort_array(keys), lambda key: F.get(entries, key.bitwiseAND(F.lit(2**32 - 1)).cast("int")))

    filled = _let(_let(entries, by_cell), cells)
    return F.filter(filled, lambda c: (c["n"] != 0) | (c["digest"] != 0) | (c["check"] != 0))


def fingerprint(digests: Column) -> Column:
    """The table of a text: its ``size`` and its filled ``cells``.

    It has about one cell per paragraph, enough to read what an edit of a quarter of the text changes.
    """
    doublings = F.greatest(F.ceil(F.log2(F.greatest(F.size(digests), F.lit(1)) / (BASE_CELLS / 3 * 4))), F.lit(0))
    size = (BASE_CELLS * F.pow(F.lit(2), doublings)).cast("bigint")
    return _let(size, lambda s: F.struct(s.alias("size"), _added_up(_entries(digests, 1, s)).alias("cells")))


def write_fingerprint(table: Column) -> Column:
    """The table as text: its size, then number, count, digest and check of each filled cell, in hexadecimal."""
    cells = F.transform(table["cells"], lambda c: F.concat_ws(":", *[F.hex(c[f]) for f in ("cell", "n", "digest", "check")]))
    return F.concat_ws(" ", F.hex(table["size"]), cells)


def read_fingerprint(text: Column) -> Column:
    """The table that ``write_fingerprint`` wrote."""

    def number(digits: Column) -> Column:
        # The upper half shifted up, since conv gives unsigned numbers.
        padded = F.lpad(digits, 16, "0")
        high, low = (F.conv(F.substring(padded, at, 8), 16, 10).cast("bigint") for at in (1, 9))
        return F.shiftleft(high, 32).bitwiseOR(low)

    def cell(written: Column) -> Column:
        return _let(F.split(written, ":"), lambda f: F.struct(
            number(f[0]).alias("cell"), number(f[1]).cast("int").alias("n"), number(f[2]).alias("digest"), number(f[3]).alias("check")
        ))

    return _let(F.split(text, " "), lambda parts: F.struct(
        number(parts[0]).alias("size"), F.transform(F.slice(parts, 2, F.size(parts)), cell).alias("cells")
    ))


def difference(left: Column, right: Column) -> Column:
    """Digests that only one of two fingerprints has, as arrays ``left`` and ``right``; null if they can't be read.

    The larger table is folded to the size of the smaller one.  A table with hardly an empty cell
    holds far more than can be read, so that isn't tried.
    """
    def fitted(table: Column, sign: int, size: Column) -> Column:
        return F.transform(table["cells"], lambda c: F.struct(
            F.pmod(c["cell"], size).alias("cell"), (c["n"] * sign).alias("n"), c["digest"].alias("digest"), c["check"].alias("check")
        ))

    def subtract(both: Column) -> Column:
        return _let(F.least(both["left"]["size"], both["right"]["size"]), lambda size: _peeled(
            _added_up(F.concat(fitted(both["left"], 1, size), fitted(both["right"], -1, size))), size
        ))

    return _let(F.struct(left.alias("left"), right.alias("right")), subtract)


def _peeled(cells: Column, size: Column) -> Column:
    none = F.array().cast("array<bigint>")
    start = F.struct(cells.alias("cells"), none.alias("left"), none.alias("right"), F.lit(False).alias("stuck"))

    def peel(state: Column, _: Column) -> Column:
        pure = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == _check(c["digest"])))

        # Plain digests: Spark finds distinct structs by comparing each with all others.
        def of_side(n: int) -> Column:
            return F.array_distinct(F.transform(F.filter(pure, lambda c: c["n"] == n), lambda c: c["digest"]))

        def take_out(sides: Column) -> Column:
            gone = F.concat(_entries(sides["left"], -1, size), _entries(sides["right"], 1, size))
            return F.struct(
                _added_up(F.concat(state["cells"], gone)).alias("cells"),
                F.concat(state["left"], sides["left"]).alias("left"), F.concat(state["right"], sides["right"]).alias("right"),
                (F.size(sides["left"]) + F.size(sides["right"]) == 0).alias("stuck"),
            )

        single = F.struct(of_side(1).alias("left"), of_side(-1).alias("right"))
        done = state["stuck"] | (F.size(state["cells"]) == 0) | (F.size(state["cells"]) > _FULL * size)
        return F.when(done, state).otherwise(_let(single, take_out))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PEELS)), start, peel,
        lambda s: F.when(F.size(s["cells"]) == 0, F.struct(s["left"].alias("left"), s["right"].alias("right"))),
    )


def _share(differing: Column, total: Column) -> Column:
    return F.when(total == 0, 1.0).otherwise((total - differing) / (total + differing))


def likeness(left: Column, right: Column, left_digests: Column, right_digests: Column) -> Column:
    """Share of the paragraphs of two documents that both have, from 0 to 1, read from their fingerprints.

    Two documents without paragraphs are alike.  If the difference can't be read, both tables are
    built again from the digests, larger each time.  Digests that no table tells apart are compared directly.
    """
    total = F.size(left_digests) + F.size(right_digests)

    def n_found(found: Column) -> Column:
        return F.size(found["left"]) + F.size(found["right"])

    def larger(k: int) -> Column:
        def read(size: Column) -> Column:
            return _peeled(_added_up(F.concat(_entries(left_digests, 1, size), _entries(right_digests, -1, size))), size)

        return _let(_let((3 * k * total).cast("bigint"), read), lambda d: F.when(d.isNotNull(), n_found(d)))

    direct = F.size(F.array_except(left_digests, right_digests)) + F.size(F.array_except(right_digests, left_digests))
    first = _let(difference(left, right), lambda d: F.when(d.isNotNull(), n_found(d)))
    return _let(F.coalesce(first, larger(1), larger(4), direct), lambda d: _share(d, total))


def likeness_of_unrelated(pairs: DataFrame, key: str) -> DataFrame:
    """``key`` and ``likeness`` of pairs of digest arrays ``left`` and ``right`` that may have little in common.

    The same as ``likeness``, for pairs whose fingerprints are too small for all that differs: the
    larger tables are built and subtracted by grouping, which takes far less time than in column expressions.
    They are so large that hardly any digest shares all of its cells, which costs nothing as only filled cells
    are rows.  The digests found are all there are if they add up to what the table holds; other pairs, if
    there are any, are read again and get a table sixteen times as large.
    ``key`` is unique and not null; grouping needs no shuffle if ``pairs`` is already partitioned by it.
    """
    made: list[str] = []
    results, waiting, growth = None, pairs, 12_288
    while True:
        found = stage(_read_once(waiting, key, growth), "likeness", made)
        read = found.filter("complete").drop("complete")
        results = read if results is None else results.union(read)
        left_over = found.filter("not complete").select(key)
        if left_over.isEmpty():
            return results
        if growth > 1_000_000:
            raise ValueError(f"values of {key} must be unique")
        waiting, growth = pairs.join(left_over, key, "left_semi"), growth * 16


def _read_once(pairs: DataFrame, key: str, growth: int) -> DataFrame:
    n_left, total = F.size("left"), F.size("left") + F.size("right")
    # A pair without paragraphs keeps one row.
    items = pairs.select(
        key, n_left.alias("n_left"), total.alias("total"), (F.greatest(total, F.lit(1)) * growth).cast("bigint").alias("size"),
        F.posexplode_outer(F.concat("left", "right")).alias("at", "digest"),
    )
    digest = F.col("digest")
    entries = items.select(
        key, "total", "digest", F.when(F.col("at") < F.col("n_left"), 1).otherwise(-1).alias("n"), _check(digest).alias("check"),
        F.explode(F.array(*_cells(digest, F.col("size")))).alias("cell"),
    )
    cells = entries.groupBy(key, "total", "cell").agg(
        F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check")
    )
    single = (F.abs("n") == 1) & (F.col("check") == _check(digest))
    # Every third cell is one of the first cells of the digests, which together hold each of them once.
    found = cells.select(
        key, "total", F.when(single, digest).alias("found"), F.when(F.col("cell") % 3 == 0, digest).alias("held")
    ).groupBy(key, "total", "found").agg(F.bit_xor("held").alias("held"))
    zero = F.lit(0).cast("bigint")
    return found.groupBy(key, "total").agg(
        F.count("found").alias("n"), F.coalesce(F.bit_xor("found"), zero).alias("found"), F.coalesce(F.bit_xor("held"), zero).alias("held")
    ).select(key, _share(F.col("n"), F.col("total")).alias("likeness"), (F.col("found") == F.col("held")).alias("complete"))
