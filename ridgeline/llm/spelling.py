"""Group spelling variants: words one edit apart, and the common word each one stands for.

Two words are near when one inserted, deleted or replaced character turns one into the
other.  All near pairs come from a composition of automata: the minimal acceptor of the
vocabulary, a transducer that makes exactly one edit, and the acceptor again.

The composition is split by where it starts.  A pair agrees on everything outside the half
that holds its edit, so each word is dealt to the groups named by one of its halves, and
each group composes only what lies in the other half.  A group of more than ``max_group``
words is halved again, as often as needed, so no task holds more than that (or the few words
that differ in a single character), however many words share a beginning or an ending.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.sources.stage import release, stage

_GROUP = ["size", "first", "last", "shared"]
_PAIRS = "word string, n bigint, other string, other_n bigint"
_END: dict = {}  # the state after the last character


class Acceptor:
    """Minimal acyclic automata over one shared set of states.

    A state is a dictionary from character to the next state.  States that accept the same
    endings are one object, so what two states have in common is worked out once per pair.
    All words of one automaton have the same length.
    """

    def __init__(self) -> None:
        self._states: dict[tuple, dict] = {}
        self._common: dict[tuple[int, int], list[str]] = {}

    def build(self, words: list[str], at: int = 0) -> dict:
        """The start state of the acceptor of ``words``, which are distinct and sorted."""
        if not words:
            return {}
        if at == len(words[0]):
            return _END
        arcs = {c: self.build(list(same), at + 1) for c, same in groupby(words, lambda w: w[at])}
        return self._states.setdefault(tuple((c, id(s)) for c, s in arcs.items()), arcs)

    def common(self, one: dict, two: dict) -> list[str]:
        """All endings that both states accept."""
        if one is _END or two is _END:
            return [""] if one is two else []
        key = (id(one), id(two))
        if key not in self._common:
            shared = one.keys() & two.keys()
            self._common[key] = [c + rest for c in shared for rest in self.common(one[c], two[c])]
        return self._common[key]

    def one_edit(self, short: dict, longer: dict, at_end: bool) -> Iterator[tuple[str, str]]:
        """Pairs of endings, one edit apart: both from ``short``, or the second from ``longer``.

        The edit is where the two first differ, which finds each pair once.  ``at_end``
        allows a character to be added after the last one.
        """
        if short is _END:
            if at_end:
                yield from (("", c) for c in longer)
            return
        for a, b in combinations(short, 2):
            for rest in self.common(short[a], short[b]):
                yield a + rest, b + rest
        for b, after in longer.items():
            for a in short.keys() & after.keys():
                if a != b:
                    for rest in self.common(short[a], after[a]):
                        yield a + rest, b + a + rest
        for c, state in short.items():
            for u, v in self.one_edit(state, longer.get(c, {}), at_end):
                yield c + u, c + v


def _group_pairs(size: int, first: int, last: int, counts: dict[str, int]) -> Iterator[tuple]:
    """Near pairs of one group: words of ``size`` and ``size + 1`` characters, equal outside first..last."""
    some = next(iter(counts))
    head, tail = some[:first], some[len(some) - (size - last) :]
    pieces = sorted(w[first : len(w) - (size - last)] for w in counts)
    short = [p for p in pieces if len(p) == last - first]
    if not short:
        return
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * len(pieces[0]) + 1000))
    automata = Acceptor()
    start = automata.build(short)
    longer = automata.build([p for p in pieces if len(p) > last - first])
    for u, v in automata.one_edit(start, longer, at_end=last == size):
        u, v = head + u + tail, head + v + tail
        yield u, counts[u], v, counts[v]


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of all groups of a partition that is sorted by group."""
    schema = pa.schema([("word", pa.string()), ("n", pa.int64()), ("other", pa.string()), ("other_n", pa.int64())])

    def write(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found: list[tuple] = []
    for (size, first, last, _), members in groupby(rows, lambda r: r[:4]):
        counts = {word: n for *_, word, n in members}
        if len(counts) > 1:
            for pair in _group_pairs(size, first, last, counts):
                found.append(pair)
                if len(found) >= 10_000:
                    yield write(found)
                    found = []
    if found:
        yield write(found)


def _halved(rows: DataFrame) -> DataFrame:
    """Each row once for an edit in the first half of its range and once for the second."""
    middle = F.expr("(first + last) div 2").cast("int")
    halves = F.array(
        F.struct(F.col("first"), middle.alias("last")), F.struct(middle.alias("first"), F.col("last"))
    )
    dealt = rows.select("word", "n", "size", F.explode(halves).alias("half")).select("word", "n", "size", "half.*")
    after = F.col("size") - F.col("last")
    shared = F.concat(F.substring("word", F.lit(1), F.col("first")), F.right("word", after))
    return dealt.withColumn("shared", shared)


def near_words(vocabulary: DataFrame, made: list[str], max_group: int = 20_000) -> DataFrame:
    """All pairs of words of ``vocabulary`` that are one edit apart, each pair once.

    ``vocabulary`` has distinct non-empty ``word`` and its count ``n``.  Folders that the
    result is read from are added to ``made``, for the caller to release.
    """
    length = F.length("word")
    sizes = F.explode(F.array(length, length - 1)).alias("size")  # the shorter word of a pair
    whole = vocabulary.select("word", "n", sizes).filter("size > 0")
    todo = whole.select("*", F.lit(0).alias("first"), F.col("size").alias("last"))
    # A range of one character stays whole: it is its own second half.
    todo, ready = _halved(todo.filter("size > 1")), [todo.filter("size = 1").withColumn("shared", F.lit(""))]
    while True:
        dealt = stage(todo, "word-groups", made)
        big = dealt.filter("last - first > 1").groupBy(*_GROUP).count().filter(F.col("count") > max_group)
        big = stage(big.select(*_GROUP), "large-word-groups", made)
        if big.isEmpty():
            ready.append(dealt)
            break
        ready.append(dealt.join(big, _GROUP, "left_anti"))
        todo = _halved(dealt.join(big, _GROUP, "left_semi"))
    rows = ready[0].select(*_GROUP, "word", "n")
    for more in ready[1:]:
        rows = rows.union(more.select(*_GROUP, "word", "n"))
    return rows.repartition(*_GROUP).sortWithinPartitions(*_GROUP).mapInArrow(_compose, _PAIRS)


def group_spellings(words: DataFrame, min_length: int = 5, min_count: int = 3, max_group: int = 20_000) -> DataFrame:
    """Every frequent word with the more common word it is a variant of.

    ``words`` has one row per occurrence in the column ``word``.  Words of fewer than
    ``min_length`` characters or ``min_count`` occurrences, and nulls, are left out.  The
    result has one row per word: its count ``n``, ``n_near`` words one edit away, ``form``,
    the most common of these (of equally common ones the first in code-point order) if it is
    at least twice as common as the word, ``form_n``, its count, and ``root``, where
    following the forms ends (the word itself if it has no form).  Upper case, accents and
    the way an accent is encoded count as differences.  An empty table gives an empty result.
    """
    spark = words.sparkSession
    made: list[str] = []
    counts = words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stage(counts.filter(F.col("n") >= min_count), "vocabulary", made)

    pairs = near_words(vocabulary, made, max_group)
    both = F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")),
    )
    near = pairs.select(F.explode(both).alias("pair")).select("pair.*").groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    )
    stands = -F.col("best.less") >= 2 * F.col("n")
    near = stage(near.select(
        "word", "n_near", F.when(stands, F.col("best.other")).alias("form"), F.when(stands, -F.col("best.less")).alias("form_n")
    ), "near-words", made)

    # Counts at least double from form to form, so a chain is short; each step doubles the part followed.
    roots = near.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stage(roots, "word-roots", made)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    found = stage(
        vocabulary.join(near, "word", "left").join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
        ),
        "spellings",
    )
    release(spark, made)
    return found
