"""Find benchmark passages in training text by winnowed fingerprints.

A window is ``WINDOW`` consecutive words of a benchmark item (or all words of a shorter one).
Of every window's groups of ``GROUP`` words only the one with the lowest hash is its
fingerprint, in documents and items alike, so texts that share a window share a fingerprint.
Documents are read once, and only where one of their fingerprints is an item's are its
windows compared; a window counts if its own hash is an item's, too.

Everything is column expressions and joins.  The tables of the benchmark are written out, so
Spark knows their size and broadcasts them or not by its own threshold; nothing about documents
is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.words import lower_ascii
from ridgeline.sources.stage import release, stage

WINDOW = 10
GROUP = WINDOW // 2
NO_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"  # what lies between words, once in lower case


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case; none for a null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NO_WORD), "")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _groups(hashes: Column, size: int) -> Column:
    """A hash of every ``size`` consecutive words; null if there are fewer."""
    starts = F.when(F.size(hashes) >= size, F.sequence(F.lit(0), F.size(hashes) - size))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))


def _fingerprints(hashes: Column, size: int) -> Column:
    """Winnowed fingerprints of word ``hashes``: ``mark``, and the ``windows`` it stands for from word ``start`` on.

    Consecutive windows with the same lowest group share one fingerprint, so each window
    belongs to exactly one.  Windows of fewer than ``WINDOW`` words are their own fingerprints.
    """
    if size < WINDOW:
        return F.transform(
            _groups(hashes, size), lambda g, i: F.struct(g.alias("mark"), i.alias("start"), F.array(g).alias("windows"))
        )

    def winnowed(groups: Column) -> Column:
        starts = F.when(F.size(hashes) >= WINDOW, F.sequence(F.lit(0), F.size(hashes) - WINDOW))
        inside = range(WINDOW - GROUP + 1)
        lowest = F.transform(starts, lambda i: F.least(*[F.get(groups, i + k) for k in inside]))
        return _with(lowest, lambda low: _with(changes(low), lambda firsts: marked(groups, low, firsts)))

    def changes(lowest: Column) -> Column:
        return F.array_compact(F.transform(lowest, lambda m, i: F.when((i == 0) | (m != F.get(lowest, i - 1)), i)))

    def marked(groups: Column, lowest: Column, firsts: Column) -> Column:
        def mark(first: Column, i: Column) -> Column:
            last = F.coalesce(F.get(firsts, i + 1), F.size(lowest)) - 1
            # A window is two groups long.
            windows = F.transform(F.sequence(first, last), lambda j: F.xxhash64(F.get(groups, j), F.get(groups, j + GROUP)))
            return F.struct(F.get(lowest, first).alias("mark"), first.alias("start"), windows.alias("windows"))

        return F.transform(firsts, mark)

    return _with(_groups(hashes, GROUP), winnowed)


def _marks(size: int) -> Column:
    return _with(F.transform("words", lambda w: F.xxhash64(w)), lambda hashes: _fingerprints(hashes, size))


def _covered(spans: Column) -> Column:
    """How many words lie in any of the ``spans`` (start, size)."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(so_far: Column, span: Column) -> Column:
        end = F.greatest(so_far["end"], span["start"] + span["size"])
        new = end - F.greatest(so_far["end"], span["start"])
        return F.struct(end.alias("end"), (so_far["n"] + F.greatest(new, F.lit(0))).alias("n"))

    return F.aggregate(F.array_sort(spans), start, add)["n"]


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every row of ``docs``, the words that also stand in ``benchmark`` and the items they come from.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored.  Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of an item's window), and ``items``, the distinct ids of these items as sorted
    strings.  Null texts have no words; an item without words matches nothing; a null
    ``item_id`` is listed as an empty string.  Repeated rows each get their own result.
    """
    made: list[str] = []
    spark = docs.sparkSession

    # The benchmark: its windows, with the set of items that have each, and its fingerprints.
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("words")
    )
    items = stage(items.withColumn("size", F.least(F.size("words"), F.lit(WINDOW))).filter("size > 0"), "benchmark-items", made)
    shorter = sorted(r[0] for r in items.filter(F.col("size") < WINDOW).select("size").distinct().collect())
    marks = items.filter(F.col("size") == WINDOW).select("item", "size", F.inline(_marks(WINDOW)))
    for n in shorter:  # at most WINDOW - 1 lengths
        marks = marks.union(items.filter(F.col("size") == n).select("item", "size", F.inline(_marks(n))))
    marks = stage(marks, "benchmark-fingerprints", made)
    windows = marks.select("item", "size", F.explode("windows").alias("window")).groupBy("size", "window")
    windows = windows.agg(F.array_sort(F.collect_set("item")).alias("items"))
    windows = stage(windows.withColumn("shared_by", F.xxhash64("items")), "benchmark-windows", made)
    shared = stage(windows.groupBy("shared_by").agg(F.first("items").alias("items")), "benchmark-sets", made)
    marks = stage(marks.select("size", "mark", F.lit(True).alias("known")).distinct(), "benchmark-marks", made)

    # Documents are told apart by id and text, as ids may repeat or be missing.  Each leaves one
    # row with its number of words, and one per fingerprint that an item has, too.
    keys = ["doc_id", "text_hash"]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    near = texts.select(*keys, F.size("words").alias("n_words"), F.lit(WINDOW).alias("size"), F.posexplode_outer(_marks(WINDOW)).alias("place", "at"))
    near = near.select(*keys, "n_words", "size", (F.coalesce("place", F.lit(0)) == 0).alias("first"), "at.*")
    for n in shorter:
        more = texts.select(*keys, F.size("words").alias("n_words"), F.lit(n).alias("size"), F.lit(False).alias("first"), F.inline(_marks(n)))
        near = near.union(more)
    near = near.join(marks, ["size", "mark"], "left").filter("first or known")
    near = stage(near.withColumn("windows", F.when(F.col("known"), F.col("windows"))), "near-benchmark", made)

    around = near.filter("known").select(*keys, "size", "start", F.posexplode("windows").alias("place", "window"))
    hits = around.join(windows.select("size", "window", "shared_by"), ["size", "window"])
    hits = stage(hits.select(*keys, "size", (F.col("start") + F.col("place")).alias("start"), "shared_by"), "benchmark-hits", made)
    spans = hits.groupBy(*keys).agg(_covered(F.collect_set(F.struct("start", "size"))).alias("n_hit"))
    sets = hits.select(*keys, "shared_by").distinct().join(shared, "shared_by")
    listed = sets.select(*keys, F.explode("items").alias("item")).groupBy(*keys)
    listed = listed.agg(F.array_sort(F.collect_set("item")).alias("items"))

    found = near.filter("first").select(*keys, "n_words")
    for more in (spans, listed):
        renamed = more.withColumnsRenamed({k: f"hit_{k}" for k in keys})
        same = F.col("doc_id").eqNullSafe(F.col("hit_doc_id")) & (F.col("text_hash") == F.col("hit_text_hash"))
        found = found.join(renamed, same, "left").drop("hit_doc_id", "hit_text_hash")
    found = stage(
        found.select(
            "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ),
        "contamination",
    )
    release(spark, made)
    return found
