"""Remove passages that occur more than once anywhere in a corpus, to the byte.

A byte goes if it is part of any string of ``window`` bytes that also starts somewhere else.
Sorting every suffix of a corpus would move many times its size between machines, so
only suffixes at chosen anchors take part, and their order is refined bucket by bucket:

1. **Anchors.**  Each window belongs to the q-gram in it with the smallest hash, its anchor.  Equal
   windows have equal anchors at the same place, so a repeated window always meets its twin in
   the bucket of their common q-gram.  About one position in sixty is an anchor, and the
   windows that belong to it are a run.
2. **Refinement.**  If the string that spans a run of windows is in a bucket with others, all of these
   windows are repeated.  If what the windows have in common is alone in its bucket, none is.
   Otherwise the run is cut into shorter ones, down to single windows.  The id of a longer string is
   made of the ids at later offsets, so buckets split by comparing ids, never texts.  Of equal
   strings only one goes on, as a twin for the windows of others.

Buckets are only ever counted, with map-side combining, and joined back with skew handling; so
a passage that a third of all documents share is no hot spot.  Equal texts have equal
repeats, so positions are kept per distinct text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.blocks import SubstringHashes, mix, text_blocks
from ridgeline.sources.stage import release, stage

_RUN = "text_id bigint, place bigint, range int, weight int, start int, end int, common bigint, whole bigint"
_RANGES = 8  # that a run of windows is cut into
_POSITION = np.uint64(2**31 - 1)  # bits of a position in a text


def _span(window: int) -> int:
    """How many windows hold one q-gram: a power of two; the q-gram has the other bytes."""
    return 1 << max(0, int(np.log2(window * 0.66)))


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of the ``span`` values from each position on."""
    n = len(values)
    padded = np.full((n // span + 2) * span, 2**64 - 1, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[:n], behind[span - 1 : span - 1 + n])


def anchors(data: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, SubstringHashes]:
    """Anchors in a block of texts: positions, first and last window of each, q-gram hashes; and the block's hashes."""
    span = _span(window)
    hashes = SubstringHashes(data)
    if len(data) < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), hashes
    grams = hashes.windows(window - span + 1)
    # Positions in the low bits: of equal q-grams in a window the first is the anchor.
    ranked = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_lowest(ranked, span)[: len(data) - window + 1] & _POSITION).astype(np.int64)
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(anchor)]
    anchor[np.arange(len(anchor)) + window > ends] = -1
    changes = np.flatnonzero(np.diff(anchor, prepend=-1, append=-1))
    first, after = changes[:-1], changes[1:]
    at = anchor[first]
    first, after, at = first[at >= 0], after[at >= 0], at[at >= 0]
    return at, first, after - 1, grams[at], hashes


def _emit_grams(window: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in text_blocks(batches):
            grams = anchors(data, bounds, window)[3]
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64))], ["common"])

    return emit


def _emit_runs(window: int):
    """The run of windows of each anchor; its place is the anchor's position and the size of the text in one number."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, bounds in text_blocks(batches):
            at, first, last, grams, hashes = anchors(data, bounds, window)
            text = np.searchsorted(bounds, at, side="right") - 1
            origin = bounds[text]
            whole = mix(hashes.hashes(first, last + window) + (at - first).astype(np.uint64))
            yield _runs(
                block.column("text_id").take(pa.array(text)), (at - origin) << 32 | (bounds[text + 1] - origin),
                np.zeros(len(at)), np.ones(len(at)), first - origin, last - origin + window, grams, whole,
            )

    return emit


def _runs(text_id: pa.Array, place: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    small = [pa.array(c.astype(np.int32)) for c in columns[:4]]
    ids = [pa.array(c.view(np.int64)) for c in columns[4:]]
    names = [column.split()[0] for column in _RUN.split(", ")]
    return pa.RecordBatch.from_arrays([text_id, pa.array(place), *small, *ids], names)


def _cut_contexts(window: int):
    """The bytes of the run of windows at each of ``places``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, bounds in text_blocks(batches):
            places = block.column("places")
            text = np.repeat(np.arange(block.num_rows), np.diff(places.offsets.to_numpy()))
            place, start, end, weight = places.flatten().flatten()
            low, high = bounds[text] + start.to_numpy(), bounds[text] + end.to_numpy()
            raw = data.tobytes()
            contexts = [raw[a:b] for a, b in zip(low.tolist(), high.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [block.column("text_id").take(pa.array(text)), place, start, weight, pa.array(contexts, pa.binary())],
                ["text_id", "place", "first", "weight", "context"],
            )

    return cut


def _refine(window: int, wide: int, width: int):
    """Cut each open range of ``wide`` windows into ranges of ``width`` and give the ids of their strings.

    A range is named by the offset of its first window from the first one that could hold the anchor.
    """
    span = _span(window)

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, bounds in text_blocks(batches, "context"):
            ranges = block.column("ranges")
            open_range, weight = (c.to_numpy().astype(np.int64) for c in ranges.flatten().flatten())
            parts = wide // width
            row = np.repeat(np.repeat(np.arange(block.num_rows), np.diff(ranges.offsets.to_numpy())), parts)
            offset = np.repeat(open_range, parts) + np.tile(np.arange(parts) * width, len(open_range))
            weight = np.repeat(weight, parts)
            place, start = block.column("place").to_numpy()[row], block.column("first").to_numpy()[row]
            # Where the window of offset 0 would start, in the block; mostly before the context.
            origin = bounds[row] + (place >> 32) - (span - 1) - start
            first = np.maximum(origin + offset, bounds[row])
            last = np.minimum(origin + offset + width - 1, bounds[row + 1] - window)
            some = first <= last
            row, offset, weight, place, start, origin, first, last = (
                a[some] for a in (row, offset, weight, place, start, origin, first, last)
            )
            hashes = SubstringHashes(data)
            whole = mix(hashes.hashes(first, last + window) ^ mix((first - origin).astype(np.uint64)))
            common = hashes.hashes(origin + offset + width - 1, origin + offset + window)
            common = mix(common ^ mix(~offset.astype(np.uint64)))
            start = start + first - bounds[row]
            yield _runs(
                block.column("text_id").take(pa.array(row)), place, offset, weight,
                start, start + last - first + window, common, whole,
            )

    return refine


def _repeated_spans(texts: DataFrame, window: int, made: list[str]) -> DataFrame:
    """Byte ranges (``text_id``, ``size``, ``start``, ``end``) of distinct texts that repeated windows cover.

    Strings are told apart by two ids, ``common`` and ``whole``.  A string known to be repeated has
    weight 2.  Staged tables are removed as soon as the next ones are written.
    """
    spark, width = texts.sparkSession, _span(window)
    size = F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("size")
    step: list[str] = []
    grams = texts.select("text").mapInArrow(_emit_grams(window), "common bigint")
    grams = stage(grams.groupBy("common").count().filter("count > 1").select("common"), "repeated-grams", step)
    runs = stage(texts.mapInArrow(_emit_runs(window), _RUN).join(grams, "common", "left_semi"), "runs", step)
    contexts, spans = None, None
    while True:
        # All values of a group's ``first`` come from one row.
        one = [F.first(c).alias(c) for c in ("text_id", "place", "range", "start", "end")]
        strings = runs.groupBy("common", "whole").agg(F.sum("weight").alias("n"), *(one if width > 1 else []))
        if width == 1:
            strings = strings.filter("n > 1")
        strings = stage(strings, "strings", step)
        repeated = strings.filter("n > 1").select("common", "whole")
        covered = runs.filter("weight = 1").join(repeated, ["common", "whole"], "left_semi")
        covered = stage(covered.select("text_id", size, "start", "end").distinct(), "repeated-runs", made)
        spans = covered if spans is None else spans.union(covered)
        if width == 1:
            release(spark, step)
            return spans
        still_open = strings.groupBy("common").agg(F.count(F.lit(1)).alias("strings"), F.min("n").alias("least"))
        still_open = still_open.filter("strings > 1 and least = 1").select("common")
        chosen = strings.join(still_open, "common", "left_semi").withColumn("weight", F.least("n", F.lit(2)).cast("int"))
        if contexts is None:
            places = chosen.groupBy("text_id").agg(F.collect_list(F.struct("place", "start", "end", "weight")).alias("places"))
            contexts = texts.join(places, "text_id").mapInArrow(
                _cut_contexts(window), "text_id bigint, place bigint, first int, weight int, context binary"
            )
            # Equal texts give the same contexts.
            contexts = stage(contexts.dropDuplicates(["text_id", "place"]), "contexts", made)
            ranges = contexts.withColumn("ranges", F.array(F.struct(F.lit(0).alias("range"), "weight")))
        else:
            chosen = chosen.groupBy("text_id", "place").agg(F.collect_list(F.struct("range", "weight")).alias("ranges"))
            ranges = contexts.join(chosen, ["text_id", "place"])
        wide, width = width, max(1, width // _RANGES)
        done, step = step, []
        runs = stage(ranges.mapInArrow(_refine(window, wide, width), _RUN), "runs", step)
        release(spark, done)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, data, bounds in text_blocks(batches):
        spans = block.column("spans")
        text = np.repeat(np.arange(block.num_rows), np.diff(spans.offsets.to_numpy()))
        flat = spans.flatten()
        # +1 where a span starts and -1 where it ends; bytes with a positive sum go.
        depth = np.zeros(len(data) + 1, np.int64)
        np.add.at(depth, bounds[text] + flat.field("start").to_numpy(), 1)
        np.add.at(depth, bounds[text] + flat.field("end").to_numpy(), -1)
        gone = np.cumsum(depth)[:-1] > 0
        before = np.append(0, np.cumsum(gone))
        starts = gone.copy()
        starts[1:] &= ~gone[:-1]
        inner = bounds[:-1][bounds[:-1] < len(data)]
        starts[inner] = gone[inner]
        n_starts = np.append(0, np.cumsum(starts))
        removed = before[bounds[1:]] - before[bounds[:-1]]
        kept_bounds = bounds - before[bounds]
        kept = pa.BinaryArray.from_buffers(
            pa.binary(), block.num_rows, [None, pa.py_buffer(kept_bounds.astype(np.int32)), pa.py_buffer(data[~gone])]
        )
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(np.diff(bounds)), pa.array(removed),
             pa.array(n_starts[bounds[1:]] - n_starts[bounds[:-1]]), kept],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_passages(docs: DataFrame, window: int = 200) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    ``kept`` has the bytes that are left, in order (a cut may fall inside a character), and
    ``n_spans`` counts the runs that were removed.  Repeats are judged on the texts as given and never
    cross texts; overlapping ones count.  A null text counts as empty.  Of equal texts of at least ``window``
    bytes nothing is left: each repeats the other.  Other columns of ``docs`` are not carried.
    """
    if not 4 <= window <= 2048:
        raise ValueError("window must be from 4 to 2048 bytes")
    made: list[str] = []
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_id"))
    spans = _repeated_spans(texts.select("text", "text_id"), window, made)
    by_text = spans.distinct().groupBy("text_id", "size").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    by_text = stage(by_text, "repeated-spans")
    release(docs.sparkSession, made)
    keyed = texts.withColumn("size", F.octet_length("text"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    joined = keyed.join(by_text, ["text_id", "size"], "left").select("doc_id", "text", F.coalesce("spans", none).alias("spans"))
    return joined.mapInArrow(_cut_out, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
