"""Training batches with little padding: texts of similar length share a bucket.

Sequences in a batch are padded to one length, so the lengths of the buckets decide how much
is wasted.  A histogram of all lengths is small however large the corpus is, and
dynamic programming over it finds the bucket lengths with the least padding there is.
Inside a bucket the sequences are shuffled by a hash and cut into batches that hold as many
padded sequences as the token budget allows.

Lengths count tokens of a BPE vocabulary.  A text longer than ``max_length`` is cut into several
sequences at white space, or inside a run without white space that is too long by itself; put
together again they are the whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.blocks import text_blocks
from ridgeline.llm.bpe import Encoder, Vocabulary, WordNumbers, configured_vocabulary
from ridgeline.operators.row_index import with_row_index
from ridgeline.sources.stage import stage

_PIECE = "doc_id bigint, piece int, n_tokens int, text string"
_MEMO_CHARS = 1 << 23


@dataclass(frozen=True)
class Bucket:
    """Sequences of up to ``length`` tokens, ``per_batch`` in a batch.

    ``first_row`` and ``first_batch`` count what the shorter buckets hold.
    """

    length: int
    per_batch: int
    first_row: int
    first_batch: int


def bucket_lengths(histogram: dict[int, int], n_buckets: int) -> list[int]:
    """The at most ``n_buckets`` bucket lengths that pad the sequences of ``histogram`` least."""
    lengths = np.array(sorted(histogram))
    if not len(lengths):
        return []
    counts = np.array([histogram[n] for n in lengths.tolist()], float)
    rows, tokens = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * lengths))
    # padding[i, j]: of a bucket with the lengths from number i up to number j - 1.
    padding = np.append(0, lengths) * (rows - rows[:, None]) - (tokens - tokens[:, None])
    padding[np.tril_indices(len(rows))] = np.inf
    best = np.where(np.arange(len(rows)) == 0, 0.0, np.inf)
    choices = []
    for _ in range(min(n_buckets, len(lengths))):
        totals = best[:, None] + padding
        choices.append(np.argmin(totals, axis=0))
        best = np.min(totals, axis=0)
    found, at = [], len(lengths)
    for choice in reversed(choices):
        found.append(int(lengths[at - 1]))
        at = choice[at]
    return found[::-1]


def plan_buckets(histogram: dict[int, int], n_buckets: int, batch_tokens: int) -> list[Bucket]:
    buckets, row, batch = [], 0, 0
    shorter = -1
    for length in bucket_lengths(histogram, n_buckets):
        n = sum(count for size, count in histogram.items() if shorter < size <= length)
        per_batch = max(1, batch_tokens // max(length, 1))
        buckets.append(Bucket(length, per_batch, row, batch))
        row, batch, shorter = row + n, batch - (-n // per_batch), length
    return buckets


class _Cutter:
    """Cuts texts into sequences of at most ``max_length`` tokens.

    Tokens never reach across white space, so the tokens of a sequence are those of its parts,
    which are what lies between two spaces.  Parts met before are remembered up to a bound.
    """

    def __init__(self, vocabulary: Vocabulary, max_length: int):
        self.encoder = Encoder(vocabulary)
        self.null_id = vocabulary.last_symbols[0]  # of a null character by itself
        self.max_length = max_length
        self.longest = max_length * max(map(len, vocabulary.tokens))  # characters; more are too many tokens
        self.split_words = regex.compile(r"\S+\s*|\s+").findall
        self._forget()

    def _forget(self) -> None:
        self.known, self.n_chars = WordNumbers(), 0
        self.sizes = np.zeros(0, np.int64)

    def _encoded_sizes(self, parts: list[str]) -> np.ndarray:
        """Tokens of each part, from encoding all as one text with null characters between them."""
        text = "".join([f"{part} \0 " for part in parts])
        if text.count("\0") > len(parts):
            return self.encoder.encode(pa.array(parts, pa.string())).value_lengths().to_numpy()
        ids = self.encoder.encode(pa.array([text], pa.string())).values.to_numpy()
        return np.diff(np.flatnonzero(ids == self.null_id), prepend=-1) - 1

    def count(self, parts: Iterable[str], n_parts: int) -> np.ndarray:
        """Tokens of each part; one that is certainly too long counts as just too long."""
        if self.n_chars > _MEMO_CHARS:
            self._forget()
        at = np.fromiter(map(self.known.__getitem__, parts), np.int64, n_parts)
        if new := self.known.new:
            certain = np.array([len(part) > self.longest for part in new])
            sizes = np.full(len(new), self.max_length + 1)
            sizes[~certain] = self._encoded_sizes([part for part in new if len(part) <= self.longest])
            self.sizes = np.append(self.sizes, sizes)
            self.n_chars += sum(map(len, new))
            self.known.new = []
        return self.sizes[at]

    def _halved(self, word: str, size: int) -> Iterator[tuple[str, int]]:
        """The word in pieces that are short enough; a single character stays whole."""
        if size <= self.max_length or len(word) == 1:
            yield word, size
            return
        halves = [word[: len(word) // 2], word[len(word) // 2 :]]
        for half, n in zip(halves, self.count(halves, 2).tolist(), strict=True):
            yield from self._halved(half, n)

    def _cut_part(self, part: str) -> Iterator[tuple[str, int]]:
        """Sequences of a part that is too long: cut at other white space, or inside a word if need be."""
        words = self.split_words(part)
        held, total = [], 0
        for word, size in zip(words, self.count(words, len(words)).tolist(), strict=True):
            for k, (piece, n) in enumerate(self._halved(word, size)):
                # Tokens of two pieces of one word don't add up, so these never share a sequence.
                if held and (k > 0 or total + n > self.max_length):
                    yield "".join(held), total
                    held, total = [], 0
                held.append(piece)
                total += n
        yield "".join(held), total

    def _cut(self, parts: list[str], before: np.ndarray) -> Iterator[tuple[str, int]]:
        """Sequences of as many parts as fit; ``before`` has the tokens up to each part and up to the end."""
        at = 0
        while at < len(parts):
            end = int(np.searchsorted(before, before[at] + self.max_length, side="right")) - 1
            space = " " if max(end, at + 1) < len(parts) else ""
            if end > at:
                yield " ".join(parts[at:end]) + space, int(before[end] - before[at])
                at = end
            else:
                yield from self._cut_part(parts[at] + space)
                at += 1

    def sequences(self, texts: list[str]) -> Iterator[list[tuple[str, int]]]:
        """Sequences of every text with their numbers of tokens."""
        split = [text.split(" ") for text in texts]
        ends = np.cumsum([0, *map(len, split)])
        before = np.append(0, np.cumsum(self.count(chain.from_iterable(split), int(ends[-1]))))
        totals = np.diff(before[ends]).tolist()
        for k, (text, total) in enumerate(zip(texts, totals, strict=True)):
            if total <= self.max_length:
                yield [(text, total)]
            else:
                yield list(self._cut(split[k], before[ends[k] : ends[k + 1] + 1]))


def _pieces(texts: DataFrame, vocabulary, max_length: int) -> DataFrame:
    """The sequences of all texts; ``vocabulary`` is a broadcast one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = _Cutter(vocabulary.value, max_length)
        for block, _, _ in text_blocks(batches):
            found = list(cutter.sequences(block.column("text").fill_null("").to_pylist()))
            owner = np.repeat(np.arange(len(found)), [len(pieces) for pieces in found])
            numbers = [k for pieces in found for k in range(len(pieces))]
            sizes = [n for pieces in found for _, n in pieces]
            cuts = pa.array([text for pieces in found for text, _ in pieces], pa.string())
            columns = [block.column("doc_id").take(pa.array(owner)), pa.array(numbers, pa.int32()), pa.array(sizes, pa.int32()), cuts]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "n_tokens", "text"])

    return texts.mapInArrow(cut, _PIECE)


def pack(
    docs: DataFrame, max_length: int = 2048, n_buckets: int = 12, batch_words: int = 32_768,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """One row per sequence: ``batch``, ``slot``, ``padded_length``, ``doc_id``, ``piece``, ``n_tokens``, ``text``.

    Rows of a batch lie together.  Every text of ``docs`` is in the result as a whole; a null or empty one
    is a sequence of no tokens.  Other columns of ``docs`` are not carried.  ``batch_words`` is the number
    of tokens, padding included, that a batch may have.  Without a ``vocabulary`` the one in the folder
    that ``TOKENIZER_DIR`` names is used.
    """
    texts = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or configured_vocabulary())
    # Counting tokens costs far more than reading the sequences again.
    pieces = stage(_pieces(texts, shared, max_length), "sequences")
    lengths = pieces.groupBy("n_tokens").count()
    # At most max_length + 1 rows.
    buckets = plan_buckets({r["n_tokens"]: r["count"] for r in lengths.collect()}, n_buckets, batch_words)

    def of_bucket(value: str) -> Column:
        chosen = F.lit(None).cast("bigint")
        for bucket in reversed(buckets):
            chosen = F.when(F.col("n_tokens") <= bucket.length, F.lit(getattr(bucket, value)).cast("bigint")).otherwise(chosen)
        return chosen

    pieces = pieces.withColumns({"padded_length": of_bucket("length"), "_spot": F.xxhash64("doc_id", "piece", "n_tokens")})
    numbered = with_row_index(pieces, ["padded_length", "_spot", "doc_id", "piece"], "_row")
    rank = F.col("_row") - of_bucket("first_row")
    return numbered.select(
        (of_bucket("first_batch") + F.floor(rank / of_bucket("per_batch"))).alias("batch"),
        (rank % of_bucket("per_batch")).cast("int").alias("slot"),
        F.col("padded_length").cast("int").alias("padded_length"),
        "doc_id", "piece", "n_tokens", "text",
    )
