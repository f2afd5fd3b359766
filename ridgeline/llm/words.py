"""Words and word shingles of texts: as 64-bit hashes of a block of texts, or as column expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridgeline.llm.blocks import SubstringHashes, mix

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word: a run of bytes above the space character.

    Words never cross the end of a text.
    """
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = data > 32
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word; ASCII letters count in lower case."""
    starts, ends, texts = word_bounds(data, bounds)
    return SubstringHashes(_LOWER[data]).hashes(starts, ends), texts


def shingle_counts(
    data: np.ndarray, bounds: np.ndarray, size: int = 5
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The multiset of word shingles of every text: text number, 48-bit shingle hash, count.

    A text with fewer than ``size`` words has one shingle of all its words; a text
    without words has none.  Rows are sorted by text number.
    """
    words, texts = word_hashes(data, bounds)
    n_texts = len(bounds) - 1
    n_words = np.bincount(texts, minlength=n_texts)
    first = np.cumsum(n_words) - n_words
    place = np.arange(len(words)) - first[texts]
    heads = np.flatnonzero((place + size <= n_words[texts]) | (place == 0))
    shingles = np.zeros(len(heads), np.uint64)
    for k in range(size):
        at = heads + k
        there = place[heads] + k < n_words[texts[heads]]
        value = np.where(there, words[np.minimum(at, len(words) - 1)], np.uint64(k + 1)) if len(words) else shingles
        shingles = mix(shingles * np.uint64(3) + value)
    # One plain sort of (text, shingle) packed in 64 bits; text_blocks keeps texts under 2**16.
    keys = np.sort((texts[heads].astype(np.uint64) << np.uint64(48)) | (shingles >> np.uint64(16)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    keys = keys[at]
    counts = np.diff(np.append(at, len(new)))
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.length(text)  # lower() is faster than translate()
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
