"""Language of a text by known words, backing off to shorter and shorter letter groups.

The model holds, per language, how frequent words and letter groups of one to four
letters are (word edges count as letters).  A known word scores by the log frequency of
the word itself.  An unseen word scores by its groups of four letters, or, if none of
these is known, of three, and so on; each step down costs the same in every language,
so it never decides between them.  The language with the highest total wins.

Counting the units and scoring the texts are Spark jobs.  The model is learnt from at
most about ``max_labelled`` documents and keeps the ``max_units`` most frequent units of
each kind and language, so it has a fixed bound however large the corpus is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ridgeline.llm.blocks import text_blocks
from ridgeline.llm.documents import hash_sample

UNDETERMINED = "und"
_RUNS = re.compile(r"[^\W\d_]+")
_LONGEST = 4
_MEMO_ROWS = 200_000
_MOST_EVIDENCE = 20  # words


def words_of(text: str) -> list[str]:
    """Lower-case runs of letters (and of the few number-like characters that are no digits)."""
    return _RUNS.findall(text.lower())


def letter_groups(word: str, size: int) -> list[str]:
    """All groups of ``size`` neighbouring letters, with a mark at both ends of the word."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language: one row per known word or letter group.

    ``places[0]`` holds the row of each word, ``places[n]`` of each group of n letters.
    Row 0 is empty and stands for what says nothing about the language.
    """

    languages: list[str]
    places: list[dict[str, int]]
    rows: np.ndarray


class _WordRows(dict):
    """Row of each word; an unseen word gets the next free row and is noted in ``new``."""

    def __init__(self, known: dict[str, int], n_rows: int):
        super().__init__(known)
        self.new: list[str] = []
        self.n_rows = n_rows

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = self.n_rows
        self.n_rows += 1
        return self.n_rows - 1


class _Scorer:
    """Scores blocks of texts; the rows of unseen words are remembered between blocks."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.words = _WordRows(self.model.places[0], len(self.model.rows))
        self.rows = self.model.rows

    def _learn_new_words(self) -> None:
        """Mean row of the longest letter groups that are known, for each new word."""
        groups: list[int] = []
        sizes = np.zeros(len(self.words.new), np.int64)
        for k, word in enumerate(self.words.new):
            if not word.isalpha() and not any(map(str.isalpha, word)):
                continue
            for size in range(_LONGEST, 0, -1):
                found = list(filter(None, map(self.model.places[size].get, letter_groups(word, size))))
                if found:
                    groups += found
                    sizes[k] = len(found)
                    break
        rows = np.zeros((len(sizes), len(self.model.languages)))
        known = np.flatnonzero(sizes)
        if len(known):
            starts = np.cumsum(sizes[known]) - sizes[known]
            rows[known] = np.add.reduceat(self.model.rows[groups], starts) / sizes[known, None]
        self.rows = np.concatenate([self.rows, rows])
        self.words.new = []

    def best(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the evidence."""
        if len(self.rows) > len(self.model.rows) + _MEMO_ROWS:
            self._forget()
        split = [words_of(text) for text in texts]
        sizes = np.array([len(words) for words in split])
        at = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        if self.words.new:
            self._learn_new_words()
        totals = np.zeros((len(texts), len(self.model.languages)))
        some = np.flatnonzero(sizes)
        if not self.model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if len(some):
            totals[some] = np.add.reduceat(self.rows[at], (np.cumsum(sizes) - sizes)[some])
        # Evidence stops growing after some words: neighbouring words are not independent.
        evidence = totals * np.minimum(1.0, _MOST_EVIDENCE / np.maximum(sizes, 1))[:, None]
        shares = np.exp(evidence - evidence.max(axis=1, keepdims=True))
        scores = 1 / shares.sum(axis=1)
        letters = np.array([any(map(str.isalpha, text)) for text in texts])
        best = np.argmax(totals, axis=1)
        names = [self.model.languages[k] if known else UNDETERMINED for k, known in zip(best, letters, strict=True)]
        return names, np.where(letters, scores, 0.0)


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, _, _ in text_blocks(batches, max_bytes=8 << 20):
        words: dict[str, Counter] = {}
        for lang, text in zip(block.column("lang").to_pylist(), block.column("text").to_pylist(), strict=True):
            words.setdefault(lang, Counter()).update(w for w in words_of(text) if any(map(str.isalpha, w)))
        for lang, counts in words.items():
            units = [counts, *(Counter() for _ in range(_LONGEST))]
            for size in range(1, _LONGEST + 1):
                for word, n in counts.items():
                    for group in letter_groups(word, size):
                        units[size][group] += n
            for size, found in enumerate(units):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(found), pa.string()),
                        pa.array([size] * len(found), pa.int32()),
                        pa.array(list(found), pa.string()),
                        pa.array(list(found.values()), pa.int64()),
                    ],
                    ["lang", "size", "unit", "n"],
                )


def fit_languages(docs: DataFrame, max_labelled: int = 2_000, least: int = 100) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; rows where either is null are left out.

    When there are more rows than ``max_labelled``, a sample of about that many is chosen
    by a hash of ``doc_id``, with about ``least`` (or all) of each language.  ``lang`` should
    hold names of languages, a small set, as the number of rows of each is gathered.
    """
    labelled = docs.select("doc_id", "lang", "text").filter("lang is not null and text is not null")
    sizes = dict(docs.filter("lang is not null").groupBy("lang").count().collect())
    share = max_labelled / max(sum(sizes.values()), 1)
    sample = F.lit(False)
    for lang, n in sizes.items():
        sample = F.when(F.col("lang") == lang, hash_sample(F.col("doc_id"), max(share, least / n))).otherwise(sample)
    counts = (
        labelled.filter(sample)
        .select("lang", "text")
        .mapInArrow(_count_units, "lang string, size int, unit string, n bigint")
        .groupBy("lang", "size", "unit")
        .agg(F.sum("n").alias("n"))
    )
    # The units of a bounded sample.
    found = counts.toPandas().sort_values(["lang", "size", "unit"], ignore_index=True)
    found["total"] = found.groupby(["lang", "size"])["n"].transform("sum")
    found = found[(found["n"] > 1) | (found["size"] > 0)].reset_index(drop=True)

    languages = sorted(found["lang"].unique())
    column = found["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy(int)
    totals = np.ones((_LONGEST + 1, len(languages)))
    totals[found["size"], column] = found["total"]
    places: list[dict[str, int]] = [{} for _ in range(_LONGEST + 1)]
    row = np.zeros(len(found), int)
    n_rows = 1
    for k, (size, unit) in enumerate(zip(found["size"], found["unit"], strict=True)):
        row[k] = places[size].setdefault(unit, n_rows)
        n_rows += row[k] == n_rows
    rows = np.full((n_rows, len(languages)), 0.5)  # half a sighting where there was none
    rows[row, column] = found["n"]
    for size, table in enumerate(places):
        at = list(table.values())
        rows[at] = np.log(rows[at] / totals[size])
    rows[0] = 0
    return LanguageModel(languages, places, rows)


def predict_language(docs: DataFrame, model: LanguageModel, carry: list[str] | None = None) -> DataFrame:
    """``docs``, or its columns named in ``carry``, plus ``lang_pred`` and ``lang_score``.

    ``lang_pred`` is a language of the model, or ``und`` (score 0) for a text that is null
    or has no letter.  Of two equally likely languages the first by name wins.  Columns
    of ``docs`` with these two names are replaced.
    """
    carry = [c for c in (carry or docs.columns) if c not in ("lang_pred", "lang_score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for block, _, _ in text_blocks(batches):
            names, scores = scorer.best(block.column("text").fill_null("").to_pylist())
            best = [pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays([*map(block.column, carry), *best], [*carry, "lang_pred", "lang_score"])

    fields = [docs.schema[c] for c in carry]
    fields += [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]
    return docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(predict, StructType(fields))
