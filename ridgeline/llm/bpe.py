"""Encode texts with a word-level BPE vocabulary, and decode them.

The vocabulary lists the words that were frequent when it was made as single tokens.  These
are compiled into a memory-mapped automaton (``lexicon``) that gives a word's id.  Only other
words go through the merge rules, all new words of a block of texts at once; the result
is exactly that of merging each word by itself.

Works with tokenizer files whose model is BPE with an end-of-word suffix, whose texts are
lower-cased and split into words, numerals and symbols, and which have no decoder: tokens are
then decoded to their strings with a space between them.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ridgeline.llm.blocks import text_blocks, text_bytes
from ridgeline.llm.lexicon import Lexicon, compile_lexicon

_MEMO_WORDS = 400_000


def _byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """What the workers need of a tokenizer file."""

    tokens: list[str]  # by id
    special: dict[str, int]  # found in texts as they are, before anything else
    word_pattern: str
    first_symbols: np.ndarray  # id of each byte inside a word
    last_symbols: np.ndarray  # id of each byte at its end
    pairs: np.ndarray  # sorted: left id << 32 | right id
    ranks: np.ndarray  # of each pair; lower merges first
    merged: np.ndarray  # id that each rank makes
    lexicon: bytes


def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer's JSON file on the driver."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, ids = spec["model"], spec["model"]["vocab"]
    end = model["end_of_word_suffix"]
    if model["type"] != "BPE" or not end or spec["decoder"] is not None:
        raise ValueError(f"{path} has no BPE model with an end-of-word suffix and no decoder")
    characters = _byte_characters()
    byte_of = {c: b for b, c in enumerate(characters)}
    rules = [(left, right) for left, right in model["merges"]]
    keys = np.array([ids[left] << 32 | ids[right] for left, right in rules])
    order = np.argsort(keys)
    merged = np.array([ids[left + right] for left, right in rules])
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [""] * (1 + max([*ids.values(), *special.values()]))
    for token, k in [*ids.items(), *special.items()]:
        tokens[k] = token
    vocabulary = Vocabulary(
        tokens, special, spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
        np.array([ids[c] for c in characters]), np.array([ids[c + end] for c in characters]),
        keys[order], order, merged, b"",
    )
    # A listed word gets a single id only if the merge rules lead there.
    whole = [bytes(byte_of[c] for c in token.removesuffix(end)) for token in ids if token.endswith(end)]
    data = np.frombuffer(b"".join(whole), np.uint8)
    sizes = np.array([len(w) for w in whole])
    found, n_each = merge_words(vocabulary, data, np.cumsum(sizes) - sizes, sizes)
    single = np.flatnonzero(n_each == 1)
    at = (np.cumsum(n_each) - n_each)[single]
    entries = {whole[k]: int(i) for k, i in zip(single, found[at], strict=True)}
    return Vocabulary(**{**vocabulary.__dict__, "lexicon": compile_lexicon(entries)})


def configured_vocabulary(folder: str | None = None) -> Vocabulary:
    """The vocabulary in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return load_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def merge_words(
    vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the merge rules to all words at once: ids one after the other, and how many each word has."""
    never = len(vocabulary.merged)
    word = np.repeat(np.arange(len(sizes)), sizes)
    first = np.cumsum(sizes) - sizes
    byte = data[starts[word] + np.arange(len(word)) - first[word]]
    symbol = vocabulary.first_symbols[byte]
    last = (first + sizes - 1)[sizes > 0]
    symbol[last] = vocabulary.last_symbols[byte[last]]

    def ranks(at: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each position."""
        after = np.minimum(at + 1, len(symbol) - 1)
        key = symbol[at] << 32 | symbol[after]
        place = np.minimum(np.searchsorted(vocabulary.pairs, key), never - 1)
        fits = (vocabulary.pairs[place] == key) & (word[at] == word[after]) & (after > at)
        return np.where(fits, vocabulary.ranks[place], never)

    done: list[tuple[np.ndarray, np.ndarray]] = []
    rank = ranks(np.arange(len(symbol)))
    while len(symbol):
        heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        lowest = np.minimum.reduceat(rank, heads)
        length = np.diff(np.append(heads, len(symbol)))
        going = np.repeat(lowest < never, length)
        done.append((word[~going], symbol[~going]))
        lowest = np.repeat(lowest, length)[going]
        word, symbol, rank = word[going], symbol[going], rank[going]
        at = np.flatnonzero(rank == lowest)
        # Of overlapping pairs (a run of one symbol) every second one merges, from the left.
        run = np.flatnonzero(np.append(True, np.diff(at) > 1))
        at = at[(at - np.repeat(at[run], np.diff(np.append(run, len(at))))) % 2 == 0] if len(at) else at
        symbol[at] = vocabulary.merged[rank[at]]
        keep = np.ones(len(symbol), bool)
        keep[at + 1] = False
        moved = (np.cumsum(keep) - 1)[at]
        word, symbol, rank = word[keep], symbol[keep], rank[keep]
        changed = np.union1d(moved, np.maximum(moved - 1, 0))
        if len(changed):
            rank[changed] = ranks(changed)
    words = np.concatenate([w for w, _ in done]) if done else np.zeros(0, np.int64)
    symbols = np.concatenate([s for _, s in done]) if done else np.zeros(0, np.int64)
    return symbols[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(sizes))


class WordNumbers(dict):
    """Number of each word; unseen words get the next one and are noted in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = len(self)
        return len(self) - 1


class Encoder:
    """Encodes blocks of texts; words met before are remembered up to a bound."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.lexicon = Lexicon(vocabulary.lexicon)
        self._find_words = regex.compile(vocabulary.word_pattern).findall
        special = "|".join(map(regex.escape, vocabulary.special))
        self._split_special = regex.compile(f"({special})").split if special else lambda text: [text]
        self._forget()

    def _forget(self) -> None:
        self.words = WordNumbers()
        self.ids = np.zeros(0, np.int32)
        self.sizes = np.zeros(0, np.int64)
        for token, k in self.vocabulary.special.items():
            self.words[f" {token}"] = len(self.words)  # no word begins with a space
            self.ids, self.sizes = np.append(self.ids, np.int32(k)), np.append(self.sizes, 1)

    def _words_of(self, text: str) -> list[str]:
        if any(token in text for token in self.vocabulary.special):
            parts = self._split_special(text)
            return [
                word for k, part in enumerate(parts) for word in ([f" {part}"] if k % 2 else self._plain_words(part))
            ]
        return self._plain_words(text)

    def _plain_words(self, text: str) -> list[str]:
        # The vocabulary lower-cases letter by letter: a capital sigma never becomes a final one.
        return self._find_words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _learn_new_words(self) -> None:
        data, bounds = text_bytes(pa.array(self.words.new, pa.string()))
        starts, sizes = bounds[:-1], np.diff(bounds)
        ids = self.lexicon.values(data, starts, sizes)
        unseen = np.flatnonzero(ids < 0)
        merged, n_merged = merge_words(self.vocabulary, data, starts[unseen], sizes[unseen])
        n_each = np.ones(len(ids), np.int64)
        n_each[unseen] = n_merged
        flat = np.repeat(ids, n_each)
        flat[np.repeat(ids < 0, n_each)] = merged
        self.ids = np.concatenate([self.ids, flat.astype(np.int32)])
        self.sizes = np.concatenate([self.sizes, n_each])
        self.words.new = []

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of every text; a null text has none."""
        if len(self.words) > _MEMO_WORDS:
            self._forget()
        split = [self._words_of(text) for text in texts.fill_null("").to_pylist()]
        n_words = np.array([len(words) for words in split], np.int64)
        at = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64, int(n_words.sum()))
        if self.words.new:
            self._learn_new_words()
        sizes = self.sizes[at]
        ends = np.append(0, np.cumsum(sizes))
        first = (np.cumsum(self.sizes) - self.sizes)[at]
        flat = self.ids[np.repeat(first - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[np.append(0, np.cumsum(n_words))]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))


def _mapped(df: DataFrame, column: str, out: StructField, make) -> DataFrame:
    """``df`` with ``out`` worked out from ``column`` batch by batch, in place of a column of that name."""
    carry = [c for c in df.columns if c != out.name]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, carry), function(batch.column(column))], [*carry, out.name]
            )

    return df.mapInArrow(work, StructType([*(df.schema[c] for c in carry), out]))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, carry: list[str] | None = None) -> DataFrame:
    """``docs``, or its columns named in ``carry``, plus ``ids``: the tokens of the whole ``text``.

    A null text has no tokens.  A column of ``docs`` that is already called ``ids`` is replaced.
    """
    carry = [c for c in (carry or docs.columns) if c != "ids"]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for block, _, _ in text_blocks(batches):
            ids = encoder.encode(block.column("text"))
            yield pa.RecordBatch.from_arrays([*map(block.column, carry), ids], [*carry, "ids"])

    fields = [*(docs.schema[c] for c in carry), StructField("ids", ArrayType(IntegerType(), False))]
    return docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(encode, StructType(fields))


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` plus ``decoded``: the tokens of ``ids`` with a space between them."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decoder():
        tokens = pa.array(shared.value, pa.string())

        def decode(ids: pa.ListArray) -> pa.Array:
            words = pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values))
            return pc.binary_join(words, " ")

        return decode

    return _mapped(encoded, "ids", StructField("decoded", StringType()), decoder)
