"""Quality of a text, learnt from labelled documents by attention over its passages.

A document label says nothing about which part of the text earned it, so this is
multiple-instance learning: every passage of a few hundred bytes is encoded, a gated
attention layer gives each passage a weight, and a logistic layer scores the weighted
mean of the passage codes.  A page that is half table debris is rejected for that half.

* **Encoding** needs no vocabulary: how often one class of characters follows another
  (letters, capitals, digits, spaces, punctuation, symbols, ...), and how many words
  repeat one of the four words before them.
* **Training** runs on Spark over a sample of at most about ``max_labelled`` documents.
  In each round, every shard of the sample continues from the current weights and the
  results are averaged.  The sample and its shards depend only on ``doc_id``.
* **Scoring** is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ridgeline.llm.blocks import text_blocks
from ridgeline.llm.documents import hash_sample
from ridgeline.llm.words import word_hashes
from ridgeline.sources.stage import release, stage

PASSAGE_BYTES = 512
_CLASSES = 8
_REPEATS = 4
N_FEATURES = _CLASSES * _CLASSES + _REPEATS
_HIDDEN, _GATES = 24, 12


def _character_classes() -> np.ndarray:
    """Class of each byte: symbols, letters, capitals, digits, spaces, line ends, punctuation, non-ASCII."""
    classes = np.zeros(256, np.uint8)
    for k, characters in enumerate(
        ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".,;:'\"-()?"), 1
    ):
        classes[list(characters.encode())] = k
    classes[128:] = 7
    return classes


_CLASS = _character_classes()


def passage_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage (rows) and the first passage of each text.

    A text of n bytes has max(1, round(n / PASSAGE_BYTES)) passages of even length.
    """
    sizes = np.diff(bounds)
    n_passages = np.maximum(1, np.rint(sizes / PASSAGE_BYTES).astype(np.int64))
    first = np.cumsum(n_passages) - n_passages
    owner = np.repeat(np.arange(len(sizes)), n_passages)
    place = np.arange(len(owner)) - first[owner]
    starts = bounds[owner] + sizes[owner] * place // n_passages[owner]
    ends = np.append(starts[1:], bounds[-1])
    passage = np.repeat(np.arange(len(owner)), ends - starts)

    classes = _CLASS[data].astype(np.int64)
    follows = classes[:-1] * _CLASSES + classes[1:] + passage[:-1] * _CLASSES**2
    ends_text = bounds[(bounds > 0) & (bounds < len(data))] - 1
    follows = np.delete(follows, ends_text)  # the next character there is another text's
    counts = np.bincount(follows, minlength=len(owner) * _CLASSES**2).reshape(-1, _CLASSES**2)
    features = np.zeros((len(owner), N_FEATURES), np.float32)
    features[:, : _CLASSES**2] = np.sqrt(counts / np.maximum(ends - starts, 1)[:, None])

    hashes, texts = word_hashes(data, bounds)
    if len(hashes):
        # Words are spread evenly over the passages of their text, in order.
        n_words = np.bincount(texts, minlength=len(sizes))
        word_place = np.arange(len(hashes)) - (np.cumsum(n_words) - n_words)[texts]
        word_passage = first[texts] + word_place * n_passages[texts] // n_words[texts]
        words_in = np.maximum(np.bincount(word_passage, minlength=len(owner)), 1)
        for lag in range(1, _REPEATS + 1):
            same = (hashes[lag:] == hashes[:-lag]) & (texts[lag:] == texts[:-lag])
            repeats = np.bincount(word_passage[lag:][same], minlength=len(owner))
            features[:, _CLASSES**2 + lag - 1] = repeats / words_in
    return features, first


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the two attention gates and the output layer."""

    encoder: np.ndarray  # (features + 1, hidden)
    content_gate: np.ndarray  # (hidden, gates)
    open_gate: np.ndarray  # (hidden, gates)
    attention: np.ndarray  # (gates,)
    output: np.ndarray  # (hidden + 1,)

    @staticmethod
    def start(seed: int = 7) -> AttentionModel:
        rng = np.random.default_rng(seed)
        return AttentionModel(
            rng.normal(0, 0.3, (N_FEATURES + 1, _HIDDEN)),
            rng.normal(0, 0.3, (_HIDDEN, _GATES)),
            rng.normal(0, 0.3, (_HIDDEN, _GATES)),
            rng.normal(0, 0.3, _GATES),
            rng.normal(0, 0.3, _HIDDEN + 1),
        )

    def arrays(self) -> list[np.ndarray]:
        return [self.encoder, self.content_gate, self.open_gate, self.attention, self.output]

    def flat(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in self.arrays()])

    @staticmethod
    def from_flat(values: np.ndarray) -> AttentionModel:
        parts, at = [], 0
        for a in AttentionModel.start().arrays():
            parts.append(np.asarray(values[at : at + a.size], float).reshape(a.shape))
            at += a.size
        return AttentionModel(*parts)

    def _forward(self, x: np.ndarray, first: np.ndarray):
        n_each = np.diff(np.append(first, len(x)))
        codes = np.tanh(x @ self.encoder[:-1] + self.encoder[-1])
        content = np.tanh(codes @ self.content_gate)
        opened = 1 / (1 + np.exp(-codes @ self.open_gate))
        logits = (content * opened) @ self.attention
        raised = np.exp(logits - np.repeat(np.maximum.reduceat(logits, first), n_each))
        weights = raised / np.repeat(np.add.reduceat(raised, first), n_each)
        pooled = np.add.reduceat(codes * weights[:, None], first)
        scores = 1 / (1 + np.exp(-np.clip(pooled @ self.output[:-1] + self.output[-1], -30, 30)))
        return scores, (n_each, codes, content, opened, weights, pooled)

    def scores(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text; ``first`` is the first passage of each."""
        return self._forward(x, first)[0]

    def gradients(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean cross-entropy for each of ``arrays()``."""
        scores, (n_each, codes, content, opened, weights, pooled) = self._forward(x, first)
        at_output = (scores - labels) / len(labels)
        at_pooled = np.repeat(at_output[:, None] * self.output[:-1], n_each, axis=0)
        pull = np.einsum("ij,ij->i", at_pooled, codes)
        mean_pull = np.repeat(np.add.reduceat(weights * pull, first), n_each)
        at_logits = weights * (pull - mean_pull)
        at_gates = at_logits[:, None] * self.attention
        at_content = at_gates * opened * (1 - content**2)
        at_open = at_gates * content * opened * (1 - opened)
        at_codes = weights[:, None] * at_pooled + at_content @ self.content_gate.T + at_open @ self.open_gate.T
        before = at_codes * (1 - codes**2)
        return [
            np.vstack([x.T @ before, before.sum(0)]),
            codes.T @ at_content,
            codes.T @ at_open,
            (content * opened).T @ at_logits,
            np.append(pooled.T @ at_output, at_output.sum()),
        ]


def _train_shard(model: AttentionModel, bags: list[np.ndarray], labels: np.ndarray, epochs: int, seed: int) -> np.ndarray:
    """Adam over shuffled batches of 64 documents; returns the flat weights."""
    rng = np.random.default_rng(seed)
    weights = model.arrays()
    means, squares = [np.zeros_like(a) for a in weights], [np.zeros_like(a) for a in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for batch in (order[i : i + 64] for i in range(0, len(order), 64)):
            x = np.concatenate([bags[i] for i in batch])
            sizes = np.array([len(bags[i]) for i in batch])
            step += 1
            for w, m, s, g in zip(
                weights, means, squares, model.gradients(x, np.cumsum(sizes) - sizes, labels[batch]), strict=True
            ):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model.flat()


def _shard_trainer(current: np.ndarray, epochs: int, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that continues training on one shard from the ``current`` weights."""

    def train(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "bag"])
        bags = [np.frombuffer(b, np.float32).reshape(-1, N_FEATURES).astype(float) for b in shard["bag"]]
        flat = _train_shard(AttentionModel.from_flat(current), bags, shard["label"].to_numpy(), epochs, seed)
        return pd.DataFrame({"weights": [flat], "n": [len(shard)]})

    return train


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, data, bounds in text_blocks(batches):
        features, first = passage_features(data, bounds)
        bags = [bag.astype(np.float32).tobytes() for bag in np.split(features, first[1:])]
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), block.column("label"), pa.array(bags, pa.binary())], ["doc_id", "label", "bag"]
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 12_000, shards: int = 6, rounds: int = 3, epochs: int = 4
) -> AttentionModel | None:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1) and the texts of ``docs``.

    When there are more labels than ``max_labelled``, a sample of about that many is
    chosen by a hash of ``doc_id``.  Rows with a null label or id are left out, and a document
    with both labels counts as 0.  Returns
    None when no label of both kinds is left, since there is nothing to tell apart.
    """
    labels = labels.select("doc_id", F.col("label").cast("double")).dropna().groupBy("doc_id").agg(F.min("label").alias("label"))
    kinds = labels.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("label").alias("kinds")).first()
    if kinds["kinds"] < 2:
        return None
    sample = labels.filter(hash_sample(F.col("doc_id"), max_labelled / kinds["n"]))
    # At most about max_labelled (id, label) pairs, by the filter above.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    made: list[str] = []
    bags = stage(chosen.mapInArrow(_encode, "doc_id bigint, label double, bag binary"), "quality-bags", made)
    bags = bags.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(shards)))

    model = AttentionModel.start()
    for turn in range(rounds):
        # One row of weights per shard.
        trained = bags.groupBy("shard").applyInPandas(
            _shard_trainer(model.flat(), epochs, seed=turn), "weights array<double>, n bigint"
        ).collect()
        if not trained:
            return None
        trained.sort(key=lambda row: (row["n"], row["weights"]))
        model = AttentionModel.from_flat(
            np.average([row["weights"] for row in trained], axis=0, weights=[row["n"] for row in trained])
        )
    release(docs.sparkSession, made)
    return model


def score_quality(
    docs: DataFrame, model: AttentionModel | None, carry: list[str] | None = None, into: str = "quality_score"
) -> DataFrame:
    """``docs``, or its columns named in ``carry``, plus the column ``into``: a score from 0 to 1.

    The higher the score, the likelier is label 1.  A null text scores as an empty one.
    Without a model every text scores 1: nothing is known against it.  A column of
    ``docs`` that is already called so is replaced.
    """
    carry = [c for c in (carry or docs.columns) if c != into]
    if model is None:
        return docs.select(*carry, F.lit(1.0).alias(into))
    flat = model.flat()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = AttentionModel.from_flat(flat)
        for block, data, bounds in text_blocks(batches):
            scores = fitted.scores(*passage_features(data, bounds))
            yield pa.RecordBatch.from_arrays([*map(block.column, carry), pa.array(scores)], [*carry, into])

    read = docs.select(*dict.fromkeys([*carry, "text"]))
    fields = [docs.schema[c] for c in carry]
    return read.mapInArrow(score, StructType([*fields, StructField(into, DoubleType())]))
