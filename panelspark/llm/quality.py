"""Document quality from random-indexing word vectors and a small neural network.

Every word has a fixed random index vector. A word's context vector is the
sum of the index vectors of its neighbours in the training texts. A document
is the mean of its words' vectors, once over all words and once over its
distinct words, with the lengths of both means, the number of words and the
share of different ones. A two-layer network turns that into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, functions as F

from .texts import Work, map_texts

TOKEN = re.compile(r"\w+|[^\w\s]+")
# Words that the training texts don't have share this many vectors, by hash.
UNKNOWN = 1024


class Numbers(dict):
    """Word numbers; an unknown word gets one of the first ``UNKNOWN`` numbers."""

    def __missing__(self, word: str) -> int:
        return crc32(word.encode("utf-8", "replace")) % UNKNOWN


@dataclass
class QualityModel:
    """Word numbers, their vectors, the network and its temperature."""

    words: Numbers
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def pooled(self, text: str | None) -> np.ndarray:
        ids = np.array(list(map(self.words.__getitem__, TOKEN.findall(text or ""))), np.int32)
        if not len(ids):
            return np.zeros(2 * self.vectors.shape[1] + 4, np.float32)
        counts = np.bincount(ids)
        seen = np.flatnonzero(counts)
        every = counts[seen].astype(np.float32) @ self.vectors[seen] / len(ids)
        distinct = self.vectors[seen].mean(axis=0)
        sizes = [np.linalg.norm(every), np.linalg.norm(distinct), np.log(len(ids)),
                 np.log(len(seen) / len(ids))]
        return np.concatenate([every, distinct, sizes]).astype(np.float32)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        x = (pooled - self.centre) / self.spread
        hidden = np.tanh(np.column_stack([x, np.ones(len(x))]) @ self.first)
        return np.column_stack([hidden, np.ones(len(x))]) @ self.second

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def word_vectors(texts: list[str], size: int, most_words: int, reach: int, random: np.random.Generator
                 ) -> tuple[Numbers, np.ndarray]:
    """Context vectors of the most frequent words, around their common mean."""
    counts = Counter(w for t in texts for w in TOKEN.findall(t))
    common = sorted((w for w, n in counts.items() if n > 1), key=lambda w: (-counts[w], w))[:most_words]
    words = Numbers((w, i + UNKNOWN) for i, w in enumerate(common))
    index = random.choice([-1, 0, 1], (len(words) + UNKNOWN, size), p=[0.1, 0.8, 0.1]).astype(np.float32)
    vectors = np.zeros_like(index)
    for text in texts:
        ids = np.array([words[w] for w in TOKEN.findall(text)], np.int32)
        for step in range(1, reach + 1):
            np.add.at(vectors, ids[step:], index[ids[:-step]])
            np.add.at(vectors, ids[:-step], index[ids[step:]])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    vectors[UNKNOWN:] -= vectors[UNKNOWN:].mean(axis=0) if len(words) else 0
    # A word's own index vector keeps words with the same neighbours apart, so
    # that a document of few different words has a long mean vector.
    vectors += index / np.maximum(np.linalg.norm(index, axis=1, keepdims=True), 1e-9)
    return words, vectors


def train_network(x: np.ndarray, y: np.ndarray, hidden: int, rounds: int, decay: float, random: np.random.Generator
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Two layers by full-batch gradient steps with adaptive step sizes on the logistic loss."""
    x = np.column_stack([x, np.ones(len(x))])
    layers = [random.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden + 1)]
    mean, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for t in range(1, rounds + 1):
        h = np.column_stack([np.tanh(x @ layers[0]), np.ones(len(x))])
        error = (1 / (1 + np.exp(-np.clip(h @ layers[1], -30, 30))) - y) / len(y)
        back = np.outer(error, layers[1][:-1]) * (1 - h[:, :-1] ** 2)
        for i, gradient in enumerate((x.T @ back, h.T @ error)):
            gradient += decay * layers[i]
            mean[i] = 0.9 * mean[i] + 0.1 * gradient
            square[i] = 0.999 * square[i] + 0.001 * gradient ** 2
            layers[i] -= 0.01 * (mean[i] / (1 - 0.9 ** t)) / (np.sqrt(square[i] / (1 - 0.999 ** t)) + 1e-8)
    return layers[0], layers[1]


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                sample: int = 3000, size: int = 48, hidden: int = 24, rounds: int = 700, seed: int = 0) -> QualityModel:
    """Learn from at most about ``sample`` labelled documents, half of each label if there are enough.

    ``labels`` has the label (0 or 1) of some documents by ``doc_id``; rows with
    another or null label or a null id are left out, and null texts count as
    empty. The sample is drawn from the labels, so only its own texts leave the
    scan. A fifth of it trains nothing but the temperature that makes scores
    probabilities.
    """
    marked = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")) \
        .where("label in (0, 1) and id is not null")
    counts = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, sample / 2 / counts.get(1, 1)).otherwise(sample / 2 / counts.get(0, 1))
    # The limit bounds what is broadcast; the hash alone already picks about half as many.
    chosen = marked.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003).limit(2 * sample)
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    got = rows.join(F.broadcast(chosen), "id").select("text", "label").limit(2 * sample).collect()
    got = sorted({(r["text"], r["label"]) for r in got})
    random = np.random.default_rng(seed)
    got = [got[i] for i in random.permutation(len(got))]
    texts, y = [t for t, _ in got], np.array([n for _, n in got], float)
    words, vectors = word_vectors(texts, size, 30_000, 2, random)
    width = 2 * size + 4
    model = QualityModel(words, vectors, np.zeros(width), np.ones(width), np.zeros((width + 1, 1)), np.zeros(2))
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    if len(set(y)) < 2:  # one label or none: every document gets the share of good ones
        model.second = np.array([0.0, np.log(prior / (1 - prior))])
        return model
    x = np.stack([model.pooled(t) for t in texts])
    model.centre, model.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    held = np.arange(len(x)) % 5 == 0
    model.first, model.second = train_network(((x - model.centre) / model.spread)[~held], y[~held], hidden, rounds,
                                              1e-4, random)
    # The sample has more bad documents than the table; move the scores back to the table's share.
    model.second[-1] += np.log(prior / (1 - prior)) - np.log(y.mean() / (1 - y.mean()))
    logits = model.logits(x[held])
    weight = np.where(y[held] == 1, prior / y.mean(), (1 - prior) / (1 - y.mean()))
    losses = {t: (weight * np.logaddexp(0, np.where(y[held] == 1, -1, 1) * logits / t)).sum()
              for t in np.geomspace(0.25, 8, 41)}
    model.temperature = float(min(losses, key=losses.get))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) added; null and empty texts are scored as no words.

    A column that is named ``score`` already is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Work:
        known = sent.value
        return lambda texts: [known.scores(np.stack([known.pooled(t) for t in texts])).tolist()]

    return map_texts(docs, text, "score double", start)
