"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. One linear classifier per bit
reads the byte trigrams of a text and predicts the bit. The language whose
codeword loses least against all predictions wins; a text whose two best
languages lose nearly the same is flagged as ambiguous.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from .texts import Work, map_texts

BUCKETS = 4096
LETTER = re.compile(r"[^\W\d_]")  # and number signs such as ², which the check below tells apart
# ASCII letters and all bytes above ASCII stay; every other byte separates words.
TO_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    return any(m.group().isalpha() for m in LETTER.finditer(text or ""))


def profile(text: str | None) -> np.ndarray:
    """Unit vector of the square roots of a text's hashed trigram counts."""
    data = np.frombuffer(f" {(text or '').lower()} ".encode("utf-8", "replace").translate(TO_LETTERS), np.uint8)
    space = data == 32
    data = data[~(space & np.append(False, space[:-1]))].astype(np.uint16)
    if len(data) < 3:
        return np.zeros(BUCKETS, np.float32)
    grams = (data[:-2] * np.uint16(10007) + data[1:-1] * np.uint16(331) + data[2:] * np.uint16(7)) % np.uint16(BUCKETS)
    counts = np.sqrt(np.bincount(grams, minlength=BUCKETS)).astype(np.float32)
    return counts / np.linalg.norm(counts)


def codewords(classes: int, bits: int = 31, tries: int = 300, seed: int = 0) -> np.ndarray:
    """A row of +1 and -1 per class; rows differ in many bits, and no bit is the same for all classes."""
    if classes < 2:
        return np.ones((classes, 1))
    if classes <= 5:
        splits = [[1 if c in side else -1 for c in range(classes)]
                  for n in range(classes) for side in combinations(range(1, classes), n) if n]
        return np.array(splits).T
    random, best, widest = np.random.default_rng(seed), None, -1
    for _ in range(tries):
        code = random.choice([-1, 1], (classes, bits))
        code = code[:, np.abs(code.sum(axis=0)) < classes]
        nearest = ((code.shape[1] - code @ code.T) // 2 + 2 * bits * np.eye(classes, dtype=int)).min()
        if nearest > widest:
            best, widest = code, nearest
    return best


@dataclass
class LanguageModel:
    """Learned languages, their codewords and one column of weights per bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def losses(self, profiles: np.ndarray) -> np.ndarray:
        """Exponential loss of every language's codeword, averaged over the bits."""
        margins = (profiles @ self.weights + self.bias)[:, None, :] * self.code[None]
        return np.exp(-3 * margins).mean(axis=2)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = 2400,
                  ridge: float = 0.02) -> LanguageModel:
    """Learn from about ``sample`` different texts, shared evenly between the languages.

    Rows without text, letters or language are left out. The texts are chosen by
    their hash, so the same table always gives the same model. Copies count
    once, and every language has at least one text.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")) \
        .where("lang is not null and text rlike '\\\\p{L}'").withColumn("hash", F.xxhash64("text"))
    found = rows.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("texts"), F.min("hash").alias("least")) \
        .orderBy("lang").collect()
    if not found:
        return LanguageModel([], codewords(0), np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    languages, each = [r["lang"] for r in found], max(1, sample // len(found))
    share = F.create_map(*[F.lit(x) for r in found for x in (r["lang"], float(each / r["texts"]))])
    least = F.create_map(*[F.lit(x) for r in found for x in (r["lang"], r["least"])])
    # The whole hash is compared, so the number of texts stays the same however large the table is.
    chosen = rows.where((F.col("hash").cast("double") < (share[F.col("lang")] - 0.5) * 2.0**64)
                        | (F.col("hash") == least[F.col("lang")])).dropDuplicates(["lang", "hash"])
    got = map_texts(chosen, "text", "profile binary",
                    lambda: lambda texts: [[profile(t).astype(np.float16).tobytes() for t in texts]]) \
        .select("lang", "profile").collect()
    x = np.stack([np.frombuffer(p, np.float16) for _, p in got]).astype(np.float64)
    code = codewords(len(languages))
    at = np.array([languages.index(name) for name, _ in got])
    # All languages weigh the same, however few texts they have.
    rare = np.bincount(at)[at] * len(languages) / len(at)
    bias = code.mean(axis=0)
    weights = x.T @ np.linalg.solve(x @ x.T + ridge * np.diag(rare), code[at] - bias)
    return LanguageModel(languages, code, weights.astype(np.float32), bias)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                      ambiguous_within: float = 0.05) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous`` added.

    ``score`` is the winner's share of the softmax over the losses, from 0 to 1.
    ``ambiguous`` is true if the runner-up's loss exceeds the winner's by less
    than that share of it. A text that is null or has no letter gets ``und``,
    score 0 and is ambiguous; so does every text if the model knows no language.
    A column that has the name of a new one is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Work:
        known = sent.value

        def work(texts: list[str | None]) -> list[list]:
            readable = [i for i, t in enumerate(texts) if known.languages and has_letter(t)]
            names, scores, unclear = [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)
            for low in range(0, len(readable), 512):
                some = readable[low:low + 512]
                losses = known.losses(np.stack([profile(texts[i]) for i in some]))
                best = losses.argmin(axis=1)
                ordered = np.sort(losses, axis=1)
                chance = 1 / np.exp(4 * (ordered[:, :1] - ordered)).sum(axis=1)
                close = ordered[:, 1] < ordered[:, 0] * (1 + ambiguous_within) \
                    if losses.shape[1] > 1 else np.zeros(len(some), bool)
                for i, b, c, u in zip(some, best.tolist(), chance.tolist(), close.tolist()):
                    names[i], scores[i], unclear[i] = known.languages[b], c, u
            return [names, scores, unclear]

        return work

    return map_texts(docs, text, "lang_pred string, score double, ambiguous boolean", start)
