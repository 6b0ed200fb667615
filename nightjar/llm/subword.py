"""Text classifier on bags of subword embeddings.

Words and their character n-grams are hashed to rows of an embedding table; the rows of a
text are averaged and a linear softmax turns the average into class probabilities. Table
and softmax are trained together in numpy by stochastic gradient descent. An unseen or
misspelt word still shares most of its n-gram vectors with the words it resembles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.llm.corpus import annotate, pieces, sampled_ids

SPACE = 32


@dataclass(frozen=True)
class Bag:
    """What counts as a feature. ``sizes``: lengths of the character n-grams, word edges
    included. ``words``: also whole words, and one common feature for a word that repeats
    the one before it. ``fold_case``: lower-case texts first."""

    sizes: tuple[int, ...] = (3, 4, 5)
    words: bool = True
    fold_case: bool = True
    bits: int = 18

    def features(self, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """One array of table rows for each kind of feature, -1 where there is none, aligned
        with the characters of the texts; and where each text starts."""
        if self.fold_case:
            texts = [t.lower() for t in texts]
        code = np.frombuffer("".join(f" {t}" for t in texts).encode("utf-32-le", "surrogatepass") + b" \0\0\0", np.uint32)
        starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        space = code <= SPACE
        code = np.where(space, np.uint32(SPACE), code)
        found, hashed, inside = [], code * np.uint32(0x9E3779B1), ~space
        clear = np.ones(len(code), bool)
        for size in range(2, max(self.sizes) + 1):
            n = len(code) - size + 1
            if n < 1:
                break
            hashed = (hashed[:n] ^ (hashed[:n] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + code[size - 1:]
            if size > 2:
                clear = clear[:n] & inside[size - 2:size - 2 + n]
            if size in self.sizes:
                found.append(self._rows(hashed, clear[:n], len(code)))
        if self.words:
            found.append(self._words(code, space))
        return found, starts

    def _rows(self, hashed: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
        rows = np.full(length, -1, np.int32)
        mixed = (hashed ^ (hashed >> np.uint32(13))) * np.uint32(0xC2B2AE35)
        rows[:len(hashed)][valid] = (mixed >> np.uint32(32 - self.bits))[valid]
        return rows

    def _words(self, code: np.ndarray, space: np.ndarray) -> np.ndarray:
        edge = np.flatnonzero(np.diff(space.astype(np.int8)))
        first, last = edge[::2] + 1, edge[1::2] + 1
        rows = np.full(len(code), -1, np.int32)
        if not len(first):
            return rows
        place = np.arange(len(code), dtype=np.uint64) - np.repeat(np.concatenate([[0], first]), np.diff(np.concatenate([[0], first, [len(code)]]))).astype(np.uint64)
        mixed = (code.astype(np.uint64) + place * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0x94D049BB133111EB)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed)])
        hashed = total[last] - total[first]
        rows[first] = (hashed >> np.uint64(64 - self.bits)).astype(np.int32)
        again = np.flatnonzero(hashed[1:] == hashed[:-1]) + 1
        rows[first[again]] = 0
        return rows


@dataclass(frozen=True)
class Model:
    """``weight`` holds, for each table row, what it adds to the log-odds of class 1: the
    embedding times the difference of the softmax columns. As texts are averages of
    embeddings, the average of these numbers gives the same probability."""

    bag: Bag
    weight: np.ndarray
    bias: float

    def score(self, texts: list) -> list[float]:
        """Probability of class 1 for each text; a null text counts as an empty one."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for rows, block in pieces(texts):
            found, starts = self.bag.features(block)
            for slots in found:
                known = slots >= 0
                value = np.where(known, self.weight[slots], 0)
                np.add.at(total, rows, np.add.reduceat(value, starts[:-1]))
                np.add.at(count, rows, np.add.reduceat(known, starts[:-1], dtype=np.int64))
        return (1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))).tolist()


def fit(texts: list[str], labels: list[int], bag: Bag, dim: int = 16, epochs: int = 8, rate: float = 0.3,
        seed: int = 7) -> Model:
    """Train embeddings and softmax together, one text a step, with steps scaled per row by
    the gradients that it has seen. With labels of one class only, every text scores
    near that class; with none, 0.5."""
    draw = np.random.default_rng(seed)
    table = draw.normal(0, 0.1, (1 << bag.bits, dim)).astype(np.float32)
    soft, bias = np.zeros((dim, 2), np.float32), np.zeros(2, np.float32)
    seen, soft_seen, bias_seen = np.full(len(table), 1e-8, np.float32), np.full_like(soft, 1e-8), np.full_like(bias, 1e-8)
    bags = []
    for text in texts:
        slots = np.concatenate(bag.features([text])[0])
        slots, n = np.unique(slots[slots >= 0], return_counts=True)
        bags.append((slots, (n / max(1, n.sum())).astype(np.float32)))
    soft += draw.normal(0, 0.1, soft.shape).astype(np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(len(bags)):
            slots, share = bags[i]
            mean = share @ table[slots]
            odds = mean @ soft + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = soft @ error
            seen[slots] += (share * share) * float(back @ back)
            table[slots] -= step * (share / np.sqrt(seen[slots]))[:, None] * back
            change = np.outer(mean, error)
            soft_seen += change * change
            soft -= step * 0.1 * change / np.sqrt(soft_seen)
            bias_seen += error * error
            bias -= step * 0.1 * error / np.sqrt(bias_seen)
    lean = soft[:, 1] - soft[:, 0]
    return Model(bag, table @ lean, float(bias[1] - bias[0]))


def learn(docs: DataFrame, labels: DataFrame, label: str, bag: Bag, per_label: int = 1000, max_chars: int = 20_000,
          **settings) -> Model:
    """Model of ``labels``.``label`` (0 or 1), trained on at most ``per_label`` texts of each
    value, none longer than ``max_chars``: the bound of what the driver holds."""
    chosen = sampled_ids(labels.where(F.col(label).isin(0, 1)), label, per_label)
    rows = (docs.where(F.length("text") <= max_chars).select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").collect())
    return fit([r.text for r in rows], [int(r[label]) for r in rows], bag, **settings)


def classify(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """``row`` (columns ``keep``) and ``score``, the probability of class 1 of the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(docs, keep, "score double", lambda texts: [shared.value.score(texts)])
