"""Language identification by rank-order profiles.

A profile is the list of the most frequent letter n-grams (one to three letters, word
edges included) of a language. A text gets the language whose profile is nearest by the
out-of-place distance: the sum, over the text's own most frequent n-grams, of how far each
one's rank lies from its rank in the profile."""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.llm.corpus import annotate, sampled_ids, held_out, pieces, table

UNDETERMINED = "und"
NOT_LETTERS = regex.compile(r"\P{L}+")


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the texts, as packed code points (21 bits a letter), and their counts."""
    words = " ".join(NOT_LETTERS.sub(" ", t.lower()) for t in texts).split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    code = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    space = code == 32
    pair = code[:-1] << np.uint64(21) | code[1:]
    triple = pair[:-1] << np.uint64(21) | code[2:]
    return np.unique(np.concatenate([code[~space], pair, triple[~space[1:-1]]]), return_counts=True)


def most_frequent(keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by n-gram."""
    if len(keys) > size:
        edge = np.partition(counts, len(counts) - size)[len(counts) - size]
        keys, counts = keys[counts >= edge], counts[counts >= edge]
    return keys[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, size: int = 400, per_language: int = 1000) -> dict[str, np.ndarray]:
    """Profiles of every value of ``lang`` in ``docs`` (doc_id, lang, text).

    Each language is learned from at most ``per_language`` texts; n-grams are counted by
    Spark, and the driver gets ``size`` n-grams for each language."""
    def count(frames):
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                for _, block in pieces(list(texts)):
                    keys, counts = grams(block)
                    yield pd.DataFrame({"lang": lang, "gram": keys.astype(np.int64), "n": counts})

    sample = docs.join(F.broadcast(sampled_ids(docs, "lang", per_language)), ["doc_id", "lang"], "left_semi")
    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (sample.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= size)
            .select("lang", "place", "gram").collect())
    found: dict[str, list] = {}
    for lang, _, gram in sorted(rows):
        found.setdefault(lang, []).append(gram)
    return {lang: np.array(v, np.int64).astype(np.uint64) for lang, v in found.items()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], keep: list[str], size: int = 400) -> DataFrame:
    """``row`` (columns ``keep``), ``lang_pred`` and ``score`` for every whole text.

    ``score`` is 1 minus the distance as a share of the largest possible one. A null text,
    a text without letters, or having no profiles gives ``und`` and 0; equally near
    languages go to the first in alphabetical order."""
    names = sorted(profiles)
    order = {n: np.argsort(profiles[n]) for n in names}
    known = {n: profiles[n][order[n]] for n in names}

    def nearest(text: str | None) -> tuple[str, float]:
        parts = [grams(block) for _, block in pieces([text])] if text else []
        if len(parts) == 1:
            keys, counts = parts[0]
        elif parts:
            keys, back = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([c for _, c in parts])).astype(np.int64)
        if not parts or not len(keys) or not names:
            return UNDETERMINED, 0.0
        own = most_frequent(keys, counts, size)
        rank, far = np.arange(len(own)), []
        for n in names:
            at = np.minimum(np.searchsorted(known[n], own), len(known[n]) - 1)
            far.append(int(np.where(known[n][at] == own, np.abs(order[n][at] - rank), size).sum()))
        best = int(np.argmin(far))
        return names[best], 1 - far[best] / (size * len(own))

    def predict(texts: list) -> list[list]:
        return [list(x) for x in zip(*map(nearest, texts))] or [[], []]

    return annotate(docs, keep, "lang_pred string, score double", predict)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    docs = table(spark, root, "documents")
    out = held_out(3, 1)
    profiles = learn_profiles(docs.where(~out).select("doc_id", "lang", "text"))
    return (identify(docs.select("doc_id", "text"), profiles, ["doc_id"])
            .select("row.doc_id", "lang_pred", "score")
            .select("doc_id", out.alias("held_out"), "lang_pred", "score"))
