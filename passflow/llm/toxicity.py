"""Toxicity scores that see through disguised words.

A disguised word is treated as a clean one sent through a noisy channel:
letters may have been replaced by digits or symbols, stretched by repetition,
or spaced out. Each such word gives a lattice of letters it may stand for, and
the Viterbi path under a character language model restores it. The model's
trigrams are counted over the whole corpus. The restored words are then scored
by a logistic model learnt from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.llm.quality_model import held_out
from passflow.llm.shared import bound_batches, stored

#: Letters that a digit or symbol may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
LETTERS = re.compile(r"[^\W\d_]+")
#: Marks around a word that aren't part of it. A symbol before a word may be its first letter.
BEFORE, AFTER = ".,;:?\"'()[]{}<>#%&*-_!|/\\", ".,;:?\"'()[]{}<>#%&*-_!|/\\$@+"
SPACED = re.compile(r"(?<!\S)\S(?: \S){3,}(?!\S)")
STRETCHED = re.compile(r"([^\W\d_])\1\1")
#: Characters that the language model tells apart: a-z, then Latin-1 letters. All others are one.
SYMBOLS = 64


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    latin = (points >= 0xDF) & (points <= 0xFF)
    return np.where((points >= 97) & (points <= 122), points - 96, np.where(latin, points - 0xDF + 27, 0))


def count_trigrams(docs: DataFrame) -> np.ndarray:
    """How often each three characters follow each other in all texts, as SYMBOLS**3 counts."""
    bound_batches(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**3, np.int64)
        waiting, size = [], 0

        def add() -> None:
            codes = _codes("  ".join(waiting).lower())
            counts[:] += np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=SYMBOLS**3)

        for batch in batches:
            for text in batch.column("text"):
                waiting.append(text.as_py() or "")
                size += len(waiting[-1])
                if size > 1 << 20:
                    add()
                    waiting, size = [], 0
        add() if size > 2 else None
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["trigram", "n"])

    out = np.zeros(SYMBOLS**3)
    for r in docs.select("text").mapInArrow(run, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        out[r.trigram] = r.n
    return out


@dataclass
class Restorer:
    """Finds the clean words of a text. ``costs`` has minus log P(c | a, b) for characters a, b, c."""

    costs: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "Restorer":
        pairs = counts.reshape(-1, SYMBOLS)
        single = pairs.sum(0) + 0.1
        share = (pairs + 2 * single / single.sum()) / (pairs.sum(1, keepdims=True) + 2)
        return cls(-np.log(share).ravel().astype(np.float32))

    def _lattice(self, word: str) -> list[list[tuple[str, float]]]:
        """Per run of equal characters, what it may stand for, with the channel's cost."""
        steps = []
        for run in re.finditer(r"(.)\1*", word):
            char, n = run[1], len(run[0])
            if char.isalpha():
                steps.append([(char, 0.0 if n == 1 else 1.0)] + ([(char * 2, 0.0 if n == 2 else 1.0)] if n > 1 else []))
            else:
                letters = STANDS_FOR.get(char, "")
                steps.append([(c * m, 1.0) for c in letters for m in range(1, min(n, 2) + 1)] + [("", 3.0 if letters else 1.0)])
        return steps

    def restore(self, word: str) -> str:
        """The likeliest clean word behind a disguised one."""
        if word in self.known:
            return self.known[word]
        paths = {(0, 0): (0.0, "")}
        for options in [*self._lattice(word), [(" ", 0.0)]]:
            longer: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in paths.items():
                for letters, extra in options:
                    x, y, total = a, b, cost + extra
                    for code in _codes(letters).tolist():
                        total += float(self.costs[(x * SYMBOLS + y) * SYMBOLS + code])
                        x, y = y, code
                    if (x, y) not in longer or total < longer[x, y][0]:
                        longer[x, y] = (total, text + letters)
            paths = longer
        if len(self.known) > 100_000:
            self.known.clear()
        self.known[word] = min(paths.values())[1].strip()
        return self.known[word]

    def words(self, text: str) -> set[str]:
        """The distinct clean words of a text."""
        text = text.lower()
        found = set(LETTERS.findall(text))
        for token in set(text.split()):
            if not token.isalpha():
                token = token.lstrip(BEFORE).rstrip(AFTER)
                if not token.isalpha() and any(map(str.isalpha, token)):
                    found.add(self.restore(token))
        if STRETCHED.search(text):
            found.update([self.restore(w) for w in found if STRETCHED.search(w)])
        for spaced in SPACED.findall(text):  # a word's letters may stand between other single ones
            run = self.restore(spaced.replace(" ", ""))
            found.update(run[i:j] for i in range(len(run)) for j in range(i + 4, min(i + 16, len(run)) + 1))
        return found


def features(words: set[str], prefix: int = 5) -> set[str]:
    """Words, and the beginnings that longer words share."""
    return words | {w[:prefix] + "-" for w in words if len(w) > prefix}


@dataclass
class ToxicityModel:
    restorer: Restorer
    base: float
    weights: dict[str, float]

    def score(self, text: str) -> float:
        """The probability that a text is toxic."""
        found = features(self.restorer.words(text)) & self.weights.keys()
        return float(1 / (1 + np.exp(-self.base - sum(self.weights[f] for f in found))))


def fit_weights(
    rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, n: int, ridge: float = 0.1, lift: float = 4.0, rounds: int = 1000
) -> tuple[float, np.ndarray]:
    """Logistic regression on 0/1 features, given as the (row, column) pairs that are 1, by scaled gradient steps.

    A toxic row weighs ``lift`` times a clean one, as toxic texts are few.
    """
    weight = np.where(toxic > 0, lift, 1.0)
    share = ((toxic * weight).sum() + 0.5) / (weight.sum() + 1)
    base, weights, pace = float(np.log(share / (1 - share))), np.zeros(n), np.zeros(n)
    scale = 2 * np.bincount(columns, weight[rows], n) + ridge
    for _ in range(rounds):
        logits = base + np.bincount(rows, weights[columns], len(toxic))
        error = (1 / (1 + np.exp(-logits)) - toxic) * weight
        pace = 0.9 * pace - (np.bincount(columns, error[rows], n) + ridge * weights) / scale
        weights = np.clip(weights + 0.3 * pace, -1, 20)
        base -= 0.8 * error.sum() / weight.sum()
    return base, weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> ToxicityModel:
    """Learn from at most ``most_rows`` labelled documents that aren't held out, chosen by hash.

    The language model counts every document. Only words that lean towards
    toxic documents get a weight.
    """
    restorer = Restorer.from_counts(count_trigrams(docs))
    known = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(features(restorer.words(t.as_py() or ""))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(found, pa.list_(pa.string()))], ["doc_id", "toxic", "features"])

    # The labels have at most most_rows rows, so only their own texts are shuffled.
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"]).dropDuplicates(["text"])
    told = stored(texts.selectExpr("cast(doc_id as long) as doc_id", "cast(toxic as int) as toxic", "text").mapInArrow(run, "doc_id long, toxic int, features array<string>"), "words")
    each = told.select("doc_id", "toxic", F.explode("features").alias("feature"))
    leaning = each.groupBy("feature").agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).where("t >= 2 and 5 * t >= 4 * n").select("feature")
    pairs = each.join(leaning, "feature").select("doc_id", "feature").toPandas()
    rows = told.select("doc_id", "toxic").toPandas().sort_values("doc_id")
    if rows.empty:
        return ToxicityModel(restorer, -3.0, {})
    names, columns = np.unique(pairs["feature"].to_numpy(str), return_inverse=True)
    base, weights = fit_weights(np.searchsorted(rows["doc_id"], pairs["doc_id"]), columns, rows["toxic"].to_numpy(float), len(names))
    return ToxicityModel(restorer, base, dict(zip(names.tolist(), weights.tolist())))


def score_toxicity(docs: DataFrame, model: ToxicityModel, least: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is more toxic) and predicted (1 from ``least`` on) per row.

    Null and empty texts get the score of a text without telling words.
    Repeated rows get equal scores, an empty table gives none, and other
    columns play no part.
    """
    bound_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
