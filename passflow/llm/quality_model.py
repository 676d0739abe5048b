"""A quality classifier: regularised quadratic discriminant over text statistics.

Each class is a normal distribution over a few transformed statistics of a
text. Its covariance is shrunk towards its diagonal, so that few labels are
enough. A score compares the log densities of the two classes, whose
Mahalanobis distances come from Cholesky factors kept with the model.
Means and covariances are sums over all labelled texts, made where the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passflow.llm.shared import bound_batches
from passflow.llm.compression_rules import text_counts
from passflow.llm.words import word_bounds, word_hashes

STATISTICS = (
    "log words", "word length", "symbols", "capitals", "digits", "marks", "equal neighbours", "distinct words",
    "repeated windows", "repeated lines", "long words",
)


def statistics(text: str) -> list[float]:
    """The text's statistics, transformed so that ordinary prose is about normal. Shares become log odds."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    n, chars, symbols, lines, windows = text_counts(text)
    words = word_hashes(data)
    first, last = word_bounds(data)
    odds = lambda part, whole: float(np.log((part + 0.5) / (max(whole - part, 0) + 0.5 + 0.02 * whole)))
    count = np.bincount(data, minlength=256)
    capitals, small = int(count[65:91].sum()), int(count[97:123].sum())
    marks = int(count[33] + count[63] + count[58] + count[59])
    equal = int((words[1:] == words[:-1]).sum())
    distinct = len(np.unique(words))
    return [
        float(np.log1p(n)),
        float(np.log((chars + 1) / (n + 1))),
        odds(symbols, chars),
        odds(capitals, capitals + small),
        odds(int(count[48:58].sum()), chars),
        odds(marks, chars),
        odds(equal, n),
        float(np.log((distinct + 1) / (n + 1) ** 0.9)),
        odds(windows, n),
        odds(lines, text.count("\n") + 1),
        odds(int((last - first > 12).sum()), n),
    ]


@dataclass
class QuadraticDiscriminant:
    """Two normal classes; class 1 is what scores favour."""

    priors: list[float]
    means: list[np.ndarray]
    factors: list[np.ndarray]

    @classmethod
    def fit(cls, moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float) -> "QuadraticDiscriminant":
        """From count, sum and sum of outer products per class. A class without rows gets the other's shape, and no say."""
        total = sum(m[0] for m in moments.values())
        priors, means, factors = [], [], []
        pooled_n = max(total, 1.0)
        pooled_mean = sum(m[1] for m in moments.values()) / pooled_n
        pooled = sum(m[2] for m in moments.values()) / pooled_n - np.outer(pooled_mean, pooled_mean)
        for label in (0, 1):
            n, first, second = moments[label]
            mean = first / n if n else pooled_mean
            spread = second / n - np.outer(mean, mean) if n else pooled
            weight = n / (n + 2 * len(mean))  # few rows lean on the spread of all
            spread = weight * spread + (1 - weight) * pooled
            spread = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread)) + 0.01 * np.eye(len(mean))
            priors.append((n + 1) / (total + 2))
            means.append(mean)
            factors.append(np.linalg.cholesky(spread))
        return cls(priors, means, factors)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        logs = []
        for prior, mean, factor in zip(self.priors, self.means, self.factors):
            distance = np.linalg.solve(factor, (rows - mean).T)
            logs.append(np.log(prior) - np.log(np.diag(factor)).sum() - 0.5 * np.square(distance).sum(0))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents that labels are never learnt from. A null doc_id is not among them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each text; null counts as empty."""
    bound_batches(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "statistics"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, "doc_id long, statistics array<double>")


def fit_quality(measured: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> QuadraticDiscriminant:
    """Fit on all rows of ``measured`` with a quality label (0 or 1) that aren't held out.

    Tasks send sums; a few hundred numbers for each reach the driver, already added up.
    """
    known = labels.where("quality in (0, 1)").where(~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    d = len(STATISTICS)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            if batch.num_rows:
                x = np.array(batch.column("statistics").to_pylist())
                y = batch.column("quality").to_numpy(zero_copy_only=False)
                for label in (0, 1):
                    own = x[y == label]
                    sums[label] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        label, place = np.indices(sums.shape)
        columns = [pa.array(label.ravel(), pa.int32()), pa.array(place.ravel(), pa.int32()), pa.array(sums.ravel())]
        yield pa.RecordBatch.from_arrays(columns, ["label", "place", "value"])

    rows = measured.join(known, "doc_id").select("statistics", "quality").mapInArrow(moments, "label int, place int, value double")
    sums = np.zeros((2, 1 + d + d * d))
    for r in rows.groupBy("label", "place").agg(F.sum("value").alias("value")).collect():
        sums[r.label, r.place] = r.value
    return QuadraticDiscriminant.fit({i: (s[0], s[1 : d + 1], s[d + 1 :].reshape(d, d)) for i, s in enumerate(sums)}, shrinkage)


def score_quality(measured: DataFrame, model: QuadraticDiscriminant, least: float = 0.7) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from ``least`` on) per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(np.array(batch.column("statistics").to_pylist()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = measured.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: QuadraticDiscriminant, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns. A null text counts as empty."""
    bound_batches(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.array([statistics(t.as_py() or "") for t in batch.column("text")])
                yield batch.filter(pa.array(model.score(rows) >= least))

    return docs.mapInArrow(run, docs.schema)
