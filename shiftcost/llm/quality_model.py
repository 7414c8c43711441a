"""Text quality scores from a regularised quadratic discriminant.

Each text is described by a few transformed statistics. Both classes get a
normal density whose covariance is shrunk towards its diagonal; the score is
the probability that follows from the difference of the two log densities.
Means and covariances are sums that Spark aggregates over all labelled rows,
so the driver holds two small matrices and their inverted Cholesky factors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftcost.llm.text_stats import surface_counts

FEATURES = ("length", "word_length", "symbols", "upper", "marks", "dup_lines", "variety")


def text_features(rows: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """``keep`` columns and the transformed statistics named in FEATURES, as doubles.

    Shares are taken on a square-root scale and sizes on a log scale, which
    brings them closer to normal; the constants below the fractions keep a few
    words from giving extreme shares. Null and empty texts have size zero.
    """
    counts = surface_counts(rows, text, keep)
    per_word = lambda c: F.sqrt(F.col(c) / (F.col("n_words") + 1))
    return counts.select(
        *keep,
        F.log1p("n_words").alias("length"),
        F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))).alias("word_length"),
        per_word("n_symbols").alias("symbols"),
        F.sqrt(F.col("n_upper") / (F.col("word_chars") + 20)).alias("upper"),
        per_word("n_marks").alias("marks"),
        F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 3)).alias("dup_lines"),
        # Longer texts repeat more words, so variety is taken relative to the length.
        (F.log1p("n_distinct") / (F.log1p("n_words") + 1)).alias("variety"),
    )


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Per class: mean, inverted Cholesky factor of the covariance, and log density constant with the prior."""

    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    constants: tuple[float, float]

    def log_density(self, label: int) -> Column:
        """Log density at a row's features, from the squared length of its whitened distance to the mean."""
        apart = [F.col(f) - F.lit(float(m)) for f, m in zip(FEATURES, self.means[label])]
        squares = F.lit(0.0)
        for i, row in enumerate(self.factors[label]):
            z = sum((F.lit(float(row[j])) * apart[j] for j in range(1, i + 1)), F.lit(float(row[0])) * apart[0])
            squares = squares + z * z
        return F.lit(self.constants[label]) - squares / 2

    def score(self) -> Column:
        """Probability of label 1, between 0 and 1."""
        gap = self.log_density(0) - self.log_density(1)
        return 1 / (1 + F.exp(F.least(F.greatest(gap, F.lit(-500.0)), F.lit(500.0))))


def fit(features: DataFrame, label: str, shrinkage: float = 0.1, floor: float = 1e-3) -> QuadraticDiscriminant:
    """Fit on all rows of ``features`` whose ``label`` is 0 or 1.

    ``shrinkage`` is the weight of the diagonal in each covariance and
    ``floor`` is added to every variance, so that constant features and
    classes with few rows still give valid densities. A class without any row
    takes the other's density; without any labelled row every score is 0.5.
    """
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    sums = (features.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("label"))
            .agg(F.count(F.lit(1)).alias("n"), F.array(*(F.sum(f) for f in FEATURES)).alias("x"),
                 F.array(*(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in pairs)).alias("xx")).collect())
    found = {}
    for row in sums:
        mean = np.array(row["x"]) / row["n"]
        cov = np.zeros((d, d))
        for (i, j), total in zip(pairs, row["xx"]):
            cov[i, j] = cov[j, i] = total / row["n"] - mean[i] * mean[j]
        diagonal = np.diag(np.maximum(np.diag(cov), 0) + floor)
        factor = np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * (cov + floor * np.eye(d)) + shrinkage * diagonal))
        found[row["label"]] = row["n"], mean, factor, float(np.log(np.diag(factor)).sum())
    if not found:
        found = {0: (1, np.zeros(d), np.eye(d), 0.0)}
    one, two = (found.get(k, found.get(1 - k)) for k in (0, 1))
    return QuadraticDiscriminant((one[1], two[1]), (one[2], two[2]),
                                 (one[3] + float(np.log(one[0])), two[3] + float(np.log(two[0]))))


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels are never learnt from; an unknown id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _training_labels(labels: DataFrame) -> DataFrame:
    """One label per document, the lower where copies disagree; rows without an id or a label are left out."""
    return (labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
            .groupBy("doc_id").agg(F.min("quality").alias("quality")))


def fit_on_documents(features: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    return fit(features.join(_training_labels(labels), "doc_id"), "quality")


def score_documents(features: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """Per row of ``features``: doc_id, held_out, score (higher: label 1 likelier) and predicted (1 from 0.5 on)."""
    scored = features.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good_documents(docs: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the model does not reject."""
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("text").alias("_read"))
    kept = text_features(whole, "_read", ["row"]).where(model.score() >= 0.5)
    return kept.select("row.*")
