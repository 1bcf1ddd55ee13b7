"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams. The weights of the
regression are learnt with the follow-the-regularised-leader rule under an
elastic-net penalty, which leaves most of them at zero. A temperature fitted on
texts set aside then makes the scores match how often they are right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.ngrams import inverse_frequencies, ngram_counts, text_blocks, tf_idf

UNDETERMINED = "und"
SIZES = (2, 3)
BUCKETS = 4096
#: Training rows that each language gets at least on average, or all its rows if it has fewer.
LEAST_ROWS = 50


@dataclass(frozen=True)
class LanguageModel:
    """Learnt languages in sorted order, with the parameters that score them."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """One row per text, one column per language; every row adds up to 1."""
        features = with_bias(tf_idf(ngram_counts(texts, SIZES, BUCKETS, lower=True), self.idf))
        return softmax(features @ self.weights / self.temperature)


def with_bias(features: np.ndarray) -> np.ndarray:
    return np.hstack([features, np.ones((len(features), 1), np.float32)])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def follow_the_leader(
    features: np.ndarray,
    classes: np.ndarray,
    n_classes: int,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
    epochs: int = 6,
    batch: int = 32,
) -> np.ndarray:
    """Multinomial regression weights by per-coordinate follow-the-regularised-leader steps."""
    gathered = np.zeros((features.shape[1], n_classes), np.float32)
    squares = np.zeros_like(gathered)

    def weights() -> np.ndarray:
        shrunk = np.sign(gathered) * np.maximum(np.abs(gathered) - l1, 0)
        return -shrunk / ((beta + np.sqrt(squares)) / alpha + l2)

    order = np.random.default_rng(11)
    for _ in range(epochs):
        for rows in np.array_split(order.permutation(len(features)), -(-len(features) // batch)):
            now = weights()
            error = softmax(features[rows] @ now)
            error[np.arange(len(rows)), classes[rows]] -= 1
            gradient = features[rows].T @ error
            step = (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / alpha
            gathered += gradient - step * now
            squares += gradient**2
    return weights()


def fit_temperature(scores: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the scores under which the true classes are likeliest."""
    choices = np.geomspace(0.05, 20, 61)
    losses = [-np.log(softmax(scores / t)[np.arange(len(scores)), classes] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def every_fifth(classes: np.ndarray) -> np.ndarray:
    """Marks every fifth row of each class, so that none loses its only rows."""
    order = np.argsort(classes, kind="stable")
    place = np.empty(len(classes), np.int64)
    place[order] = np.arange(len(classes)) - np.searchsorted(classes[order], classes[order])
    return place % 5 == 4


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = 4000) -> LanguageModel:
    """Learn from sampled rows that have a language and a letter in their text.

    Rows are drawn by language: about ``max_rows`` in proportion to the languages' sizes, and
    as many more as rare languages need to get ``LEAST_ROWS`` each. Only hashed counts of fixed
    width leave the executors. Without such rows the model knows no language, and every text
    is undetermined.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    known = known.where(has_letter(F.col("text")))
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    share = max_rows / max(sum(sizes.values()), 1)
    known = known.sampleBy("lang", {lang: min(1.0, max(share, LEAST_ROWS / n)) for lang, n in sizes.items()}, seed=5)

    @F.arrow_udf("binary")
    def counts(column: pa.Array) -> pa.Array:
        rows = (ngram_counts(texts, SIZES, BUCKETS, lower=True).astype(np.float16) for texts in text_blocks(column))
        return pa.array([row.tobytes() for block in rows for row in block], pa.binary())

    sample = known.select("lang", counts("text").alias("counts")).toArrow()
    languages, classes = np.unique(np.array(sample["lang"].to_pylist(), object), return_inverse=True)
    if not len(languages):
        return LanguageModel([], np.zeros(BUCKETS, np.float32), np.zeros((BUCKETS + 1, 0), np.float32), 1.0)
    matrix = np.frombuffer(b"".join(sample["counts"].to_pylist()), np.float16).reshape(-1, BUCKETS)
    matrix = np.nan_to_num(matrix.astype(np.float32), posinf=65504.0)
    idf = inverse_frequencies(matrix)
    features = with_bias(tf_idf(matrix, idf))
    aside = every_fifth(classes)
    weights = follow_the_leader(features[~aside], classes[~aside], len(languages))
    temperature = fit_temperature(features[aside] @ weights, classes[aside]) if aside.any() else 1.0
    return LanguageModel(list(languages), idf, weights, temperature)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """A struct of the likeliest language (``lang``) and its probability (``score``).

    A text that is NULL or has no letter is ``und`` with score 0, and so is every
    text if the model knows no language. Of equally likely languages, the first
    in alphabetical order is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for column in batches:
            best, scores = [], []
            for texts in text_blocks(column):
                likely = known.probabilities(texts)
                best.append(likely.argmax(axis=1))
                scores.append(likely.max(axis=1))
            names = pa.array(known.languages, pa.string()).take(pa.array(np.concatenate(best or [np.zeros(0, int)])))
            values = pa.array(np.concatenate(scores or [np.zeros(0)]), pa.float64())
            yield pa.StructArray.from_arrays([names, values], ["lang", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(has_letter(text), predict(text)).otherwise(unknown)
