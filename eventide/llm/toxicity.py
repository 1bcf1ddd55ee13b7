"""Toxicity scores from a linear classifier over character n-grams.

A text is described by which hashed n-grams it holds. Each n-gram is scaled by
its naive Bayes log-count ratio, the log of how much more often toxic texts hold
it than others, and a logistic regression learns the weights on those scaled
features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.frames import checkpointed, utf8
from eventide.llm.ngrams import ngram_codes, text_blocks

SIZES = (4, 5)
BUCKETS = 1 << 18
#: N-grams that enter the regression: those whose log-likelihood ratio is at least this, the best in any case.
LEAST_EVIDENCE = 16.0
BEST_FEATURES = 64
MAX_FEATURES = 4096


@dataclass(frozen=True)
class ToxicityModel:
    """``columns`` has the feature of every bucket, or -1; ``weights`` are the scaled weights."""

    columns: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """For each text of a block, the probability that it is toxic."""
        owner, feature = held_features(texts, self.columns)
        margin = self.bias + np.bincount(owner, self.weights[feature], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(margin, -60, 60)))


def held_features(texts: list[bytes], columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a text's index and a feature that the text holds, each pair once."""
    width = int(columns.max(initial=0)) + 1
    pairs = []
    for size in SIZES:
        codes, owner = ngram_codes(texts, size, BUCKETS, lower=True)
        feature = columns[codes]
        known = feature >= 0
        pairs.append(owner[known] * np.int64(width) + feature[known])
    held = np.unique(np.concatenate(pairs))
    return held // width, held % width


def document_frequencies(labelled: DataFrame) -> DataFrame:
    """For each bucket, how many texts with label 1 and with other labels hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        seen = np.zeros(BUCKETS, bool)
        for batch in batches:
            for text, label in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                for size in SIZES:
                    seen[ngram_codes([text], size, BUCKETS, lower=True)[0]] = True
                held = np.flatnonzero(seen)
                totals[int(label == 1), held] += 1
                seen[held] = False
        used = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(totals[1, used]), pa.array(totals[0, used])], ["bucket", "toxic", "other"]
        )

    counted = labelled.mapInArrow(count, "bucket bigint, toxic bigint, other bigint")
    return counted.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def evidence(toxic: Column, other: Column, all_toxic: int, all_other: int) -> Column:
    """The log-likelihood ratio (G test) of an n-gram's counts against an even spread; zero counts are fine."""

    def weight(count: Column) -> Column:
        return F.when(count > 0, count * F.log(count)).otherwise(0.0)

    rows, with_it = F.lit(all_toxic + all_other), toxic + other
    cells = weight(toxic) + weight(other) + weight(all_toxic - toxic) + weight(all_other - other)
    margins = weight(with_it) + weight(rows - with_it) + weight(F.lit(all_toxic)) + weight(F.lit(all_other))
    return 2 * (cells + weight(rows) - margins)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample of rows with the columns ``text`` and ``label`` (1: toxic).

    If the rows don't have both labels, every text scores the share of label 1
    (0.5 without rows).
    """
    labelled = checkpointed(labelled.select("text", F.col("label").cast("int").alias("label")))
    sizes = {False: 0, True: 0}
    for row in labelled.groupBy((F.col("label") == 1).alias("toxic")).count().collect():
        sizes[row["toxic"]] = row["count"]
    share = (sizes[True] + 0.5) / (sizes[True] + sizes[False] + 1)
    columns = np.full(BUCKETS, -1, np.int32)
    if not (sizes[True] and sizes[False]):
        known = sizes[True] + sizes[False] > 0
        likely = float(np.log(share / (1 - share))) if known else 0.0
        return ToxicityModel(columns, np.zeros(1), likely)

    ratio = F.log((F.col("toxic") + 1) / (sizes[True] + 2)) - F.log((F.col("other") + 1) / (sizes[False] + 2))
    strength = evidence(F.col("toxic"), F.col("other"), sizes[True], sizes[False])
    chosen = (
        document_frequencies(labelled)
        .select("bucket", ratio.alias("ratio"), strength.alias("evidence"))
        .orderBy(F.desc("evidence"), "bucket")
        .limit(MAX_FEATURES)
        .toArrow()
    )
    clear = int((chosen["evidence"].to_numpy() >= LEAST_EVIDENCE).sum())
    chosen = chosen.slice(0, max(clear, BEST_FEATURES))
    ratios = chosen["ratio"].to_numpy()
    columns[chosen["bucket"].to_numpy()] = np.arange(len(ratios))
    shared = labelled.sparkSession.sparkContext.broadcast(columns)

    @F.arrow_udf("array<int>")
    def features(column: pa.Array) -> pa.Array:
        ends, held = [0], []
        for texts in text_blocks(column):
            owner, feature = held_features(texts, shared.value)
            ends.extend(ends[-1] + np.searchsorted(owner, np.arange(1, len(texts) + 1)))
            held.append(feature)
        values = np.concatenate(held or [np.zeros(0)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    rows = labelled.select("label", features("text").alias("held")).toArrow()
    held = rows["held"].combine_chunks()
    owner = np.repeat(np.arange(len(rows)), held.value_lengths().to_numpy(zero_copy_only=False))
    toxic = (rows["label"].to_numpy() == 1).astype(float)
    weights, bias = logistic(owner, held.flatten().to_numpy(), ratios, toxic)
    return ToxicityModel(columns, np.append(weights * ratios, 0.0), bias)


def logistic(
    owner: np.ndarray, feature: np.ndarray, scale: np.ndarray, truth: np.ndarray, penalty: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on sparse rows, by Newton steps.

    ``owner`` and ``feature`` are the coordinates of the rows' entries, whose
    values are the features' ``scale``. ``truth`` has 0 or 1 for every row.
    """
    rows, width = len(truth), len(scale)
    values = scale[feature]
    penalties = np.append(np.full(width, penalty), 1e-9)

    def forward(w: np.ndarray) -> np.ndarray:
        return w[-1] + np.bincount(owner, values * w[feature], minlength=rows)

    def backward(v: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(feature, values * v[owner], minlength=width), v.sum()) / rows

    def loss(w: np.ndarray) -> float:
        return float((np.logaddexp(0, m := forward(w)) - truth * m).mean() + (penalties * w**2).sum() / 2)

    weights = np.zeros(width + 1)
    weights[-1] = np.log(truth.mean() / (1 - truth.mean()))
    for _ in range(12):
        likely = 1 / (1 + np.exp(-np.clip(forward(weights), -60, 60)))
        slope = backward(likely - truth) + penalties * weights
        curvature = likely * (1 - likely)
        step = conjugate_gradient(lambda v, c=curvature: backward(c * forward(v)) + penalties * v, slope)
        before = loss(weights)
        while loss(weights - step) > before and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-4:
            break
    return weights[:-1], float(weights[-1])


def conjugate_gradient(apply: Callable[[np.ndarray], np.ndarray], target: np.ndarray, steps: int = 40) -> np.ndarray:
    """An approximate ``x`` with ``apply(x) = target`` for a positive definite ``apply``."""
    x, left = np.zeros_like(target), target.copy()
    towards, size = left.copy(), float(left @ left)
    least = size * 1e-8
    for _ in range(steps):
        if size <= least:
            break
        applied = apply(towards)
        length = size / float(towards @ applied)
        x += length * towards
        left -= length * applied
        size, before = float(left @ left), size
        towards = left + size / before * towards
    return x


def toxicity(docs: DataFrame, model: ToxicityModel, text: Column) -> Column:
    """The probability, from 0 to 1, that a text is toxic; an empty text gets what the fitted intercept says."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [shared.value.scores(texts) for texts in text_blocks(column)]
            yield pa.array(np.concatenate(parts or [np.zeros(0)]), pa.float64())

    return score(text)
