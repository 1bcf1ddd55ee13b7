"""Quality scores by the vote of the nearest labelled documents.

A text becomes a latent-semantic vector: hashed character pairs and repeated
words, weighted by TF-IDF and projected on the main directions of the labelled
sample. The labelled vectors are broadcast. Every document is compared with all
of them in exact, blocked matrix products, and its nearest neighbours vote with
weights that grow with their cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.ngrams import inverse_frequencies, ngram_counts, text_blocks, tf_idf, unit_rows
from eventide.llm.shingles import word_hashes

BUCKETS = 4096
DIMENSIONS = 64
NEIGHBOURS = 8
#: How much more the repeated words weigh than a character pair that is as rare.
REPEAT_WEIGHT = 2
#: The power of a cosine similarity that weights its neighbour's vote.
SHARPNESS = 4


@dataclass(frozen=True)
class LabelledVectors:
    """The projection that makes vectors, and the labelled documents' vectors and labels."""

    idf: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """For each text of a block, the weighted share of neighbours with label 1."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        vectors = unit_rows(tf_idf(term_counts(texts), self.idf) @ self.projection)
        cosines = vectors @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.clip(np.take_along_axis(cosines, nearest, axis=1), 0, 1).astype(np.float64) ** SHARPNESS
        weight = votes.sum(axis=1)
        share = (votes * self.labels[nearest]).sum(axis=1) / np.where(weight > 0, weight, 1)
        return np.where(weight > 0, np.clip(share, 0, 1), self.labels.mean())


def term_counts(texts: list[bytes]) -> np.ndarray:
    """Counts of character pairs, and in the last column of words that repeat both words before them."""
    hashes, firsts = word_hashes(texts)
    repeats = np.zeros(len(hashes) + 1, np.int64)
    repeats[3:] = np.cumsum((hashes[2:] == hashes[1:-1]) & (hashes[2:] == hashes[:-2]))
    starts = np.minimum(firsts[:-1] + 2, firsts[1:])
    counts = (repeats[firsts[1:]] - repeats[starts]).astype(np.float32)
    return np.column_stack([ngram_counts(texts, (2,), BUCKETS, lower=False), counts])


def fit_quality(labelled: DataFrame) -> LabelledVectors:
    """Vectors of a bounded sample of rows with the columns ``text`` and ``label`` (0 or 1).

    Only hashed counts of fixed width leave the executors. Without rows, every
    text scores 0.5.
    """

    @F.arrow_udf("binary")
    def counts(column: pa.Array) -> pa.Array:
        rows = (term_counts(texts).clip(0, 60000).astype(np.float16) for texts in text_blocks(column))
        return pa.array([row.tobytes() for block in rows for row in block], pa.binary())

    sample = labelled.select(F.col("label").cast("double"), counts("text").alias("counts")).toArrow()
    labels = sample["label"].to_numpy()
    if not len(labels):
        nothing = np.zeros((0, 0), np.float32)
        return LabelledVectors(nothing, nothing, nothing, labels)
    matrix = np.frombuffer(b"".join(sample["counts"].to_pylist()), np.float16).reshape(len(labels), -1)
    matrix = matrix.astype(np.float32)
    idf = inverse_frequencies(matrix)
    idf[-1] *= REPEAT_WEIGHT
    weighted = tf_idf(matrix, idf)
    projection = main_directions(weighted, min(DIMENSIONS, *weighted.shape))
    return LabelledVectors(idf, projection, unit_rows(weighted @ projection), labels)


def main_directions(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Leading right singular vectors, by subspace iteration from a random start."""
    basis = np.random.default_rng(3).standard_normal((matrix.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(5):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    _, _, rotation = np.linalg.svd(matrix @ basis, full_matrices=False)
    return np.ascontiguousarray((basis @ rotation.T)[:, :dimensions])


def quality(docs: DataFrame, model: LabelledVectors, text: Column) -> Column:
    """The likelihood of label 1, from 0 to 1; a text like no labelled one gets the labels' mean."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [shared.value.scores(texts) for texts in text_blocks(column)]
            yield pa.array(np.concatenate(parts or [np.zeros(0)]), pa.float64())

    return score(text)
