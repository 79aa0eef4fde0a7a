"""Score text quality by the labels of a document's nearest neighbours in a latent space.

A document is a bag of terms: words, their marks and capitals, and whether a
word repeats the one before.  Term weights (log counts times inverse
document frequency) of the labelled sample are reduced by a singular value
decomposition, and labelled documents stay as vectors in that latent space.
Every document is projected into it and compared with all labelled vectors
in exact blocks of cosine products; its ``neighbours`` nearest ones vote
with their labels, weighted by similarity and by how rare their class is.

The labelled vectors are broadcast: at most twice ``max_docs`` rows of
``DIMENSIONS`` numbers, whatever the size of the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbands.llm.text import WORD
from riskbands.llm.toxic_spans import in_fold, training_sample
from riskbands.tables import read_table

TOKEN = re.compile(WORD)
MARKS = re.compile(r"[^\w\s]+")
TERMS = 2048
DIMENSIONS = 32
BLOCK = 256  # documents a step
KEPT_WORDS = 400_000
KEPT_LENGTH = 40  # characters; longer words aren't kept
THRESHOLD = 0.3
REPEAT, SHORT = 0, 1  # terms of their own; the others are hashed


def _bucket(term: str) -> int:
    return 2 + zlib.crc32(term.encode("utf-8", "surrogatepass")) % (TERMS - 2)


def word_terms(word: str) -> tuple[int, int]:
    """The word's own term, and one for its marks, capitals and digits."""
    shape = "A" if word.isupper() and len(word) > 1 else "a" if word.islower() else "0" if word.isdigit() else "x"
    return _bucket("=" + word.lower()), _bucket(shape + "".join(MARKS.findall(word))[:3])


class TermCounter:
    """Counts terms of many texts at once; knows the terms of frequent words."""

    def __init__(self) -> None:
        self.known: dict[str, tuple[int, int]] = {}

    def counts(self, texts: Sequence[str]) -> np.ndarray:
        """A row of term counts per text."""
        out, known = np.zeros((len(texts), TERMS)), self.known
        for row, text in enumerate(texts):
            words = TOKEN.findall(text)
            terms = []
            for word in words:
                pair = known.get(word)
                if pair is None:
                    pair = word_terms(word)
                    if len(known) < KEPT_WORDS and len(word) <= KEPT_LENGTH:
                        known[word] = pair
                terms.append(pair)
            if terms:
                out[row] = np.bincount(np.array(terms).ravel(), minlength=TERMS)
                out[row, REPEAT] = sum(a == b for a, b in zip(words, words[1:]))
            out[row, SHORT] = len(terms) < 20  # also without any word
        return out


@dataclass
class NeighbourModel:
    """Latent space, and the labelled vectors in it."""

    idf: np.ndarray
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, of length 1
    votes: np.ndarray  # +weight for label 1, -weight for label 0
    neighbours: int
    counter: TermCounter = field(default_factory=TermCounter, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"counter": TermCounter()}

    def project(self, texts: Sequence[str]) -> np.ndarray:
        return unit_rows((weigh(self.counter.counts(texts)) * self.idf) @ self.axes)

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Weighted share of label 1 among the nearest labelled documents; one half without any."""
        out = np.full(len(texts), 0.5)
        k = min(self.neighbours, len(self.vectors))
        for start in range(0, len(texts) if k else 0, BLOCK):
            near = self.project(texts[start:start + BLOCK]) @ self.vectors.T
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6) ** 4
            votes = self.votes[best]
            out[start:start + BLOCK] = (weight * np.maximum(votes, 0)).sum(1) / (weight * np.abs(votes)).sum(1)
        return out


def weigh(counts: np.ndarray) -> np.ndarray:
    """Log share of each term, so that long and short texts compare."""
    total = np.maximum(counts.sum(1, keepdims=True), 1)
    return np.log1p(200 * counts / total)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def fit_neighbours(texts: Sequence[str], labels: Sequence[int], neighbours: int = 15) -> NeighbourModel:
    """Latent space and labelled vectors of a sample; it may be empty or of one class."""
    counter, y = TermCounter(), np.array(labels, dtype=int)
    if not len(y):
        return NeighbourModel(np.ones(TERMS), np.zeros((TERMS, DIMENSIONS)), np.zeros((0, DIMENSIONS)), np.zeros(0), neighbours)
    weights = weigh(counter.counts(texts))
    idf = np.log((1 + len(y)) / (1 + (weights > 0).sum(0))) + 0.1
    idf[REPEAT] *= 3  # one term for what hashed terms say many times over
    weights *= idf
    values, axes = np.linalg.eigh(weights.T @ weights)
    axes = axes[:, ::-1][:, :DIMENSIONS]
    share = np.clip(y.mean(), 0.05, 0.95)
    return NeighbourModel(idf, axes, unit_rows(weights @ axes), np.where(y == 1, 0.5 / share, -0.5 / (1 - share)), neighbours)


def score_quality(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``; null texts count as empty, which score like other wordless texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].array,
                                "score": shared.value.score([t or "" for t in batch["text"]])})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str, max_docs: int = 2000) -> DataFrame:
    """Quality of each row of ``documents``; a fifth of the ids is held out from the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~in_fold("doc_id", 5, 0))
    sample = training_sample(docs, labels, "quality", max_docs)
    return score_quality(docs, fit_neighbours(list(sample["text"]), list(sample["y"]))).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
