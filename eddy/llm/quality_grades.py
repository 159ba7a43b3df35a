"""Quality classifier: ordinal regression on graded ratings.

One weight for every hashed word feature gives a text its score; ordered
thresholds on that score separate the grades (cumulative links).  The model
yields the expected grade and the probability of reaching the top grade,
which selects the documents to keep.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.words import small, table

#: Labelled documents that the model is fitted on; they pass through the driver.
FITTED_ROWS = 20_000
BUCKETS = 1 << 18
#: A feature must occur in this share of the labelled documents.
MIN_SHARE = 0.002
L1 = 1e-4
STEPS = 200
#: Share of good documents that selection may lose, within these bounds of
#: the required probability.
LOST_SHARE = 0.003
LEAST_BOUNDS = (0.5, 0.9)

TOKENS = re.compile(r"\w+|[^\w\s]+")
PREFIX = 5
REMEMBERED_WORDS = 500_000


def shape_features(text: str) -> list[str]:
    """Length, share of distinct words and share of immediate repeats, in steps."""
    words = text.split()
    n = max(1, len(words))
    repeats = sum(map(str.__eq__, words, words[1:]))
    return [f"\0n{n.bit_length()}", f"\0u{10 * len(set(words)) // n}", f"\0r{min(9, 20 * repeats // n)}"]


def _buckets(word: str) -> tuple[int, ...]:
    own = crc32(word.encode("utf-8", "replace")) % BUCKETS
    return (own, crc32(b"\1" + word[:PREFIX].encode("utf-8", "replace")) % BUCKETS) if len(word) > PREFIX else (own,)


def features(text: str | None) -> set[int]:
    """Buckets of the words, signs, word beginnings and shape of a text."""
    text = (text or "").lower()
    return {b for word in {*TOKENS.findall(text), *shape_features(text)} for b in _buckets(word)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class GradeModel:
    """Weights by bucket, rising thresholds between grades, and the
    probability of the top grade from which a document is kept."""

    weights: dict[int, float]
    thresholds: list[float]
    least: float = 0.5

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability of reaching each grade above the lowest."""
        return _sigmoid(np.asarray(scores, float)[:, None] - np.asarray(self.thresholds))


def _common(flat: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features without those that too few documents have."""
    enough = np.bincount(flat, minlength=BUCKETS) >= max(2, MIN_SHARE * len(sizes))
    stays = enough[flat]
    ends = np.concatenate(([0], np.cumsum(stays, dtype=np.int32)))[np.concatenate(([0], np.cumsum(sizes)))]
    return flat[stays], np.diff(ends)


def fit(flat: np.ndarray, sizes: np.ndarray, grades: np.ndarray) -> GradeModel:
    """Fit by proximal Adam steps on the ordinal likelihood.

    ``flat`` has the features of all documents in a row, ``sizes`` how many
    each document has.  Without rows, or with one grade only, all documents
    get an even chance at every threshold.
    """
    top = int(grades.max()) if len(grades) else 1
    if not len(grades) or len(np.unique(grades)) < 2:
        return GradeModel({}, [0.0] * max(top, 1))
    n, every = len(sizes), np.arange(len(sizes), dtype=np.int32)
    used = np.flatnonzero(np.bincount(flat, minlength=BUCKETS) >= max(2, MIN_SHARE * n))
    place = np.full(BUCKETS, -1, np.int32)
    place[used] = np.arange(len(used))
    at = place[flat]
    rows = np.repeat(every, sizes)[at >= 0]
    at = at[at >= 0]
    reached = np.array([(grades >= k).mean() for k in range(1, top + 1)]).clip(0.01, 0.99)
    value = np.concatenate((np.zeros(len(used)), -np.log(reached / (1 - reached))))
    mean, square = np.zeros(len(value)), np.zeros(len(value))
    for step in range(1, STEPS + 1):
        weights, thresholds = value[: len(used)], value[len(used) :]
        scores = np.bincount(rows, weights[at], n)
        tails = np.vstack((np.ones(n), _sigmoid(scores - thresholds[:, None]), np.zeros(n)))
        chance = np.maximum(tails[grades, every] - tails[grades + 1, every], 1e-12)
        slope = tails * (1 - tails)
        by_score = -(slope[grades, every] - slope[grades + 1, every]) / chance / n
        by_threshold = [
            (slope[k] * ((grades == k).astype(float) - (grades == k - 1)) / chance).sum() / n for k in range(1, top + 1)
        ]
        gradient = np.concatenate((np.bincount(at, by_score[rows], len(used)), by_threshold))
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        rate = 0.05 / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        value = value - rate * mean / (1 - 0.9**step)
        shrunk = value[: len(used)]
        value[: len(used)] = np.sign(shrunk) * np.maximum(np.abs(shrunk) - rate[: len(used)] * L1, 0)
        value[len(used) :] = np.maximum.accumulate(value[len(used) :])
    weights = value[: len(used)]
    return GradeModel(dict(zip(used[weights != 0].tolist(), weights[weights != 0].tolist(), strict=True)), value[len(used) :].tolist())


def fit_with_selection(flat: np.ndarray, sizes: np.ndarray, grades: np.ndarray) -> GradeModel:
    """``fit``, with the probability to require set on every fifth row, which
    a first fit leaves out."""
    held = np.arange(len(sizes)) % 5 == 4
    trial = fit(flat[np.repeat(~held, sizes)], sizes[~held], grades[~held])
    best = held & (grades == grades.max(initial=0))
    model = fit(flat, sizes, grades)
    if trial.weights and best.any():
        weights = np.zeros(BUCKETS)
        weights[list(trial.weights)] = list(trial.weights.values())
        rows = np.repeat(np.arange(best.sum()), sizes[best])
        scores = np.bincount(rows, weights[flat[np.repeat(best, sizes)]], best.sum())
        model.least = float(np.clip(np.quantile(trial.tails(scores)[:, -1], LOST_SHARE), *LEAST_BOUNDS))
    return model


def learn_grades(docs: DataFrame, labels: DataFrame, rows: int = FITTED_ROWS) -> GradeModel:
    """Fit a model on up to ``rows`` labelled documents, drawn by hash of id.

    ``labels`` has doc_id and grade (0 is worst); null ids and grades are
    left out, and of an id with several rows one is used.
    """
    drawn = labels.select("doc_id", "grade").dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    @F.pandas_udf("array<int>")
    def sets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.fromiter(features(t), np.int32))

    found = docs.select("doc_id", "text").join(small(drawn), "doc_id").dropDuplicates(["doc_id"])
    sample = found.select("doc_id", F.col("grade").cast("int").alias("grade"), sets("text").alias("features")).toArrow().sort_by("doc_id")
    sizes = sample["features"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    flat = pc.list_flatten(sample["features"]).combine_chunks().to_numpy(zero_copy_only=False)
    grades = sample["grade"].to_numpy()
    del sample  # the driver has room for one copy of the features at a time
    flat, sizes = _common(flat, sizes)
    return fit_with_selection(flat, sizes, grades)


class _Weights(dict):
    """Weight of a word, remembered after its first use."""

    def __init__(self, by_bucket: dict[int, float]):
        super().__init__()
        self.by_bucket = by_bucket

    def __missing__(self, word: str) -> tuple:
        found = tuple((b, self.by_bucket[b]) for b in _buckets(word) if b in self.by_bucket)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found
        return found


def grade(text: Column, model: GradeModel) -> Column:
    """Struct of expected_grade, top_chance and kept for a text.  A null
    text is graded as an empty one."""

    @F.pandas_udf("expected_grade double, top_chance double, kept boolean")
    def graded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = _Weights(model.weights)
        for texts in batches:
            scores = []
            for text in texts:
                text = (text or "").lower()
                found = {pair for word in {*TOKENS.findall(text), *shape_features(text)} for pair in weights[word]}
                scores.append(sum(w for _, w in sorted(found)))
            tails = model.tails(np.array(scores)) if scores else np.zeros((0, len(model.thresholds)))
            yield pd.DataFrame({"expected_grade": tails.sum(axis=1), "top_chance": tails[:, -1], "kept": tails[:, -1] >= model.least})

    return graded(text)


def grades_of(labels: DataFrame) -> DataFrame:
    """Grade of labels (doc_id, quality, toxic): 0 poor, 1 toxic, 2 good."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("grade"))


def good_documents(docs: DataFrame, labels: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` without the rows rejected by a model of ``labelled``
    documents and their labels (doc_id, quality, toxic)."""
    model = learn_grades(labelled, grades_of(labels))
    rows = docs.select(F.struct("*").alias("row"), grade(F.col("text"), model).alias("graded"))
    return rows.where("graded.kept").select("row.*")


def document_grades(spark: SparkSession, base: str) -> DataFrame:
    """Expected grade, chance of the top grade and verdict of every document."""
    docs = table(spark, base, "documents")
    model = learn_grades(docs, grades_of(table(spark, base, "labels")))
    return docs.select("doc_id", grade(F.col("text"), model).alias("graded")).select("doc_id", "graded.*")
