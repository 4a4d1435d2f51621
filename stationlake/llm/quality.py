"""Quality scores from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector. A word's meaning vector is the sum
of the random vectors of its neighbours over the whole corpus, so words used
alike get like vectors without any factorisation. A document is the mean of its
words' vectors; a network with one hidden layer turns it into a probability,
and a temperature fitted on rows that the network has not seen keeps the
probabilities honest.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.labelled import labelled_sample, with_predictions
from stationlake.session import written
from stationlake.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words share this many vectors by hash, so the vectors' size is fixed whatever the vocabulary.
WORD_CLASSES = 4096
DIMENSIONS = 64
# Non-zero places of a word's random vector.
PLACES = 2
# Parts in which the sums of all tasks are added up.
PARTS = 16
SAMPLE_ROWS = 20_000
HIDDEN = 32
THRESHOLD = 0.3
FOLDS, HELD_OUT = 5, 0
# Words, and runs of punctuation.
TOKEN = re.compile(r"\w+|[^\w\s]+")


def word_classes(text: str | None) -> np.ndarray:
    digest = xxhash.xxh32_intdigest
    return np.array([digest(t) for t in TOKEN.findall(text or "")], dtype=np.int64) % WORD_CLASSES


def index_vectors() -> np.ndarray:
    """The random vector of each word class: `PLACES` places hold 1 or -1."""
    rng, out = np.random.default_rng(11), np.zeros((WORD_CLASSES, DIMENSIONS))
    for _ in range(PLACES):
        out[np.arange(WORD_CLASSES), rng.integers(0, DIMENSIONS, WORD_CLASSES)] += rng.choice([-1.0, 1.0], WORD_CLASSES)
    return out


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed random vectors of each word's left and right neighbours, one matrix per task."""
    rng = np.random.default_rng(11)
    sums = np.zeros(WORD_CLASSES * DIMENSIONS)
    places = [(rng.integers(0, DIMENSIONS, WORD_CLASSES), rng.choice([-1.0, 1.0], WORD_CLASSES)) for _ in range(PLACES)]
    for batch in batches:
        for text in batch.column(0):
            words = word_classes(text.as_py())
            for a, b in ((words[1:], words[:-1]), (words[:-1], words[1:])):
                for place, sign in places:
                    np.add.at(sums, a * DIMENSIONS + place[b], sign[b])
    parts = sums.reshape(PARTS, -1)
    yield pa.RecordBatch.from_pydict({"part": np.arange(PARTS, dtype=np.int32), "sums": [p.tobytes() for p in parts]})


def _add_up(frame: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(s) for s in frame["sums"]], axis=0)
    return pd.DataFrame({"part": frame["part"].iloc[:1], "sums": [total.tobytes()]})


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The meaning vector of every word class, from all texts of `docs`.

    Sums of tasks are added in two steps, so no task gathers those of all others.
    """
    schema = "part int, sums binary"
    sums = docs.select("text").mapInArrow(_neighbour_sums, schema)
    spread = sums.withColumn("part", F.col("part") + PARTS * F.pmod(F.spark_partition_id(), F.lit(PARTS)))
    added = spread.groupBy("part").applyInPandas(_add_up, schema).withColumn("part", F.col("part") % PARTS)
    rows = added.groupBy("part").applyInPandas(_add_up, schema).collect()
    context = np.zeros((PARTS, WORD_CLASSES * DIMENSIONS // PARTS))
    for r in rows:
        context[r.part] = np.frombuffer(r.sums)
    context = context.reshape(WORD_CLASSES, DIMENSIONS)
    # What all words have in common tells nothing; the word's own random vector keeps it apart from others used alike.
    context -= context.sum(axis=0) / max(1.0, np.abs(context).sum()) * np.abs(context).sum(axis=1, keepdims=True)
    length = np.linalg.norm(context, axis=1, keepdims=True)
    return (context / np.maximum(length, 1e-9) + index_vectors()).astype(np.float32)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of a text's words; zeros for a text without words."""
    words = word_classes(text)
    if not len(words):
        return np.zeros(DIMENSIONS, np.float32)
    counts = np.bincount(words, minlength=WORD_CLASSES)
    used = np.flatnonzero(counts)
    return counts[used].astype(np.float32) @ vectors[used] / len(words)


class Network:
    """One hidden layer and a sigmoid; `temperature` divides its logits."""

    def __init__(self, x: np.ndarray, y: np.ndarray, epochs: int = 60, seed: int = 5):
        rng = np.random.default_rng(seed)
        held = np.arange(len(x)) % 5 == 0
        self.mean, self.scale, self.temperature = x.mean(axis=0), x.std(axis=0) + 1e-6, 1.0
        self.layers = [rng.normal(0, 0.2, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.2, HIDDEN), np.zeros(1)]
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in self.layers]
        z, target, step = ((x - self.mean) / self.scale)[~held], y[~held], 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(z)), max(1, len(z) // 128)):
                step += 1
                for p, m, g in zip(self.layers, moments, self._gradients(z[rows], target[rows])):
                    m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g * g
                    p -= 0.003 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
        if held.any():
            logits, truth = self.logits(x[held]), y[held]
            choices = np.geomspace(0.25, 8, 60)
            losses = [np.mean(np.logaddexp(0, logits / t) - truth * logits / t) for t in choices]
            self.temperature = float(choices[int(np.argmin(losses))])

    def _gradients(self, z: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        w1, b1, w2, b2 = self.layers
        hidden = np.maximum(z @ w1 + b1, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - target) / max(1, len(z))
        back = np.outer(error, w2) * (hidden > 0)
        return [z.T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, np.array([error.sum()])]

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = FOLDS, held_out: int = HELD_OUT) -> DataFrame:
    """(doc_id, score) of every row of `docs` (doc_id, text), from 0 to 1.

    `labels` has doc_id and quality; rows of the held-out fold are not looked at.
    NULL texts count as empty; empty texts are scored as the zero vector.
    Without any labels every score is 0.5.
    """
    vectors = word_vectors(docs)

    @F.pandas_udf("binary")
    def pool(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: pooled(t, vectors).tobytes())

    sample = written(
        labelled_sample(docs, labels, "quality", folds, held_out, SAMPLE_ROWS).select("doc_id", "label", pool("text").alias("v")),
        "quality-sample",
    ).orderBy("doc_id").collect()
    if not sample:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    network = Network(np.array([np.frombuffer(r.v, np.float32) for r in sample], dtype=float), np.array([float(r.label) for r in sample]))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(network.probabilities(np.array([pooled(t, vectors) for t in texts], dtype=float).reshape(-1, DIMENSIONS)))

    return docs.select("doc_id", score(F.coalesce("text", F.lit(""))).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole `documents` table."""
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return with_predictions(scored, FOLDS, HELD_OUT, THRESHOLD)
