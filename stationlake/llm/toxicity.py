"""Toxicity scores learned by weak supervision.

Many simple voters look at each document: a voter for each word stem of a
lexicon, and some for patterns of spelling. None of them is right alone. A
generative label model explains their votes by one hidden class: it estimates
by expectation maximisation how often each voter fires in toxic and in clean
documents, and how strongly voters fire together beyond that, so that voters
which repeat each other count less. A linear classifier is then trained on the
model's posterior labels and scores all documents.

The lexicon holds the stems that labelled documents tie to toxicity. Stems of
several lengths compete for it, as toxic words may share their first letters
with clean ones. Those come first that reach toxic documents which few others
reach, so that a language with few documents gets its voters too.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.columns import unused_name
from stationlake.llm.labelled import labelled_sample, with_predictions
from stationlake.session import written
from stationlake.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Labelled documents the model is fitted on, at most.
SAMPLE_ROWS = 20_000
# Stems that vote, and the number and share of toxic documents that a stem must occur in.
LEXICON = 64
CANDIDATES = 1024
MIN_TOXIC = 3
MIN_TOXIC_SHARE = 0.02
STEM_LETTERS = (4, 5, 6, 7, 8)
# Weak, since a voter of a rare language fires in few documents and would lose its weight.
RIDGE = 1e-4
THRESHOLD = 0.3
FOLDS, HELD_OUT = 4, 2
WORD = re.compile(r"[^\W\d_]+")
# Voters for spelling: shouted words, exclamation marks, masked letters as in "s**t".
PATTERNS = (re.compile(r"\b[^\W\d_a-z]{4,}\b"), re.compile(r"!{2,}"), re.compile(r"[^\W\d_][*@#$]{2,}[^\W\d_]"))


def stems(text: str) -> set[str]:
    """The first letters of every word, lower-cased."""
    words = set(WORD.findall(text.lower()))
    return {w[:n] for w in words for n in STEM_LETTERS if len(w) >= n}


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each stem by label, added up per batch."""
    for batch in batches:
        seen = (Counter(), Counter())
        for text, label in zip(batch.column(0), batch.column(1)):
            seen[label.as_py() == 1].update(stems(text.as_py()))
        names = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_pydict(
            {"stem": names, "clean": [seen[0][s] for s in names], "toxic": [seen[1][s] for s in names]},
            schema=pa.schema([("stem", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())]),
        )


def find_lexicon(sample: DataFrame) -> list[str]:
    """Stems found mostly in toxic documents, chosen so that they reach as many of these as they can."""
    counts = sample.select("text", "label").mapInArrow(_stem_counts, "stem string, clean long, toxic long")
    totals = sample.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, clean = (float(t or 0) + 1 for t in totals)
    share = (F.col("toxic") / toxic) / (F.col("toxic") / toxic + (F.col("clean") + 0.5) / clean)
    value = 2 * share - 1
    top = (
        counts.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter((F.col("toxic") >= max(MIN_TOXIC, MIN_TOXIC_SHARE * toxic)) & (share > 0.9))
        .orderBy(F.desc(F.col("toxic") * value), "stem")
        .limit(CANDIDATES)
        .select("stem", value.alias("value"))
        .collect()
    )
    if not top:
        return []
    names = [r.stem for r in top]

    @F.pandas_udf("binary")
    def packed_stems(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.packbits([n in found for found in [stems(t)] for n in names]).tobytes())

    rows = sample.filter("label = 1").select(packed_stems("text").alias("stems")).collect()
    holds = np.unpackbits(np.array([np.frombuffer(r.stems, np.uint8) for r in rows]), axis=1, count=len(names))
    return [names[i] for i in spread_choice(holds, np.array([r.value for r in top]), LEXICON)]


def spread_choice(holds: np.ndarray, value: np.ndarray, most: int) -> list[int]:
    """At most `most` columns of `holds`, one after the other by their value and the rows they reach.

    A row counts a quarter for each chosen column that reaches it already.
    """
    holds, chosen = holds.astype(np.float32), []
    need, left = np.ones(len(holds), np.float32), value.copy()
    while len(chosen) < most:
        gain = (need @ holds) * left
        best = int(gain.argmax())
        if gain[best] < 1e-3:
            break
        chosen.append(best)
        left[best] = 0
        need *= 0.25 ** holds[:, best]
    return chosen


def votes(text: str, lexicon: dict[str, int]) -> np.ndarray:
    """1 for each voter that fires on the text."""
    out = np.zeros(len(lexicon) + len(PATTERNS), dtype=np.uint8)
    out[[lexicon[s] for s in stems(text) & lexicon.keys()]] = 1
    out[len(lexicon) :] = [p.search(text) is not None for p in PATTERNS]
    return out


def label_posteriors(fired: np.ndarray, known: np.ndarray, lexicon_size: int, rounds: int = 30) -> np.ndarray:
    """Probability that each row of votes is toxic, by a label model with two hidden classes.

    Agreement alone can't tell how good a voter is that fires where no other
    does, as in a language with few stems. So the firing rates in documents
    `known` to be toxic (1) or clean (0) count as much as those in the classes
    that the model infers; the rows' own labels are not part of their posterior.

    Voters that don't fire abstain; one more voter speaks for clean where no stem
    of the lexicon fires. Each round estimates the voters' firing rates in both
    classes, then their correlation within the classes; a voter's evidence is
    divided by the number of voters that it repeats.
    """
    silent = ~fired[:, :lexicon_size].any(axis=1)
    fired = np.column_stack([fired, silent]).astype(float)
    toxic = np.where(silent, 0.02, 0.9)
    anchors = [(w @ fired, w.sum()) for w in (1 - known, known)]
    for _ in range(rounds):
        prior = np.clip(toxic.mean(), 1e-4, 0.5)
        rates = [(w @ fired + a + 0.1) / (w.sum() + n + 1) for w, (a, n) in zip((1 - toxic, toxic), anchors)]
        rest = fired - np.outer(1 - toxic, rates[0]) - np.outer(toxic, rates[1])
        spread = rest.T @ rest / len(rest) + 1e-9 * np.eye(rest.shape[1])
        scale = np.sqrt(np.diag(spread))
        together = np.clip(spread / np.outer(scale, scale), 0, 1)
        weight = 1 / np.where(together > 0.1, together, 0).sum(axis=1).clip(1)
        evidence = fired @ (weight * np.log(rates[1] / rates[0]))
        toxic = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + evidence, -30, 30)))
    return toxic


def fit_linear(features: np.ndarray, target: np.ndarray, steps: int = 400, ridge: float = 1e-3) -> np.ndarray:
    """Weights and intercept of a logistic regression on soft labels, by gradient steps scaled per weight (Adam)."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(float)
    weights, moment, square = np.zeros(x.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - target
        gradient = x.T @ error / len(x) + ridge * np.append(weights[:-1], 0)
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights = weights - 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = FOLDS, held_out: int = HELD_OUT) -> DataFrame:
    """(doc_id, score) of every row of `docs` (doc_id, text), from 0 to 1.

    `labels` has doc_id and toxic; rows of the held-out fold are not looked at.
    NULL texts count as empty, and empty texts get the score of a text that no
    voter fires on. Without any labels every score is 0.
    """
    sample = written(labelled_sample(docs, labels, "toxic", folds, held_out, SAMPLE_ROWS), "toxicity-sample")
    lexicon = {s: i for i, s in enumerate(find_lexicon(sample))}

    @F.pandas_udf("binary")
    def packed_votes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.packbits(votes(t, lexicon)).tobytes())

    width = len(lexicon) + len(PATTERNS)
    rows = sample.select("label", packed_votes("text").alias("votes")).collect()
    if not rows or not lexicon:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    fired = np.unpackbits(np.array([np.frombuffer(r.votes, np.uint8) for r in rows]), axis=1, count=width)
    weights = fit_linear(fired, label_posteriors(fired, np.array([float(r.label) for r in rows]), len(lexicon)), ridge=RIDGE)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: float(1 / (1 + np.exp(-(votes(t, lexicon) @ weights[:-1] + weights[-1])))))

    return docs.select("doc_id", score(F.coalesce("text", F.lit(""))).alias("score"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of the whole `documents` table."""
    scored = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return with_predictions(scored, FOLDS, HELD_OUT, THRESHOLD)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """`docs` without the documents scored `threshold` or more; rows without doc_id stay."""
    name = unused_name(docs, "toxic")
    toxic = score_toxicity(docs, labels).filter(F.col("score") >= threshold).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(toxic, docs["doc_id"] == F.col(name), "left_anti")
