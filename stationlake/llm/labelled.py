"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo `folds`."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most `rows` documents outside the held-out fold.

    The rows are chosen by a hash of doc_id, evenly over the table; a label table
    with fewer rows is used whole. Only the chosen ids are sent to the tasks
    that read the documents.
    """
    chosen = (
        labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold(folds) != held_out))
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")


def with_predictions(scored: DataFrame, folds: int, held_out: int, threshold: float) -> DataFrame:
    """(doc_id, held_out, score, predicted) of scored documents; rows without doc_id are never held out."""
    return scored.select(
        "doc_id", F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
