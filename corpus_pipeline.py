"""Preparing the `documents` table for training: five stages, each over all that the one before kept.

Every stage takes (spark, docs, folder) and returns a DataFrame. `run` writes
each stage's result to the shared folder and hands the table on, so a stage
never computes another one again and a lost executor loses no stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.decontamination import drop_contaminated
from stationlake.llm.line_dedup import remove_repeated_lines
from stationlake.llm.mixing import mix_sources
from stationlake.llm.simhash import keep_group_heads
from stationlake.llm.toxicity import drop_toxic
from stationlake.session import written
from stationlake.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def dedup_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with one occurrence of each repeated line left in the corpus."""
    return remove_repeated_lines(docs).drop("removed_lines").withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_group_heads(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training order: which document is read when, with sources at their target weights."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", remove_benchmarks),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of `folder`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"stage-{name}")
    return docs
