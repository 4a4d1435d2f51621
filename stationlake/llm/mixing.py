"""Mixing the sources of a corpus to target weights.

Source shares of all tokens are raised to an exponent between 1 (as they are)
and 0 (all equal) and normalised again. The exponent is found by bisection: the
lowest one that reaches a target entropy without repeating any source more often
than allowed. Each source then gets a token budget and is read in passes; every
pass has its own permutation of the source's blocks and of the documents in
them, and the last pass stops where the budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.operators.joins import broadcast_if_small
from stationlake.session import written
from stationlake.sources.tables import read_table

# Share of the greatest possible entropy (all sources equal) to aim for.
TARGET_EVENNESS = 0.98
# Most passes over any one source.
MAX_REPEATS = 4.0
# Documents in a block, about.
BLOCK_DOCUMENTS = 4096
# Exponents tried at once in each round of the search, and its rounds.
TRIALS, ROUNDS = 16, 6


def find_exponent(sources: DataFrame, evenness: float, max_repeats: float, budget_ratio: float = 1.0) -> float:
    """The exponent for `sources` (tokens), all above zero.

    Entropy and repetition both fall as the exponent rises, so each round keeps
    the interval in which the search ends and cuts it into `TRIALS` parts. One
    aggregation evaluates all exponents of a round; the driver sees only those
    sums, whatever the number of sources. If the corpus is already more even
    than asked for, or every source would be repeated too often, the result is 1.
    """
    total, count = sources.agg(F.sum("tokens").cast("double"), F.count(F.lit(1))).first()
    if not total or count == 1:
        return 1.0
    share = F.col("tokens") / F.lit(total)
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / TRIALS for i in range(TRIALS + 1)]
        sums = sources.agg(
            *[f(share**a) for a in tried for f in (F.sum, lambda p: F.sum(p * F.log(share)))],
            *[F.max(share ** (a - 1)) for a in tried],
        ).first()

        def too_low(i: int) -> bool:
            norm, weighted, top = sums[2 * i], sums[2 * i + 1], sums[2 * len(tried) + i]
            entropy = math.log(norm) - tried[i] * weighted / norm
            return entropy > evenness * math.log(count) or top / norm * budget_ratio > max_repeats

        # The lowest exponent that is no longer too low lies just above the last one that is.
        last = max((i for i in range(len(tried)) if too_low(i)), default=-1)
        if last < 0 or last == TRIALS:
            return tried[max(last, 0)]
        low, high = tried[last], tried[last + 1]
    return high


def mix_sources(
    docs: DataFrame,
    evenness: float = TARGET_EVENNESS,
    max_repeats: float = MAX_REPEATS,
    budget_ratio: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """The reading order of a mixed corpus: source, pass, position, doc_id, tokens, weight.

    `docs` needs doc_id, source and text. One row stands for one reading of one
    document: `pass` counts the source's passes from 0 and `position` the
    documents within a pass. The budget of all sources together is
    `budget_ratio` times the corpus's tokens (white-space separated words); no
    source gets more than its share, and it misses less than one document.

    Documents without words cost nothing and are read with their source. A NULL
    source is a source of its own. Repeated rows are read as often as they
    occur. Sources without any words are left out.
    """
    counted = written(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens")),
        "token-counts",
    )
    sources = written(
        counted.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("documents")).filter("tokens > 0"),
        "source-tokens",
    )
    exponent = find_exponent(sources, evenness, max_repeats, budget_ratio)
    total, norm = sources.agg(F.sum("tokens").cast("double"), F.sum(F.col("tokens").cast("double") ** exponent)).first()
    weight = F.col("tokens").cast("double") ** exponent / F.lit(norm)
    budgets = sources.select(
        F.col("source").alias("_source"),
        weight.alias("weight"),
        F.floor(weight * F.lit((total or 0.0) * budget_ratio)).alias("budget"),
        F.col("tokens").alias("pass_tokens"),
        F.ceil(F.col("documents") / BLOCK_DOCUMENTS).alias("blocks"),
    )
    rows = (
        counted.join(broadcast_if_small(budgets), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("blocks")))
        .drop("_source", "blocks")
    )
    # Blocks are few: their order and starting points in every pass come from small windows.
    passes = F.sequence(F.lit(0).cast("long"), F.floor(F.col("budget") / F.col("pass_tokens")))
    blocks = (
        rows.groupBy("source", "block", "budget", "pass_tokens")
        .agg(F.sum("tokens").alias("block_tokens"), F.count(F.lit(1)).alias("block_documents"))
        .select("*", F.explode(passes).alias("pass"))
    )
    before = (
        Window.partitionBy("source", "pass")
        .orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = blocks.select(
        F.col("source").alias("_source"), F.col("block").alias("_block"), "pass",
        (F.col("pass") * F.col("pass_tokens") + F.coalesce(F.sum("block_tokens").over(before), F.lit(0))).alias("start"),
        F.coalesce(F.sum("block_documents").over(before), F.lit(0)).alias("first_position"), "budget",
    ).filter("start <= budget").drop("budget")
    inside = Window.partitionBy("source", "block", "pass").orderBy(F.xxhash64("doc_id", "pass", F.lit(seed)), "doc_id", "tokens")
    return (
        rows.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
        .select(
            "source", "pass", (F.col("first_position") + F.row_number().over(inside) - 1).alias("position"), "doc_id", "tokens", "weight",
            (F.col("start") + F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0))).alias("_end"), "budget",
        )
        .filter("_end <= budget")
        .drop("_end", "budget")
    )


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The whole `documents` table, mixed by source."""
    return mix_sources(read_table(spark, folder, "documents"))
