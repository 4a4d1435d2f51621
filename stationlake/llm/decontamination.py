"""Finding benchmark items inside training documents.

A short item inside a long document has a tiny Jaccard similarity with it, so
the search goes by containment: the share of the item's word shingles that the
document holds. An item's signature is its smallest shingle hashes, and items
are partitioned by size: the more shingles an item has, the more minima it
keeps, just enough that a document with the required share must hold one of
them. Documents that hold a minimum are candidates; their whole shingle sets
are then compared with the item's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.columns import bound, unused_name
from stationlake.operators.joins import broadcast_if_small
from stationlake.session import written
from stationlake.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    spaced = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.split(F.when(spaced != "", spaced), " ")


def _shingles(words: Column, combine) -> Column:
    """`combine` over each run of five words; NULL when there are fewer."""

    def runs(w: Column) -> Column:
        last = F.size(w) - SHINGLE_WORDS
        return F.when(
            last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: combine(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))
        )

    return bound(words, runs)


def find_benchmark_items(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment) for every document that holds an item's shingles.

    `docs` needs doc_id and text, `items` item_id and text. Case and punctuation
    don't count. Items under five words have no shingles and are found nowhere;
    rows without id or text take no part. Repeated rows give one result row.
    """
    words = items.filter("item_id IS NOT NULL").select("item_id", _words(F.col("text")).alias("words"))
    sets = words.select("item_id", F.array_distinct(_shingles(F.col("words"), lambda *w: F.concat_ws(" ", *w))).alias("shingles"))
    sets = written(
        sets.filter("shingles IS NOT NULL").distinct().withColumn("item_shingles", F.size("shingles")), "benchmark-shingles"
    )
    hashes = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(*[F.xxhash64(F.split_part(s, F.lit(" "), F.lit(k + 1))) for k in range(SHINGLE_WORDS)])))
    # A document may lack this many of the item's shingles, so one minimum more is enough.
    spare = F.floor(F.col("item_shingles") * F.lit(1 - min_containment) + F.lit(1e-9)).cast("int")
    minima = sets.select("item_id", F.explode(F.slice(hashes, F.lit(1), spare + 1)).alias("minimum"))

    seen = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    hashed = seen.select("doc_id", F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    candidates = written(
        hashed.select("doc_id", F.explode(_shingles(F.col("words"), lambda *w: F.xxhash64(*w))).alias("minimum"))
        .join(broadcast_if_small(minima), "minimum")
        .select("doc_id", "item_id")
        .distinct(),
        "benchmark-candidates",
    )
    texts = seen.join(broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id", "left_semi").select(
        "doc_id", F.array_distinct(_shingles(_words(F.col("text")), lambda *w: F.concat_ws(" ", *w))).alias("held")
    )
    pairs = candidates.join(broadcast_if_small(sets), "item_id")
    return (
        texts.join(pairs, "doc_id")
        .select("doc_id", "item_id", (F.size(F.array_intersect("shingles", "held")) / F.col("item_shingles")).alias("containment"))
        .filter(F.col("containment") >= min_containment)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All items of the `benchmark` table found in the whole `documents` table."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`docs` without the documents that hold a benchmark item; rows without doc_id stay."""
    name = unused_name(docs, "found")
    found = find_benchmark_items(docs, items).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(found, docs["doc_id"] == F.col(name), "left_anti")
