"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles, so texts that share most shingles differ in few bits. Documents
whose fingerprints differ in at most `max_distance` bits are linked, and links
are followed transitively.

The search cuts a fingerprint into `max_distance + 1` segments, read as a ring.
If two fingerprints differ in few enough bits, some run of consecutive segments
stays within a proportional budget all along: no difference in its first
segment, at most one in the first two, two in the first three, and so on.
Fingerprints therefore meet in buckets keyed by two neighbouring segments, the
second one also with one bit cleared; the longer runs and then the whole
fingerprint are checked inside the bucket.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.columns import unused_name
from stationlake.operators.graph import connected_components
from stationlake.operators.joins import broadcast_if_small
from stationlake.session import written
from stationlake.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Fingerprints of one bucket that a task compares at a time; larger buckets are dealt out in blocks.
BLOCK = 50_000
# Buckets up to this size are compared row against row; larger ones grow components.
SMALL_RUN = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit number; zero when it has no words.

    A-Z are lower-cased, words are separated by ASCII white space, and a text
    with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of every document."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", bits("text").alias("bits"))


def ring_segments(parts: int) -> list[int]:
    """Masks of `parts` consecutive segments that cover 64 bits."""
    cuts = [64 * i // parts for i in range(parts + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _bucket_rows(segments: list[int]):
    """Keys of each fingerprint: two neighbouring segments, as they are and with one bit of the second cleared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i, first in enumerate(segments):
                second = segments[(i + 1) % len(segments)]
                own = bits & np.uint64(first | second)
                keys, rows = [own], [bits]
                for bit in (np.uint64(1 << j) for j in range(64) if second >> j & 1):
                    is_set = (bits & bit) != 0
                    keys.append(own[is_set] ^ bit)
                    rows.append(bits[is_set])
                key, row = np.concatenate(keys).view(np.int64), np.concatenate(rows).view(np.int64)
                yield pa.RecordBatch.from_pydict({"start": np.full(len(key), i, np.int32), "key": key, "bits": row})

    return run


def _budgets(segments: list[int]) -> list[list[tuple[int, int]]]:
    """Per first segment, (mask, most differing bits) of runs of three segments and more; the last covers all bits."""
    n = len(segments)
    out = []
    for start in range(n):
        masks = [sum(segments[(start + k) % n] for k in range(length)) for length in range(1, n + 1)]
        out.append([(m, length) for length, m in enumerate(masks)][2:] or [(masks[-1], n - 1)])
    return out


def _near(difference: np.ndarray, budgets: list[tuple[int, int]]) -> np.ndarray:
    """Positions of the XORed pairs that stay within every budget."""
    left = np.arange(len(difference))
    for mask, most in budgets:
        left = left[np.bitwise_count(difference[left] & np.uint64(mask)) <= most]
    return left


def _grow(bits: np.ndarray, budgets: list[tuple[int, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected in one large bucket, one for each fingerprint at most."""
    rest = bits
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = _near(rest ^ at, budgets)
            if len(near):
                found = rest[near]
                yield np.full(len(found), at), found
                frontier.extend(found)
                rest = np.delete(rest, near)


def _bucket_links(segments: list[int]):
    """Links between fingerprints of equal buckets; the rows arrive sorted by bucket."""
    budgets = _budgets(segments)

    def links(start: np.ndarray, runs: np.ndarray, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """runs: the bucket number of each row, ascending."""
        sizes = np.bincount(runs)
        small = sizes[runs] <= SMALL_RUN
        for shift in range(1, SMALL_RUN):
            a = np.flatnonzero((runs[:-shift] == runs[shift:]) & small[shift:]) if len(runs) > shift else []
            if not len(a):
                break
            for i in np.unique(start[a]):
                at = a[start[a] == i]
                near = at[_near(bits[at] ^ bits[at + shift], budgets[i])]
                yield bits[near], bits[near + shift]
        ends = np.cumsum(sizes)
        for run in np.flatnonzero(sizes > SMALL_RUN):
            rows = slice(ends[run] - sizes[run], ends[run])
            yield from _grow(bits[rows], budgets[start[rows.start]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(batch.num_columns)]
                held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            if held is None or not len(held[0]):
                continue
            changes = np.any([x[1:] != x[:-1] for x in held[:-1]], axis=0)
            runs = np.concatenate([[0], np.cumsum(changes)])
            # The last bucket may go on in the next batch.
            ready = len(runs) if batch is None else int(np.searchsorted(runs, runs[-1]))
            if ready:
                for a, b in links(held[0][:ready], runs[:ready], held[-1][:ready].view(np.uint64)):
                    if len(a):
                        yield pa.RecordBatch.from_pydict({"source": a.view(np.int64), "target": b.view(np.int64)})
            held = [x[ready:] for x in held]

    return run


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_fingerprints(bits: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(source, target) links between distinct fingerprints `bits`.

    Any two fingerprints at most `max_distance` bits apart end up connected,
    directly or over others; no link joins fingerprints further apart.
    """
    segments = ring_segments(max_distance + 1)
    rows = bits.mapInArrow(_bucket_rows(segments), "start int, key long, bits long")
    own = [
        F.struct(F.lit(i).alias("start"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for i, m in enumerate(a | b for a, b in zip(segments, segments[1:] + segments[:1]))
    ]
    crowded = (
        bits.select(F.inline(F.array(*own))).groupBy("start", "key").count()
        .filter(F.col("count") > BLOCK)
        .select("start", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    )
    # A crowded bucket is dealt out so that every two of its blocks meet in some task.
    block = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(block, other).alias("low"), F.greatest(block, other).alias("high")),
    )
    dealt = rows.join(broadcast_if_small(crowded), ["start", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    return (
        dealt.select("start", "key", "bits", F.explode(meetings).alias("m"))
        .select("start", "key", "m.low", "m.high", "bits")
        .repartition("start", "key", "low", "high")
        .sortWithinPartitions("start", "key", "low", "high", "bits")
        .mapInArrow(_bucket_links(segments), "source long, target long")
    )


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs` (doc_id, text).

    component_id is the smallest doc_id that links lead to, the document's own
    included. Documents without words have fingerprint zero and are linked
    like any others. Repeated rows are returned as often as they occur. Rows
    without doc_id take part, and get a NULL component only if no linked row
    has an id. Equal fingerprints are searched once, whatever their number.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    if max_distance:
        distinct = written(distinct, "distinct-fingerprints")
        found = connected_components(near_fingerprints(distinct.select("bits"), max_distance))
        linked = distinct.join(found, distinct["bits"] == found["node"])
        ids = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
        moved = linked.join(ids, "component").select(F.col("bits").alias("node"), "component_id")
        distinct = distinct.join(moved, distinct["bits"] == moved["node"], "left").select(
            "bits", F.coalesce("component_id", "first_id").alias("component_id")
        )
    else:
        distinct = distinct.withColumnRenamed("first_id", "component_id")
    return prints.join(distinct, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole `documents` table."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def keep_group_heads(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each near-duplicate group: the one with the smallest doc_id.

    Rows without doc_id are kept, since nothing tells them apart; of repeated
    rows with one doc_id all or none are kept.
    """
    groups = near_duplicate_groups(docs)
    other = unused_name(docs, "other")
    others = groups.filter("component_id < doc_id").select(F.col("doc_id").alias(other)).distinct()
    return docs.join(others, docs["doc_id"] == F.col(other), "left_anti")
