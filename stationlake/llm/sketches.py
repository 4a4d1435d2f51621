"""Compact document fingerprints by one-permutation MinHash.

Every word shingle is hashed once. The high part of the hash picks a bin, and
each bin keeps its smallest hash. Bins that stay empty borrow from other bins
in an order that is the same for all documents (optimal densification), so two
documents agree in a bin with a probability equal to their Jaccard similarity.
Only the low bits of each bin are stored; agreement by chance is taken out when
two fingerprints are compared.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
BINS = 512
# Bits kept of each bin's smallest hash; two bins share a byte.
BIN_BITS = 4
# Multipliers that mix the hashes of a shingle's words, by position.
WORD_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64
)
NO_ID = -(1 << 63)
# The bin that each empty bin borrows from, by attempt; filled as needed.
DONORS: dict[int, np.ndarray] = {}


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of every lower-cased word."""
    return np.array(list(map(xxhash.xxh64_intdigest, (text or "").lower().split())), dtype=np.uint64)


def edited_hashes(words: np.ndarray, kept: str, added: str) -> np.ndarray:
    """Word hashes of `kept + added`, where `words` are those of a text that starts with `kept`.

    Only the last word of `kept` can have changed, so the words before it are not hashed again.
    """
    same = max(0, len(kept.split()) - 1)
    last = kept.rsplit(None, 1)[0] if same else ""
    return np.concatenate([words[:same], word_hashes(kept[len(last) :] + added)])


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """One hash for each run of five words, given the words' hashes; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    sums = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        sums += words[i : len(words) - size + 1 + i] * WORD_FACTORS[i]
    return _mixed(sums)


def sketch(text: str | None) -> bytes:
    """The packed fingerprint of a text; empty when the text has no words."""
    return sketch_words(word_hashes(text))


def sketch_words(words: np.ndarray) -> bytes:
    """The packed fingerprint of a text, given its words' hashes."""
    hashes = shingle_hashes(words)
    if not len(hashes):
        return b""
    least = np.full(BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    bins = (hashes >> np.uint64(55)).astype(np.int64)
    np.minimum.at(least, bins, hashes & np.uint64((1 << 55) - 1))
    filled = np.zeros(BINS, dtype=bool)
    filled[bins] = True
    if filled.sum() == 1:
        least[:] = least[bins[0]]
    else:
        empty, attempt = np.flatnonzero(~filled), 0
        while len(empty):
            attempt += 1
            if attempt not in DONORS:
                DONORS[attempt] = (_mixed(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(np.int64)
            donors = DONORS[attempt][empty]
            found = filled[donors]
            least[empty[found]] = least[donors[found]]
            empty = empty[~found]
    # The bin takes part in its code, so a value that fills many bins agrees by chance in each of them anew.
    codes = (_mixed(least + WORD_FACTORS[0] * np.arange(BINS, dtype=np.uint64)) & np.uint64((1 << BIN_BITS) - 1)).astype(np.uint8)
    return (codes[::2] << BIN_BITS | codes[1::2]).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated Jaccard similarity of two texts from their fingerprints, from 0 to 1.

    Texts without words are like each other and unlike all others.
    """
    if not a or not b:
        return float(a == b)
    x = np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)
    agree = (np.count_nonzero(x < 16) + np.count_nonzero(x & 15 == 0)) / BINS
    chance = 0.5**BIN_BITS
    return float(min(1.0, max(0.0, (agree - chance) / (1 - chance))))


EDITED_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (block, guest, doc_id, text) in order; a guest is the first document of the next block."""
    held = None
    for batch in batches:
        out = []
        blocks, guests, ids, texts = batch.columns
        for i in range(batch.num_rows):
            block, guest, doc_id, text = blocks[i].as_py(), guests[i].as_py(), ids[i].as_py(), texts[i].as_py() or ""
            if held and held[0] != block:
                held = None
            words = word_hashes(text)
            own = sketch_words(words)
            if held:
                _, before_id, before, before_words, before_sketch = held
                keep = len(before) - len(before) // 4
                edited = before[:keep] + text[: len(before) - keep]
                edited_sketch = sketch_words(edited_hashes(before_words, before[:keep], text[: len(before) - keep]))
                out.append(
                    {
                        "doc_id": before_id,
                        "n_chars": len(before),
                        "edited_sha256": sha256(edited.encode()).hexdigest(),
                        "fingerprint": before_sketch.hex(),
                        "edited_fingerprint": edited_sketch.hex(),
                        "near_edited": likeness(before_sketch, edited_sketch),
                        "near_next": likeness(before_sketch, own),
                    }
                )
            held = None if guest else (block, doc_id, text, words, own)
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=_ARROW_EDITED)


_ARROW_EDITED = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64())]
    + [(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    + [(c, pa.float64()) for c in ("near_edited", "near_next")]
)


def compare_with_edits(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Fingerprints of every text of `docs` (doc_id, text) and of its edited form, and how alike they are.

    The edited form replaces the last quarter of the text by as many characters
    from the start of the next document, by ascending doc_id; the first document
    follows the last. `near_edited` and `near_next` are the likeness of the
    document's fingerprint to that of the edited text and of the next document.

    NULL texts count as empty. Rows without doc_id come first, and rows with
    equal ids are ordered by text; each row is returned. The documents are cut
    into `blocks` ranges of ids, and the first document of each range visits
    the range before it, so neighbours meet without one global order.
    """
    blocks = blocks or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text")
    cuts = rows.agg(F.percentile_approx("id", [i / blocks for i in range(1, blocks)], 10 * blocks)).first()[0] or []
    # The number of cuts not above an id is its block.
    of_block = F.lit(0)
    if cuts:
        ends = F.array(*[F.lit(c) for c in sorted(set(cuts))])
        of_block = F.size(F.filter(ends, lambda c: c <= F.col("id")))
    rows = rows.withColumn("block", of_block)
    heads = sorted((r.block, r.head) for r in rows.groupBy("block").agg(F.min("id").alias("head")).collect())
    visits = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    visits = docs.sparkSession.createDataFrame(visits, "head long, visited int")
    stays = F.array(
        F.struct(F.col("block"), F.lit(False).alias("guest")), F.struct(F.col("visited").alias("block"), F.lit(True).alias("guest"))
    )
    placed = rows.join(F.broadcast(visits), F.col("id") == F.col("head"), "left").select(
        F.inline(F.filter(stays, lambda s: s["block"].isNotNull())), "id", "text"
    )
    return (
        placed.repartition("block")
        .sortWithinPartitions("block", "guest", "id", "text")
        .mapInArrow(_compare_neighbours, EDITED_SCHEMA)
        .withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the whole `documents` table and their likeness to edited and following texts."""
    return compare_with_edits(read_table(spark, folder, "documents"))
