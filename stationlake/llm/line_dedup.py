"""Removing lines that repeat across a corpus, exactly or nearly.

Lines are compared as sequences of lower-cased words. Two lines are linked if
their texts are at least 80 % alike by edit distance over words. A line's distinct
words are put in one fixed order, long words first, since few lines share them. An
edit breaks at most three pairs of neighbours in that order, so lines meet in
buckets keyed by their first pairs, and what most lines share stays out of them.
Inside a bucket, lengths and the parities of words rule out most pairs. For the
others 60-bit SimHashes are compared, then the texts. Of each connected group of
lines one occurrence stays: the first one by document and line number.

A bucket can hold very many variants of one line. Its lines are first compared
with a few of them only, which joins most variants into one component. Then
lines of different components are compared with each other. So no link between
components is missed, and no group of variants is expanded into all of its pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.columns import bound, unused_name
from stationlake.operators.graph import connected_components
from stationlake.operators.joins import broadcast_if_small
from stationlake.session import written
from stationlake.sources.tables import read_table

# Shorter lines resemble each other by chance; of them only exact repeats are removed.
MIN_WORDS = 5
MIN_SIMILARITY = 0.8
# Neighbouring words that lines meet by. Of lines with a fifth of their words changed, 99 % share one of eight pairs.
PAIRS = 8
# Longest words of a line, repeats included, that the pairs are taken from.
LONGEST = 32
# Lines with a fifth of their words changed differ in 12 of 60 SimHash bits on average, unrelated ones in 30.
MAX_DISTANCE = 21
# Lines of each bucket that all its lines are compared with at first.
PIVOTS = 4
# SimHash bits are counted three at a time, in fields of this many bits of one long.
FIELD = 20
# Longs that hold the parities of the words of lines in crowded buckets.
PARITIES = 4


def line_words(line: Column) -> Column:
    """The lower-cased words of a line, without the white space around them."""
    other = r"[\t\r\f\x0B]"
    spaced = F.when(line.contains("\t") | line.contains("\r") | line.contains("\f") | line.contains("\x0b"), F.regexp_replace(line, other, " ")).otherwise(line)
    return F.array_remove(F.split(F.lower(spaced), " "), "")


def _most_edits(size: Column, min_similarity: float) -> Column:
    """Edited words that leave a line of `size` words similar enough."""
    return F.floor(size * F.lit(1 - min_similarity) + F.lit(1e-9)).cast("int")


def hashed_lines(lines: DataFrame) -> DataFrame:
    """(doc_id, at, line, size, odd, keys) of the rows (doc_id, at, raw) that have words.

    `line` is the line's hash, `size` its number of words. Each word flips one of
    the 64 bits of `odd`. `keys` are hashes of the line's first pairs of distinct
    words, long words first; NULL for short lines.
    """

    def code(word: Column) -> Column:
        """A hash with the word's length in its highest byte."""
        return F.shiftleft(F.octet_length(word).cast("long"), 56).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 8))

    def pairs(codes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.least(F.greatest(F.size(codes) - 2, F.lit(0)), F.lit(PAIRS - 1))),
            lambda i: F.xxhash64(F.get(codes, i), F.get(codes, i + 1)),
        )

    def summary(codes: Column) -> Column:
        long_enough = F.size(codes) >= MIN_WORDS
        keys = bound(F.slice(F.array_distinct(F.slice(F.sort_array(codes, asc=False), 1, LONGEST)), 1, PAIRS + 1), pairs)
        odd = F.aggregate(codes, F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), c.bitwiseAND(F.lit(63)).cast("int"))))
        return F.array(F.struct(
            F.xxhash64(codes).alias("line"), F.size(codes).alias("size"), F.when(long_enough, odd).alias("odd"), F.when(long_enough, keys).alias("keys")))

    found = bound(F.transform(line_words(F.col("raw")), code), lambda codes: F.when(F.size(codes) > 0, summary(codes)))
    return lines.select("doc_id", "at", F.inline(found))


def _word_codes(words: Column) -> Column:
    """A text with one character for each word, so that edit distances count words and cost little."""
    code = F.transform(words, lambda w: F.hex(F.pmod(F.xxhash64(w), F.lit(0x5000)) + 0x4E00))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-16BE")


def _alike(a: Column, b: Column, min_similarity: float) -> Column:
    """Whether two texts of word codes differ in no more than their share of the longer one."""
    return F.call_function("levenshtein", a, b, _most_edits(F.greatest(F.length(a), F.length(b)), min_similarity)) >= 0


def sketches(lines: DataFrame) -> DataFrame:
    """(line, words, bits, odd0, odd1, ...) of lines (line, words) given as word codes.

    `bits` is the SimHash: 60 bits, each the majority of the words' hashes. Each
    word flips one bit of the `odd` columns, as in `hashed_lines`, but of more bits.
    """
    fields = sum(1 << (FIELD * i) for i in range(3))
    word = F.col("hash")
    flip = F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int"))
    counts = lines.select("line", "words", F.explode(F.split("words", "")).alias("word")).filter("word != ''").select(
        "line", "words", F.xxhash64("word").alias("hash")
    ).groupBy("line", "words").agg(
        *[F.try_sum(F.shiftright(word, i).bitwiseAND(F.lit(fields))).alias(f"ones{i}") for i in range(FIELD)],
        *[F.bit_xor(F.when(F.shiftright(word, 6).bitwiseAND(F.lit(PARITIES - 1)) == i, flip)).alias(f"odd{i}") for i in range(PARITIES)],
    )
    # Added to a count of more than half the words, this sets the highest bit of the count's field.
    rest = ((1 << (FIELD - 1)) - 1 - F.floor(F.length("words") / 2)) * F.lit(fields)
    most = [F.try_add(F.coalesce(f"ones{i}", F.lit(0)), F.col("rest")).bitwiseAND(F.lit(fields << (FIELD - 1))) for i in range(FIELD)]
    counts = counts.withColumn("rest", rest)
    bits = reduce(Column.bitwiseOR, [F.shiftrightunsigned(m, FIELD - 1 - i) for i, m in enumerate(most)])
    return counts.select("line", "words", bits.alias("bits"), *[F.coalesce(f"odd{i}", F.lit(0)).alias(f"odd{i}") for i in range(PARITIES)])


def _line_texts(lines: DataFrame, wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """(line, words) of the wanted lines as word codes, read from the first document that has each line."""
    places = lines.join(broadcast_if_small(wanted), "line").groupBy("doc_id").agg(F.collect_list(F.struct("line", "at")).alias("places"))
    found = bound(F.split("text", "\n"), lambda ls: F.transform("places", lambda p: F.struct(
        p["line"].alias("line"), _word_codes(line_words(F.get(ls, p["at"]))).alias("words"))))
    return (
        docs.select("doc_id", "text").join(broadcast_if_small(places), "doc_id").select(found.alias("found"))
        # An inner `inline` would add a filter on the array's size that computes all the texts once more.
        .select(F.inline_outer("found"))
        .filter("line IS NOT NULL")
        .dropDuplicates(["line"])
    )


def _near_lines(lines: DataFrame, docs: DataFrame, min_similarity: float) -> DataFrame:
    """(node, component) of the lines (line, size, odd, keys, doc_id, at) that have near duplicates."""
    bucket = Window.partitionBy("key")
    shared = written(
        lines.select("line", "size", "odd", F.explode("keys").alias("key"))
        .select("*", F.row_number().over(bucket.orderBy("line")).alias("rank"), F.count(F.lit(1)).over(bucket).alias("n"))
        .filter("n > 1"),
        "line-buckets",
    )

    def possible(left: DataFrame, right: DataFrame, where: str, odd: list[str]) -> DataFrame:
        """Pairs (source, target) of a bucket that lengths and parities don't rule out."""
        left, right = left.alias("a"), right.alias("b")
        # Each edit changes the parity of two words at most, an added word that of one.
        edits, longer = _most_edits(F.greatest("a.size", "b.size"), min_similarity), F.abs(F.col("a.size") - F.col("b.size"))
        flips = sum(F.bit_count(F.col(f"a.{o}").bitwiseXOR(F.col(f"b.{o}"))) for o in odd)
        close = (F.col("a.key") == F.col("b.key")) & F.expr(where) & (longer <= edits) & (flips <= 2 * edits - longer)
        return written(left.join(right, close).select(F.col("a.line").alias("source"), F.col("b.line").alias("target")).distinct(), "line-pairs")

    def texts_of(wanted: DataFrame) -> DataFrame:
        return written(sketches(_line_texts(lines, written(wanted.distinct(), "wanted-lines"), docs)), "line-texts")

    def alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """The pairs whose SimHashes are close and whose texts are alike."""
        a = texts.select(F.col("line").alias("source"), F.struct("bits", "words").alias("a"))
        b = texts.select(F.col("line").alias("target"), F.struct("bits", "words").alias("b"))
        close = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= MAX_DISTANCE
        same = close & _alike(F.col("a.words"), F.col("b.words"), min_similarity)
        return written(pairs.join(a, "source").join(b, "target").filter(same).select("source", "target"), "line-links")

    pairs = possible(shared.filter(F.col("rank") <= PIVOTS), shared, "a.rank < b.rank", ["odd"])
    links = alike(pairs, texts_of(pairs.select(F.explode(F.array("source", "target")).alias("line"))))
    found = connected_components(links)
    others = shared.filter((F.col("n") > PIVOTS + 1) & (F.col("rank") > PIVOTS)).join(
        broadcast_if_small(found), F.col("line") == F.col("node"), "left"
    ).select(*shared.columns, F.coalesce("component", "line").alias("component"))
    texts = texts_of(others.select("line"))
    wide = written(others.drop("odd").join(texts.drop("words", "bits"), "line"), "crowded-buckets")
    more = alike(possible(wide, wide, "a.rank < b.rank AND a.component != b.component", [f"odd{i}" for i in range(PARITIES)]), texts)
    return found if more.isEmpty() else connected_components(links.union(more))


def remove_repeated_lines(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """`docs` (with doc_id, text) without repeated lines, and `removed_lines`, their number.

    Every document is returned, if need be with an empty text. Lines under five
    words are removed only if they repeat exactly. Blank lines always stay, as do
    the lines of rows without doc_id. Rows with equal doc_id count as one document,
    and keep or lose the same lines. NULL texts stay NULL. Other columns are kept; one
    named removed_lines is replaced.
    """
    split = docs.filter("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "raw"))
    occurrences = written(hashed_lines(split), "lines")
    lines = written(
        occurrences.groupBy("line").agg(*[F.first(c).alias(c) for c in ("size", "odd", "keys")], F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
        .select("line", "size", "odd", "keys", "first.doc_id", "first.at", "n"),
        "distinct-lines",
    )
    groups = _near_lines(lines, docs, min_similarity)
    grouped = lines.join(groups, lines["line"] == groups["node"], "left").filter("n > 1 OR component IS NOT NULL").select(
        "line", F.coalesce("component", "line").alias("component"), F.struct("doc_id", "at").alias("first")
    )
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"))
    repeated = grouped.join(kept, "component").select("line", "kept")
    doc, gone = unused_name(docs, "doc"), unused_name(docs, "gone")
    removed = (
        occurrences.join(repeated, "line")
        .filter(F.struct("doc_id", "at") != F.col("kept"))
        .groupBy("doc_id")
        .agg(F.collect_set("at").alias(gone))
        .withColumnRenamed("doc_id", doc)
    )
    rest = bound(
        F.split("text", "\n"),
        lambda ls: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(ls) - 1), F.col(gone)), lambda i: F.get(ls, i)), "\n"
        ),
    )
    return docs.join(removed, docs["doc_id"] == F.col(doc), "left").select(
        *[F.when(F.col(gone).isNull(), F.col("text")).otherwise(rest).alias("text") if c == "text" else docs[c] for c in docs.columns if c != "removed_lines"],
        F.coalesce(F.size(gone), F.lit(0)).alias("removed_lines"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The whole `documents` table without lines that repeat in it."""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
