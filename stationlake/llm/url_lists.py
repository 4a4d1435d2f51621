"""Filtering captured URLs by dated block and allow lists, as the lists stood when each page was fetched.

List entries become validity intervals: an entry holds from its date until the
next entry of the same list for the same pattern. A capture is then joined with
the entries that were active at its fetch time. A pattern is a domain, which
covers its subdomains, optionally followed by a path that covers everything
below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.columns import bound, unused_name
from stationlake.operators.joins import broadcast_if_small


def _tidy(address: Column) -> Column:
    """Domain and path without scheme, user, port, query, and final dots or slashes; the domain in lower case."""
    bare = F.regexp_replace(F.trim(address), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//", "")
    bare = F.regexp_replace(bare, r"[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(bare, r"^([^/]*)", 1), r"^.*@|:\d*$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/]*(.*)$", 1), r"/+", "/")
    return F.concat(F.lower(F.rtrim(host, F.lit("."))), F.rtrim(path, F.lit("/")))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list, pattern, action, valid_from, valid_to) of dated entries (list, pattern, action, listed_at).

    `action` is block, allow or remove; a removal only ends what was there. An
    interval excludes its end, and the newest has none. Of entries with one
    time, allow outranks block and block outranks remove. Entries without
    pattern, action or time are left out.
    """
    rank = F.array_position(F.array(F.lit("remove"), F.lit("block"), F.lit("allow")), F.col("action"))
    known = (
        entries.select(F.coalesce("list", F.lit("")).alias("list"), _tidy(F.col("pattern")).alias("pattern"), "action", "listed_at")
        .withColumn("_rank", rank)
        .filter("pattern != '' AND _rank > 0 AND listed_at IS NOT NULL")
        .groupBy("list", "pattern", "listed_at")
        .agg(F.max_by("action", "_rank").alias("action"))
    )
    history = Window.partitionBy("list", "pattern").orderBy("listed_at")
    return (
        known.select("list", "pattern", "action", F.col("listed_at").alias("valid_from"), F.lead("listed_at").over(history).alias("valid_to"))
        .filter("action != 'remove'")
    )


def covering_patterns(url: Column) -> Column:
    """Every pattern that covers `url`: its domain and the domains above it, each with every leading part of the path."""

    def below(labels: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))

    def above(steps: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/"))

    def combined(tidy: Column) -> Column:
        domains = bound(F.split(F.regexp_extract(tidy, r"^([^/]*)", 1), r"\."), below)
        paths = bound(F.split(F.regexp_extract(tidy, r"^[^/]*(.*)$", 1), "/"), above)
        return bound(paths, lambda ps: F.flatten(F.transform(domains, lambda d: F.transform(ps, lambda p: F.concat(d, p)))))

    return bound(_tidy(url), combined)


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """`captures` (with url, fetched_at) with the entry that decided on each: blocked, list, pattern, valid_from.

    Of the entries active at the fetch time the longest pattern decides, then
    allow before block, then the first list by name. Captures that no entry
    covers, and those without url or fetch time, are not blocked and have NULL
    in the other columns. Other columns of `captures` are kept; those named
    like a result column are replaced. Each URL and time is judged once, so
    repeated captures cost one lookup.
    """
    captures = captures.drop("blocked", "list", "pattern", "valid_from")
    asked = captures.select("url", "fetched_at").filter("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
    active = validity_intervals(entries)
    found = (
        asked.select("url", "fetched_at", F.explode(covering_patterns(F.col("url"))).alias("pattern"))
        .join(broadcast_if_small(active), "pattern")
        .filter("fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)")
    )
    entry = unused_name(captures, "entry")
    order = F.struct((-F.length("pattern")).alias("a"), F.col("action").alias("b"), F.col("list").alias("c"), F.col("pattern").alias("d"))
    verdicts = found.groupBy("url", "fetched_at").agg(F.min_by(F.struct("action", "list", "pattern", "valid_from"), order).alias(entry))
    return captures.join(verdicts, ["url", "fetched_at"], "left").select(
        *captures.columns,
        F.coalesce(F.col(f"{entry}.action") == "block", F.lit(False)).alias("blocked"),
        *[F.col(f"{entry}.{c}").alias(c) for c in ("list", "pattern", "valid_from")],
    )
