"""License notices in documents: phrases that name a license, and texts close to its standard notice.

Every notice is a template, and a text block matches it if it holds at least 80 %
of its distinct words. Blocks are twice as long as the template and overlap by half, so every
passage of a template's length lies in one. The search is a set-similarity join
with the templates as the small side: their words are ordered by how many
documents hold them, rarest first. A block that may lack k of a template's words
must hold one of its first k + 1. Only blocks around such words are looked at;
the number of known words in the block and the places of the first common word
then rule out most of them, and the others are counted exactly. A phrase is a
template of which no word may be missing, and whose words stand side by side.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_CONTAINMENT = 0.8
# Phrases that name a license, by label.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
# Standard notices, by label.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
]
# ASCII letters and digits and all bytes of other characters, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MATCH = "array<struct<label: string, phrase: boolean, start: bigint, words: bigint, containment: double>>"


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    phrase: bool
    needed: int
    ranks: tuple[int, ...] = ()

    @property
    def step(self) -> int:
        return len(self.words)


def templates_of(phrases: list[tuple[str, str]], notices: list[tuple[str, str]], min_containment: float) -> list[Template]:
    """Templates that have words; `needed` is the number of distinct words that a matching block holds."""
    parsed = [(label, tuple(words_of(text)), phrase) for found, phrase in ((phrases, True), (notices, False)) for label, text in found]
    return [
        Template(label, words, phrase, max(1, math.ceil(len(set(words)) * (1 if phrase else min_containment) - 1e-9))) for label, words, phrase in parsed if words
    ]


def _document_counts(known: frozenset[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(known.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())}, schema=pa.schema([("word", pa.binary()), ("n", pa.int64())]))

    return run


def word_order(docs: DataFrame, templates: list[Template]) -> dict[bytes, int]:
    """Places of the templates' words, by the number of documents in the whole corpus that hold them, rarest first."""
    known = frozenset(w for t in templates for w in t.words)
    counted = docs.select("text").mapInArrow(_document_counts(known), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {bytes(r.word): r.n for r in counted.collect()}
    return {w: i for i, w in enumerate(sorted(known, key=lambda w: (counts.get(w, 0), w)))}


class Index:
    """Templates by the words of which a matching block must hold one."""

    def __init__(self, templates: list[Template], order: dict[bytes, int]):
        self.order, self.first = order, {}
        for t in templates:
            ranks = tuple(sorted({order[w] for w in t.words}))
            ranked = Template(t.label, t.words, t.phrase, t.needed, ranks)
            for place in range(len(ranks) - t.needed + 1):
                self.first.setdefault(ranks[place], []).append(ranked)
        self.keys = frozenset(w for w, i in order.items() if i in self.first)

    def matches(self, words: list[bytes]) -> list[tuple]:
        """(label, phrase, start, words, containment) of all matching blocks and all places of phrases, in text order."""
        if self.keys.isdisjoint(words):
            return []
        blocks = set()
        for at, word in enumerate(words):
            if word in self.keys:
                for t in self.first[self.order[word]]:
                    for block in range(max(at // t.step - 1, 0), at // t.step + 1):
                        blocks.add((t, block))
        found = set()
        for t, block in blocks:
            start = block * t.step
            inside = words[start : start + 2 * t.step]
            ranks = sorted({self.order[w] for w in inside if w in self.order})
            if not _may_match(t, ranks):
                continue
            common = len(set(t.ranks).intersection(ranks))
            if common < t.needed:
                continue
            if t.phrase:
                size = len(t.words)
                found.update((t.label, True, start + i, size, 1.0) for i in range(len(inside) - size + 1) if tuple(inside[i : i + size]) == t.words)
            else:
                found.add((t.label, False, start, len(inside), common / len(t.ranks)))
        return sorted(found, key=lambda m: (m[2], m[0], m[1]))


def _may_match(template: Template, ranks: list[int]) -> bool:
    """Whether sizes, and the places of the first common word in both ordered sets, leave enough words to share."""
    if len(ranks) < template.needed:
        return False
    own = {rank: place for place, rank in enumerate(template.ranks)}
    for place, rank in enumerate(ranks):
        if rank in own:
            return min(len(ranks) - place, len(own) - own[rank]) >= template.needed
    return False


def scan_licenses(
    docs: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """(doc_id, n_words, matches) of every row of `docs` (doc_id, text).

    `matches` lists the places of phrases and the text blocks that hold at least
    `min_containment` of a notice's distinct words: label, phrase, start (in
    words from 0), words, containment. A-Z match a-z. NULL and empty texts have
    no words and no matches, repeated rows one result each. `phrases` and
    `notices` are pairs of label and text and are sent to every task.
    """
    templates = templates_of(phrases, notices, min_containment)
    index = Index(templates, word_order(docs, templates))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = ("label", "phrase", "start", "words", "containment")
        kind = pa.list_(pa.struct(list(zip(fields, (pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.float64())))))
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                sizes.append(len(words))
                found.append([dict(zip(fields, m)) for m in index.matches(words)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, kind)], ["doc_id", "n_words", "matches"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, matches {MATCH}")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named or quoted in the whole `documents` table.

    n_base, first_word, last_word and base_labels tell about phrases alone;
    `labels` adds the notices, and `score` is the best match's containment.
    """
    found = scan_licenses(read_table(spark, folder, "documents"))
    named = F.filter("matches", lambda m: m["phrase"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda m: m["start"])).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"),
    )
