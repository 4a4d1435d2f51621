"""Operators on tables with clashing column names, repeated rows and no rows at all, and the stages in order. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stationlake.llm.decontamination import drop_contaminated
from stationlake.llm.line_dedup import remove_repeated_lines
from stationlake.llm.mixing import mix_sources
from stationlake.llm.pseudonyms import pseudonymise
from stationlake.llm.simhash import keep_group_heads
from stationlake.llm.toxicity import drop_toxic
from stationlake.llm.url_lists import judge_captures

WORDS = [a + b for a in "kalomine" for b in ("ran", "bel", "dos", "fim", "gur")]
HELPERS = ["doc", "gone", "other", "toxic", "found", "new", "entry", "component", "line", "key"]


def text(seed, words=40):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text(i)) for i in range(20)] + [(20, text(3)), (21, None), (22, ""), (5, text(5)), (None, text(50)), (23, f"{text(60)} {text(90)}")]
    table = spark.createDataFrame([(i, t, "web") for i, t in rows], "doc_id long, text string, source string")
    return table.select("*", *[F.lit("own").alias(h) for h in HELPERS])


@pytest.fixture(scope="module")
def operators(spark):
    labels = spark.createDataFrame([(i, 0, 0) for i in range(9)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, text(90))], "item_id long, text string")
    return {
        "lines": remove_repeated_lines,
        "heads": keep_group_heads,
        "toxic": lambda d: drop_toxic(d, labels),
        "items": lambda d: drop_contaminated(d, items),
        "pseudonyms": lambda d: pseudonymise(d, "key of this test"),
    }


def test_columns_named_like_helpers_stay_as_they_are(docs, operators):
    for name, operator in operators.items():
        got = operator(docs)
        assert set(docs.columns) <= set(got.columns), name
        rows = got.select(*HELPERS).distinct().collect()
        assert [tuple(r) for r in rows] == [("own",) * len(HELPERS)], name
        assert {r.doc_id for r in got.collect()} >= {None, 0, 1}, name


def test_empty_tables_give_empty_results(docs, operators):
    for name, operator in {**operators, "mix": mix_sources}.items():
        assert operator(docs.limit(0)).count() == 0, name


def test_captures_keep_their_columns(spark):
    captures = spark.createDataFrame([("http://a.example/x", "own")] * 2, "url string, entry string").withColumn("fetched_at", F.to_timestamp(F.lit("2024-01-02")))
    entries = spark.createDataFrame([], "list string, pattern string, action string, listed_at timestamp")
    got = judge_captures(captures, entries).collect()
    assert [r.entry for r in got] == ["own", "own"] and not any(r.blocked for r in got)


def test_the_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    clean = [(i, text(1000 + i, 120)) for i in range(60)]
    planted = [(100, clean[7][1]), (101, f"{text(2000, 60)} {text(90)} {text(2001, 60)}"), (102, f"{text(2002, 90)} vile scum filth")]
    toxic = [(200 + i, f"{text(3000 + i, 60)} vile scum filth") for i in range(40)]
    rows = clean + planted + toxic
    frames = {
        "documents": spark.createDataFrame([(i, t, "en", "web" if i % 2 else "books", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, 0, int(i >= 200)) for i, _ in clean[:50] + toxic], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, text(90))], "item_id long, text string"),
    }
    for name, frame in frames.items():
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    # An exact copy of one line loses it, and is read as a document without words.
    read = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).filter("tokens > 0").select("doc_id").collect()}
    assert read & ({100, 101, 102} | {i for i, _ in toxic}) == set()
    # The last document of a source may not fit its budget.
    assert len({i for i, _ in clean} - read) <= 2
