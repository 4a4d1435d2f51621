"""Pseudonyms, URL lists, web archives, classifiers, benchmark search and mixing on small rows. All values are made up."""

import datetime as dt
import gzip
import random
from collections import Counter

import pytest

from stationlake.llm import decontamination, mixing, pseudonyms, quality, toxicity, url_lists, web_archives
from stationlake.session import fresh_folder


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    rows = [(1, "card 4539578763621486, tel +1 (212) 555-0187"), (2, "4539-5787-6362-1486 or 4539578763621487"),
            (3, "born 2001-02-28, not 2001-02-30; host 10.0.0.255, not 10.0.0.256"), (4, "ann.b@example.org"), (5, None), (6, ""), (7, "nothing")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    new = {r.doc_id: r for r in pseudonyms.pseudonymise(df, "key").collect()}
    card = new[1].text[5:21]
    assert card != "4539578763621486" and luhn(card) and new[1].replaced == 2
    assert new[2].text.replace("-", "").startswith(card) and new[2].text.endswith("4539578763621487")
    assert dt.date.fromisoformat(new[3].text[5:15]) and "2001-02-28" not in new[3].text
    assert "2001-02-30" in new[3].text and "10.0.0.256" in new[3].text and "10.0.0.255" not in new[3].text
    assert new[4].text.endswith("@example.org") and new[4].text[3] == "." and new[4].text != rows[3][1]
    assert (new[5].text, new[6].text, new[7].text) == (None, "", "nothing")


def test_feistel_is_a_permutation(spark):
    from pyspark.sql import functions as F

    moved = spark.range(35).select(pseudonyms.feistel(F.col("id"), F.lit(7).cast("long"), F.lit(5).cast("long"), "k", F.lit("t")).alias("n"))
    assert sorted(r.n for r in moved.collect()) == list(range(35))


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("a", "example.org", "block", day(5)), ("a", "example.org", "remove", day(10)), ("b", "news.example.org/good", "allow", day(1)), ("a", None, "block", day(1))]
    captures = [(1, "http://News.Example.org:80/bad?x", day(n)) for n in (4, 5, 9, 10)] + [
        (2, "https://news.example.org/good/1", day(6)), (3, "http://myexample.org/", day(6)), (4, None, day(6)), (5, "example.org", None)]
    got = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "list string, pattern string, action string, listed_at timestamp"),
    ).collect()
    assert {(r.page_id, r.fetched_at.day) for r in got if r.blocked} == {(1, 5), (1, 9)} and len(got) == len(captures)


def arc(version, records):
    extra = " 200 - - 0 f" if version == 2 else ""
    block = f"{version} 0 made\nfields\n".encode()
    out = f"filedesc://x 0 20000101000000 text/plain{extra} {len(block)}\n".encode() + block
    for url, body in records:
        out += f"\n{url} 192.0.2.1 19991231235959 text/html{extra} {len(body)}\n".encode() + body
    return out


def test_archives_survive_conversion(spark):
    page = lambda i, body: b"HTTP/1.0 200 OK\r\nX-Page-Id: %d\r\n\r\n" % i + body
    tricky = b"\n\nhttp://x 1 2 text/html 5\nWARC/1.1\r\n\r\n"
    files = [("one.arc", arc(1, [("http://a/ b", page(1, b"same")), ("dns:a", b"record")])), ("two.arc", arc(2, [("http://b", page(2, b"same")), ("http://c", page(3, tricky)), ("http://d", page(4, b""))]))]
    frame = spark.createDataFrame([(n, bytearray(c)) for n, c in files], "path string, content binary")
    listed = web_archives.convert(frame, fresh_folder(spark, "warc"), "X-Page-Id")
    got = {r.uri: r for r in web_archives.read_archives(listed).collect()}
    assert {u: r.record_type for u, r in got.items()} == {"http://a/ b": "revisit", "dns:a": "resource", "http://b": "response", "http://c": "response", "http://d": "response"}
    assert got["http://a/ b"].refers_to == got["http://b"].record_id and got["http://a/ b"].payload_bytes == 4
    assert got["http://c"].payload_bytes == len(tricky) and got["http://c"].date == "1999-12-31T23:59:59Z"
    assert all(r.payload_intact is not False for r in got.values())
    first = listed.first().path.removeprefix("file:")
    assert gzip.open(first).read().startswith(b"WARC/1.1\r\n")
    with pytest.raises(ValueError):
        list(web_archives.arc_records(files[0][1][:-3], "cut"))


def corpus(n, seed=1):
    """Made-up texts: toxic ones hold invented insults, poor ones are shouted or full of symbols."""
    rng, words = random.Random(seed), [a + b for a in "bcdfglmnprst" for b in ("alo", "emi", "iru", "ona")]
    for i in range(n):
        body, toxic, good = rng.choices(words, k=60), i % 5 == 0, i % 3 != 0
        if toxic:
            body[7], body[20] = rng.choice(["zorgle", "zorgled"]), "quimbly"
        yield i, " ".join(body if good else [w.upper() + "!!" for w in body]), int(good), int(toxic)


@pytest.mark.parametrize("score, label", [(toxicity.score_toxicity, 3), (quality.score_quality, 2)])
def test_classifiers_rank_held_out_documents(spark, score, label):
    rows = list(corpus(600))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9001, None), (9002, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows if r[0] < 400], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.score for r in score(docs, labels).collect()}
    held = [(got[r[0]], r[label]) for r in rows if r[0] >= 400]
    right = sum((s >= 0.3) == (y == 1) for s, y in held)
    assert right >= 0.95 * len(held) and len(got) == 602 and all(0 <= s <= 1 for s in got.values())
    assert score(docs, labels.limit(0)).count() == 602


def test_toxic_words_that_begin_like_clean_ones_are_found_in_a_rare_language(spark):
    # Made-up insults: the rare language's one shares its first five letters with a clean word.
    rng, rows = random.Random(5), []
    words = [[a + b for a in x for b in ("alo", "emi", "iru", "ona")] for x in ("bcdfglmn", "prstvwz")]
    for i in range(900):
        rare, toxic = i % 5 == 0, i % 7 == 0
        body = rng.choices(words[rare], k=40) + (["achlibend"] if rare else [])
        rows.append((i, " ".join(body + ([["zorgle", "achlivost"][rare]] if toxic else [])), int(toxic), rare))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 600], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    held = [r for r in rows if r[0] >= 600 and r[3]]
    assert {r[2] for r in held} == {0, 1} and all((got[r[0]] >= toxicity.THRESHOLD) == (r[2] == 1) for r in held)


def test_short_items_are_found_in_long_documents(spark):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    item, filler = words(30), words(5000)
    # 26 shingles; one changed word in the middle breaks five of them, two such words ten.
    one, two = item[:15] + ["x"] + item[16:], item[:9] + ["x"] + item[10:20] + ["y"] + item[21:]
    rows = [(1, " ".join(filler + item)), (2, ", ".join(filler[:9] + one).upper()), (3, " ".join(two)), (4, " ".join(filler)), (5, None), (None, " ".join(item)), (1, " ".join(item))]
    items = [(7, " ".join(item)), (8, "too short"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_benchmark_items(docs, bench).collect()}
    assert got == {(1, 7): 1.0, (2, 7): pytest.approx(21 / 26)}
    assert Counter(r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()) == Counter([3, 4, 5, None])


def test_mixing_keeps_budgets_and_repetition(spark):
    rows = [(i, s, "w " * (1 + i % 9)) for i, s in enumerate(["big"] * 900 + ["mid"] * 90 + ["low"] * 9 + [None] * 30)] + [(5000, "void", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix_sources(docs, evenness=0.95, max_repeats=3.0).collect()
    size, used, weight = Counter(), Counter(), {}
    for _, s, t in rows:
        size[s] += len((t or "").split())
    for r in got:
        used[r.source] += r.tokens
        weight[r.source] = r.weight
    total = sum(size.values())
    assert sum(weight.values()) == pytest.approx(1) and "void" not in used
    for s in weight:
        assert weight[s] * total - 9 <= used[s] <= weight[s] * total + 1e-6 and used[s] <= 3.01 * size[s]
    assert max(used[s] / size[s] for s in weight) > 2.5
    assert max(Counter((r.source, r["pass"], r.doc_id) for r in got).values()) == 1
    assert len({(r.source, r["pass"], r.position) for r in got}) == len(got)


def test_gzipped_archives_and_odd_response_headers_are_converted(spark):
    bare = b"HTTP/1.0 200 OK\nServer: x\n\nsame"
    first, second = arc(1, [("http://a", bare), ("http://b", b"HTTP/1.0 200 OK\r\n\r\nsame")]), arc(1, [("http://c", b"HTTP/1.0 200 OK\r\nContent-Length: 4\r\n\r\nsame")])
    # One file is packed as a whole, the other in two members.
    files = [("a.arc.gz", gzip.compress(first)), ("b.arc.gz", gzip.compress(second[:40]) + gzip.compress(second[40:]))]
    listed = web_archives.convert(spark.createDataFrame(files, "path string, content binary"), fresh_folder(spark, "warc-gz"))
    got = {r.uri: r for r in web_archives.read_archives(listed).collect()}
    assert {u: r.record_type for u, r in got.items()} == {"http://a": "revisit", "http://b": "revisit", "http://c": "response"}
    assert all(r.refers_to.endswith(got["http://c"].record_id.split(":")[-1].rstrip(">")) or got["http://c"].record_id in r.refers_to for u, r in got.items() if u != "http://c")
    with pytest.raises(ValueError):
        web_archives._unpacked(files[0][1][:-9], "cut")
