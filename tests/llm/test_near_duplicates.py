"""Fingerprints, near-duplicate documents and repeated lines against plain Python. All texts are made up."""

import hashlib
import random

import numpy as np
import pytest

from stationlake.llm import line_dedup, simhash, sketches

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ta", "vo") for b in ("ran", "bel", "dos", "fim", "gur", "pex", "wit")]


def text(seed, words=60):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def edited(original, at):
    words = original.split()
    return " ".join(words[:at] + ["changed"] + words[at + 1 :])


@pytest.fixture(scope="module")
def docs(spark):
    long = text(1, 20_000)
    rows = [(10 + i, text(i)) for i in range(20)]
    rows += [(100 + i, edited(text(3, 400), i)) for i in range(0, 400, 10)]
    rows += [(1, ""), (2, None), (3, " \n\t"), (4, "one two"), (5, "One  TWO"), (6, long), (7, long), (8, "Ünï çødé " * 9)]
    rows += [(9, "twice"), (9, "twice"), (None, "no id"), (None, text(3))]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, bits string")


def groups(prints, distance):
    ids = sorted({i for i, _ in prints if i is not None})
    parent = {f: f for _, f in prints}

    def find(f):
        while parent[f] != f:
            f = parent[f]
        return f

    for a in parent:
        for b in parent:
            if (a ^ b).bit_count() <= distance:
                parent[find(a)] = find(b)
    least = {}
    for i, f in prints:
        if i is not None:
            least[find(f)] = min(i, least.get(find(f), i))
    return {i: least[find(f)] for i, f in prints if i in ids}


@pytest.mark.parametrize("distance", [0, 1, 4])
def test_groups_equal_a_comparison_of_all_pairs(spark, docs, distance):
    got = simhash.near_duplicate_groups(docs, max_distance=distance).collect()
    assert len(got) == docs.count()
    prints = [(r.doc_id, int(r.fingerprint, 16)) for r in got]
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == groups(prints, distance)
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].fingerprint == by_id[2].fingerprint == by_id[3].fingerprint == "0" * 16
    assert by_id[4].fingerprint == by_id[5].fingerprint


def test_crowded_buckets_are_compared_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(1)
    base = int(rng.integers(1 << 62))
    near = {base ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 22, (300, 2))}
    bits = spark.createDataFrame([(b,) for b in near], "bits long")
    monkeypatch.setattr(simhash, "BLOCK", 40)
    links = simhash.near_fingerprints(bits).collect()
    assert all((r.source ^ r.target).bit_count() <= 4 for r in links)
    seen, todo = set(), [next(iter(near))]
    while todo:
        at = todo.pop()
        if at not in seen:
            seen.add(at)
            todo += [r.target if r.source == at else r.source for r in links if at in (r.source, r.target)]
    assert seen == near


def test_one_document_of_each_group_stays(spark, docs):
    kept = [r.doc_id for r in simhash.keep_group_heads(docs).collect()]
    assert 6 in kept and 7 not in kept and 1 in kept and 2 not in kept and kept.count(9) == 2 and kept.count(None) == 2


def test_an_empty_table_gives_an_empty_result(spark, docs):
    none = docs.limit(0)
    assert simhash.near_duplicate_groups(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert sketches.compare_with_edits(none).count() == 0


def test_edited_texts_follow_the_next_document(spark):
    rows = [(i * 7 % 50, text(i, i)) for i in range(50)] + [(60, None), (61, "é" * 9)]
    got = {r.doc_id: r for r in sketches.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string"), blocks=7).collect()}
    ordered = sorted((i, t or "") for i, t in rows)
    for (i, own), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        cut = len(own) // 4
        other = own[: len(own) - cut] + after[:cut]
        assert got[i].edited_sha256 == hashlib.sha256(other.encode()).hexdigest() and got[i].n_chars == len(own)


def test_words_of_an_edited_text_are_hashed_alike():
    own = "  Some words  and more words here "
    for cut in range(len(own) + 1):
        for added in ("", "ly so", " after all"):
            got = sketches.edited_hashes(sketches.word_hashes(own), own[:cut], added)
            assert list(got) == list(sketches.word_hashes(own[:cut] + added))


def test_likeness_estimates_shared_shingles():
    a, words = text(5, 900), text(5, 900).split()
    b = " ".join(words[:600] + text(6, 300).split())

    def shingles(t):
        w = t.split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    true = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
    assert abs(sketches.likeness(sketches.sketch(a), sketches.sketch(b)) - true) < 0.1
    assert sketches.likeness(sketches.sketch(""), sketches.sketch("")) == 1 and sketches.likeness(b"", sketches.sketch(a)) == 0


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_lines_that_are_alike_are_linked(spark):
    rng = random.Random(8)
    lines = []
    for n in (5, 6, 9, 10, 14, 20, 33, 60):
        for _ in range(6):
            words = rng.choices(WORDS, k=n)
            lines.append(words)
            for edits in (n // 10, n // 5, n // 5 + 1):
                other = list(words)
                for at in rng.sample(range(n), edits):
                    other[at] = rng.choice([[], ["new" * rng.randrange(1, 9)], [other[at][0], "added"]]) if edits > 1 else ["x"]
                lines.append([w for x in other for w in ([x] if isinstance(x, str) else x)])
    lines = [w for w in lines if len(w) >= 5]
    parent = list(range(len(lines)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if word_edits(a, b) <= max(len(a), len(b)) / 5 + 1e-9:
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    rows = [(i, " ".join(w)) for i, w in enumerate(lines)]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.removed_lines} == {i for i in range(len(lines)) if find(i) != i}


def test_one_occurrence_of_each_line_stays(spark):
    passage = text(40, 60)
    # Variants with one changed word each, all of one group.
    variants = [edited(passage, i) for i in range(40)]
    rows = [(1, f"{passage}\nshort line\n{text(41)}"), (2, f"{text(42)}\n\n{passage.upper()}\nShort line\n\nshort lines"), (3, None), (4, ""), (None, passage)]
    rows += [(10 + i, f"{v}\n{text(50 + i)}") for i, v in enumerate(variants)]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[2].text == f"{text(42)}\n\n\nshort lines"
    assert got[3].text is None and got[4].text == "" and got[None].text == passage
    assert all(got[10 + i].text.endswith(text(50 + i)) for i in range(40))
    assert all(got[10 + i].removed_lines == 1 for i in range(40))
