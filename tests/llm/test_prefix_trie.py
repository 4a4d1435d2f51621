"""The prefix trie against one built in plain Python. All conversations are made up."""

import hashlib
import random

import pytest

from stationlake.llm import prefix_trie as trie


def expected(rows, ids):
    talks = {i: [] for i in ids}
    for c, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children, out = {}, {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    for node in sorted(members, key=len, reverse=True):
        below = [out[n] for n in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        ends = ",".join(str(c) for c in sorted(c for c in members[node] if len(talks[c]) == len(node)))
        out[node] = (
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
            sum(b[5] for b in below) or 1, own + sum(b[6] for b in below), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(out.values(), key=str)


def talks(seed, count=60, longest=9, words=("yes", "no", "a b", "")):
    rng = random.Random(seed)
    return [(c, t, rng.choice(["user", None]), rng.choice(words)) for c in range(count) for t in range(rng.randrange(longest))]


@pytest.mark.parametrize("height", [2, 16])
def test_the_trie_equals_one_built_in_python(spark, monkeypatch, height):
    monkeypatch.setattr(trie, "MIN_BAND", height)
    monkeypatch.setattr(trie, "TURN_BLOCK", 3)
    monkeypatch.setattr(trie, "ID_BLOCK", 7)
    long = [(200 + c, t, "user", f"turn {t if t < 30 or c else -t}") for c in range(3) for t in range(40 + c)]
    rows = talks(1) + long + [(300, None, "user", "yes"), (300, 0, None, None), (None, 0, "user", "lost"), (301, 5, "user", "yes"), (301, 5, "user", "yes")]
    ids = range(62)
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, node string")
    got = trie.prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows, ids)


def test_a_trie_of_nothing_is_empty_and_one_of_silence_has_a_root(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_trie(none).count() == 0
    root = trie.prefix_trie(none, spark.createDataFrame([(4,), (2,), (2,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in root] == [(2, 0, None, 2, 0, 1, 0)] and root[0].ends_sha256 == hashlib.sha256(b"2,4").hexdigest()
