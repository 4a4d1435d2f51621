"""License scans and clusters against plain Python. Texts and vectors are made up."""

import hashlib
import random
import re

import numpy as np

from stationlake.llm import centroids, licenses

FILLER = "the of license general software mit public with apache free and 4 0 by under version é".split()


def notice_texts():
    rng = random.Random(5)
    texts = [" ".join(rng.choices(FILLER, k=rng.randrange(1, 60))) for _ in range(150)]
    for label, notice in licenses.NOTICES:
        words = notice.split()
        for lost in (0, len(words) // 8, len(words) // 3):
            kept = [w for i, w in enumerate(words) if i not in rng.sample(range(len(words)), lost)]
            texts.append(" ".join(rng.choices(FILLER, k=rng.randrange(50)) + kept + ["Ende."]))
    return texts + ["", None, "  \n", "MIT  License, mit-license", "The MIT\nLicense and the GNU General Public License."]


def scanned(text):
    """All places of phrases, and every block that holds enough of a notice's words."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = set()
    for label, phrase in licenses.PHRASES:
        p = phrase.split()
        found |= {(label, True, i, len(p)) for i in range(len(words)) if words[i : i + len(p)] == p}
    for label, notice in licenses.NOTICES:
        n = [w for w in re.findall("[a-z0-9]+", notice.lower())]
        for start in range(0, len(words), len(n)):
            block = words[start : start + 2 * len(n)]
            if len(set(n) & set(block)) >= 0.8 * len(set(n)) - 1e-9:
                found.add((label, False, start, len(block)))
    return len(words), found


def test_all_notices_and_phrases_are_found(spark):
    texts = notice_texts()
    docs = spark.createDataFrame([(i % 170, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, matches int")
    got = sorted((r.doc_id, r.n_words, sorted((m.label, m.phrase, m.start, m.words) for m in r.matches)) for r in licenses.scan_licenses(docs).collect())
    want = sorted((i % 170, n, sorted(found)) for i, (n, found) in enumerate(map(scanned, texts)))
    assert got == want and {m[0] for _, _, ms in want for m in ms if not m[1]} == {label for label, _ in licenses.NOTICES}
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_a_search_from_the_mean_finds_the_nearest():
    rng = np.random.default_rng(3)
    for scale in (2, 200, 1 << 26):
        points, fixed = rng.integers(-scale, scale, (500, 8)), rng.integers(-scale, scale, (30, 8))
        fixed[7] = fixed[3]
        all_distances = ((points[:, None] - fixed) ** 2).sum(axis=2)
        cluster, distance = centroids.nearest(points, fixed)
        assert (cluster == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(i % 5, 0.3, 4)]) for i in range(300)]
    odd = [(400, None), (401, [1.0]), (402, [1.0, None, 0.0, 0.0]), (403, [float("nan")] * 4), (404, [float("inf")] * 4), (405, [1e30] * 4)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:3]], "vec_id long, embedding array<double>, cluster string")
    got = centroids.cluster_vectors(vectors, clusters=7, rounds=3, dimensions=4).collect()
    points = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows + rows[:3]]
    fixed = [p for _, p in sorted(points, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:7]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(fixed)) for _, p in points]

    for _ in range(3):
        at = assign()
        for k in range(7):
            own = [p for (_, p), (_, j) in zip(points, at) if j == k]
            fixed[k] = [sum(x) // len(own) for x in zip(*own)] if own else fixed[k]
    at = assign()
    want = [
        (i, k, d, sum(e for e, j in at if j == k), sum(e for e, _ in at), hashlib.sha256(",".join(map(str, fixed[k])).encode()).hexdigest())
        for (i, _), (d, k) in zip(points, at)
    ]
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert centroids.cluster_vectors(vectors.limit(0)).count() == 0
