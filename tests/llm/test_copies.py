"""Exact and near copies of texts and vectors against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np

from marquee.llm import components, exact_texts, near_texts, near_vectors

SCHEMA = "doc_id long, text string, id string, content string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA)


def _classes(nodes, links):
    """Smallest reachable node of every node."""
    head = {n: n for n in nodes}

    def root(n):
        while head[n] != n:
            n = head[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        head[b] = a
    return {n: root(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(400, 460)] + [(7, 7)]
    got = components.components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component_id for r in got} == _classes(linked, [x for x in links if x[0] != x[1]])
    assert len(got) == len(linked)


def test_components_that_are_stars_are_only_checked(spark):
    links = spark.createDataFrame([(k, k % 5) for k in range(5, 300)], "a long, b long")
    context = spark.sparkContext
    context.setJobGroup("stars", "links that lead to the smallest node already")
    try:
        found = components.components(links, "a", "b")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("stars")) < 8
    assert {r.node: r.component_id for r in found.collect()} == {k: k % 5 for k in range(300)}


def test_exact_copies(spark, small_dir, monkeypatch):
    monkeypatch.setattr(exact_texts, "BUCKET_BYTES", 20_000)  # so that buckets are partitioned again
    stored = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    # Made up: equal up to white space, no-break blanks differ, a hot text, null equals empty.
    odd = [None, "", " ", "a b", "a \t\n b", "a\u00a0b", "A b", "x" * 100_000, "x" * 100_000] + ["hot text"] * 500
    rows = stored + [(10_000_000 - k, t) for k, t in enumerate(odd)]
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    groups = defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    got = exact_texts.exact_duplicates(_docs(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        same = groups[plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
    assert exact_texts.exact_duplicates(_docs(spark, [])).count() == 0


def _shingles(text):
    words = [w for w in (re.sub(r"^[\W_]+|[\W_]+$", "", w) for w in (text or "").lower().split()) if w]
    return Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def _overlap(a, b):
    return (a & b).total() / max(1, (a | b).total())


def test_near_copies_match_all_pairs(spark):
    """Made-up texts: clusters of edited copies, one of them large, and unrelated ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = []
    for size, length in [(150, 120), (12, 300), (5, 40), (3, 8), *[(1, 60)] * 60]:
        base = [word() for _ in range(length)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(length)] = word()
            rows.append(" ".join(copy))
    rows += [rows[0].upper(), rows[0].replace(" ", ",\n"), None, "", "...", "one two", "One, two!", "the same " * 50, "the same " * 49]
    rng.shuffle(rows)
    bags = dict(enumerate(map(_shingles, rows)))
    links = [(a, b) for a in bags for b in range(a) if bags[a] and bags[b] and _overlap(bags[a], bags[b]) >= 0.8]
    want = _classes(bags, links)
    got = near_texts.near_duplicates(_docs(spark, enumerate(rows))).collect()
    assert {r.doc_id: r.group_id for r in got} == want and len(got) == len(rows)
    assert all(r.kept == (r.doc_id == r.group_id) for r in got)


def test_near_copies_in_a_chain(spark):
    """Made-up texts, each with four other words than the one before: only neighbours are alike."""
    words = [f"word{k}" for k in range(400)]
    rows = [" ".join(words[4 * k:4 * k + 100]) for k in range(40)]
    got = near_texts.near_duplicates(_docs(spark, enumerate(rows))).collect()
    assert {r.doc_id: r.group_id for r in got} == {k: 0 for k in range(40)}


def test_signatures_estimate_weighted_similarity():
    a = {k: 1 + k % 7 for k in range(400)}
    b = {k: 1 + (k * 3) % 7 for k in range(100, 450)}
    true = sum(min(a.get(k, 0), b.get(k, 0)) for k in range(450)) / sum(max(a.get(k, 0), b.get(k, 0)) for k in range(450))
    same = []
    for salt in range(60):
        keys = near_texts._mix(np.array([*a, *b], np.uint64) + np.uint64(salt * 1000))
        x, y = near_texts.signatures(keys, np.array([*a.values(), *b.values()]), np.repeat([0, 1], [len(a), len(b)]), 2)
        same.append((x == y).mean())
    assert abs(np.mean(same) - true) < 0.02


def test_odd_ids(spark):
    """Null ids, and one id with different texts, of which one has a near copy."""
    long = " ".join(f"word{k}" for k in range(60))
    rows = [(5, long), (5, "another text altogether, with words of its own"), (3, long + " more"), (None, long), (None, "alone here"),
            (None, "twice"), (None, "twice"), (5, long)]
    got = near_texts.near_duplicates(_docs(spark, rows)).collect()
    found = sorted((str(r.doc_id), str(r.group_id), r.kept, r.text_sha256) for r in got)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = [("5", "3", False), ("5", "5", True), ("3", "3", True), ("None", "3", False), *[("None", "None", True)] * 3, ("5", "3", False)]
    assert found == sorted((*w, sha(t)) for w, (_, t) in zip(want, rows))

    exact = exact_texts.exact_duplicates(_docs(spark, rows)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in exact) == sorted([
        ("5", "5", 3, True), ("5", "5", 3, True), ("None", "5", 3, False), ("5", "5", 1, True), ("3", "3", 1, True),
        ("None", "None", 1, True), ("None", "None", 2, True), ("None", "None", 2, True)])


def test_no_texts(spark):
    assert near_texts.near_duplicates(_docs(spark, [])).count() == 0
    assert near_texts.near_duplicates(_docs(spark, [(1, None), (2, "")])).where("kept").count() == 2


def _vector_rows():
    rng = np.random.default_rng(4)
    rows = []
    for cluster in range(25):
        base = rng.normal(size=16)
        for _ in range(int(rng.integers(1, 30))):
            rows.append((base + rng.normal(size=16) * 0.05, int(rng.integers(0, 2))))
    rows += [(rows[0][0], rows[0][1])] * 40 + [(rows[0][0] * 1e200, rows[0][1]), (rows[0][0] * -1, rows[0][1])]
    out = [(v.tolist(), label) for v, label in rows]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    return out + [(v, 0) for v in odd] + [(out[0][0], None), ([1.0, 2.0], 0), ([2.0, 4.0], 0)]


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 60)
    monkeypatch.setattr(near_vectors, "PER_LIST", 50)
    rows = [(i, v, label, "clash") for i, (v, label) in enumerate(_vector_rows())]
    good = {}
    for i, v, label, _ in rows:
        if v and None not in v and label is not None and np.isfinite(v).all() and np.any(v):
            x = np.array(v) / np.abs(v).max()
            good[i] = (x / np.linalg.norm(x), label)
    links = [(a, b) for a in good for b in good if a < b and good[a][1] == good[b][1]
             and len(good[a][0]) == len(good[b][0]) and good[a][0] @ good[b][0] >= 0.98]
    want, degree = _classes([r[0] for r in rows], links), Counter(n for x in links for n in x)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id string")
    got = near_vectors.near_vectors(df).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_links, r.component_id, r.kept) == (degree[r.vec_id], want[r.vec_id], want[r.vec_id] == r.vec_id), r
    assert near_vectors.near_vectors(df.limit(0)).count() == 0
