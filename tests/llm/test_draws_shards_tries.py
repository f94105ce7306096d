"""Target sampling, balanced shards and conversation tries against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from marquee.llm import balanced_shards, target_sampling, turn_tries

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def _runs(text, longest):
    words = WORDS.findall((text or "").translate(ASCII_LOWER))
    return words, [" ".join(words[a:a + k]) for k in range(1, longest + 1) for a in range(len(words) - k + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_runs_of_long_texts_are_whole(longest, monkeypatch):
    monkeypatch.setattr(target_sampling, "SPLIT_CHARS", 50)
    texts = ["", "--- ...", "one", "É Ünï-CODE d'été 日本語 x_y\x00z İ", "x" * 300, "a b " + "y" * 200 + " c d", "Some words, and then MORE. " * 40]
    for text in texts:
        words, runs = _runs(text, longest)
        n, found = target_sampling.feature_buckets(text, 997, longest)
        assert n == len(words)
        assert Counter(found.tolist()) == Counter(zlib.crc32(r.encode()) % 997 for r in runs), text[:40]


def test_draw_matches_plain_version(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(60)]
    # Made up: repeated rows, a null id, null and empty texts, and columns with clashing names.
    texts = [" ".join(rng.choices(vocabulary[k % 3 * 10:], k=rng.randrange(1, 60))) for k in range(200)]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), (500, None), (501, "")]
    target = [" ".join(rng.choices(vocabulary[:25], k=30)) for _ in range(8)] + [None]
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, id string, score int, row int")
    got = target_sampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), buckets=100, percent=30).collect()

    bucket = lambda text: [zlib.crc32(r.encode()) % 100 for r in _runs(text, 1)[1]]
    s, t = (Counter(b for x in side for b in bucket(x)) for side in ([x for _, x in rows], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 100) / ((s[b] + 1) * (t.total() + 100)))) for b in range(100)]
    expected = []
    for i, text in rows:
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in bucket(text))
        expected.append([i, len(bucket(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    drawn = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for k, row in enumerate(drawn[:30 * len(drawn) // 100]):
        row[4] = k + 1
    key = lambda r: str(tuple(r))
    assert sorted(map(key, got)) == sorted(map(key, expected))


def test_draw_from_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert target_sampling.resample(empty, empty).count() == 0


def test_differencing_balances():
    rng = random.Random(1)
    sizes = [rng.randrange(1, 5000) for _ in range(3000)] + [40_000]
    sums = Counter()
    for size, part in zip(sizes, balanced_shards.difference(sizes, 16)):
        sums[part] += size
    assert len(sums) == 16 and max(sums.values()) - min(sums.values()) <= 2
    assert sorted(balanced_shards.difference([4, 5, 6, 7, 8], 2)) in ([0, 0, 0, 1, 1], [0, 0, 1, 1, 1])
    assert balanced_shards.difference([], 4) == [] and balanced_shards.difference([3], 4) == [0]


def test_shards_keep_copies_together(spark, monkeypatch):
    monkeypatch.setattr(balanced_shards, "NUMBERED_PER_TASK", 100)
    rng = random.Random(2)
    texts = ["é" * rng.randrange(400) + str(k) for k in range(1500)] + ["a common text"] * 700 + [None, "", "z" * 50_000]
    docs = spark.createDataFrame([(k % 1000 or None, t, "x", 0) for k, t in enumerate(texts)], "doc_id long, text string, digest string, shard int")
    got = balanced_shards.shard_documents(docs, 8).collect()
    key = lambda i, t: (str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode()))
    assert Counter((str(r.doc_id), r.size, r.text_crc32) for r in got) == Counter(key(k % 1000 or None, t) for k, t in enumerate(texts))
    shards, places, slots = Counter(), defaultdict(set), defaultdict(list)
    for r in got:
        shards[r.shard] += r.size
        places[r.text_crc32].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(where) == 1 for where in places.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(shards) == 8 and max(shards.values()) - min(shards.values()) <= 50
    assert balanced_shards.shard_documents(docs.limit(0)).count() == 0


def _plain_trie(conversations):
    members, children = defaultdict(list), Counter()
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[conversations[c][:d]].append(c)
    for p in members:
        children[p[:-1]] += bool(p)
    leaves, saved = Counter(), Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += children[p] == 0
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1]) if p else 0
    ends = lambda p: ",".join(str(c) for c in members[p] if len(conversations[c]) == len(p))
    return Counter((m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p],
                    hashlib.sha256(ends(p).encode()).hexdigest()) for p, m in members.items())


@pytest.mark.parametrize("container_paths", [1, 7, 1000])
def test_trie_matches_plain_version(spark, container_paths):
    rng = random.Random(5)
    # Made-up turns: a common start, many copies, one long conversation, nulls, and ids far apart.
    talk = {k * 3001: tuple((rng.choice(["user", ""]), rng.choice("abc")) for _ in range(rng.randrange(6))) for k in range(150)}
    talk |= {10 + k: (("user", "hello"), ("assistant", f"answer {k}")) for k in range(60)}
    talk |= {1000 + k: (("user", "hello"), ("assistant", "the same"), ("user", "")) for k in range(80)}
    talk[7] = tuple(("user", str(k // 2)) for k in range(300))
    talk[8] = talk[7][:250] + (("user", "other"),)
    rows = [(c, None if d == 0 else d, r or None, t or None, "x", 1) for c, turns in talk.items() for d, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "of no conversation", "x", 1)], "conv_id long, turn long, role string, text string, path string, n int")
    got = turn_tries.conversation_trie(turns, spark.createDataFrame([(c,) for c in talk], "conv_id long"), container_paths=container_paths)
    assert Counter(map(tuple, got.collect())) == _plain_trie(talk)


def test_trie_of_nothing(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_tries.conversation_trie(nothing).count() == 0
    alone = turn_tries.conversation_trie(nothing, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in alone] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
