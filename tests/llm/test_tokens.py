"""Token ids, packing and token counts against the tokenizer libraries themselves."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from marquee.llm import byte_pairs, packing, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, token_ids string, length string"

# Made up for the tests: white space of all kinds, special strings, long runs, mixed scripts.
TEXTS = [
    None, "", " ", "a", " a", "a ", "a  b", "a \n b", "\n\nx\n", "x\u00a0y \u3000z", "x \x1c y\x1f", "it's they'll 12345 67",
    "<|endoftext|>", "a <|endoftext|> b", "a  <|endoftext|>  b<|startoftext|>", "Ünïcode ΑΣ ΑΣ İ ﬁ 漢字 かな 🎉🎉", "é e\u0301 \u0301",
    "z" * 5000, "ab" * 3000 + " " + "!?" * 2000, " ".join(["word"] * 3000), "tab\tbed \t x", "the the the",
]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return TEXTS + [r[0] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, texts):
    path = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.encode_texts(_docs(spark, texts), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.token_ids == library.encode_ordinary(text), text[:80]
        assert bytes(r.decoded).decode() == text


def test_perfect_hash_finds_exactly_its_keys():
    keys = [str(k).encode() for k in range(5000)]
    table = byte_pairs.PerfectHash(keys)
    assert [table.find(k) for k in keys] == list(range(5000))
    assert sorted(table.slots) == list(range(5000))
    assert all(table.find(k + b"x") == -1 for k in keys)


def _library_ids(texts, name):
    library = Tokenizer.from_file(f"{FOLDER}/{name}")
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packing_places_every_token_once(spark, texts):
    rows = packing.pack_documents(_docs(spark, texts), f"{FOLDER}/byte_bpe_50k.tiktoken", capacity=256).collect()
    ids = [x + [2] for x in _library_ids(texts, "byte_bpe_50k.json")]
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert len(part) == r.length and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for doc, parts in pieces.items():
        parts.sort()
        assert [p[0] for p in parts] == list(range(len(parts)))
        assert sum(p[2] for p in parts) == len(ids[doc]) and all(p[2] == 256 for p in parts[1:])
    assert len(pieces) == len(texts)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.02 * sum(map(len, ids)) / 256 + 1


def test_long_blanks_are_packed_like_the_library():
    # Made up: runs of white space at the start, between words, before a special string and at the end.
    blanks = ["a" + " " * 1_200_000 + "b", "\n" * 9000 + "x \t" + " " * 6000, " " * 7000 + "<|endoftext|>" + "\u3000" * 5001 + "é"]
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    encodings = packing._encodings(Path(f"{FOLDER}/byte_bpe_50k.tiktoken").read_bytes())
    for text in blanks:
        assert packing.token_ids(*encodings, text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("counts,best", [
    ({}, 0), ({10: 5}, 5), ({5: 5}, 3), ({6: 2, 4: 2}, 2), ({4: 3, 3: 3, 2: 3}, 3), ({1: 1000}, 100), ({7: 1, 6: 1, 4: 1, 3: 1}, 2),
    ({5: 1, 4: 1}, 1), ({5: 3, 4: 1}, 2)])
def test_plan_reaches_the_fewest_sequences(counts, best):
    planned = packing.plan(counts, 10)
    placed = defaultdict(int)
    for n, lengths in planned:
        assert sum(lengths) <= 10 and sum(3 * x > 10 for x in lengths) <= 2
        for x in lengths:
            placed[x] += n
    assert placed == counts and sum(n for n, _ in planned) == best


def test_counts_are_those_of_the_library_and_known_contents_are_not_encoded_again(spark, texts, tmp_path):
    path, cache = f"{FOLDER}/word_bpe_49k.json", str(tmp_path / "cache")
    want = {i: (len((t or "").encode()), len(x)) for i, (t, x) in enumerate(zip(texts, _library_ids(texts, "word_bpe_49k.json")))}
    half = len(texts) // 2
    token_counts.count_tokens(_docs(spark, texts[:half]), path, cache).collect()
    before = spark.read.parquet(cache).count()
    for _ in range(2):
        rows = token_counts.count_tokens(_docs(spark, texts), path, cache).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == want and len(rows) == len(texts)
    stored = spark.read.parquet(cache)
    assert before < stored.count() == stored.distinct().count()


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = _docs(spark, [])
    assert byte_pairs.encode_texts(none, f"{FOLDER}/byte_bpe_multi_50k.tiktoken").count() == 0
    assert packing.pack_documents(none, f"{FOLDER}/byte_bpe_50k.tiktoken").count() == 0
    assert token_counts.count_tokens(none, f"{FOLDER}/word_bpe_49k.json", str(tmp_path / "c")).count() == 0


def test_round_trip_job_reports_digests(spark, small_dir):
    for r in byte_pairs.token_round_trips(spark, small_dir).join(
            spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id").collect():
        assert r.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
