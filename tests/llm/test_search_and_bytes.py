"""Byte-level tokens, lexical search and hard negatives against other ways to the same result, on small built rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from churnwise.llm import byte_bpe, hard_negatives, lexical_search
from churnwise.llm.tables import sha256

# Made up for the test: texts of several scripts, unusual white space, control strings and long runs.
ODD_TEXTS = ["", " ", "a", "it's  they'LL 'twas", "<|endoftext|> </s>", "x" * 5000, "ab " * 40_000, "=" * 3000 + "\n" * 2100,
             "naïve café Straße", "日本語のテキスト と 한국어", "👩‍👩‍👧 é​\x85　\x1c.", "½ Ⅷ ①② 1234567", "₝\U00010942 \U000323b5", None]


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(rank_file):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.codec(rank_file).ranks, special_tokens={})


def test_byte_tokens_equal_the_library(spark, rank_file, reference):
    texts = ODD_TEXTS + ODD_TEXTS[:4]
    docs = spark.createDataFrame([(i, t, "kept", -1) for i, t in enumerate(texts)], "n int, text string, IDs2 string, ids int")
    got = byte_bpe.decode(byte_bpe.encode(docs, rank_file), rank_file).orderBy("n").collect()
    assert [r["ids"] for r in got] == [reference.encode_ordinary(t or "") for t in texts]
    assert [bytes(r["decoded"]).decode() for r in got] == [t or "" for t in texts]
    assert {r["IDs2"] for r in got} == {"kept"}


def test_byte_tokens_of_random_texts(rank_file, reference):
    rng = random.Random(3)
    signs = [*"aabcdethings'  \n\t0123.,=-ñéßłЖ中語한ا", "\x85", "\xa0", "́", "\U0001f600"]
    texts = ["".join(rng.choices(signs, k=rng.choice([1, 3, 9, 40, 300]))) for _ in range(3000)]
    ids, bounds = byte_bpe.codec(rank_file).ids(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == reference.encode_ordinary_batch(texts)


def test_long_words_merge_alike_in_heap_and_matrix(rank_file):
    own, rng = byte_bpe.codec(rank_file), random.Random(5)
    for alphabet in (b"ab", b"etaoin", bytes(range(256))):
        word = bytes(rng.choices(alphabet, k=700))
        assert own.merged_long(word).tolist() == own.merged_rows([word])[0].tolist()


def test_token_digests(spark, rank_file, reference):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r["tokens"] for r in byte_bpe.token_digests(docs, rank_file).collect()}
    ids = ",".join(map(str, reference.encode_ordinary("one two")))
    assert tuple(rows[1]) == (len(ids.split(",")), sha256(ids.encode()), sha256(b"one two"))
    assert tuple(rows[2]) == (0, sha256(b""), sha256(b""))
    assert byte_bpe.token_digests(docs.limit(0), rank_file).count() == 0


def ranked_by_brute_force(docs, queries, k):
    terms = [(i, Counter(re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))) for i, t in docs]
    total, holding = sum(c.total() for _, c in terms), Counter(t for _, c in terms for t in c)
    n_docs = sum(1 for _, c in terms if c)
    asked: dict = {}
    for i, t in queries:
        asked.setdefault(i, set()).update(re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    out = []
    for i, words in asked.items():
        scores = []
        for doc, c in terms:
            norm = 100 - 50 + 50 * c.total() * n_docs // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * norm))
                        for w in words if c[w])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(i, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("chunk", [50, 4000, 1 << 22])
def test_lexical_search_equals_brute_force(spark, chunk, monkeypatch):
    monkeypatch.setattr(lexical_search, "CHUNK", chunk)
    rng = random.Random(chunk)
    words = [f"w{n}" for n in range(60)] + ["Ñandú", "THE", "x9"]
    weights = [1 / (n + 1) for n in range(len(words))]
    docs = [(n, " ".join(rng.choices(words, weights, k=rng.choice([0, 1, 5, 30])))) for n in range(400)]
    docs += [(7, docs[7][1]), (400, None), (401, " .,; "), (None, "w50 w51"), (402, "the " * 20_000), *[(500 + n, "w3, W40!") for n in range(90)]]
    queries = [(n, " ".join(rng.choices(words, k=6))) for n in range(12)] + [(3, "w40"), (None, "w1 w2"), (90, None), (91, "unseen"), (92, "W3 w40 w40")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("own")).repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string").withColumn("query", F.lit(1))
    got = lexical_search.best_matches(table, asked, k=8)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == Counter(ranked_by_brute_force(docs, queries, 8))
    dealt = lexical_search.best_matches(table, asked, k=8, block_bytes=100)
    assert Counter(map(tuple, dealt.collect())) == Counter(map(tuple, got.collect()))


def test_lexical_search_of_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert lexical_search.best_matches(docs, none).count() == 0
    assert lexical_search.best_matches(docs.limit(0), none.union(docs)).count() == 0


def negatives_by_brute_force(rows, k_positive, k_negative, band):
    whole = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows}
    out = []
    for a, (label, vector) in whole.items():
        if a % 10:
            continue
        scored = sorted((-int(v @ vector), i, other) for i, (other, v) in whole.items() if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:k_positive]:
            fits = [(i, -s) for s, i, other in scored if other != label and band[0] * -score <= 100 * -s <= band[1] * -score]
            out += [(a, p, rank, i, -score, s) for rank, (i, s) in enumerate(fits[:k_negative], 1)]
    return out


@pytest.mark.parametrize("spread", [0.05, 0.5, 4.0])
def test_hard_negatives_equal_brute_force(spark, spread, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 4)
    rng = np.random.default_rng(int(100 * spread))
    centres = rng.normal(size=(6, 5))
    vectors = (centres[rng.integers(0, 6, 500)] + spread * rng.normal(size=(500, 5))) * rng.choice([0.1, 1, 3], (500, 1))
    vectors[100:160] = vectors[100]  # copies tie in every score
    vectors[200] = 0
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("BLOCK", F.lit("own")).repartition(4)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, got.collect())) == sorted(negatives_by_brute_force(rows, 3, 4, (30, 90)))


def test_hard_negatives_of_odd_rows(spark):
    good = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.5, 1.0]), (3, 2, [0.8])]
    odd = [(4, None, [1.0, 1.0]), (5, 2, None), (6, 2, [0.5, None]), (7, 2, [float("nan"), 0.5]), (8, 2, [float("inf"), 0.5]),
           (None, 2, [0.7, 0.7]), (2, 3, [0.6, 0.0]), good[3]]
    table = spark.createDataFrame(good + odd, "vec_id long, label int, embedding array<double>")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["positive_id"], r["negative_id"], r["negative_score"]) for r in got] == [(1, 3, 256 * 204), (1, 2, 256 * 128)]
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
