"""The text operators against brute force, exact round trips and held-out accuracy, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

from churnwise.llm import chat, extraction, near_copies, ppm, sharding
from churnwise.llm.components import components
from churnwise.llm.decontamination import find_benchmark_items, hit_passages, without_passages
from churnwise.llm.html_blocks import leaf_blocks
from churnwise.llm.language import language_samples, with_language
from churnwise.llm.lm_scoring import scored_documents
from churnwise.llm.near_copies import OverlapSearch, near_copy_groups
from churnwise.llm.quality import judged, measured, word_counts
from churnwise.llm.sentencepiece_codec import TEXTS_AT_ONCE, codec, decode, encode, ids_in_parts
from churnwise.llm.url_rules import judged_urls

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
WORDS = "amber birch cedar dune ember fjord grove heath islet jetty knoll ledge marsh north ocean pines quarry ridge shore tidal".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "y"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    base = [prose(rng, n) for n in (3, 5, 9, 40, 120, 400)]
    near = [" ".join(w if rng.random() > p else "changed" for w in base[5].split()) for p in (0.002, 0.01, 0.03, 0.08, 0.3) * 4]
    return [None, "", "  \n ", *base, *base[:5], *near, base[4] + " more", "\x00 é漢 \U0001f600", "same " * 300,
            "seven words that no other text has", "seven words that no other text has got"]


@pytest.fixture
def docs(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8]], "doc_id long, text string, n string").repartition(3)


def test_near_copies_equal_brute_force(spark, docs, texts):
    def shingles(t):
        w = (t or "").encode().lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_copy_groups(docs).collect()
    assert len(got) == len(texts) + 1
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_groups_of_many_blocks_equal_brute_force(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 500)
    test_near_copies_equal_brute_force(spark, docs, texts)


def test_a_large_group_is_searched_in_seconds():
    rng = np.random.default_rng(5)
    common = rng.integers(0, 1 << 60, 400)
    # Half of the sets link to each other; the others share about 70 % of their shingles with every set but link to none.
    sets = [np.unique(np.r_[common[rng.random(400) < share], rng.integers(0, 1 << 60, own)]) for share, own in [(0.99, 2), (0.82, 72)] * 400]
    start = time.process_time()
    search = OverlapSearch(sets)
    for query in range(1, len(sets)):
        search.search(query)
    assert time.process_time() - start < 6
    assert not search.group[::2].any() and len(set(search.group[1::2])) == 400


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 31), 0), **dict.fromkeys(range(101, 140), 100)}


def test_encoding_equals_the_library_and_decodes(spark, docs):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = decode(encode(docs, MODEL), MODEL).collect()
    for row in rows:
        want = model.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert row["ids"] == want and row["decoded"] == model.decode(want)


def test_ids_leave_the_encoder_in_small_parts(spark):
    texts = [None if n % 50 == 0 else f"knoll {n}" for n in range(2 * TEXTS_AT_ONCE + 1)]
    parts = list(ids_in_parts(codec(MODEL), pd.Series(texts, dtype=object)))
    assert [len(p) for p in parts] == [TEXTS_AT_ONCE, TEXTS_AT_ONCE, 1]
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    want = [model.encode(t or "", add_bos=True, add_eos=True) for t in texts]
    assert [ids.tolist() for p in parts for ids in p] == want
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").coalesce(1)
    assert [r["ids"] for r in encode(docs, MODEL).orderBy("n").collect()] == want


def test_language_on_held_out_text(spark):
    rng = random.Random(2)
    stems = {"aa": "lomi keta runa sivo pelu".split(), "bb": "schtor gruund kreft blaum zwick".split()}  # made-up languages

    def text(lang: str) -> str:
        return " ".join(rng.choice(stems[lang]) + rng.choice(stems[lang]) for _ in range(40))

    known = spark.createDataFrame([(text(lang), lang) for lang in stems for _ in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    samples = language_samples(known)
    fresh = [(text(lang), lang) for lang in stems for _ in range(20)] + [(None, "und"), ("12 !?", "und")]
    got = with_language(spark.createDataFrame(fresh, "text string, score string"), samples).collect()
    assert [r["lang_pred"] for r in got] == [lang for _, lang in fresh]
    assert {r["lang_pred"] for r in with_language(known, {}).collect()} == {"und"}


def test_a_language_of_many_copies_gets_a_whole_dictionary(spark):
    rng = random.Random(6)
    texts = [prose(rng, 6000) for _ in range(3)]
    copies = spark.range(6000).select(F.element_at(F.lit([t[:200] for t in texts]), (F.col("id") % 3 + 1).cast("int")).alias("text"), F.lit("aa").alias("lang"))
    long = spark.createDataFrame([(t, "bb") for t in texts], "text string, lang string")
    samples = language_samples(copies.unionByName(long))
    assert all(t[:200].strip().encode() in samples["aa"] for t in texts)
    assert len(samples["bb"]) > 90_000


def test_word_counts_equal_brute_force(texts):
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = defaultdict(list)
        for i in range(len(words) - 4):
            runs[tuple(words[i : i + 5])].append(i)
        repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(5)}
        n, chars, _, _, repeats = word_counts(text)
        assert (n, chars, repeats) == (len(words), sum(map(len, words)), len(repeated))
    assert word_counts("a#\nb\n\na#\n") == (3, 5, 2, 1, 0)


def test_quality_rejects_noise_and_keeps_prose(spark):
    rng = random.Random(1)
    good = [(i, prose(rng, 150), "en") for i in range(60)]
    bad = [(100, "".join(chr(rng.randint(0x1400, 0x1600)) + " " for _ in range(200)), "en"), (101, None, None), (102, "word " * 90, "en")]
    got = {r["doc_id"]: r["kept"] for r in judged(measured(spark.createDataFrame(good + bad, "doc_id long, text string, lang string"), MODEL)).collect()}
    assert not any(got[i] for i in (100, 101, 102)) and sum(got.values()) >= 58


def test_copies_of_a_text_do_not_narrow_the_bands(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(few) for _ in range(n)) for n in (40, 150) * 20 for few in [rng.sample(WORDS, 9)]]
    schema = "doc_id long, text string, lang string"
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    copies = [(100 + i, texts[0], "en") for i in range(300)]
    alone, copied = ({r["doc_id"]: r["kept"] for r in judged(measured(spark.createDataFrame(docs, schema), MODEL)).collect()}
                     for docs in (rows, rows + copies))
    assert sum(alone.values()) >= 38
    assert {i: copied[i] for i in alone} == alone


def test_benchmark_passages_are_found_and_cut(spark):
    item = "Who built the Old stone bridge, over the river in spring?"
    docs = spark.createDataFrame([(1, f"Before. {item.upper()} After"), (2, "nothing here"), (3, None), (4, "(Two words)")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "two WORDS"), (3, "two words"), (None, "nothing")], "item_id long, text string")
    found = find_benchmark_items(docs, bench)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert {i: (r["benchmark_hits"]["n_words"], len(r["benchmark_hits"]["hit_words"]), r["benchmark_hits"]["items"]) for i, r in rows.items()} == {
        1: (13, 11, ["1"]), 2: (2, 1, []), 3: (0, 0, []), 4: (2, 2, ["3"])}
    assert hit_passages(rows[1]["text"], rows[1]["benchmark_hits"]["hit_words"]) == [(8, 8 + len(item) - 1)]
    assert {r["doc_id"]: r["text"] for r in without_passages(found).collect()}[1] == "Before. ? After"
    several = find_benchmark_items(docs, bench, block_bytes=20)
    assert {r["doc_id"]: r["benchmark_hits"] for r in several.collect()} == {i: r["benchmark_hits"] for i, r in rows.items()}


def test_chat_examples_read_back(spark):
    # Made up for the test: turns that imitate the marks of chat templates.
    turns = [(1, 0, "user", "<|end|> </s>[INST] <\\s> [\\INST]"), (1, 1, "assistant", "<|user|>\n\\<s>"), (1, 2, "user", None), (1, 3, "assistant", "ok"), (2, 0, "user", "hi")]
    formatted = chat.formatted_turns(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    rows = sorted(formatted.collect(), key=lambda r: (r["conversation"], r["turn"]))
    assert [chat.read_turn(r["formatted"]) for r in rows] == [(role, text or "") for _, _, role, text in turns]
    examples = sorted(chat.example_texts(formatted).collect(), key=lambda r: r["turn"])
    assert [r["text"] for r in examples] == ["".join(r["formatted"] for r in rows[:n]) for n in (2, 4)]
    assert examples[1]["text"][examples[1]["loss_start"] : examples[1]["loss_end"]] == "ok"


def test_summaries_build_every_example(monkeypatch):
    formatted = [(c, f"<|{role}|>\n{text}<|end|>", role, text) for c, role, text in
                 [(1, "user", "hi 😀"), (1, "assistant", "long é reply"), (1, "user", ""), (1, "assistant", "ok"), (2, "assistant", "x")]]
    rows, want = [], []
    for i, (c, turn, role, text) in enumerate(formatted):
        before = "".join(t for d, t, *_ in formatted[:i] if d == c)
        at = len(before) + turn.index("\n") + 1
        rows.append((c, turn, len(before), *((at, at + len(text)) if role == "assistant" else (None, None))))
        want += [before + turn] * (role == "assistant")
    built, pieces = [], chat.example_pieces
    monkeypatch.setattr(chat, "PIECE", 7)
    monkeypatch.setattr(chat, "example_pieces", lambda *a: built.append([*pieces(*a)]) or built[-1])
    found = pd.concat(chat._summaries(iter([pd.DataFrame(rows[:2]), pd.DataFrame(rows[2:])])))
    assert ["".join(b) for b in built] == want
    assert [*found["formatted_chars"]] == [len(want[0]) + len(want[1]), len(want[2])]
    assert [*found["loss_sha256"]] == [hashlib.sha256(t.encode()).hexdigest() for t in ("long é replyok", "x")]


def test_shards_are_exact_and_gapless(spark):
    rows = spark.range(1000).select((F.col("id") % 700).alias("id"), F.lit("x").alias("slot")).repartition(9)
    got = sharding.shuffled_into_shards(rows, 7, block_rows=50).collect()
    assert Counter(r["id"] for r in got) == Counter(i % 700 for i in range(1000))
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert sorted(map(len, slots.values())) == [142] + [143] * 6
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffled_into_shards(rows.limit(0), 7).count() == 0


def test_documents_are_put_into_shards_with_their_text(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "a é"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    dealt, shuffle = [], sharding.shuffled_into_shards
    monkeypatch.setattr(sharding, "shuffled_into_shards", lambda rows, n: dealt.append(rows.columns) or shuffle(rows, n))
    got = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in sharding.document_shards(spark, str(tmp_path), 2).collect()}
    assert got == {1: (12, zlib.crc32("a é".encode())), 2: (8, 0)}
    assert dealt == [["doc_id", "text"]]


def test_drawn_counts_follow_the_hypergeometric_law(spark):
    drawn = spark.range(20_000).select(sharding.hypergeometric(*[F.lit(n).cast("long") for n in (30, 70, 20)], F.xxhash64("id")).alias("k"))
    mean, var = drawn.agg(F.avg("k"), F.variance("k")).first()
    assert abs(mean - 6) < 0.06 and abs(var - 20 * 0.3 * 0.7 * 80 / 99) < 0.15


def test_url_rules_equal_brute_force(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/", "allow"), ("a.com", "/x/y", "allow"), ("aa.com", "/", "block")]
    urls = [None, "", "a.com/x", *(f"http://{h}{p}" for h in ("A.com", "b.a.com", "c.b.a.com", "aa.com", "com", "x.org") for p in ("", "/", "/x?q", "/x/y#f", "/z"))]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    for block in (500_000, 2):
        for r in judged_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), block_rules=block).collect():
            fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if f".{r['host']}".endswith(f".{h}") and r["path"].startswith(p)]
            assert (r["rule"], r["verdict"]) == (max(fits)[2:] if fits else (None, "allow"))


def test_byte_model_is_a_distribution_and_scores_add_up(spark, docs, texts):
    train = [(t or "").encode() for t in texts]
    keys = ppm.grams(train)
    pairs = ppm.summed(keys & ((1 << 2 * ppm.BITS) - 1), np.ones(len(keys), np.int64))
    trie = ppm.levels(keys, np.ones(len(keys), np.int64), pairs)
    for context in (keys[9], keys[999], np.int64(77)):
        every = (context << ppm.BITS) & ((1 << ppm.BITS * (ppm.ORDER + 1)) - 1) | np.arange(1, ppm.ALPHABET + 1)
        assert abs((10 ** ppm.log10_probabilities(trie, every)).sum() - 1) < 1e-9
    once = docs.dropDuplicates().withColumn("learn", F.lit(True))
    for r in scored_documents(once, "learn").collect():
        want = ppm.log10_probabilities(trie, ppm.grams([(texts[r["id"]] or "").encode()]))
        assert r["n_known"] == r["n_tokens"] == len((texts[r["id"]] or "").encode().split()) + 1
        assert r["score"] == pytest.approx(want.sum(), rel=1e-9)


def test_main_text_on_held_out_layouts():
    rng = random.Random(3)

    def page() -> tuple[str, list[str]]:
        return extraction.laid_out([prose(rng, 30) + "." for _ in range(6)], [prose(rng, rng.choice([3, 12])) for _ in range(12)], rng)

    marked = [f"<nav><a>{prose(rng, 2)}</a></nav><article>" + "".join(f"<p>{prose(rng, 30)}." for _ in range(5)) + f"</article><footer>{prose(rng, 5)}" for _ in range(60)]
    tagger = extraction.BlockTagger().train(extraction.labelled_pages(marked))
    right = total = 0
    for _ in range(40):
        html, main = page()
        found = extraction.main_text(html, tagger).split("\n\n")
        right += len({*found} & {*main})
        total += len({*found} | {*main})
    assert right / total > 0.85
    assert extraction.main_text(None, tagger) == extraction.main_text("", tagger) == ""
    assert [b.text for b in leaf_blocks("<p>a &amp;\n b<br>c<p>d<script>x<p></script><div title='>'>e")] == ["a & b c", "d", "e"]


# Made up for the test: pages with odd and broken markup.
@pytest.mark.parametrize("page, want", [
    ("<p>a<svg-icon name=x></svg-icon><p>b", ["a", "b"]),
    ("<button-group><p>a</button-group><title-block>b</title-block>", ["a", "b"]),
    ("<p>a<svg width='1' /><p>b<svg/> c<svg><text>x</text></svg><p>d", ["a", "b c", "d"]),
    ("<p title=it's>a<p>it's b", ["a", "it's b"]),
    ("<p it's>a<p>it's b", ["a", "it's b"]),
    ("<a href=/?q=\"x>a</a><p title = 'x > y'>b<button title='>'>x</button><p>c\"", ["a", "b", "c\""]),
])
def test_no_tag_hides_the_rest_of_a_page(page, want):
    assert [b.text for b in leaf_blocks(page)] == want


def test_cut_tags_are_read_in_short_time():
    page = "<p>a<div " + "class=\"x\" " * 5000
    assert [b.text for b in leaf_blocks(page)] == [page[3:].strip()]
