"""Operators for training data against brute force, round trips and libraries.

All texts and turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (
    byte_bpe, chat_format, decontamination, hash_forest, language_id, repeated_text,
    samples, similarity_join, token_counts, toxicity, url_filter)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = "the of rain tin sand light blue over under river stone walks slowly and then again".split()
ODD_TEXTS = [None, "", " ", "a", "É İ Σς 'S 'll ''s <|endoftext|> 12 345", "\x00\t日本 😂😂", "x" * 3000, "a", "it's we've,'re"]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def docs_of(spark, texts, **extra):
    rows = [(i if i != 2 else None, t, -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, N_TOKENS int").repartition(3)


def test_chat_round_trip_and_masks(spark):
    marks = r"\### assistant: </turn> \b ok"
    turns = [(1, 0, "user", marks), (1, 1, "assistant", marks), (1, 2, "user", None), (1, 3, "assistant", "fine"),
             (2, 0, None, "hello"), (None, 5, "assistant", ""), (1, 3, "assistant", "fine")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(table)
    read = {r["conv_id"]: [tuple(t) for t in r["turns"]]
            for r in formatted.select("conv_id", chat_format.parse_turns(F.col("formatted")).alias("turns")).collect()}
    assert read == {1: [("user", marks), ("assistant", marks), ("user", ""), ("assistant", "fine"), ("assistant", "fine")],
                    2: [("", "hello")], None: [("assistant", "")]}
    examples = chat_format.reply_examples(formatted).where("conv_id = 1").orderBy("example").collect()
    assert [e["text"][e["loss_start"]:e["loss_end"]] for e in examples][1:] == ["fine", "fine"]
    assert all(examples[2]["text"].startswith(e["text"]) for e in examples)
    assert chat_format.conversation_digests(table.where("false")).count() == 0


def test_token_counts_match_the_tokenizer(spark):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = ODD_TEXTS + [prose(i, 50) for i in range(5)]
    want = [len(e) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    got = token_counts.count_tokens(docs_of(spark, texts), path).collect()
    assert sorted((r["text"] or "", r["n_tokens"]) for r in got) == sorted((t or "", n) for t, n in zip(texts, want))


def test_byte_bpe_matches_ranks_and_restores_texts(spark):
    import tiktoken
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(path))}
    own = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.decode_texts(byte_bpe.encode_texts(docs_of(spark, ODD_TEXTS), path), path).collect()
    assert len(coded) == len(ODD_TEXTS)
    for row in coded:
        assert row["token_ids"] == own.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")


def test_byte_bpe_encodes_texts_with_more_parts_than_it_remembers(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 3)
    letters = [bytes([b]) for b in range(256)]
    coder = byte_bpe.ByteBPE(letters, byte_bpe.sentencepiece_model(letters), byte_bpe.PATTERN)
    for text in ["one two six ten", "one two red tin sand rain", "one"]:
        assert coder.decode(coder.encode([text])[0]) == text.encode()


def test_repeated_strings_against_brute_force(spark):
    shared = prose(1, 60)
    texts = ["", None, shared, "x" + shared + "y", prose(2, 80) + shared[:150] + prose(3, 40), "ab" * 150,
             prose(4, 90), prose(4, 90), "é" * 120, shared[50:] + prose(5, 30)]
    length = 40
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for t in data:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    want = []
    for t in data:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        want.append((len(t), int(gone.sum()), hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest()))
    got = repeated_text.remove_repeats(docs_of(spark, texts), length=length).collect()
    assert sorted((r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in got) == sorted(want)


def test_similar_documents_against_all_pairs(spark):
    base = prose(7, 300).split()
    texts = [None, "", "one two", "One TWO"]
    for i in range(12):
        words = list(base)
        for at in np.random.default_rng(i).choice(300, i, replace=False):
            words[at] = f"edit{i}"
        texts.append(" ".join(words))
    texts += [prose(i, 40) for i in range(20, 26)]
    sets = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_join.similar_documents(table, size=3, percent=90).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in range(len(texts))}
    kept = similarity_join.keep_one_of_each_class(table, size=3, percent=90)
    assert {r["doc_id"] for r in kept.collect()} == set(label)


def test_long_lists_are_cut_before_they_are_shuffled(spark):
    members = spark.range(0, 3000, numPartitions=4).select(
        F.when(F.col("id") < 2990, 1).otherwise(2).alias("token"), F.col("id").alias("set_id"),
        F.when(F.col("id") < 2990, 9000).otherwise(90).alias("work"))
    pivots = similarity_join.choose_pivots(members, 8, 5000)
    assert {r["token"]: r["count"] for r in pivots.groupBy("token").count().collect()} == {1: 8, 2: 10}
    plan = pivots._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan[plan.index("Exchange"):] and "WindowGroupLimit" in plan[plan.index("Exchange"):]


def test_benchmark_words_are_found_in_blocks_too(spark):
    item, short = prose(11, 20), "quick brown fox"
    texts = [prose(12, 30) + " ZZ, " + item.upper() + "! " + prose(13, 30), "a Quick-brown fox", None, "", prose(14, 60)]
    benchmark = spark.createDataFrame([("a", item), ("b", short), (None, short), ("c", None), ("d", "...")], "item_id string, text string")
    docs = docs_of(spark, texts)
    one = decontamination.mark_benchmark_words(docs, benchmark)
    many = decontamination.mark_benchmark_words(docs, benchmark, block_bytes=40)
    rows = lambda df: sorted((r["text"] or "", r["n_words"], r["hit_words"], r["hit_items"]) for r in df.collect())
    assert rows(one) == rows(many)
    by_text = {t: (n, len(h), i) for t, n, h, i in rows(one)}
    assert by_text[texts[0]] == (81, 20, ["a"]) and by_text[texts[1]] == (4, 3, ["b"]) and by_text[texts[4]][1] == 0
    cleaned = {r["doc_id"]: r["text"] for r in decontamination.remove_hit_spans(one).collect()}
    assert cleaned[1] == "a " and cleaned[4] == texts[4] and cleaned[None] is None


def test_nearest_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 16))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16), (5, vectors[5].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = hash_forest.nearest_neighbours(table.where("vec_id % 20 = 0"), table, k=5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 20):
        score = unit @ unit[q]
        score[q] = -2
        hits += len({r["vec_id"] for r in got if r["query_id"] == q} & set(np.argsort(-score)[:5].tolist()))
    assert len(got) == 100 and hits >= 90


def test_an_id_with_many_vectors_takes_one_place_among_the_neighbours(spark):
    angles = [(0, 0.0)] + [(1, 0.01 + i / 1000) for i in range(20)] + [(i, i / 10) for i in range(2, 9)]
    table = spark.createDataFrame([(i, [math.cos(a), math.sin(a)]) for i, a in angles], "vec_id long, embedding array<double>")
    got = hash_forest.nearest_neighbours(table.where("vec_id = 0"), table, k=5).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [1, 2, 3, 4, 5]
    assert got[0]["score"] == pytest.approx(math.cos(0.01))


@pytest.mark.parametrize("url, rule, verdict", [
    ("http://a.Example.NET/en/1", "example.net/en/", "allow"), ("https://example.net/de/", "net/", "block"),
    ("https://notexample.com/de/x", None, "allow"), ("https://example.com/de", None, "allow"),
    ("http://x.org/fr/?q=/de/", "org/fr/", "allow"), (None, None, "allow"), ("net/", None, "allow")])
def test_url_rules(spark, url, rule, verdict):
    rules = spark.createDataFrame(url_filter.RULES, "verdict string, host string, path string")
    pages = spark.createDataFrame([(url, 1), (url, 1)], "url string, HOST int")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert [(r["rule"], r["verdict"]) for r in rows] == [(rule, verdict)] * 2


def test_languages_and_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(5)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ech"]}
    rows = [(i, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(30)) + (" bad wicked" if i % 3 == 0 else ""), lang, int(i % 3 == 0))
            for i in range(240) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    odd = spark.createDataFrame([(500, None, None, 0), (501, "12 !", "aa", 0)], table.schema)
    model = language_id.train_language_model(table.where("doc_id < 160"))
    said = language_id.identify_languages(table.where("doc_id >= 160").unionByName(odd), model).collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 500 else "und") for r in said)
    lexicon = toxicity.train_lexicon(table.where("doc_id < 160"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 160").unionByName(odd), lexicon).collect()
    assert all(r["predicted"] == r["toxic"] for r in scored)
    assert language_id.train_language_model(table.where("false")) is None


def test_samples_are_even_where_ids_are_null_or_repeated(spark):
    row = F.col("id")
    table = spark.range(0, 30_000, numPartitions=4).select(
        F.when(row % 3 == 0, None).when(row % 3 == 1, 7).otherwise(row).alias("key"),
        F.when(row < 29_000, row.cast("string")).otherwise("same").alias("text"),
        F.when(row < 20_000, "aa").when(row < 29_000, "bb").otherwise("cc").alias("lang"))
    table = table.where("lang != 'cc' or key is null or key = 7")
    sample = samples.balanced_sample(table, "lang", "key", "text", 1500)
    found = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    assert 400 < found["aa"] < 600 and 400 < found["bb"] < 600 and found["cc"] == 2
    nulls = sample.where("key is null and lang != 'cc'").count()
    assert 250 < nulls < 420


def test_lexicon_compares_shares_where_toxic_texts_are_few(spark):
    # In 40 of 60 toxic and 50 of 600 clean texts: rarer by number, eight times as common by share.
    rows = [(i, prose(i, 12) + (" wicked" if i % 60 < (40 if i < 60 else 5) else ""), int(i < 60)) for i in range(660)]
    lexicon = toxicity.train_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert any(" wicked".startswith(term.rstrip()) for term in lexicon.weights)
