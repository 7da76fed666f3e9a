"""Long words with the one pattern that plain polynomial hashes can't tell apart."""

from __future__ import annotations

import os

from quarry.llm import similarity_join, token_counts

# Made up for the test: the parity of ones in 0, 1, 2, ... written as letters, and its mirror image.
PATTERN = "".join("ab"[i.bit_count() % 2] for i in range(4096))
MIRROR = PATTERN.translate(str.maketrans("ab", "ba"))


def test_mirrored_words_are_two_words(spark):
    docs = spark.createDataFrame([(1, PATTERN), (2, MIRROR), (3, PATTERN)], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in similarity_join.similar_documents(docs).collect()} == {1: 1, 2: 2, 3: 1}


def test_mirrored_words_have_their_own_tokens():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    texts = [PATTERN, MIRROR, "c" + PATTERN, "c" + MIRROR]
    want = [len(e) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert counter.count(list(texts)).tolist() == want
