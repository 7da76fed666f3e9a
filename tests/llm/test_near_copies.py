"""Classes of near copies against all pairs.  All texts are made up for the test."""

from __future__ import annotations

import numpy as np

from quarry.llm import similarity_join


def plain_classes(texts: list[str], size: int, percent: int) -> list[int]:
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_crowds_of_near_copies(spark):
    """Copies with words replaced, cut or added, in versions that differ by a
    passage, so that many pairs lie just above or below the threshold."""
    rng = np.random.default_rng(8)
    word = lambda n: [f"w{i}" for i in rng.integers(0, 5000, n)]
    texts = []
    for length, copies in ((120, 90), (60, 40), (300, 30)):
        base, passage = word(length), word(length // 12)
        for _ in range(copies):
            words = list(base)
            if rng.random() < 0.3:
                words[length // 2:length // 2] = passage
            for at in rng.integers(0, len(words) - 5, rng.integers(0, 5)):
                kind = rng.random()
                words[at:at + (kind < 0.8)] = word(1) if kind < 0.5 or kind > 0.8 else []
            texts.append(" ".join(words))
    texts += [" ".join(word(40)) for _ in range(30)]
    order = rng.permutation(len(texts))
    texts = [texts[i] for i in order]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for size, percent in ((3, 90), (5, 80)):
        got = similarity_join.similar_documents(table, size=size, percent=percent).collect()
        assert [r["component_id"] for r in sorted(got)] == plain_classes(texts, size, percent)


def test_large_sets_ask_only_for_blocks_that_their_list_has(spark):
    pivots = spark.createDataFrame(
        [(7, 1, 6400, 30, 1, 1, 1, 3), (7, 2, 100, 3, 2, 2, 1, 3), (8, 3, 6400, 0, 3, 3, 0, 0)],
        "token long, set_id long, n long, position int, class long, side long, first_block long, last_block long")
    asked = similarity_join.ask_blocks(pivots, 80)
    assert sorted((r["src"], r["block"]) for r in asked.collect()) == [(1, 1), (1, 2), (1, 3), (2, 1), (3, 0)]
