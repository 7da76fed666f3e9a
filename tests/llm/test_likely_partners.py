"""Similar sets have a slice of their tokens in common, unrelated ones have none."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm.likely_partners import fewer_links, slice_hashes
from quarry.operators.graph import connected_components


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_sets_at_the_threshold_share_a_slice(percent):
    rng = np.random.default_rng(percent)
    tokens = lambda n: rng.integers(0, 1 << 64, n, np.uint64)
    for size in [1, 2, 3, 4, 5, 9, 10, 11, 19, 40, 100, 333, 1000, 5000] * 8:
        one = tokens(size)
        # The smallest subset, the largest superset, and a set of equal size.
        fewer = one[:-(-percent * size // 100)]
        more = np.concatenate([one, tokens(100 * size // percent - size)])
        common = -(-2 * percent * size // (100 + percent))
        changed = np.concatenate([one[:common], tokens(size - common)])
        for other in (fewer, more, changed):
            if len(other) != size or (other != one).any():
                assert np.intersect1d(slice_hashes(one, percent), slice_hashes(other, percent)).size, (size, len(other))
        assert not np.intersect1d(slice_hashes(one, percent), slice_hashes(tokens(size), percent)).size


def test_order_of_tokens_does_not_matter():
    tokens = np.random.default_rng(1).integers(0, 1 << 64, 200, np.uint64)
    assert set(slice_hashes(tokens, 80).tolist()) == set(slice_hashes(tokens[::-1], 80).tolist())
    assert not slice_hashes(tokens[:0], 80).size


def test_sets_with_many_common_partners_need_few_links(spark):
    pairs = [(member, least) for member in range(10, 110) for least in range(6)] + [(201, 200), (202, 201)]
    links = fewer_links(spark.createDataFrame(pairs, "set_key long, least long"))
    assert links.count() == 100 + 5 + 2
    groups = {}
    for row in connected_components(links).collect():
        groups.setdefault(row["label"], set()).add(row["node"])
    assert groups == {0: {*range(6), *range(10, 110)}, 200: {200, 201, 202}}
