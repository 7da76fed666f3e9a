"""Actor graph analyses against brute-force answers computed in plain Python."""

from __future__ import annotations

from collections import defaultdict, deque

import pyarrow.parquet as pq
import pytest

from quarry.plans import casts as C
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, scale_dir


def _pairs(root):
    t = pq.read_table(f"{root}/film_actor.parquet").to_pylist()
    return {(r["actor_id"], r["film_id"]) for r in t if r["actor_id"] is not None}


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_film = defaultdict(list)
    for a, f in pairs:
        by_film[f].append(a)
        find(a)
    for members in by_film.values():
        for other in members[1:]:
            ra, rb = find(members[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in {a for a, _ in pairs}:
        groups[find(a)].append(a)
    out = []
    for members in groups.values():
        for a in members:
            out.append((a, min(members), len(members)))
    return out


def _degrees(pairs, source):
    films_of, cast_of = defaultdict(set), defaultdict(set)
    for a, f in pairs:
        films_of[a].add(f)
        cast_of[f].add(a)
    if source not in films_of:
        return []
    dist = {source: 0}
    q = deque([source])
    while q:
        a = q.popleft()
        for f in films_of[a]:
            for b in cast_of[f]:
                if b not in dist:
                    dist[b] = dist[a] + 1
                    q.append(b)
    return list(dist.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pairs_match_sql(spark, scale):
    root = scale_dir(scale)
    assert_same_rows(rows_of_spark(C.actor_costar_pairs_job(spark, root)),
                     rows_of_duck(duck(root), C.ACTOR_COSTAR_PAIRS_SQL), ordered=True)


@pytest.mark.parametrize("m", [1, 2, 4])
def test_pairs_other_thresholds(spark, m):
    root = scale_dir("sf0.01")
    sql = C.ACTOR_COSTAR_PAIRS_SQL.replace(">= 3", f">= {m}")
    assert_same_rows(rows_of_spark(C.actor_costar_pairs_job(spark, root, m)),
                     rows_of_duck(duck(root), sql), ordered=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, scale):
    root = scale_dir(scale)
    assert_same_rows(rows_of_spark(C.actor_costar_components_job(spark, root)),
                     _components(_pairs(root)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_degrees_match_bfs(spark, scale):
    root = scale_dir(scale)
    pairs = _pairs(root)
    assert_same_rows(rows_of_spark(C.actor_separation_degrees_job(spark, root)),
                     _degrees(pairs, min(a for a, _ in pairs)))


def test_degrees_unknown_source_is_empty(spark):
    assert C.actor_separation_degrees_job(spark, scale_dir("sf0.001"), source=-42).count() == 0
