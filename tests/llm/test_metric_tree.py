"""Tests for M-tree search, checked against brute-force inner product search."""

import numpy as np
import pyarrow as pa
import pytest

from plugcast.llm import metric_tree, queries, queries_sql
from plugcast.llm.metric_root import RootPage
from plugcast.llm.metric_tree import MetricTree, build_index, bulk_load, quantize, top_k
from tests.llm.support import with_colliding_columns, write_corpus
from tests.support import (
    NAN,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    table,
)


def build_tree(vectors: np.ndarray, page_size: int = 8) -> MetricTree:
    entries = [
        {"shard": 0, "vec_id": i, "vector": vector, "count": 1}
        for i, vector in enumerate(vectors)
    ]
    return MetricTree(bulk_load(pa.Table.from_pylist(entries), page_size))


def get_leaf_entries(index):
    return index.pages.filter("is_leaf").selectExpr(
        "shard", "explode(targets) AS vec_id"
    )


def brute_force_top_k(
    rows: list[tuple], query_id: int, query: list[int], k: int
) -> list[tuple[int, int]]:
    scores = [
        (i, sum(x * y for x, y in zip(query, vector)))
        for i, vector in rows
        if i != query_id
    ]
    scores = [(i, max(min(score, 2**63 - 1), 1 - 2**63)) for i, score in scores]
    return sorted(scores, key=lambda hit: (-hit[1], hit[0]))[:k]


@pytest.mark.parametrize(
    ("width", "reach"), [(1, 3), (3, 2), (3, 10**8), (2, 10**10), (40, 500), (5, 0)]
)
def test_search_matches_brute_force_including_ties(width, reach):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-reach, reach + 1, (400, width)) // rng.integers(
        1, 4, (400, 1)
    )
    tree = build_tree(vectors)
    rows = list(enumerate(vectors.tolist()))
    for query_id, query in rows[::10]:
        assert tree.search(query, 7, query_id) == brute_force_top_k(
            rows, query_id, query, 7
        )
    assert max(len(page.targets) for page in tree.pages.values() if page.is_leaf) <= 8


def test_both_pruning_bounds_reduce_comparisons_on_clustered_vectors():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 6))[rng.integers(20, size=4000)] + rng.normal(
        0, 0.1, (4000, 6)
    )
    vectors = (1000 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.int64
    )
    tree = build_tree(vectors, page_size=32)
    entries_read = []

    class ReadTrackingPages(dict):
        def __getitem__(self, page_id):
            entries_read.append(len(self.get(page_id).targets) if page_id else 0)
            return self.get(page_id)

    tree.pages = ReadTrackingPages(tree.pages)
    for query in vectors[:50].tolist():
        assert tree.search(query, 5) == brute_force_top_k(
            list(enumerate(vectors.tolist())), -1, query, 5
        )
    assert tree.comparisons < sum(entries_read) < 0.15 * 50 * len(vectors)


def test_sharded_blockwise_search_matches_global_ranking(no_broadcasts):
    rng = np.random.default_rng(4)
    rows = [
        (i, rng.integers(-3, 4, rng.integers(0, 5)).tolist()) for i in range(-20, 180)
    ]
    rows += rows[30:33] + [(i, [3, 3, 3]) for i in range(200, 300)] + [(300, [2**40])]
    invalid_rows = [(None, [9, 9]), (400, None), (410, [9, None])]
    schema = "vec_id bigint, vector array<bigint>"
    vectors_df = with_colliding_columns(
        table(no_broadcasts, rows + invalid_rows, schema), "shard"
    )
    index = build_index(vectors_df, shard_size=40, page_size=4)
    neighbors_df = top_k(index, vectors_df.filter("vec_id % 10 = 0"), k=6, block_size=8)
    shard_sizes = [
        n
        for _, n in collect_sorted_rows(
            get_leaf_entries(index).groupBy("shard").count()
        )
    ]
    assert len(shard_sizes) == index.shards[index.root.sizes > 0].sum() >= 8
    assert sum(shard_sizes) == len(dict(rows)) and max(shard_sizes) < 60
    assert collect_sorted_rows(neighbors_df) == [
        (query_id, rank, *hit)
        for query_id, query in sorted(dict(rows).items())[::10]
        for rank, hit in enumerate(brute_force_top_k(rows, query_id, query, 6), 1)
    ]


def test_score_floor_reduces_comparisons_and_preserves_ties():
    vectors = np.random.default_rng(5).integers(-6, 7, (2000, 3))
    baseline_tree = build_tree(vectors)
    bounded_tree = build_tree(vectors)
    rows = list(enumerate(vectors.tolist()))
    for query_id, query in rows[::50]:
        hits = baseline_tree.search(query, 7, query_id)
        assert bounded_tree.search(
            query, 7, query_id, floor=hits[-1][1]
        ) == brute_force_top_k(rows, query_id, query, 7)
    assert bounded_tree.comparisons < baseline_tree.comparisons


@pytest.mark.parametrize(("width", "reach"), [(1, 1), (2, 3), (3, 10**9), (20, 100)])
def test_scores_do_not_exceed_region_upper_bound(width, reach):
    rng = np.random.default_rng(width)
    routers, query_vectors = (
        rng.integers(-5 * reach, 5 * reach + 1, (n, width)) for n in (40, 200)
    )
    members = routers[:, None] + rng.integers(-reach, reach + 1, (40, 6, width))
    radii, max_norms = (
        np.linalg.norm(x, axis=2).max(axis=1)
        for x in (members - routers[:, None], members)
    )
    max_scores = (members.astype(object) @ query_vectors.T.astype(object)).max(axis=1).T
    assert (
        RootPage(routers, radii, max_norms, np.full(40, 6)).ceilings(query_vectors)
        >= max_scores
    ).all()


def test_top_k_prunes_shards_of_distant_clusters(no_broadcasts, monkeypatch):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(12, 16))[rng.integers(12, size=3000)] + rng.normal(
        0, 0.05, (3000, 16)
    )
    rows = list(
        enumerate(
            (1000 * points / np.linalg.norm(points, axis=1)[:, None])
            .astype(int)
            .tolist()
        )
    )
    vectors_df = table(no_broadcasts, rows, "vec_id bigint, vector array<bigint>")
    index = build_index(vectors_df, shard_size=50, page_size=16)
    search = metric_tree._search
    probe_counts = []

    def search_spy(index, probes_df, *args):
        probe_counts.append(probes_df.selectExpr("explode(shards)").count())
        return search(index, probes_df, *args)

    monkeypatch.setattr(metric_tree, "_search", search_spy)
    assert collect_sorted_rows(
        top_k(index, vectors_df.filter("vec_id % 100 = 0"), k=5)
    ) == [
        (query_id, rank, *hit)
        for query_id, query in rows[::100]
        for rank, hit in enumerate(brute_force_top_k(rows, query_id, query, 5), 1)
    ]
    assert sum(probe_counts) < 0.2 * 30 * index.shards.sum()


def test_empty_index_returns_no_results(spark):
    vectors_df = table(spark, [(0, [1, 2])], "vec_id bigint, vector array<bigint>")
    assert (
        top_k(build_index(vectors_df.filter("vec_id > 0")), vectors_df, k=3).collect()
        == []
    )


def test_invalid_embeddings_are_excluded(spark, tmp_path):
    valid_rows = [
        (0, [0.5, -0.0001]),
        (1, [0.25, 1.0]),
        (2, [0.25, 1.0]),
        (5, [-1e7, 3.0]),
        (-100, [0.0, 0.0]),
    ]
    invalid_rows = [
        (100, None),
        (200, [NAN, 1.0]),
        (3, [float("inf"), 1.0]),
        (4, [None, 1.0]),
    ]
    data_dir = write_corpus(spark, tmp_path, embeddings=valid_rows + invalid_rows)
    expected = (
        connect_duckdb(data_dir).sql(queries_sql.NEAREST_EMBEDDINGS).to_arrow_table()
    )
    assert expected.num_rows == 8
    assert_same_rows(queries.nearest_embeddings(spark, data_dir), expected)
    assert table(spark, [([3e38],)], "x array<float>").select(
        quantize("x", 1024)
    ).first()[0] == [2**63 - 1]
