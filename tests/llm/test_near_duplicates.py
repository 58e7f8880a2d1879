"""Tests for near-duplicate clustering, checked against brute-force pairwise Jaccard similarity of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest

from plugcast.cluster import materialize
from plugcast.llm import components, near_duplicates
from plugcast.llm.components import connected_components
from plugcast.llm.minhash import MinHashSimilarity
from plugcast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_document_rows,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows, table


def brute_force_clusters(texts: list[str | None], percent: int) -> list[tuple]:
    words = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)) if w} for w in words
    ]
    component_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and component_ids[i] != component_ids[j]
            and 100 * len(left & right) >= percent * len(left | right)
        ):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (i, len(shingle_sets[i]), component_ids[i], i == component_ids[i])
        for i in range(len(texts))
    ]


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture
def searched_rows(monkeypatch):
    """Record the input row count of each tiled search."""
    row_counts, search = [], near_duplicates._search

    def search_spy(df, *args):
        row_counts.append(df.count())
        return search(df, *args)

    monkeypatch.setattr(near_duplicates, "_search", search_spy)
    return row_counts


@pytest.mark.parametrize(("percent", "block_size"), [(85, 4), (80, 64)])
def test_clusters_match_brute_force_near_similarity_threshold(
    no_broadcasts, percent, block_size
):
    rng = random.Random(percent)
    shared_prefix = generate_text(0, 60)
    texts = [
        generate_text(n, length) for n, length in enumerate([30, 70, 130, 130, 400], 1)
    ]
    for _ in range(250):
        texts.append(
            apply_random_edits(rng.choice(texts), rng, rng.choice([0, 1, 1, 2, 3, 4]))
        )
    texts += [f"{shared_prefix} {generate_text(100 + n, n)}" for n in range(30)]
    texts += [
        *EDGE_CASE_TEXTS,
        "A\ta",
        "a a",
        "É a",
        "é a",
        "a a a a a",
        generate_text(9, 150_000),
        generate_text(9, 135_000),
    ]
    rng.shuffle(texts)
    docs = documents(no_broadcasts, make_document_rows(texts))
    result_df = find_near_duplicates(docs, MinHashSimilarity(percent), block_size)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(texts, percent)


def test_large_duplicate_cluster_avoids_all_pairs_comparison(spark, searched_rows):
    rng = random.Random(0)
    original = generate_text(1, 150)
    texts = [
        *[original] * 300,
        *(apply_random_edits(original, rng, 1 if n % 5 else 6) for n in range(1000)),
    ]
    result_df = find_near_duplicates(
        documents(spark, make_document_rows(texts)),
        MinHashSimilarity(85),
        block_size=16,
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(texts, 85)
    assert sum(searched_rows) < 10 * len(texts)


def test_small_file_size_does_not_trigger_broadcast_join(spark, monkeypatch):
    plans = []

    def materialize_spy(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, purpose)

    for module in (components, near_duplicates):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    monkeypatch.setattr(near_duplicates, "_BROADCAST_KEYS", -1)
    rng = random.Random(0)
    original = generate_text(1, 150)
    texts = [original, *(apply_random_edits(original, rng, n % 5) for n in range(40))]
    deduped_df = drop_near_duplicates(
        documents(spark, make_document_rows(texts)), MinHashSimilarity(85), block_size=4
    )
    assert not [
        plan for plan in [*plans, get_executed_plan(deduped_df)] if "Broadcast" in plan
    ]
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (i,) for i, _, _, is_kept in brute_force_clusters(texts, 85) if is_kept
    ]


def test_similarity_threshold_is_inclusive():
    words = [f"w{n}" for n in range(104)]
    for n_shingles, expected_edges in [(85, [(1, 0)]), (84, [])]:
        texts = [" ".join(words), " ".join(words[: n_shingles + 4])]
        assert (
            list(
                MinHashSimilarity(85).links(
                    texts, np.arange(2), [list(range(64))] * 2, [True] * 2
                )
            )
            == expected_edges
        )


def test_signature_match_rate_estimates_jaccard_similarity():
    similarity = MinHashSimilarity(85)

    def count_matches(n: int) -> int:
        words = [f"{n}-{i}" for i in range(104)]
        left, right = (
            similarity.signature(similarity.shingles(" ".join(w)))
            for w in (words, words[:89])
        )
        return np.count_nonzero(left == right)

    counts = np.array([count_matches(n) for n in range(3000)])
    assert (counts.mean(), counts.var()) == (
        pytest.approx(54.4, abs=0.2),
        pytest.approx(8.16, rel=0.1),
    )
    assert counts.min() >= similarity.min_matches == 39
    with pytest.raises(ValueError):
        MinHashSimilarity(percent=5)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (5, text_a),
        (5, text_a),
        (5, f"{text_a} more"),
        (None, text_a),
        (7, text_a.upper()),
    ]
    rows += [(5, text_b), (8, None), (9, None), (None, "alone")]
    docs = with_colliding_columns(
        table(spark, rows, "doc_id bigint, text string"), "kept", "keeper"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_colliding_columns_preserved(deduped_df.collect())
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (5,),
        (5,),
        (8,),
        (9,),
    ]
    duplicates_df = find_near_duplicates(docs).filter("NOT kept")
    assert collect_sorted_rows(duplicates_df, "doc_id", "component_id") == [
        (None, 5),
        (7, 5),
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(120), 120)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, n) for n in range(500, 600)),
        (7000, 7000),
    ]
    components_df = connected_components(
        table(spark, edges, "one bigint, other bigint")
    )
    assert collect_sorted_rows(components_df) == [
        *((n, 0) for n in range(1, 120)),
        *((n, 500) for n in [*range(501, 600), 999]),
    ]
