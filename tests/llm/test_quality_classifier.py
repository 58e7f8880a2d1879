"""Tests for the classifier's held-out accuracy and its hashed features, checked against explicit n-grams."""

from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from plugcast.llm import queries
from plugcast.llm.quality_classifier import TrainingConfig, train_classifier
from plugcast.llm.texts import code_points, iter_text_chunks, subword_hashes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_document_rows,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows, table

FAST_TRAINING = TrainingConfig(updates=2000)


def sample_text(seed: int, n_words: int = 40) -> str:
    """Generate plain text for odd seeds and uppercase text with exclamation marks for even seeds."""
    return (
        generate_text(seed, n_words)
        if seed % 2
        else generate_text(seed, n_words).upper().replace(" ", "!! ")
    )


def make_labels_df(spark, labels: list[tuple]):
    return table(spark, labels, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, make_document_rows([sample_text(n) for n in range(60)]))


def test_predictions_match_held_out_labels(spark, corpus_dir):
    scores_df = queries.quality_scores(spark, corpus_dir)
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    held_out = scores_df.join(labels_df, "doc_id").where("held_out").toPandas()
    assert (held_out.predicted == (held_out.score >= 0.3)).all()
    assert held_out.predicted[held_out.quality == 1].mean() > 0.97
    assert held_out.predicted[held_out.quality == 0].mean() < 0.15


def test_held_out_labels_do_not_leak_into_training(spark, docs):
    def train(flip_held_out: bool):
        labels = [
            (n, (n + (flip_held_out and crc32(str(n).encode()) % 5 == 0)) % 2)
            for n in range(60)
        ]
        return queries.train_production_classifier(
            docs, make_labels_df(spark, labels).toDF("doc_id", "quality")
        )

    assert np.array_equal(train(False).embeddings, train(True).embeddings)


@pytest.mark.parametrize("text", ["", "a", "to be  or not to be", "né 😀😀 né nénéné"])
def test_subword_hash_counts_match_ngram_counts(text):
    ngram_sizes = (1, 2, 3, 5)
    padded_words = [f" {word} " for word in text.split()]
    ngrams = [
        word[i : i + n]
        for word in padded_words
        for n in ngram_sizes
        for i in range(len(word) - n + 1)
    ]
    hash_counts = Counter(subword_hashes(code_points(text), ngram_sizes).tolist())
    assert sorted(hash_counts.values()) == sorted(
        Counter(ngram for ngram in ngrams if ngram != " ").values()
    )


def test_long_text_score_uses_all_chunks(spark, docs):
    classifier = train_classifier(
        docs, make_labels_df(spark, [(n, n % 2) for n in range(60)]), FAST_TRAINING
    )
    text = f"{sample_text(101)} " * 6000 + f"{sample_text(100)} " * 24_000
    assert (
        len(list(iter_text_chunks(text))) > 2
        and " ".join(iter_text_chunks(text)) == text
    )
    assert (
        classifier.probability(text)
        < 0.1
        < 0.9
        < classifier.probability(text[:1_000_000])
    )


def test_training_respects_max_examples_and_ignores_order_duplicates_and_nulls(
    spark, docs
):
    labels = [(n, n % 2) for n in range(60)]
    config = TrainingConfig(max_examples=10, updates=500)
    baseline_model = train_classifier(docs, make_labels_df(spark, labels), config)
    null_docs = documents(
        spark, [(None, "x", None, None, None), (60, None, None, None, None)]
    )
    dirty_docs = docs.union(docs).union(null_docs)
    dirty_labels = [
        *labels[::-1],
        *labels,
        (None, 1),
        (3, None),
        (4, 7),
        *((n, 1) for n in range(60, 200)),
    ]
    dirty_data_model = train_classifier(
        dirty_docs.repartition(5), make_labels_df(spark, dirty_labels), config
    )
    assert np.array_equal(baseline_model.embeddings, dirty_data_model.embeddings)
    trained_features = set(np.flatnonzero(baseline_model.embeddings.any(axis=1)))
    assert (
        sum(
            set(config.features(sample_text(n))[0]) <= trained_features
            for n in range(60)
        )
        == 10
    )


def test_scores_edge_case_texts_with_and_without_training_data(spark, docs):
    edge_case_df = with_colliding_columns(
        documents(spark, make_document_rows(EDGE_CASE_TEXTS) * 2), "score"
    )
    trained_model = train_classifier(
        docs, make_labels_df(spark, [(n, n % 2) for n in range(60)]), FAST_TRAINING
    )
    scored_rows = trained_model.score(edge_case_df).collect()
    assert_colliding_columns_preserved(scored_rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert scored_rows[0].score == scored_rows[1].score == scored_rows[2].score
    assert collect_sorted_rows(trained_model.keep(docs, 0.3), "doc_id") == [
        (n,) for n in range(1, 60, 2)
    ]
    untrained_model = train_classifier(docs, make_labels_df(spark, []))
    assert collect_sorted_rows(
        untrained_model.score(edge_case_df).select("score").distinct()
    ) == [(0.5,)]
