"""Tests for mixing rates, checked against target weights and least-squares optimality conditions."""

import random

import numpy as np
import pytest

from plugcast.llm import queries
from plugcast.llm.mixing import MixtureConfig, fit_mixture
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    make_document_rows,
    documents,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows, table

# Domains share the same words at different frequencies, so short texts are ambiguous.
VOCABULARIES = {"news": "a a a a b c", "code": "a b b b b c", "law": "a b c c c c"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(text, domain) for domain, text in VOCABULARIES.items()]
    rows += [("a", None), ("z", "other"), (None, "law")]
    return table(spark, rows, "text string, domain string")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    domains = rng.choices(list(VOCABULARIES), [6, 3, 1], k=600)
    texts = [
        " ".join(rng.choices(VOCABULARIES[d].split(), k=rng.randint(1, 30)))
        for d in domains
    ]
    rows = make_document_rows(texts)
    return documents(spark, rows + rows[:50])


def test_mixing_rates_match_target_language_weights(spark, corpus_dir):
    rates_df = queries.mixing_rates(spark, corpus_dir)
    assert_no_python_udfs(rates_df)
    result = rates_df.join(
        queries.read_table(spark, corpus_dir, "documents"), "doc_id"
    ).toPandas()
    assert (result.n_tokens == result.text.str.split().map(len)).all()
    assert (abs(result.copies - result.rate) < 1).all()
    shares = (result.rate * result.n_tokens).groupby(
        result.lang
    ).sum() / result.n_tokens.sum()
    assert shares.to_dict() == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.005)
    assert result.copies.sum() == pytest.approx(result.rate.sum(), rel=0.05)


@pytest.mark.parametrize(
    ("weights", "reachable"), [((4, 3, 3), True), ((0, 1, 1), False)]
)
def test_rates_solve_the_bounded_least_squares_problem(
    docs, labelled, weights, reachable
):
    config = MixtureConfig(
        dict(zip(VOCABULARIES, weights)), max_rate=3, total_tokens=8000
    )
    mixture = fit_mixture(docs, labelled, config)
    result = mixture.annotate(docs).toArrow().to_pandas()
    posteriors = np.stack(result.posteriors)
    rates = result.rate.to_numpy()
    assert mixture.converged and len(result) == 650
    assert (
        posteriors.sum(axis=1) == pytest.approx(1)
        and np.median(posteriors.max(axis=1)) < 0.95
    )

    domain_tokens = posteriors * result.n_tokens.to_numpy()[:, None]
    residuals = 8000 * np.array(weights) / sum(weights) - rates @ domain_tokens
    assert list(mixture.expected.values()) == pytest.approx(rates @ domain_tokens)
    assert (np.abs(residuals).max() < 5) == reachable
    assert mixture.missed_domains == [
        domain for domain, n in zip(VOCABULARIES, residuals) if abs(n) > 80
    ]
    # At the optimum, another projected gradient descent step leaves the rates unchanged.
    next_rates = np.clip(
        rates + posteriors @ (residuals / domain_tokens.sum(axis=0)), 0, 3
    )
    assert np.average(np.abs(next_rates - rates), weights=result.n_tokens) < 0.002
    assert (rates.min() == 0) != reachable


def test_sample_replicates_rows_by_copy_count_and_preserves_columns(docs, labelled):
    texts = [*EDGE_CASE_TEXTS, "b " * 300_000]
    edge_case_df = documents(
        docs.sparkSession, [(None, text, None, None, None) for text in texts]
    )
    input_df = with_colliding_columns(docs.union(edge_case_df), "rate", "copies")
    mixture = fit_mixture(
        input_df,
        labelled,
        MixtureConfig({"news": 1, "code": 5, "law": 1, "unlabelled": 9}),
    )
    assert list(mixture.targets) == list(VOCABULARIES)
    annotated_df = mixture.annotate(input_df)
    sample_df = mixture.sample(input_df.repartition(3))
    token_counts = [
        n
        for (n,) in collect_sorted_rows(
            annotated_df.where("doc_id IS NULL"), "n_tokens"
        )
    ]
    assert token_counts == [0, 0, 0, 1, 1, 3, 3, 7, 300_000]
    assert sample_df.columns == input_df.columns
    assert_colliding_columns_preserved(
        sample_df.where("rate = 'rate' AND copies = 'copies'").collect()
    )
    copies_df = annotated_df.where("copies > 0").groupBy("doc_id").sum("copies")
    assert collect_sorted_rows(
        sample_df.groupBy("doc_id").count()
    ) == collect_sorted_rows(copies_df.toDF("doc_id", "n"))


def test_keeps_all_rows_when_no_target_domain_is_labelled(docs, labelled, caplog):
    mixture = fit_mixture(docs, labelled, MixtureConfig({"unlabelled": 1}))
    assert mixture.sample(docs).count() == 650
    assert "the mix misses ['unlabelled']" in caplog.text


@pytest.mark.parametrize("weights", [{}, {"news": 0}, {"news": 2, "law": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixtureConfig(weights)
