"""Test language identification with held-out data, synthetic mixtures and a brute-force likelihood search."""

from itertools import combinations, product

import numpy as np
import pytest

from plugcast.llm import queries
from plugcast.llm.language_mixture import (
    fit_mixture,
    fit_language_profiles,
    select_mixture,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_document_rows,
    documents,
    generate_text,
    with_colliding_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

ALPHABETS = {"aa": "abcdef", "bb": "defghi", "cc": "абвгде"}


def generate_multilingual_text(**n_words: int) -> str:
    return "\n".join(
        generate_text(n, n, ALPHABETS[lang]) for lang, n in n_words.items()
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (n, generate_text(n, 2000, ALPHABETS[lang]), lang, None, None)
        for lang in ALPHABETS
        for n in range(1, 6)
    ]
    rows += [
        (9, "xyz", None, None, None),
        (9, None, "aa", None, None),
        (9, "123", "digits", None, None),
    ]
    return fit_language_profiles(documents(spark, rows))


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    predictions = queries.document_languages(spark, corpus_dir)
    docs = queries.read_table(spark, corpus_dir, "documents")
    held_out = predictions.join(docs, "doc_id").where("held_out").toPandas()
    assert 150 < len(held_out) < 250
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert held_out.score.between(0, 1).all()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [(n, generate_text(n, 30), f"lang{n}", None, None) for n in range(20)]
    predictions = queries.document_languages(
        spark, write_corpus(spark, tmp_path, documents=rows)
    ).collect()
    assert {row.held_out for row in predictions} == {True, False}
    assert all(
        (row.lang_pred == f"lang{row.doc_id}") != row.held_out for row in predictions
    )


def test_recovers_mixture_languages_and_proportions(spark, profiles):
    mixes = [
        {"bb": 500},
        {"cc": 700, "aa": 300},
        {"aa": 500, "bb": 300, "cc": 200},
        {"aa": 950, "bb": 50},
    ]
    mixes.append({"cc": 280_000, "aa": 120_000})
    predictions = profiles.identify(
        documents(
            spark,
            make_document_rows([generate_multilingual_text(**mix) for mix in mixes]),
        )
    ).collect()
    for row, mix in zip(predictions, mixes, strict=True):
        assert row.languages == list(mix)
        assert row.proportions == pytest.approx(
            [n / sum(mix.values()) for n in mix.values()], abs=0.03
        )
        assert (row.lang_pred, row.score) == (row.languages[0], row.proportions[0])


@pytest.mark.parametrize("seed", range(5))
def test_mixture_selection_matches_grid_search(seed):
    rng = np.random.default_rng(seed)
    likelihoods = rng.dirichlet(np.full(60, 0.3), 3) + 1e-6
    counts = rng.poisson(400 * rng.dirichlet(np.full(3, 0.5)) @ likelihoods).astype(
        float
    )
    grid = (
        np.array(
            [
                (a, b, 100 - a - b)
                for a, b in product(range(101), repeat=2)
                if a + b <= 100
            ]
        )
        / 100
    )
    log_likelihoods = np.log(grid @ likelihoods) @ counts
    assert fit_mixture(likelihoods, counts)[1] > log_likelihoods.max() - 0.2

    def penalized_log_likelihood(subset: tuple[int, ...]) -> float:
        return log_likelihoods[
            np.isclose(grid[:, subset].sum(axis=1), 1)
        ].max() - 20 * len(subset)

    subsets = [subset for size in (1, 2, 3) for subset in combinations(range(3), size)]
    assert set(select_mixture(likelihoods, counts, cost=20)[0]) == set(
        max(subsets, key=penalized_log_likelihood)
    )


def test_texts_without_letters_are_undetermined(spark, profiles):
    assert profiles.languages == list(ALPHABETS)
    texts = [None, "", " \n", "42 ... ²½ 😀 \x00 _", "Б", "漢"]
    predictions = profiles.identify(
        with_colliding_columns(documents(spark, make_document_rows(texts) * 2), "score")
    ).collect()
    assert_colliding_columns_preserved(predictions)
    expected = [*[("und", 0.0)] * 4, ("cc", 1.0), ("aa", 1.0)]
    assert [(row.lang_pred, row.score) for row in predictions] == expected * 2


def test_handles_no_languages_and_enforces_max_languages(spark):
    docs = documents(spark, make_document_rows(["some words"], lang=None))
    assert collect_sorted_rows(
        fit_language_profiles(docs).identify(docs), "lang_pred", "score"
    ) == [("und", 0.0)]
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            documents(spark, [(n, "a", str(n), None, None) for n in range(3)]),
            max_languages=2,
        )
