"""Tests that corpus queries match their reference SQL and handle empty tables."""

import pytest

from plugcast.llm import queries, queries_sql
from tests.llm.support import write_corpus
from tests.support import assert_same_rows, connect_duckdb

SQL_BY_QUERY = {
    queries.line_frequency_rules: queries_sql.LINE_FREQUENCY_RULES,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.warc_round_trip: queries_sql.WARC_ROUND_TRIP,
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
}
NON_SQL_QUERIES = [
    queries.piece_tokens,
    queries.url_verdicts,
    queries.document_languages,
    queries.mixing_rates,
    queries.quality_scores,
    queries.page_main_text,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    expected = connect_duckdb(corpus_dir).sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(query(spark, corpus_dir), expected)


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *NON_SQL_QUERIES])
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(spark, tmp_path)).collect() == []
