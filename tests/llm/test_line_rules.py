"""Test boilerplate removal and text statistics."""

import random

from plugcast.llm import queries, queries_sql
from plugcast.llm.line_rules import RuleThresholds, apply_rules, with_text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    assert_no_python_udfs,
    make_document_rows,
    documents,
    generate_text,
    with_colliding_columns,
    write_corpus,
)
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows


def test_random_and_edge_case_texts_match_reference_sql(no_broadcasts, tmp_path):
    rng = random.Random(2)
    tokens = [
        "a",
        "b",
        "A",
        "é#",
        "7",
        "42",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(tokens, k=rng.randrange(400))) for _ in range(150)),
    ]
    rows = [
        (i, text, None, rng.choice(["one", "two", None]), None)
        for i, text in enumerate(texts)
    ]
    folder = write_corpus(no_broadcasts, tmp_path, documents=rows)
    expected = (
        connect_duckdb(folder).sql(queries_sql.LINE_FREQUENCY_RULES).to_arrow_table()
    )
    assert_same_rows(queries.line_frequency_rules(no_broadcasts, folder), expected)


def test_removes_per_host_boilerplate_and_rejects_mostly_boilerplate_documents(spark):
    notice = generate_text(99, 55)
    rows = [
        (
            n,
            f"Page {n}\n{generate_text(n, 80)}\n\n  {notice.upper()} ",
            None,
            "busy",
            None,
        )
        for n in range(6)
    ]
    rows += [
        (6, f"{notice}\n{generate_text(6, 20)}", None, "busy", None),
        (7, notice, None, "quiet", None),
    ]
    result = apply_rules(
        with_colliding_columns(documents(spark, rows + rows[:1]), "kept", "n_words")
    )
    assert_no_python_udfs(result)
    assert_colliding_columns_preserved(result.collect())
    assert collect_sorted_rows(
        result, "doc_id", "kept", "n_removed_lines", "n_removed_words", "clean_text"
    ) == [
        *((n, True, 2, 57, f"{generate_text(n, 80)}\n") for n in (0, *range(6))),
        (6, False, 1, 55, generate_text(6, 20)),
        (7, True, 0, 0, notice),
    ]


def test_duplicate_documents_and_rare_quotations_are_not_boilerplate(spark):
    texts_with_quote = [f"a famous line\n{generate_text(n, 60)}" for n in range(6)]
    texts = [
        *texts_with_quote,
        *(generate_text(n, 60) for n in range(10, 20)),
        *[generate_text(50, 60)] * 30,
    ]
    docs = documents(
        spark, [*make_document_rows(texts), (None, None, None, None, None)]
    )
    result = apply_rules(docs, limits=RuleThresholds(max_line_share=0.4))
    assert collect_sorted_rows(
        result.filter("NOT kept OR NOT clean_text <=> text"), "doc_id", "n_words"
    ) == [(None, 0)]
    assert (
        apply_rules(docs, limits=RuleThresholds(max_line_share=0.3))
        .filter("n_removed_lines = 1")
        .count()
        == 6
    )


def test_detects_repetition_at_end_of_long_text(spark):
    unique_lines = "\n".join(f"w{n} x{n}" for n in range(100_000))
    docs = documents(
        spark, make_document_rows([f"{unique_lines}\nw0 x0\nw1", "again " * 200_000])
    )
    counts = collect_sorted_rows(
        with_text_statistics(docs), "doc_id", "n_words", "n_dup_lines", "n_repeat_words"
    )
    assert counts == [(0, 200_003, 1, 6), (1, 200_000, 0, 200_000)]
