"""Stage-by-stage tests of the corpus pipeline on a synthetic corpus with known cases."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from plugcast.llm import queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_document_rows,
    generate_text,
    with_colliding_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

ALPHABETS = {"en": "abcdef", "de": "ghijkl", "fr": "mnopqr", "es": "stuvwx"}
FOOTER = "ab cd ef fe dc ba"


def test_each_stage_produces_expected_rows(spark, tmp_path):
    langs = ["en"] * 210 + ["de", "fr", "es"] * 30
    clean = {
        n: (generate_text(n, 120, ALPHABETS[lang]), lang)
        for n, lang in enumerate(langs)
    }
    low_quality = {
        n: (generate_text(n, 120).upper().replace(" ", "### "), "en")
        for n in range(300, 340)
    }
    too_short = {400: (generate_text(400, 30, "abcdef"), "en")}
    duplicates = {
        500: clean[50],
        501: (f"{clean[51][0]} ab", "en"),
        502: (f"ab {clean[51][0]}", None),
    }
    edge_cases = {600 + n: (text, None) for n, text in enumerate(EDGE_CASE_TEXTS)}
    rows = [
        (n, f"{text}\n{FOOTER}" if n < 20 else text, lang, None, None)
        for n, (text, lang) in (
            clean | low_quality | too_short | duplicates | edge_cases
        ).items()
    ]
    labels = [(n, int(n in clean), 0) for n in range(0, 340, 2)]
    data_dir = write_corpus(
        spark, tmp_path, documents=rows + rows[60:62], labels=labels
    )

    docs = with_colliding_columns(
        queries.read_table(spark, data_dir, "documents"), "score", "kept", "rate"
    )
    results = []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())
        assert_colliding_columns_preserved(results[-1])
    classified_ids, filtered_ids, deduped_ids, mixed_ids, encoded_ids = (
        [row.doc_id for row in rows] for rows in results
    )

    assert set(classified_ids) - set(edge_cases) == {*clean, *too_short, *duplicates}
    assert set(filtered_ids) == {*clean, *duplicates}
    assert sorted(deduped_ids) == list(clean)
    assert all(
        (row.text, row.n_chars) == (clean[row.doc_id][0], len(row.text))
        for row in results[2]
    )
    assert len(set(mixed_ids)) == len(mixed_ids) and sorted(encoded_ids) == sorted(
        mixed_ids
    )
    shares = {
        lang: n / len(mixed_ids)
        for lang, n in Counter(langs[n] for n in mixed_ids).items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.06)
    codec = queries.load_production_codec()
    assert all(
        row.round_trip and codec.text_of(row.token_ids) == clean[row.doc_id][0]
        for row in results[-1]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path))
    assert "token_ids" in result_df.columns and result_df.isEmpty()


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(
        spark, tmp_path, documents=make_document_rows(["a", "b", "c"])
    )
    output_dir = str(tmp_path / "corpus")
    started_stages = []

    def patch_stages(**conditions: str) -> None:
        def run_stage(name, spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, partial(run_stage, name)) for name in conditions],
        )

    patch_stages(
        first="doc_id > 0", second="assert_true(doc_id < 2, 'stopped') IS NULL"
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main([data_dir, output_dir])
    patch_stages(first="doc_id > 0", second="doc_id < 2")
    assert corpus_pipeline.build(spark, data_dir, output_dir) == {
        "first": 2,
        "second": 1,
    }
    assert started_stages == ["first", "second", "second"]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/second"), "doc_id", "text"
    ) == [(1, "b")]
