"""Helpers for building small test corpora. All texts, hosts and labels in these tests are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table, table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\x00",
    "42 ... !",
    "한 줄 😀\u00a0É\u2028x",
    "a",
    "a a a a a a a",
]

# Names of the operators' internal columns, in upper or lower case, plus one name that needs quoting.
COLLIDING_COLUMNS = [
    "key",
    "KEY_",
    "value",
    "found",
    "wanted",
    "row",
    "node",
    "count",
    "pos",
    "statistics",
    "a.b",
]


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghij") -> str:
    """Generate random text in which about half of the words are short, high-frequency ones."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.choice([2, 2, 5, 7])))
        for _ in range(n_words)
    )


def make_document_rows(texts: list[str | None], lang: str | None = "en") -> list[tuple]:
    return [
        (doc_id, text, lang, "src", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, SCHEMAS["documents"])


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, SCHEMAS["pages"])


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` and ``output_columns``, each with its own name as the value."""
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in [*COLLIDING_COLUMNS, *output_columns]),
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(
        "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
    )


def write_corpus(
    spark: SparkSession, folder: Path, **rows_by_table: list[tuple]
) -> str:
    """Write all four corpus tables to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(spark, rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
