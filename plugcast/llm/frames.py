"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

ResultColumnsFn = Callable[[Column], dict[str, Column]]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split ``text`` on ASCII whitespace. Null input yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment; empty if the URL has no ``://``."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% held-out test split; null for a null id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_key(*content_cols: str) -> Column:
    """Build a composite key from ``doc_id`` and a content hash.

    The hash distinguishes documents with null or duplicate ids, and the id avoids skew on duplicate text.
    """
    return F.struct(
        "doc_id",
        F.xxhash64(*map(null_to_empty, ("text", *content_cols))).alias("content"),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_col = unique_column_name(rows, "value")
    rows = rows.withColumn(temp_col, struct_col)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_lookup(
    rows: DataFrame, key: Column, table: DataFrame, results: ResultColumnsFn
) -> DataFrame:
    """Left join the lookup ``table`` on ``key`` and add the columns returned by ``results``.

    ``results`` receives the matching row as a struct, or null if there is no match. Pass a materialized
    table so that Spark can broadcast it if its files are small, or otherwise split skewed keys across
    tasks with adaptive query execution (AQE).
    """
    key_col = unique_column_name(rows, "wanted")
    match_col = unique_column_name(rows, "found")
    table = table.select(F.struct(*table.columns).alias(match_col))
    joined_df = rows.withColumn(key_col, key).join(
        table, F.col(key_col) == F.col(match_col)["key"], "left"
    )
    return joined_df.withColumns(results(F.col(match_col))).drop(key_col, match_col)


def join_aggregate(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate on its grouping keys, allowing skewed keys to be split across tasks.

    AQE's skew join optimization applies only when both sides come directly from a shuffle. A plain join
    would reuse the aggregate's partitioning and disable it; wrapping the keys in a struct forces a shuffle.
    """
    join_key = unique_column_name(rows, "wrapped")
    rows, totals = (
        df.withColumn(join_key, F.struct(*keys)).drop(*keys) for df in (rows, totals)
    )
    return rows.join(totals, join_key, how).select(f"{join_key}.*", "*").drop(join_key)
