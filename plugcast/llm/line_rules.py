"""Quality rules based on per-host line frequency (boilerplate) and per-document text statistics.

All rules are Spark SQL expressions. Lines are hashed map-side, so only the hashes are shuffled for
counting.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugcast.cluster import materialize
from plugcast.llm.frames import (
    WORD,
    join_lookup,
    document_key,
    join_aggregate,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
    words,
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NGRAM_SIZE = 3
_POSITION_BITS = 32
# Broadcast the boilerplate table up to this many lines (tens of megabytes); above that, shuffle the texts.
_BROADCAST_MAX_LINES = 300_000


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate on a host if it appears in more than ``max_line_documents`` of the host's
    documents and in more than ``max_line_share`` of them. The first threshold protects small hosts; the
    second preserves frequently quoted sentences on large ones. A document is rejected if more than
    ``max_removed_share`` of its words are boilerplate.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.01
    max_removed_share: float = 0.5
    min_words: int = 50
    max_repeat_share: float = 0.5


def apply_rules(
    docs: DataFrame, host: str = "source", limits: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Add the ``with_text_statistics`` columns and the following:

    - ``base_failed``: the text has too few words or too much repetition,
    - ``kept``: the text passes the base rules and does not exceed ``max_removed_share``,
    - ``n_removed_lines`` and ``n_removed_words``: the amount of boilerplate removed,
    - ``clean_text``: the remaining lines, unchanged; null if the text is null.

    Lines are compared after normalising case, whitespace and digits; blank lines are never removed.
    Document frequency counts distinct texts, so exact duplicates and repeated rows do not cause their
    lines to be flagged as boilerplate. Documents with a null or empty ``host`` are grouped as one host.
    """
    boilerplate_df = materialize(
        _find_boilerplate_lines(docs, host, limits), "boilerplate"
    )
    if (
        boilerplate_df.agg(F.sum(F.size("positions"))).first()[0] or 0
    ) <= _BROADCAST_MAX_LINES:
        boilerplate_df = F.broadcast(boilerplate_df)
    n_words = F.col("n_words")
    base_failed = (n_words < limits.min_words) | (
        F.col("n_repeat_words") > limits.max_repeat_share * n_words
    )

    def build_rule_columns(boilerplate: Column) -> dict[str, Column]:
        n_removed_words = F.coalesce(boilerplate["n_words"], F.lit(0))
        return {
            "base_failed": base_failed,
            "kept": ~base_failed
            & (n_removed_words <= limits.max_removed_share * n_words),
            "n_removed_lines": F.coalesce(
                F.array_size(boilerplate["positions"]), F.lit(0)
            ).cast("long"),
            "n_removed_words": n_removed_words,
            "clean_text": F.when(boilerplate.isNull(), F.col("text")).otherwise(
                _remove_lines(boilerplate["positions"])
            ),
        }

    return join_lookup(
        with_text_statistics(docs),
        document_key(host),
        boilerplate_df,
        build_rule_columns,
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the following counts over each full text, all 0 if the text is null or empty:

    - ``n_words`` and ``word_chars``: the number of words and their total length,
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``,
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line,
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    """
    non_blank_lines = F.filter(_split_lines(), lambda line: line.rlike(WORD))

    def compute_statistics(tokens: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(null_to_empty("text"), F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _let(
                _repeated_ngram_positions(tokens), _count_covered_words
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # The generator (explode) blocks predicate pushdown, so filtering on the counts does not recompute them.
    stats_col = unique_column_name(docs, "statistics")
    stats_df = docs.withColumn(
        stats_col, F.explode(F.transform(F.array(words("text")), compute_statistics))
    )
    return with_struct_fields(stats_df, F.col(stats_col)).drop(stats_col)


def _find_boilerplate_lines(
    docs: DataFrame, host: str, limits: RuleThresholds
) -> DataFrame:
    """Return the ``positions`` and total ``n_words`` of boilerplate lines, per document ``key`` that has any."""

    def hash_line(line: Column) -> Column:
        normalized = F.trim(
            F.regexp_replace(F.lower(line), r"[\x09-\x0D]\s*| \s+", " ")
        )
        return _let(F.regexp_replace(normalized, "[0-9]+", "0"), build_line_struct)

    def build_line_struct(normalized: Column) -> Column:
        n_spaces = F.octet_length(normalized) - F.octet_length(
            F.replace(normalized, F.lit(" "))
        )
        return F.struct(
            F.xxhash64(normalized).alias("line"),
            F.when(normalized != "", n_spaces + 1).alias("n_words"),
        )

    hashed_df = docs.select(
        document_key(host).alias("key"),
        F.xxhash64(null_to_empty(host)).alias("host"),
        F.transform(_split_lines(), hash_line).alias("lines"),
    )
    hashed_df = materialize(hashed_df, "line-hashes")
    lines_df = hashed_df.select("key", "host", F.posexplode("lines")).select(
        "key", "host", "pos", "col.*"
    )
    lines_df = lines_df.filter("n_words IS NOT NULL")

    n_distinct_texts = F.count_distinct("key.content")
    host_counts_df = hashed_df.groupBy("host").agg(
        n_distinct_texts.alias("host_documents")
    )
    line_counts_df = lines_df.groupBy("host", "line").agg(
        n_distinct_texts.alias("documents")
    )
    frequent_df = join_aggregate(
        line_counts_df.filter(F.col("documents") > limits.max_line_documents),
        host_counts_df,
        ["host"],
    )
    frequent_df = frequent_df.filter(
        F.col("documents") > limits.max_line_share * F.col("host_documents")
    )

    matched_df = (
        lines_df.join(frequent_df, ["host", "line"], "left_semi")
        .select("key", "pos", "n_words")
        .distinct()
    )
    positions = F.collect_list("pos").alias("positions")
    return matched_df.groupBy("key").agg(positions, F.sum("n_words").alias("n_words"))


def _split_lines() -> Column:
    return F.split(null_to_empty("text"), "\n")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than once per element in nested lambdas."""
    return F.transform(F.array(value), func)[0]


def _remove_lines(positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return _let(_split_lines(), join_remaining_lines)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` is not unique. ``key`` must be the items' leading sort key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_item = F.get(sorted_items, i - 1)
            next_item = F.get(sorted_items, i + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return _let(F.sort_array(items), filter_duplicates)


def _repeated_ngram_positions(tokens: Column) -> Column:
    """Return the sorted start positions of the word trigrams that occur more than once.

    Sorting integers is much cheaper than sorting strings, so trigrams are first sorted by a hash packed
    with their position. Only the few candidates with a duplicate hash are then compared by their words.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(_NGRAM_SIZE)]

    def pack_hash_and_position(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(
            start
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    start_tokens = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - (_NGRAM_SIZE - 1), F.lit(0))
    )
    candidates = _find_duplicates(
        F.transform(start_tokens, pack_hash_and_position),
        lambda n: F.shiftright(n, _POSITION_BITS),
    )
    return F.sort_array(
        _find_duplicates(
            F.transform(candidates, unpack_ngram), lambda item: item["words"]
        )["start"]
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at ``starts``, which must be sorted in ascending order."""
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_NGRAM_SIZE)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda total, count: total + count)
