"""Executor-side text utilities: size-bounded slicing of Arrow batches and character n-gram hashing."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SPACE_CODE_POINT = ord(" ")

_CHUNK_SIZE = 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WHITESPACE_RE = re.compile(r"\s")


def iter_text_batches(texts: pa.Array) -> Iterator[list[str | None]]:
    """Yield batches of about 1 MB without splitting any text. Invalid UTF-8 is replaced with U+FFFD."""
    end_offsets = pc.binary_length(texts).fill_null(0).to_numpy().cumsum()
    boundaries = [
        0,
        *np.flatnonzero(np.diff(end_offsets // _CHUNK_SIZE)) + 1,
        len(texts),
    ]
    for start, stop in zip(boundaries, boundaries[1:]):
        raw = texts[start:stop].cast(pa.large_binary()).to_pylist()
        yield [None if text is None else text.decode(errors="replace") for text in raw]


def map_texts(func: Callable[[str | None], object], return_type: pa.DataType) -> Column:
    """Apply ``func`` to each value of ``text`` in an Arrow UDF. Only that column is serialized to Python.

    With Spark's default batch size, text batches would use hundreds of megabytes of off-heap memory per
    task, so this sets a small batch size on the session unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_batches(batch):
                yield pa.array([func(text) for text in texts], return_type)

    return F.arrow_udf(map_batches, from_arrow_type(return_type))(
        F.col("text").cast("string")
    )


def iter_text_chunks(text: str) -> Iterator[str]:
    """Split a text at whitespace into chunks of about a million characters."""
    start = 0
    while separator := _WHITESPACE_RE.search(text, start + _CHUNK_SIZE):
        yield text[start : separator.start()]
        start = separator.end()
    yield text[start:]


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text, padded with a space at each end."""
    return np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)


def subword_hashes(char_codes: np.ndarray, ngram_sizes: Sequence[int]) -> np.ndarray:
    """Return 32-bit hashes of each word's character n-grams, which may include the surrounding spaces."""
    in_word = char_codes != SPACE_CODE_POINT
    hashes = char_codes * _HASH_MULTIPLIER
    is_valid = in_word
    hashes_by_size = []
    for size in range(1, max(ngram_sizes) + 1):
        if size > 1:
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ char_codes[size - 1 :]
            ) * _HASH_MULTIPLIER
            is_valid = (
                is_valid[:-1] | in_word[1:]
                if size == 2
                else is_valid[:-1] & in_word[size - 2 : -1]
            )
        if size in ngram_sizes:
            hashes_by_size.append(hashes[is_valid])
    return np.concatenate(hashes_by_size)


def bucket_counts(chunks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bucket ids and their counts across all chunks."""
    chunk_counts = [np.unique(buckets, return_counts=True) for buckets in chunks]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    totals = np.bincount(*map(np.concatenate, zip(*chunk_counts))).astype(np.int64)
    return np.flatnonzero(totals), totals[totals > 0]
