"""Language identification for multilingual documents.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents" (2014): each character n-gram of a document is drawn from one of its languages.
Expectation-maximisation (EM) estimates their proportions, and a language is selected only if it improves
the log likelihood by more than a penalty. Training and prediction each take one pass over the full texts.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plugcast.llm.frames import with_struct_fields
from plugcast.llm.texts import (
    SPACE_CODE_POINT,
    bucket_counts,
    code_points,
    map_texts,
    iter_text_chunks,
    iter_text_batches,
    subword_hashes,
)

UNDETERMINED = "und"

_COUNTS_SCHEMA = pa.schema({"lang": pa.string(), "bucket": pa.int32(), "n": pa.int64()})
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(pa.string()),
        "proportions": pa.list_(pa.float64()),
    }
)
# Fraction of each language's probability mass that is spread uniformly to cover unseen n-grams.
_SMOOTHING = 0.01
# EM has converged when no proportion changes by more than this.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class NgramConfig:
    """N-gram sizes and hash bucket count. N-grams are extracted from lowercased runs of letters."""

    sizes: tuple[int, ...] = (2, 3, 4)
    bucket_bits: int = 17

    def buckets(self, text: str | None) -> Iterator[np.ndarray]:
        """Yield the hash bucket of every n-gram in the text, one array per chunk."""
        for chunk in iter_text_chunks(text or ""):
            codes = code_points(chunk.lower())
            letters = np.where(
                np.strings.isalpha(codes.view("U1")), codes, SPACE_CODE_POINT
            )
            yield subword_hashes(letters, self.sizes) >> (32 - self.bucket_bits)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram model: ``likelihoods[bucket, i]`` is the bucket's probability in ``languages[i]``."""

    ngrams: NgramConfig
    languages: list[str]
    likelihoods: np.ndarray

    def identify(self, docs: DataFrame, penalty: float = 4.0) -> DataFrame:
        """Add each text's ``languages`` and their ``proportions``, in descending order of proportion.

        ``lang_pred`` and ``score`` hold the top language and its proportion; ties are broken by name.
        Each additional language costs ``penalty`` times the log of the n-gram count. The default is
        several times the Bayesian information criterion's 0.5 because overlapping n-grams are not
        independent. The prediction is ``und`` with score 0 if the text is null or has no letters, or if
        the model has no languages.
        """
        return with_struct_fields(
            docs, map_texts(lambda text: self.predict(text, penalty), _PREDICTION_TYPE)
        )

    def predict(
        self, text: str | None, penalty: float
    ) -> tuple[str, float, list[str], list[float]]:
        buckets, counts = bucket_counts(self.ngrams.buckets(text))
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0, [], []
        likelihoods = self.likelihoods.take(buckets, axis=0).T.astype(
            np.float64, order="C"
        )
        cost = penalty * math.log1p(counts.sum())
        selected, proportions = select_mixture(
            likelihoods, counts.astype(np.float64), cost
        )
        order = np.argsort(-proportions, kind="stable")
        languages = [self.languages[i] for i in selected[order]]
        scores = proportions[order].tolist()
        return languages[0], scores[0], languages, scores


def fit_language_profiles(
    docs: DataFrame, ngrams: NgramConfig = NgramConfig(), max_languages: int = 256
) -> LanguageProfiles:
    """Fit n-gram profiles on the documents with a non-null ``lang``. Rows are not deduplicated.

    Counts are pre-aggregated per partition, so at most one row per partition, language and bucket is
    shuffled. The profiles are sent to every task, so more than ``max_languages`` languages raise a
    ``ValueError``. Languages whose texts contain no letters are omitted.
    """
    labelled_df = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna(subset="lang")
    if labelled_df.select("lang").distinct().count() > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(2**ngrams.bucket_bits, np.int64))
        for batch in batches:
            for lang, text in zip(
                batch["lang"].to_pylist(),
                chain.from_iterable(iter_text_batches(batch["text"])),
            ):
                for buckets in ngrams.buckets(text):
                    np.add.at(counts_by_lang[lang], buckets, 1)
        for lang, lang_counts in counts_by_lang.items():
            nonzero = np.flatnonzero(lang_counts)
            yield pa.record_batch(
                [pa.repeat(lang, len(nonzero)), nonzero, lang_counts[nonzero]],
                _COUNTS_SCHEMA,
            )

    partial_counts_df = labelled_df.mapInArrow(
        count_partition, from_arrow_schema(_COUNTS_SCHEMA)
    )
    totals = (
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((2**ngrams.bucket_bits, len(languages)))
    counts[
        totals["bucket"].to_numpy(), pc.index_in(totals["lang"], languages).to_numpy()
    ] = totals["n"].to_numpy()
    likelihoods = (1 - _SMOOTHING) * counts / counts.sum(axis=0) + _SMOOTHING / len(
        counts
    )
    return LanguageProfiles(
        ngrams, languages.to_pylist(), likelihoods.astype(np.float32)
    )


def fit_mixture(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run EM on n-gram counts and return the proportion of each language (row) and the log likelihood."""
    frequencies = counts / counts.sum()
    proportions = np.full(len(likelihoods), 1 / len(likelihoods))
    not_converged = len(likelihoods) > 1
    while not_converged:
        updated = proportions * (
            likelihoods @ (frequencies / (proportions @ likelihoods))
        )
        not_converged = np.abs(updated - proportions).max() > _TOLERANCE
        proportions = updated
    return proportions / proportions.sum(), counts @ np.log(proportions @ likelihoods)


def select_mixture(
    likelihoods: np.ndarray, counts: np.ndarray, cost: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and proportions with the best log likelihood minus ``cost`` per language.

    Languages are added greedily, in descending order of their proportion in the full mixture. That
    mixture's likelihood is an upper bound for every subset, which allows early stopping.
    """
    full_proportions, upper_bound = fit_mixture(likelihoods, counts)
    ranked = np.argsort(-full_proportions, kind="stable")
    best_mixture, best_score = None, -math.inf
    for size in range(1, len(ranked) + 1):
        if upper_bound - size * cost <= best_score:
            break
        proportions, log_likelihood = fit_mixture(likelihoods[ranked[:size]], counts)
        if log_likelihood - size * cost > best_score:
            best_mixture = (ranked[:size], proportions)
            best_score = log_likelihood - size * cost
    return best_mixture
