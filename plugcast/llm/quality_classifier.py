"""A fastText-style quality classifier based on averaged subword embeddings.

Follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Words and their
character n-grams are hashed to rows of an embedding table, each document's embeddings are mean-pooled,
and a softmax layer produces class probabilities. Both layers are trained jointly by stochastic
gradient descent on a bounded sample. Scoring takes one pass over whole texts, without a shuffle.
"""

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugcast.llm.texts import (
    bucket_counts,
    code_points,
    map_texts,
    iter_text_chunks,
    subword_hashes,
)

_FEATURES_TYPE = pa.struct(
    {"rows": pa.list_(pa.int32()), "shares": pa.list_(pa.float32())}
)
# Tokens never contain spaces, so this sentinel string cannot be a real token.
_REPEATED_WORD_HASH = crc32(b"repeated word")


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    Training collects at most ``max_examples`` labelled documents, each with at most
    ``2 ** bucket_bits`` feature counts, regardless of corpus size or text length.
    """

    max_examples: int = 5000
    ngram_sizes: tuple[int, ...] = (3, 4)
    bucket_bits: int = 17
    dimensions: int = 8
    updates: int = 20_000
    learning_rate: float = 0.1
    seed: int = 0

    def features(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's embedding indices and their mean-pooling weights."""
        indices, counts = bucket_counts(
            map(self._buckets, iter_text_chunks(text or ""))
        )
        return indices.astype(np.int32), (counts / max(counts.sum(), 1)).astype(
            np.float32
        )

    def _buckets(self, text: str) -> np.ndarray:
        tokens = text.split()
        word_hashes = np.fromiter(
            map(crc32, map(str.encode, tokens)), np.uint32, len(tokens)
        )
        # Mean pooling discards word order, so add a marker feature for each consecutively repeated word.
        repeat_hashes = np.full(
            np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
            _REPEATED_WORD_HASH,
            np.uint32,
        )
        ngram_hashes = subword_hashes(code_points(" ".join(tokens)), self.ngram_sizes)
        return np.concatenate([word_hashes, repeat_hashes, ngram_hashes]) >> (
            32 - self.bucket_bits
        )


@dataclass(frozen=True)
class QualityClassifier:
    training: TrainingConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probability(self, text: str | None) -> float:
        """Return the predicted probability of label 1."""
        indices, weights = self.training.features(text)
        return float(
            _softmax(
                weights @ self.embeddings.take(indices, axis=0) @ self.output
                + self.bias
            )[1]
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1. Null or blank texts are scored using only the bias."""
        return docs.withColumn("score", map_texts(self.probability, pa.float64()))

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to documents that score at least ``min_score``, preserving the input columns."""
        return docs.filter(map_texts(self.probability, pa.float64()) >= min_score)


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityClassifier:
    """Train a classifier on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Documents are sampled by a hash of their id, so the sample is independent of row order. Null ids,
    texts and labels are ignored. Rows are deduplicated by id, using the mean label and the first text in
    sort order. With no training examples, every score is 0.5.
    """
    texts = docs.select("doc_id", "text").filter("text IS NOT NULL")
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    valid_labels = valid_labels.join(texts.select("doc_id").distinct(), "doc_id")
    sampled_labels = valid_labels.orderBy(
        F.xxhash64("doc_id", F.lit(config.seed)), "doc_id"
    ).limit(config.max_examples)
    sample = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "label"
    )
    sample = sample.agg(F.min("text").alias("text"))
    examples = sample.select(
        "doc_id", "label", map_texts(config.features, _FEATURES_TYPE).alias("features")
    )
    return _fit_sgd(examples.toArrow(), config)


def _fit_sgd(examples: pa.Table, config: TrainingConfig) -> QualityClassifier:
    """Minimise cross-entropy loss with SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**config.bucket_bits, config.dimensions), np.float32)
    output_weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, 2)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)

    labels = examples["label"].to_numpy()
    features = [
        [field.values.to_numpy() for field in example.values()]
        for example in examples["features"]
    ]
    id_order = np.argsort(examples["doc_id"].to_numpy())
    for step, i in enumerate(
        rng.choice(id_order, config.updates if len(id_order) else 0)
    ):
        lr = config.learning_rate * (1 - step / config.updates)
        indices, weights = features[i]
        vectors = embeddings.take(indices, axis=0)
        pooled = weights @ vectors
        error = _softmax(pooled @ output_weights + bias) - np.float32(
            [1 - labels[i], labels[i]]
        )
        if len(indices):
            # Scale the update so that the change in the pooled embedding is independent of text length.
            embeddings[indices] = vectors - np.outer(
                weights * (lr / (weights @ weights)), output_weights @ error
            )
        output_weights -= lr * np.outer(pooled, error)
        bias -= lr * error
    return QualityClassifier(config, embeddings, output_weights, bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
