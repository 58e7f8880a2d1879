"""Corpus operators configured with production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<name>.parquet``. Models
are trained on 80% of the documents; results flag the rest as ``held_out`` for evaluation.
"""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.cluster import new_scratch_path
from plugcast.llm import language_mixture, line_rules, metric_tree, mixing
from plugcast.llm.frames import held_out, join_aggregate, url_path
from plugcast.llm.minhash import MinHashSimilarity
from plugcast.llm.near_duplicates import find_near_duplicates
from plugcast.llm.piece_codec import PieceCodec, read_codec
from plugcast.llm.quality_classifier import QualityClassifier, train_classifier
from plugcast.llm.style_tree import extract_main_text
from plugcast.llm.url_reputation import ALLOW, BLOCK, Rule, classify_urls
from plugcast.llm.warc import WarcArchive
from plugcast.sources.dataset import Dataset

VOCABULARY_FILE = "piece_bpe_32k.model"
MIN_QUALITY_SCORE = 0.3
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.18, "es": 0.12}
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Dataset(spark, data_dir).path(name))


def load_production_codec(tokenizer_dir: str | None = None) -> PieceCodec:
    """Load the codec from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return read_codec(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def train_production_classifier(
    docs: DataFrame, labels: DataFrame
) -> QualityClassifier:
    """Train a classifier on ``labels.quality``, excluding the held-out documents."""
    train_labels = labels.filter(~held_out(F.col("doc_id")))
    return train_classifier(docs, train_labels.selectExpr("doc_id", "quality AS label"))


def fit_language_mix(docs: DataFrame, max_rate: float) -> mixing.Mixture:
    """Fit sampling rates that target ``LANGUAGE_WEIGHTS``, training on the rows with a ``lang`` label."""
    config = mixing.MixtureConfig(LANGUAGE_WEIGHTS, max_rate)
    return mixing.fit_mixture(docs, docs.selectExpr("text", "lang AS domain"), config)


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and check whether its token ids decode to the original text."""
    encoded = load_production_codec().encode(
        read_table(spark, data_dir, "documents"), verify=True
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, boilerplate counts (detected per source) and filter result."""
    evaluated = line_rules.apply_rules(
        read_table(spark, data_dir, "documents"), host="source"
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *stat_columns,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, quantized in steps of 1/1024."""
    vector = metric_tree.quantize("embedding", 1024).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return metric_tree.top_k(
        metric_tree.build_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's reputation.

    A page's URL path ends in its document id. The page counts as bad if that document is labelled as
    low quality or toxic.
    """
    pages = read_table(spark, data_dir, "pages")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(F.expr("bool_or(quality = 0 OR toxic = 1) AS bad"))
    doc_id = F.regexp_extract(url_path("url"), r"/([0-9]+)(\.html|/)?\z", 1).try_cast(
        "long"
    )
    labelled_pages = join_aggregate(
        pages.select("url", doc_id.alias("doc_id")).dropna(), labels, ["doc_id"]
    )
    classified = classify_urls(pages, labelled_pages, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the languages in each document and their proportions."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out(F.col("doc_id"))
    )
    identified = language_mixture.fit_language_profiles(
        docs.filter("NOT held_out")
    ).identify(docs)
    return identified.select(
        "doc_id", "held_out", "lang_pred", "score", "languages", "proportions"
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates, capped at 4, to reach the target mix at the same corpus size."""
    docs = read_table(spark, data_dir, "documents")
    mixture = fit_language_mix(docs, max_rate=4.0)
    posteriors = [
        F.col("posteriors")[i].alias(f"p_{domain}")
        for i, domain in enumerate(mixture.targets)
    ]
    return mixture.annotate(docs).select(
        "doc_id", "n_tokens", *posteriors, "rate", "copies"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read each URL back through the capture index, and hash the payloads."""
    pages = read_table(spark, data_dir, "pages")
    archive = WarcArchive(spark, new_scratch_path(spark, "archive"))
    archive.write(pages, datetime.now(UTC))
    size = F.octet_length("payload").cast("long").alias("payload_bytes")
    digest = F.sha1("payload").alias("payload_digest")
    return archive.read_urls(pages).select(
        "page_id", size, digest, "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets ``MIN_QUALITY_SCORE``."""
    docs = read_table(spark, data_dir, "documents")
    scored = train_production_classifier(
        docs, read_table(spark, data_dir, "labels")
    ).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by at least 85% Jaccard similarity of five-word shingles."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashSimilarity(percent=85)
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages)
