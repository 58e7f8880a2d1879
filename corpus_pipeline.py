"""Pipeline that turns raw documents into a tokenized training corpus using ``plugcast.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns.

To run as a resumable job with persisted outputs: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugcast.cluster import materialize
from plugcast.llm import queries
from plugcast.llm.line_rules import apply_rules
from plugcast.llm.near_duplicates import drop_near_duplicates
from plugcast.sources.folders import Folder

log = logging.getLogger(__name__)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table."""
    classifier = queries.train_production_classifier(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return classifier.keep(docs, queries.MIN_QUALITY_SCORE)


def apply_heuristic_filters(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines, and drop documents that are short, repetitive or mostly boilerplate."""
    filtered_df = apply_rules(
        docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    ).filter("kept")
    clean_text = F.col("clean_text")
    cleaned_row = (
        F.col("row")
        .withField("text", clean_text)
        .withField("n_chars", F.length(clean_text).cast("long"))
    )
    return filtered_df.select(cleaned_row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample, without replacement, the largest corpus that matches the target language mix."""
    return queries.fit_language_mix(docs, max_rate=1.0).sample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and record whether the encoding round-trips."""
    return queries.load_production_codec().encode(docs, verify=True).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("quality_rules", apply_heuristic_filters),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix_languages),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), stage_name)
    return docs


def build(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, int]:
    """Like ``run``, but persist each stage's output under ``output_dir``. Return row counts by stage.

    A stage's directory appears only once it is complete and is never overwritten. An interrupted job
    therefore resumes after its last completed stage, and new input requires a new ``output_dir``.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    row_counts = {}
    for stage_name, stage in STAGES:
        stage_dir = Folder(spark, output_dir) / stage_name
        if not stage_dir.exists():
            stage_dir.write_new(stage(spark, docs, sf_dir))
        docs = spark.read.parquet(stage_dir.path)
        row_counts[stage_name] = docs.count()
        log.info(
            "%s: %d documents in %s", stage_name, row_counts[stage_name], stage_dir.path
        )
    return row_counts


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="gets a folder per stage; name it again to resume"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    build(SparkSession.builder.getOrCreate(), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
