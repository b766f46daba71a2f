"""Convert raw documents to training tokens: filter, deduplicate in two passes, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from holdfast.llm.bpe import BpeCodec
from holdfast.llm.corpus import WORD
from holdfast.llm.jaccard import JaccardJoin
from holdfast.llm.jobs import (
    ENCODING_TOKENIZER,
    MIX_CONFIG,
    read_corpus,
    rotating_weights,
)
from holdfast.llm.mixing import Mixture
from holdfast.llm.quality import QualityEvaluator
from holdfast.llm.repeats import strip_repeats
from holdfast.runtime import resolve_output_folder
from holdfast.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null or empty, fail a rule, or come from a low-quality source."""
    return QualityEvaluator(docs).kept_documents()


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster, at 80% Jaccard similarity on five-word shingles.

    Duplicate rows are reduced to one. Texts with no words never match, so all of them are kept.
    """
    return JaccardJoin(docs, words=5, percent=80).first_of_each_component()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier spans of 100+ bytes, then drop documents left with no words."""
    return _measured(strip_repeats(docs).where(col("text").rlike(WORD)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their weights, emitting a document's words once per epoch they are in.

    A null source is weighted like any other. Texts with no words are never sampled.
    """
    return _measured(Mixture(docs, rotating_weights, MIX_CONFIG).documents())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. A null text produces no tokens."""
    encoded = docs.withColumn(
        "token_ids", BpeCodec(spark, ENCODING_TOKENIZER).encode("text")
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the corpus in `sf_dir`. Each stage writes Parquet that the next reads."""
    docs = read_corpus(spark, sf_dir)
    output_path = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_path, name)
    return docs


def _measured(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` after the text has been modified."""
    return docs.withColumn("n_chars", length("text").cast("long"))
