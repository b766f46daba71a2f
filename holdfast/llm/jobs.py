"""Jobs that apply one corpus operator to a full table in a data directory, with per-row results."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from holdfast.llm.bpe import BpeCodec
from holdfast.llm.cross_entropy import score_documents
from holdfast.llm.fingerprints import BottomKSketcher
from holdfast.llm.html_text import extract_text
from holdfast.llm.jaccard import JaccardJoin
from holdfast.llm.mixing import Mixture, MixtureConfig, Sizes, Weights
from holdfast.llm.quality import QualityEvaluator
from holdfast.llm.repeats import remove_repeats
from holdfast.llm.token_counts import count_tokens
from holdfast.llm.url_rules import UrlRule, apply_url_rules
from holdfast.runtime import limit_arrow_batch_size
from holdfast.sources.tables import table_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096

MIX_CONFIG = MixtureConfig(share=1.5, max_epochs=2)
MIX_WEIGHTS = (3, 1, 2)

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table))


def rotating_weights(sizes: Sizes) -> Weights:
    """Assign the mix weights to sources round-robin, in code point order with null last."""
    return dict(zip(sizes, cycle(MIX_WEIGHTS)))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context window."""
    counts = count_tokens(
        read_corpus(spark, data_dir), COUNTING_TOKENIZER, tokenizer_dir
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with at least 90% Jaccard similarity on three-word shingles."""
    return JaccardJoin(read_corpus(spark, data_dir), words=3, percent=90).components()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by weight and report the number of words sampled from each document."""
    return Mixture(read_corpus(spark, data_dir), rotating_weights, MIX_CONFIG).usage()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100 bytes or more and report what is removed and kept per document."""
    deduplicated_df = remove_repeats(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a mergeable sketch and an estimated distinct shingle count for each document."""
    limit_arrow_batch_size(spark)
    sketcher = BottomKSketcher()
    sketches_df = read_corpus(spark, data_dir).withColumn(
        "sketch", sketcher.sketch("text")
    )
    distinct_shingles = sketcher.distinct_count("sketch").alias("distinct_shingles")
    return sketches_df.select("doc_id", "sketch", distinct_shingles)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching URL rule."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, URL_RULES).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules, using its source as the host."""
    verdicts = QualityEvaluator(read_corpus(spark, data_dir)).verdicts()
    return verdicts.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "failed", "host", "host_rate", "host_kept"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text."""
    pages = extract_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report checksums of its token IDs and decoded text."""
    round_trip = BpeCodec(spark, ENCODING_TOKENIZER, tokenizer_dir).round_trip("text")
    round_trip_df = read_corpus(spark, data_dir).select(
        "doc_id", round_trip.alias("trip")
    )
    return round_trip_df.select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("trip.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy against documents labeled high-quality and non-toxic."""
    labels = read_corpus(spark, data_dir, "labels")
    target_labels = labels.where((col("quality") == 1) & (col("toxic") == 0))
    return score_documents(read_corpus(spark, data_dir), target_labels)


JOBS = (
    url_verdicts,
    page_texts,
    quality_verdicts,
    cross_entropy_scores,
    jaccard_components,
    repeated_passages,
    document_fingerprints,
    source_mix,
    token_counts,
    bpe_round_trip,
)
