"""Jobs that run each corpus operator on the tables in a directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.compression import judge_compression
from fleetlens.llm.corpus import read_corpus, text_of, split_words
from fleetlens.llm.fingerprints import fingerprint_documents
from fleetlens.llm.licenses import scan_licenses
from fleetlens.llm.mixing import Recipe, cyclic_weights, mix_sources
from fleetlens.llm.near_duplicates import near_duplicate_classes
from fleetlens.llm.pieces import encode_documents
from fleetlens.llm.sharding import assign_shards, create_or_update_slot_map
from fleetlens.llm.substrings import remove_repeated_passages
from fleetlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from fleetlens.llm.urls import (
    UNWANTED_PATTERNS,
    apply_url_rules,
    pattern_rule,
    site_rule,
)
from fleetlens.session import resolve_output_folder

TRAINING_MIX = Recipe(cyclic_weights((5, 2, 1)), volume=1.5, max_epochs=2)

URL_RULES = (
    site_rule("allow", "com", "/"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
    *(pattern_rule("block", pattern) for pattern in UNWANTED_PATTERNS),
)


def _texts(spark: SparkSession, source: str) -> DataFrame:
    return read_corpus(spark, source).select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus, holding out a quarter of the labels."""
    labels = read_corpus(spark, source, "labels").where(~_is_held_out())
    return fit_toxicity(_texts(spark, source), labels)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity after deobfuscation and flag the holdout set."""
    scored = score_toxicity(_texts(spark, source), toxicity_model(spark, source))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's repeated passages of 35+ words and a hash of the remaining words."""
    remaining_text = F.array_join(split_words(text_of()), " ")
    return remove_repeated_passages(_texts(spark, source)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
        "spans",
    )


def weighted_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's fingerprint."""
    return fingerprint_documents(_texts(spark, source))


def slot_shards(
    spark: SparkSession, source: str, output: str | None = None, shards: int = 16
) -> DataFrame:
    """Assign each document a shard and a position (``slot``), using the slot map in ``output``."""
    docs = _texts(spark, source)
    slot_map = create_or_update_slot_map(
        docs, f"{resolve_output_folder(spark, output)}/slot_maps", shards
    )
    sharded = assign_shards(
        docs, slot_map, doc_id=F.col("doc_id"), text_crc32=F.crc32(text_of())
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """Return the license notices found in each document and their locations."""
    return scan_licenses(_texts(spark, source)).drop("text")


def sentence_pieces(
    spark: SparkSession, source: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    return encode_documents(_texts(spark, source), model_file).drop("text")


def compression_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word statistics, compression ratios and quality filter result."""
    metrics = judge_compression(_texts(spark, source)).drop("text")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return metrics.select(
        *leading_cols, *[name for name in metrics.columns if name not in leading_cols]
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_corpus(spark, source).select("doc_id", "text", "source")
    return mix_sources(docs, TRAINING_MIX).usage()


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    pages = read_corpus(spark, source, "pages").select("page_id", "url")
    verdicts = apply_url_rules(pages, URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 on five-word shingles."""
    return near_duplicate_classes(_texts(spark, source))
