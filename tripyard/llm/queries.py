"""Queries that apply each operator to a full corpus table and return compact per-row results."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import (
    bpe,
    hamming_search,
    licenses,
    line_quality,
    mixing,
    near_dedup,
    pii,
    substring_dedup,
    toxicity,
)
from tripyard.llm.corpus import in_fold, read_table, word_count
from tripyard.llm.pii_candidates import STRICT_PII_KINDS
from tripyard.llm.ppm import train_ppm_model
from tripyard.llm.token_scoring import score_texts, unigram_model
from tripyard.storage.scratch import materialize

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
# Test folds held out from training, as (remainder, modulus) pairs.
TOXICITY_TEST_FOLD = (1, 3)
LANGUAGE_TEST_FOLD = (2, 7)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Return the k nearest embeddings by sign code for each id divisible by `query_every`."""
    codes = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), hamming_search.sign_code("embedding").alias("code")
    )
    return hamming_search.find_nearest_neighbors(
        codes.filter(F.col("id") % query_every == 0), codes, k
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and removal counts."""
    return line_quality.clean_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *line_quality.METRIC_COLUMNS,
        "base_failed",
        "kept",
        *line_quality.REMOVAL_COUNT_COLUMNS,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence ones."""

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span.kind == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    certain_spans = F.filter("pii_spans", lambda span: span.certain)
    return pii.with_pii_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, STRICT_PII_KINDS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses and rights statements detected in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).drop("text", "detections")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*TOXICITY_TEST_FOLD)
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.with_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact/near-duplicate cluster id (the lowest doc id) and size."""
    clusters = near_dedup.with_copy_classes(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "class_size")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and a word unigram baseline.

    Both models are trained on six sevenths of the documents; the rest are marked `held_out`.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_TEST_FOLD)
    models = {
        "base": unigram_model(docs, ~held_out),
        "ppm": train_ppm_model(docs, ~held_out),
    }
    return score_texts(docs, models).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("base.tokens").alias("n_tokens"),
        F.col("base.known").alias("n_known"),
        F.lit(models["base"].train_tokens).cast("bigint").alias("train_tokens"),
        F.col("base.log10p").alias("base_score"),
        F.col("ppm.log10p").alias("score"),
        (F.col("ppm.log10p") / math.log10(0.5) / F.col("ppm.tokens")).alias(
            "bits_per_byte"
        ),
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 35+ words; return word counts and a digest of the remaining text."""
    deduplicated = substring_dedup.remove_repeated_spans(
        read_table(spark, data_dir, "documents")
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "words"
    )
    plan = mixing.plan_mix(
        sizes, mixing.cyclic_weights(SOURCE_WEIGHT_CYCLE), size=F.col("size")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.with_token_ids(docs, tokenizer, packed=True, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
