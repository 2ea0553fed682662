"""Five-stage pipeline that turns raw documents into training tokens.

Each stage is written as Parquet to the shared scratch directory and read back by the next, so losing
an executor recomputes at most part of one stage. Its files are deleted once the next stage is written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import bpe, mixing, near_dedup, pii, toxicity
from tripyard.llm.corpus import in_fold, read_table, text_or_empty
from tripyard.llm.queries import SOURCE_WEIGHT_CYCLE, TOXICITY_TEST_FOLD
from tripyard.storage.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in `sf_dir` and drop toxic documents. Keep null and empty texts."""
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(*TOXICITY_TEST_FOLD))
    model = toxicity.train_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return toxicity.drop_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return near_dedup.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute `n_chars` for modified texts. No rows are dropped."""
    return pii.redact(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Drop texts without words."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(SOURCE_WEIGHT_CYCLE))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode back to its text. Null text has no tokens."""
    lossless = (F.col("decoded_text") == text_or_empty()).alias("lossless")
    encoded = bpe.with_token_ids(docs, decode=True)
    return encoded.select("doc_id", "lang", "source", "token_ids", "n_tokens", lossless)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name, superseding=docs)
    return docs
