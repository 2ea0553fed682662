"""Train the toxicity model on a bounded sample and use it to score a full corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.corpus import text_digest, with_text_columns
from tripyard.llm.toxicity_model import Settings, ToxicityModel

THRESHOLD = 0.7


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_toxic: int = 1500,
    max_clean: int = 4500,
    max_bytes: int = 16 << 20,
    settings: Settings = Settings(),
) -> ToxicityModel | None:
    """Train a model to predict `labels.toxic` from `text`, or return None if a class is missing.

    At most `max_toxic` toxic and `max_clean` clean ids are sampled by hash, and training uses as
    many of their full texts as fit in `max_bytes`. This also bounds the model size. Null ids,
    labels and texts are skipped, texts are deduplicated, and conflicting labels resolve to toxic.
    """
    sample_key = F.xxhash64(F.lit(settings.seed), "doc_id")
    valid_labels = labels.select("doc_id", "toxic").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    toxic = doc_labels.filter("toxic").orderBy(sample_key).limit(max_toxic)
    clean = doc_labels.filter("NOT toxic").orderBy(sample_key).limit(max_clean)
    cumulative_window = Window.orderBy("digest").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sample = (
        docs.select("doc_id", "text")
        .filter(F.octet_length("text").between(1, max_bytes))
        .join(F.broadcast(toxic.union(clean)), "doc_id")
        .groupBy(text_digest().alias("digest"))
        .agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
        .withColumn("bytes", F.sum(F.octet_length("text")).over(cumulative_window))
        .filter(F.col("bytes") <= max_bytes)
        .toArrow()
    )
    return ToxicityModel.fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), settings
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, else 0).

    The score depends only on `text` and is the maximum over its windows, regardless of text length.
    Null texts and texts with no words score 0, as do all texts if `model` is None. Duplicate rows
    are each scored. Other columns are preserved unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict:
        return {
            "score": (
                broadcast_model.value.score(texts)
                if broadcast_model.value
                else np.zeros(len(texts))
            )
        }

    scored = with_text_columns(docs, score_batch, "score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows that `with_toxicity` predicts to be toxic, leaving the rest unchanged."""
    scored = with_toxicity(
        docs.select("text", F.struct("*").alias("row")), model, threshold
    )
    return scored.filter("predicted = 0").select("row.*")
