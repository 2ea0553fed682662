"""Corpus table definitions and helpers for applying vectorized functions to a text column."""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tripyard.dataset import input_path
from tripyard.llm.arrays import bounded_slices
from tripyard.operators.frames import broadcast_if_small
from tripyard.session import add_package_to_worker_path, force_skew_join_optimization
from tripyard.storage.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Vectorized code uses tens of bytes of memory per byte of text, so keep the chunks small.
TEXT_CHUNK_BYTES = 1 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint")


def text_digest() -> Column:
    """Return the 16-byte MD5 digest of `text`, used as a deduplication key."""
    return F.unhex(F.md5(text_or_empty()))


def join_texts_by_digest(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Join `text` to narrow rows with a unique `digest`, deduplicating before the shuffle."""
    force_skew_join_optimization(docs.sparkSession)
    texts = docs.select(text_digest().alias("digest"), text_or_empty().alias("text"))
    joined = texts.join(broadcast_if_small(materialize(digests, "wanted")), "digest")
    return joined.dropDuplicates(["digest"])


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the stable hash of `doc_id` assigns it to `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def portions(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of texts in order, with nulls replaced by empty strings.

    Texts are never split, so a chunk holding a single text can exceed `TEXT_CHUNK_BYTES`.
    """
    texts = texts.fill_null("")
    for row_slice in bounded_slices(
        pc.binary_length(texts).to_numpy() + 1, TEXT_CHUNK_BYTES
    ):
        yield texts[row_slice]


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers and cap the Arrow batch size if unset."""
    add_package_to_worker_path(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def with_text_columns(
    docs: DataFrame, compute: Callable[[pa.Array], Mapping[str, Any]], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to one chunk of texts at a time.

    Columns with the same names are replaced. Only `text` is sent to Python, with no shuffle.
    """
    prepare_workers(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def to_struct_array(columns: Mapping[str, Any]) -> pa.Array:
        arrays = [_to_arrow_array(columns[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @F.arrow_udf(output_schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        results = [to_struct_array(compute(chunk)) for chunk in portions(texts)]
        # Workers are reused, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(results, pa.struct(fields)).combine_chunks()

    # `inline` blocks predicate pushdown, which would otherwise evaluate the UDF twice.
    return docs.drop(*output_schema.names).select(
        "*", F.inline(F.array(compute_columns("text")))
    )


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, dtype: pa.DataType
) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
