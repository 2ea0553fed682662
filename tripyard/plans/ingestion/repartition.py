"""Repartition monthly files into a fixed number of evenly sized Parquet files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.dataset import row_position_hash, read_input
from tripyard.fleets import file_month
from tripyard.functions.money import cents, cents_to_dollars
from tripyard.storage import files
from tripyard.storage.scratch import materialize, create_scratch_folder

FILES_PER_MONTH = 4

# Building each file from this many small hash buckets keeps size differences under 1%.
_BUCKETS_PER_FILE = 256


def rewrite_evenly(
    trips: DataFrame, destination: str, files_per_month: int = FILES_PER_MONTH
) -> None:
    """Write each `source_file` of a Parquet scan to its own partition under `year=` and `month=`.

    Rows are hashed into buckets by stored position, so duplicates do not cause skew. Counting the
    buckets first lets one shuffle balance the files of all months. Hashing directly to a file
    would leave small months skewed, and `repartition` would need one job per month.
    """
    bucket_key = ["source_file", "lot"]
    bucketed = trips.withColumn(
        "lot", F.pmod(row_position_hash(), files_per_month * _BUCKETS_PER_FILE)
    )
    month_window = Window.partitionBy("source_file")
    rows_before = F.sum("count").over(month_window.orderBy("lot")) - F.col("count")
    file_index = F.floor(
        rows_before * files_per_month / F.sum("count").over(month_window)
    )
    bucket_mapping = materialize(
        bucketed.groupBy(*bucket_key)
        .count()
        .select(*bucket_key, file_index.alias("slot")),
        "lots",
    )

    # Assign each output file a unique partition ID so that it is written by its own task.
    output_files = bucket_mapping.select("source_file", "slot").distinct()
    partition_ids = output_files.withColumn(
        "task", F.row_number().over(Window.orderBy(*output_files.columns)) - 1
    )
    month_start = file_month("source_file")
    (
        bucketed.join(
            bucket_mapping.join(partition_ids, ["source_file", "slot"]), bucket_key
        )
        .repartitionById(max(output_files.count(), 1), "task")
        .select(
            *trips.columns,
            F.year(month_start).alias("year"),
            F.month(month_start).alias("month"),
            F.col("source_file").alias("source"),
        )
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(destination, mode="overwrite", partitionBy=["year", "month", "source"])
    )


def summarize_file_balance(df: DataFrame) -> DataFrame:
    """Return row count, revenue and output file statistics per `source_file` of a Parquet scan."""
    per_file = df.groupBy("source_file", "_metadata.file_path").agg(
        F.count("*").alias("rows"), F.sum(cents("total_amount")).alias("cents")
    )
    return per_file.groupBy("source_file").agg(
        F.sum("rows").alias("row_count"),
        cents_to_dollars(F.sum("cents")).alias("total_amount"),
        F.count("*").alias("file_count"),
        F.min("rows").alias("smallest_file_rows"),
        F.max("rows").alias("largest_file_rows"),
    )


def yellow_repartition_write(
    spark: SparkSession, data_dir: str, files_per_month: int = FILES_PER_MONTH
) -> DataFrame:
    """Rewrite each month of yellow trips as evenly sized files, and summarize the output.

    Even file sizes avoid task skew downstream. The summary is computed only from the written files.
    """
    trips = read_input(spark, data_dir, "yellow_trips")
    destination = create_scratch_folder(spark, "even-files")
    rewrite_evenly(trips, destination, files_per_month)
    reader = spark.read.schema(trips.schema).option("recursiveFileLookup", True)
    return summarize_file_balance(reader.parquet(files.escape_glob(destination)))
