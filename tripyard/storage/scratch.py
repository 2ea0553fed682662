"""Working folders inside the shared folder that `spark.checkpoint.dir` names.

Intermediate results are written there, so they outlive any executor. Every folder gets a fresh
random name, and only folders made here are ever removed.
"""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tripyard.session import is_local
from tripyard.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class TempFolder:
    """A temporary folder in `parent`, created with a unique name so that it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._system, self._location = files.resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)


_materialized_folders: WeakKeyDictionary[DataFrame, TempFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to the temp folder."""
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    folder = configured_folder or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder that is deleted on application exit, and return its path."""
    return _create_temp_folder(spark, label).path


def _create_temp_folder(spark: SparkSession, label: str) -> TempFolder:
    folder = TempFolder(spark, get_shared_folder(spark), f"tripyard-{label}")
    folder.remove_on_exit()
    return folder


def materialize(
    rows: DataFrame, label: str, superseding: DataFrame | None = None
) -> DataFrame:
    """Write `rows` to a scratch folder and return a DataFrame that reads them back.

    This truncates the lineage and gives Spark accurate size statistics, so it broadcasts the result
    only when it is small and can split a skewed join against it otherwise.
    If given, the earlier result `superseding` is released after the write completes.
    """
    folder = _create_temp_folder(rows.sparkSession, label)
    rows.write.parquet(f"{folder.path}/rows")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder.path}/rows"
    )
    _materialized_folders[materialized_df] = folder
    if superseding is not None:
        release(superseding)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of `materialize` results no longer in use. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()
