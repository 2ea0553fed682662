"""Utilities for listing paths and handling small text files on Hadoop-compatible file systems."""

import re
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripyard.session import get_java_class

_HIDDEN_PREFIXES = ("_", ".")
_CHECKPOINT_FILE_MANAGER_CLASS = (
    "org.apache.spark.sql.execution.streaming.checkpointing.CheckpointFileManager"
)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def _iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    names = (status.getPath().getName() for status in statuses)
    return (name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those that Spark treats as hidden."""
    return sorted(_iter_visible_names(spark, folder))


def find_any_entry(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any visible entry, or None, without fetching every name from the JVM."""
    return next(
        (f"{folder}/{name}" for name in _iter_visible_names(spark, folder)), None
    )


def list_source_names(spark: SparkSession, folder: str) -> list[str]:
    """Like `list_names`, but raise on a missing folder so it is not mistaken for empty input."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    return list_names(spark, folder)


def move_entries(spark: SparkSession, source: str, target: str) -> None:
    """Move the visible contents of one folder into another, merging folders of the same name."""
    make_folder(spark, target)
    for name in list_names(spark, source):
        fs, destination = resolve_hadoop_path(spark, f"{target}/{name}")
        if fs.isDirectory(destination):
            move_entries(spark, f"{source}/{name}", f"{target}/{name}")
        elif not fs.rename(
            resolve_hadoop_path(spark, f"{source}/{name}")[1], destination
        ):
            raise OSError(f"could not move {source}/{name} to {target}")


def partition_folder(spark: SparkSession, column: str, value: str) -> str:
    """Return the `column=value` folder name that Spark uses for a partition."""
    catalog_utils = get_java_class(
        spark, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(column, value)


def extract_entry_name(
    spark: SparkSession, folder: str, file_uri: str = "_metadata.file_path"
) -> Column:
    """Extract the name of the file or subfolder directly under `folder` from each file URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    path = F.regexp_replace(file_uri, "^[^/]*(//[^/]*)?/", "")
    encoded_name = F.split(path, "/")[fs.makeQualified(hadoop_path).depth()]
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 file, inferring compression from its extension."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    codec_factory_class = get_java_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory_class(fs.getConf()).getCodec(hadoop_path)
    with closing(fs.open(hadoop_path)) as raw_stream:
        stream = codec.createInputStream(raw_stream) if codec else raw_stream
        stream_reader = get_java_class(spark, "java.io.InputStreamReader")(
            stream, "UTF-8"
        )
        with closing(
            get_java_class(spark, "java.io.BufferedReader")(stream_reader)
        ) as reader:
            return (reader.readLine() or "").removeprefix("\ufeff")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, so a crash leaves the previous contents readable."""
    manager_class = get_java_class(spark, _CHECKPOINT_FILE_MANAGER_CLASS)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    with closing(
        manager_class.create(hadoop_path, hadoop_conf).createAtomic(hadoop_path, True)
    ) as stream:
        stream.write(text.encode())


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
