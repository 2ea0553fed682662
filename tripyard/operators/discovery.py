"""Schema discovery for nested JSON documents.

The documents are the objects in one array field of each JSON page. Spark expressions cannot recurse
to arbitrary depth, so each task traverses its own pages and counts the paths and types. Only those
counts are shuffled.
"""

import json
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.nested import PATH_SEPARATOR

# The key path to a value, where None denotes an array element.
Path = tuple[str | None, ...]

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    float: "float",
    bool: "boolean",
    type(None): "null",
}
_INT64 = range(-(2**63), 2**63)


def profile_json_paths(pages: DataFrame, column: str, list_key: str) -> DataFrame:
    """Count the `occurrences` of each `path` and `json_type`, and the `documents` containing it.

    Path keys are joined with a double underscore, and `[]` denotes array elements.
    """

    def format_path(path: Path) -> str:
        segments = ("[]" if key is None else PATH_SEPARATOR + key for key in path)
        return (
            "".join(segments)
            .removeprefix(PATH_SEPARATOR)
            .encode(errors="replace")
            .decode()
        )

    def parse_documents(text: str | None) -> list[dict]:
        try:
            # `int` rejects NaN and Infinity, which are not valid JSON.
            items = json.loads(text, parse_constant=int)[list_key]
        except (ValueError, TypeError, KeyError, RecursionError):
            return []
        return (
            [doc for doc in items if isinstance(doc, dict)]
            if isinstance(items, list)
            else []
        )

    def walk_paths(parent: dict | list, path: Path = ()) -> Iterator[tuple[Path, str]]:
        children = (
            parent.items() if isinstance(parent, dict) else ((None, v) for v in parent)
        )
        for key, value in children:
            dtype = _JSON_TYPES[type(value)]
            yield (*path, key), (
                "float" if dtype == "integer" and value not in _INT64 else dtype
            )
            if dtype in ("object", "array"):
                yield from walk_paths(value, (*path, key))

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            format_cached, occurrences, doc_counts = (
                cache(format_path),
                Counter(),
                Counter(),
            )
            for text in batch[0]:
                for document in parse_documents(text.as_py()):
                    fields = [
                        (format_cached(path), dtype)
                        for path, dtype in walk_paths(document)
                    ]
                    occurrences.update(fields)
                    doc_counts.update(set(fields))
            rows = [
                (*field, count, doc_counts[field])
                for field, count in occurrences.items()
            ]
            if rows:
                columns = [pa.array(values) for values in zip(*rows, strict=True)]
                yield pa.record_batch(
                    columns, ["path", "json_type", "occurrences", "documents"]
                )

    schema = "path string, json_type string, occurrences bigint, documents bigint"
    return (
        pages.select(column)
        .mapInArrow(count_paths, schema)
        .groupBy("path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("documents").alias("documents"),
        )
    )
