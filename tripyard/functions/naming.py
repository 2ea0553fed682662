"""Normalise source field names into column names."""

import re
from collections.abc import Iterable
from itertools import count

_WORD_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")
_SEPARATORS = re.compile(r"[\W_]+")


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. `PULocationID` to `pu_location_id`.

    The result has no leading, trailing or repeated underscores.
    """
    underscored = _SEPARATORS.sub("_", _WORD_BOUNDARY.sub("_", name))
    return underscored.strip("_").lower() or "unnamed"


def snake_case_names(
    names: Iterable[str], *, number_clashes: bool = False
) -> list[str]:
    """Convert names to unique snake case column names.

    A name collision raises `ValueError`, since one column would shadow the other.
    With `number_clashes`, the later name gets a numeric suffix instead.
    """
    source_names: dict[str, str] = {}
    for name in names:
        column = snake_case(name)
        if column in source_names:
            if not number_clashes:
                raise ValueError(
                    f"{source_names[column]!r} and {name!r} collide as column {column!r}"
                )
            column = next(
                f"{column}_{n}" for n in count(2) if f"{column}_{n}" not in source_names
            )
        source_names[column] = name
    return list(source_names)
