"""Synthetic texts and small DataFrames for testing the corpus operators."""

import random
import re

from pyspark.sql import functions as F

from tripyard.session import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Ünï cödé 日本語 😀\u0085İK\x00x\x1f y",
    "\n\nline.\nline.\n\nline.\r\n",
    "x" * 70_000,
    "a " * 400,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, count):
    rng = random.Random(seed)
    syllables = [
        "ba",
        "do",
        "fi",
        "gu",
        "ke",
        "lo",
        "mi",
        "nu",
        "pa",
        "re",
        "si",
        "té",
        "vo",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(seed, count=100):
    """Generate a text of `count` random words with one sentence per line."""
    words = generate_words(seed, count)
    return "\n".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def documents(spark, texts, ids=None):
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_dataframe(spark, rows, "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(df, *names):
    """Add a passthrough column, plus string columns whose names collide with an operator's columns."""
    return df.withColumns({name: F.lit("clash") for name in ("odd.name", *names)})


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
