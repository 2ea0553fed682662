"""Line-level cleaning: remove non-prose lines, then flag documents by the share of words removed.

The rules are based on C4 (Raffel et al., 2020) and RefinedWeb (Penedo et al., 2023). Each
document is evaluated independently, so the job is a single scan with no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm import arrays
from tripyard.llm.arrays import Words
from tripyard.llm.corpus import with_text_columns

SYMBOLS = b"#*$%&|<>"
NOISE = b"#*$%&<>{}^~=\\!"

SENTENCE_END = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？؟।]"""
MENU_SEPARATOR = r"\s(\||»|›|>|•|·|::)\s"
MENU_ENTRY = (
    r"(?i)^\W*(home|menu|search|next|previous|back to top|skip to (main )?content|about us"
    r"|contact( us)?|(log|sign) ?(in|out|up)|register|read more|share|page \d+( of \d+)?)\W*$"
)
BOILERPLATE = (
    r"(?i)all rights reserved|privacy policy|terms of (use|service)|cookie (policy|settings)"
    r"|uses? (of )?cookies|accept (all )?cookies|enable javascript"
    r"|javascript is (disabled|required)"
    r"|lorem ipsum|subscribe to our|follow us on|click here|powered by|add to (cart|basket)"
    r"|^\W*\d+ (likes|shares|comments|views)\W*$"
)
# Longer lines are treated as prose that merely mentions a boilerplate phrase.
MAX_BOILERPLATE_WORDS = 30


@dataclass(frozen=True)
class _Lines:
    """The lines of a chunk of texts, with cached features shared by the rules."""

    text: pa.Array

    @cached_property
    def ragged(self) -> tuple[np.ndarray, np.ndarray]:
        return arrays.to_ragged_bytes(self.text)

    @cached_property
    def words(self) -> Words:
        return Words.of_bytes(*self.ragged)

    def count(self, byte_values: bytes | range) -> np.ndarray:
        data, bounds = self.ragged
        table = bytes(byte in byte_values for byte in range(256))
        return arrays.row_counts(
            np.frombuffer(data.tobytes().translate(table), bool), bounds
        )

    def match(self, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(self.text, pattern).to_numpy(
            zero_copy_only=False
        )


def _is_navigation(lines: _Lines) -> np.ndarray:
    n_separators = pc.count_substring_regex(lines.text, MENU_SEPARATOR).to_numpy()
    return (5 * n_separators >= lines.words.counts) | lines.match(MENU_ENTRY)


def _is_boilerplate(lines: _Lines) -> np.ndarray:
    return (lines.words.counts <= MAX_BOILERPLATE_WORDS) & lines.match(BOILERPLATE)


def _is_noisy(lines: _Lines) -> np.ndarray:
    n_noise_chars = lines.count(NOISE)
    return (n_noise_chars >= 3) & (2 * n_noise_chars > lines.words.counts)


def _is_mostly_uppercase(lines: _Lines) -> np.ndarray:
    n_uppercase = lines.count(range(ord("A"), ord("Z") + 1))
    return (n_uppercase >= 10) & (2 * n_uppercase > np.diff(lines.ragged[1]))


def _is_unpunctuated(lines: _Lines) -> np.ndarray:
    return ~lines.match(SENTENCE_END)


# Order matters: a line is counted only under the first rule it fails.
LINE_RULES: dict[str, Callable[[_Lines], np.ndarray]] = {
    "navigation": _is_navigation,
    "boilerplate": _is_boilerplate,
    "noisy": _is_noisy,
    "shouting": _is_mostly_uppercase,
    "unpunctuated": _is_unpunctuated,
}
METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
REMOVAL_COUNT_COLUMNS = ["lost_words", *(f"{rule}_lines" for rule in LINE_RULES)]


def clean_lines(
    docs: DataFrame,
    *,
    max_lost_share: float = 0.3,
    min_words: int = 50,
    max_repeat_share: float = 0.5,
) -> DataFrame:
    """Add `clean_text`, quality metrics, removal counts and a `kept` flag for each `text`.

    `clean_text` excludes lines that fail one of `LINE_RULES` or duplicate an earlier line.
    `lost_words` counts the words removed, and `<rule>_lines` counts the lines removed by each rule.
    Blank lines are preserved.

    Metrics are computed on the original text: `n_words`, `word_chars` (code points in words),
    `n_symbols`, `n_dup_lines`, and `n_repeat_words` (words covered by a repeated trigram).
    `base_failed` flags text that is too short or too repetitive. `kept` is true if the document
    passes both checks and at most `max_lost_share` of its words are removed.

    Null text is treated as empty: all counts are zero and it fails the length check. Each row's
    result depends only on its full text, so duplicate rows get identical results. Input columns
    are preserved unless an output column has the same name.
    """
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in METRIC_COLUMNS + REMOVAL_COUNT_COLUMNS),
            "clean_text string",
        ]
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        F.col("n_repeat_words") > max_repeat_share * n_words
    )
    return with_text_columns(docs, _clean_chunk, schema).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("lost_words") <= max_lost_share * n_words),
        }
    )


def _clean_chunk(texts: pa.Array) -> dict:
    line_lists = pc.split_pattern(texts.cast(pa.string()), "\n")
    lines = _Lines(line_lists.values)
    bounds = line_lists.offsets.to_numpy()
    sum_per_doc = partial(arrays.row_sums, bounds=bounds)
    words = lines.words
    word_bounds = words.bounds[bounds]

    non_blank = words.counts > 0
    line_keys = _codes(lines.text) * len(texts) + arrays.offsets_to_row_indices(bounds)
    is_duplicate = non_blank & pd.Series(line_keys).duplicated().to_numpy()
    removed = np.zeros_like(non_blank)
    removal_counts = {}
    for rule, predicate in LINE_RULES.items():
        fails_rule = non_blank & ~removed & predicate(lines)
        removal_counts[f"{rule}_lines"] = sum_per_doc(fails_rule)
        removed |= fails_rule
    removed |= is_duplicate

    retained_lines = arrays.list_array(
        lines.text.filter(~removed), arrays.lengths_to_offsets(sum_per_doc(~removed))
    )
    word_bytes = arrays.row_sums(words.ends - words.starts, word_bounds)
    return removal_counts | {
        "n_words": np.diff(word_bounds),
        "word_chars": word_bytes - sum_per_doc(lines.count(range(0x80, 0xC0))),
        "n_symbols": sum_per_doc(lines.count(SYMBOLS)),
        "n_dup_lines": sum_per_doc(is_duplicate),
        "n_repeat_words": _count_repeated_trigram_words(
            _codes(words.strings()), word_bounds
        ),
        "lost_words": sum_per_doc(words.counts * removed),
        "clean_text": pc.binary_join(retained_lines, "\n"),
    }


def _codes(strings: pa.Array) -> np.ndarray:
    """Dictionary-encode strings as small integer codes, one per distinct value."""
    return strings.dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_repeated_trigram_words(
    word_ids: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    doc_idx = arrays.offsets_to_row_indices(bounds)
    starts = np.flatnonzero(doc_idx[:-2] == doc_idx[2:])
    bigrams = (doc_idx[starts] * len(word_ids) + word_ids[starts]) * len(
        word_ids
    ) + word_ids[starts + 1]
    trigrams = pd.factorize(
        pd.factorize(bigrams)[0] * len(word_ids) + word_ids[starts + 2]
    )[0]
    repeat_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    return arrays.row_counts(
        arrays.interval_mask(repeat_starts, repeat_starts + 3, len(word_ids)), bounds
    )
