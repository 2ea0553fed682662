"""License detection with prioritized regex rules, in pure Spark SQL.

Rules are prefiltered by keyword, so only those with a keyword in the text are evaluated. Matches
are then processed in text order: a match contained in another is suppressed, and partial overlaps
are resolved in favor of the earlier rule. Each row is processed independently, in a single
scan.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import let
from tripyard.llm.corpus import text_or_empty
from tripyard.llm.license_rules import RULES, Rule

BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_TYPE = "struct<priority int, label string, keywords array<string>, pattern string, confidence double>"
# Matches sort in field order. `back` is the negated last word index, so longer matches come first.
_MATCH_TYPE = "struct<start int, back int, priority int, end int, label string, confidence double>"


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Match `rules` and plain `phrases` against each full `text` and add the results as columns.

    `detections` holds the first unsuppressed match per label, with `start` and `end` as zero-based
    word offsets (end exclusive). `score` is the highest confidence of any unsuppressed match, or 0.
    Phrase matches are never suppressed: `n_base` counts them, `first_word` and `last_word` are
    their minimum and maximum start offsets (null if none), and `base_labels` lists their labels.
    `labels` combines the rule and phrase labels, and `n_words` is the word count.

    For matches with the same span, the earlier rule takes precedence. Null text is treated as
    empty, and duplicate rows get identical results. Input columns are preserved unless an output
    column has the same name.
    """
    base_rules = [
        Rule(label, (phrase.split()[-1],), phrase, 0.0)
        for phrase, label in phrases.items()
    ]
    keywords = sorted(
        {keyword for rule in (*rules, *base_rules) for keyword in rule.keywords}
    )

    def scan(words: Column, found_keywords: Column) -> Column:
        matches = F.struct(
            _find_rule_matches(base_rules, words, found_keywords).alias("base"),
            _resolve_overlaps(_find_rule_matches(rules, words, found_keywords)).alias(
                "kept"
            ),
        )
        return let(matches, lambda m: _summary(F.size(words), m["base"], m["kept"]))

    def scan_with_prefilter(words: Column) -> Column:
        found_keywords = F.array_intersect(
            words, _nested_literal(keywords, "array<string>")
        )
        return let(found_keywords, lambda found: scan(words, found))

    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD), 0)
    result = F.inline(F.transform(F.array(words), scan_with_prefilter))
    return docs.drop(*docs.select(result).columns).select("*", result)


def _nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal that Spark constant-folds once, avoiding thousands of expressions."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _find_rule_matches(
    rules: Sequence[Rule], words: Column, found_keywords: Column
) -> Column:
    """Return all matches of rules with a keyword in `found_keywords`, by start, longest first."""
    rule_records = [
        rule._asdict()
        | {"priority": priority, "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])"}
        for priority, rule in enumerate(rules)
    ]
    candidates = F.filter(
        _nested_literal(rule_records, f"array<{_RULE_TYPE}>"),
        lambda rule: F.arrays_overlap(rule["keywords"], found_keywords),
    )
    joined = F.array_join(words, " ")
    matches = let(
        joined, lambda text: F.transform(candidates, lambda rule: _matches(rule, text))
    )
    empty = _nested_literal([], f"array<{_MATCH_TYPE}>")
    return F.when(
        F.size(found_keywords) > 0, F.sort_array(F.flatten(matches))
    ).otherwise(empty)


def _matches(rule: Column, text: Column) -> Column:
    """Return the matches of `rule` in `text` with their word offsets.

    Offsets are found by wrapping each match in brackets and locating the bracketed words. This is
    safe because normalized words contain no ASCII punctuation.
    """

    def find_offsets(words: Column, bracket: str) -> Column:
        offsets = F.transform(words, lambda word, i: F.when(word.contains(bracket), i))
        return F.array_compact(offsets)

    def build_match(first: Column, last: Column) -> Column:
        fields = (
            first,
            -last,
            rule["priority"],
            last + 1,
            rule["label"],
            rule["confidence"],
        )
        return F.struct(*fields).cast(_MATCH_TYPE)

    def extract_matches(bracketed: Column) -> Column:
        marked = F.when(bracketed.contains("["), F.split(bracketed, " ")).otherwise(
            F.array()
        )
        return let(
            marked,
            lambda words: F.zip_with(
                find_offsets(words, "["), find_offsets(words, "]"), build_match
            ),
        )

    return let(F.regexp_replace(text, rule["pattern"], F.lit("[$0]")), extract_matches)


def _resolve_overlaps(matches: Column) -> Column:
    """Resolve overlaps in sorted matches, keeping one pending until no later one can replace it."""

    def build_state(pending: Column, detections: Column, score: Column) -> Column:
        return F.struct(
            pending.alias("held"), detections.alias("detections"), score.alias("score")
        )

    def flush_pending(acc: Column, next_match: Column) -> Column:
        pending = acc["held"]
        detections = acc["detections"]
        is_new = ~F.array_contains(detections["label"], pending["label"])
        detections = F.when(is_new, F.concat(detections, F.array(pending))).otherwise(
            detections
        )
        return build_state(
            next_match, detections, F.greatest(acc["score"], pending["confidence"])
        )

    def merge_match(acc: Column, match: Column) -> Column:
        pending = acc["held"]
        should_replace = (match["end"] > pending["end"]) & (
            match["priority"] < pending["priority"]
        )
        return (
            F.when(
                pending.isNull() | (match["start"] >= pending["end"]),
                flush_pending(acc, match),
            )
            .when(should_replace, build_state(match, acc["detections"], acc["score"]))
            .otherwise(acc)
        )

    null_match = F.lit(None).cast(_MATCH_TYPE)
    initial = build_state(
        null_match, _nested_literal([], f"array<{_MATCH_TYPE}>"), F.lit(0.0)
    )
    return F.aggregate(
        matches, initial, merge_match, lambda acc: flush_pending(acc, null_match)
    )


def _summary(n_words: Column, base_matches: Column, resolved: Column) -> Column:
    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return F.struct(
        n_words.cast("bigint").alias("n_words"),
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(
            F.concat(base_matches["label"], resolved["detections"]["label"])
        ).alias("labels"),
        resolved["score"].alias("score"),
        F.transform(resolved["detections"], lambda m: m.dropFields("back")).alias(
            "detections"
        ),
    )
