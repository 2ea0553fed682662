"""PII detection and redaction using gradient boosting over candidate spans.

Generators produce overlapping candidate spans, boosted trees score them on format and context, and
thresholds calibrated on held-out examples filter them. Strict-format matches are always kept
without scoring. The model is small and texts are processed independently, so the job is one scan.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.arrays import sigmoid
from tripyard.llm.boosting import BoostedTrees, find_best_threshold, fit_platt_scaling
from tripyard.llm.corpus import with_text_columns
from tripyard.llm.pii_candidates import (
    CANDIDATE_GENERATORS,
    PII_KINDS,
    Span,
    find_strict_spans,
    features,
    generate_candidates,
)
from tripyard.llm.pii_examples import generate_synthetic_examples

_PREFILTER_PATTERN = "|".join(
    [r"[\d@]", *(generator.gate for generator in CANDIDATE_GENERATORS)]
)
_SPANS_TYPE = (
    "array<struct<kind string, start int, end int, certain boolean, chance double>>"
)


@dataclass(frozen=True)
class SpanModel:
    """Span classifier: boosted trees, Platt scaling parameters and a threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[str, Sequence[Span]]],
        false_negative_cost: float = 2.0,
    ) -> "SpanModel":
        """Train on texts with ground-truth spans, holding out every third text for calibration.

        A candidate is positive if it equals a true span, and negative if it overlaps no true span
        of the same kind. Partial matches are skipped.
        """
        rows, labels, kinds, held_out = [], [], [], []
        for index, (text, true_spans) in enumerate(examples):
            for span in generate_candidates(text):
                if span in true_spans or not any(
                    _overlaps_same_kind(span, other) for other in true_spans
                ):
                    rows.append(features(text, span))
                    labels.append(span in true_spans)
                    kinds.append(span.kind)
                    held_out.append(index % 3 == 0)
        if len(set(held_out)) < 2:
            raise ValueError("the examples hold too few candidates to learn from")
        rows, labels, kinds, held_out = map(np.array, (rows, labels, kinds, held_out))

        trees = BoostedTrees.fit(rows[~held_out], labels[~held_out])
        margins, labels, kinds = (
            trees.margins(rows[held_out]),
            labels[held_out],
            kinds[held_out],
        )
        slope, intercept = fit_platt_scaling(margins, labels)
        probs = sigmoid(slope * margins + intercept)
        thresholds = {
            kind: find_best_threshold(
                probs[kinds == kind], labels[kinds == kind], false_negative_cost
            )
            for kind in PII_KINDS
        }
        return cls(trees, slope, intercept, thresholds)

    def chances(self, rows: Sequence[Sequence[float]]) -> np.ndarray:
        """Return the calibrated probability that each candidate is PII, given its feature row."""
        return sigmoid(
            self.slope * self.trees.margins(np.array(rows, float)) + self.intercept
        )


def _overlaps_same_kind(span: Span, other: Span) -> bool:
    return span.kind == other.kind and span.start < other.end and other.start < span.end


@cache
def default_model() -> SpanModel:
    """Return the model trained on the built-in synthetic examples."""
    return SpanModel.fit(generate_synthetic_examples())


def with_pii_spans(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Scan each `text` in full and add `pii_spans` and `redacted_text`.

    Spans are half-open code point ranges, ordered by kind and then start. Strict-format matches are
    marked `certain`. Overlapping candidates that pass their threshold are selected by descending
    length and then probability, skipping any that are already fully covered.

    In `redacted_text`, each run of overlapping spans is replaced by a tag such as `[EMAIL]`. It is
    null when there are no spans, including for null and empty texts. Duplicate rows get identical
    results. Other columns are preserved, unless an added column has the same name.
    """
    model = model or default_model()
    schema = f"pii_spans {_SPANS_TYPE}, redacted_text string"
    return with_text_columns(docs, lambda texts: _scan_chunk(texts, model), schema)


def redact(
    docs: DataFrame, model: SpanModel | None = None, length_column: str | None = None
) -> DataFrame:
    """Redact PII in `text`, preserving all rows and columns. A null text stays null.

    If `length_column` is given, it is updated to the new character count of each redacted text.
    """
    scanned = with_pii_spans(docs.select("text", F.struct("*").alias("row")), model)
    redacted_row = F.col("row").withField("text", F.col("redacted_text"))
    if length_column:
        redacted_row = redacted_row.withField(length_column, F.length("redacted_text"))
    row = F.when(F.isnull("redacted_text"), F.col("row")).otherwise(redacted_row)
    return scanned.select(row.alias("row")).select("row.*")


def _scan_chunk(texts: pa.Array, model: SpanModel) -> dict:
    matched_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    )
    matched_texts = texts.take(matched_indices)
    prefilter_masks = [
        pc.match_substring_regex(matched_texts, gen.gate).tolist()
        for gen in CANDIDATE_GENERATORS
    ]
    text_candidates = [
        (
            text,
            generate_candidates(text, compress(CANDIDATE_GENERATORS, generator_mask)),
        )
        for text, *generator_mask in zip(
            matched_texts.tolist(), *prefilter_masks, strict=True
        )
    ]
    rows = [
        features(text, span)
        for text, candidates in text_candidates
        for span in candidates
    ]
    probs = iter(model.chances(rows).tolist())

    spans = [[]] * len(texts)
    redacted = [None] * len(texts)
    for index, (text, candidates) in zip(
        matched_indices.tolist(), text_candidates, strict=True
    ):
        span_probs = {span: next(probs) for span in candidates}
        above_threshold = {
            span: prob
            for span, prob in span_probs.items()
            if prob >= model.thresholds[span.kind]
        }
        if selected := _select_spans(text, above_threshold):
            spans[index], redacted[index] = selected, _redact_spans(text, selected)
    return {"pii_spans": spans, "redacted_text": redacted}


def _select_spans(text: str, span_probs: dict[Span, float]) -> list[tuple]:
    covered, selected = np.zeros(len(text), bool), []
    for span in find_strict_spans(text):
        covered[span.start : span.end] = True
        selected.append((*span, True, 1.0))
    for span in sorted(
        span_probs, key=lambda span: (span.start - span.end, -span_probs[span])
    ):
        if not covered[span.start : span.end].all():
            covered[span.start : span.end] = True
            selected.append((*span, False, span_probs[span]))
    return sorted(selected, key=lambda span: (PII_KINDS.index(span[0]), *span[1:3]))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    segments, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            segments += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
