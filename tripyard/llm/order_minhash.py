"""Order MinHash over word shingles (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each shingle is labelled with its occurrence index. A sketch samples the k labelled shingles with
the lowest hashes and keeps them in text order, so two sketches match only if both texts contain
those shingles with the same occurrence indices and in the same order. This approximates edit
similarity, whereas plain MinHash cannot distinguish a text from one with reordered paragraphs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tripyard.llm import arrays
from tripyard.llm.alignment import is_within_edit_distance
from tripyard.llm.arrays import Words

_MAX_HASHES_PER_BATCH = 1 << 22
_SELECTED_SENTINEL = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Similarity is `1 - edit_distance / max_length` over the two shingle sequences. ASCII letters are
    lowercased, and a text with fewer than `shingle_words` words is a single shingle. With the
    defaults, the false negative rate (no matching sketch) for long texts is about 1 in 5,000 at the
    threshold and negligible at a similarity of 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sampled: int = 3
    sketches: int = 24

    @property
    def edit_share(self) -> float:
        """The edits allowed per shingle, plus an epsilon so pairs exactly at the threshold pass."""
        return 1 - self.threshold + 1e-12

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle hashes, in text order."""
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = arrays.window_hashes(hashes, self.shingle_words)
        for start, end in zip(
            words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
        ):
            if end - start >= self.shingle_words:
                yield shingles[start : end - self.shingle_words + 1]
            else:
                padded = np.append(hashes[start:end], np.uint64(1))
                yield arrays.window_hashes(padded, len(padded))

    def sketch(self, texts: pa.Array) -> dict:
        """Return each text's shingle count (`shingles`) and one LSH key per sketch (`buckets`)."""
        seeds = arrays.mix64(np.arange(1, self.sketches + 1, dtype=np.uint64))
        multipliers = (seeds.astype(np.uint32) | np.uint32(1))[:, None]
        samples = np.zeros((len(texts), self.sketches, self.sampled), np.uint64)
        lengths = np.zeros(len(texts), np.int64)
        for row, shingles in enumerate(self.shingles(texts)):
            labelled, lengths[row] = label_occurrences(shingles), len(shingles)
            step = max(1, _MAX_HASHES_PER_BATCH // len(labelled))
            for start in range(0, self.sketches, step):
                ranks = multipliers[start : start + step] * labelled.astype(np.uint32)
                positions = _bottom_k_positions(ranks, min(self.sampled, len(labelled)))
                samples[row, start : start + step, : positions.shape[1]] = labelled[
                    positions
                ]
        keys = seeds
        for sample_index in range(self.sampled):
            keys = arrays.mix64(keys ^ samples[:, :, sample_index])
        offsets = np.arange(len(texts) + 1) * self.sketches
        buckets = arrays.list_array(keys.view(np.int64).ravel(), offsets)
        return {"shingles": lengths, "buckets": buckets}

    def link(
        self, texts: Sequence[np.ndarray], clusters: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Merge the `clusters` of near-duplicate shingled texts in place; yield an edge per merge.

        A pair is aligned only if its clusters still differ and it shares enough shingles. Every
        pair that meets the similarity threshold passes this overlap filter.
        """
        lengths = np.array([len(text) for text in texts])
        offsets = arrays.lengths_to_offsets(lengths)
        codes, uniques = pd.factorize(np.concatenate([*map(label_occurrences, texts)]))
        sequences = [(text >> np.uint64(1)).view(np.int64) for text in texts]
        in_current = np.zeros(len(uniques), bool)
        for i in range(len(texts) - 1):
            rest = slice(i + 1, None)
            if (clusters[rest] == clusters[i]).all():
                continue
            current_codes = codes[offsets[i] : offsets[i + 1]]
            rest_start = offsets[i + 1]
            in_current[current_codes] = True
            overlap = arrays.row_sums(
                in_current[codes[rest_start:]], offsets[rest] - rest_start
            )
            in_current[current_codes] = False
            max_lengths = np.maximum(lengths[i], lengths)
            max_edits = (max_lengths * self.edit_share).astype(np.int64)
            is_candidate = (overlap >= (max_lengths - max_edits)[rest]) & (
                clusters[rest] != clusters[i]
            )
            for j in i + 1 + np.flatnonzero(is_candidate):
                unmerged = clusters[j] != clusters[i]
                if unmerged and is_within_edit_distance(
                    sequences[i], sequences[j], int(max_edits[j])
                ):
                    yield clusters[i], clusters[j]
                    clusters[clusters == clusters[j]] = clusters[i]


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make a text's repeated shingles distinct by hashing each with its occurrence index."""
    ordered = np.sort(shingles)
    if (ordered[1:] != ordered[:-1]).all():
        return shingles
    occurrence_index = np.empty(len(shingles), np.uint64)
    order = np.argsort(shingles, stable=True)
    occurrence_index[order] = np.arange(len(ordered)) - ordered.searchsorted(ordered)
    return np.where(
        occurrence_index > 0, arrays.mix64(shingles + occurrence_index), shingles
    )


def _bottom_k_positions(ranks: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted positions of the `k` lowest ranks in each row. Mutates `ranks`."""
    rows = np.arange(len(ranks))
    positions = np.empty((len(ranks), k), np.int64)
    for i in range(k):
        positions[:, i] = min_positions = ranks.argmin(1)
        ranks[rows, min_positions] = _SELECTED_SENTINEL
    positions.sort()
    return positions
