"""A toxicity classifier: a bidirectional GRU with attention over word and character embeddings.

Each text is split into overlapping windows that fully cover it, and its score is the maximum window
score. Labels are per text, so training alternates between finding each text's highest-scoring
window and running gradient descent on those windows (multiple-instance learning).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tripyard.llm import arrays
from tripyard.llm.arrays import Words, sigmoid
from tripyard.llm.corpus import portions
from tripyard.llm.gru import Adam, ForwardPass, Weights, init_weights

_PUNCTUATION_AS_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_GRAM_BYTES = 6
_WINDOWS_PER_BATCH = 512
_PADDING = -1
# Pseudocount added to each key's clean-text count so that rare keys do not signal toxicity.
_PRESUMED_CLEAN_TEXTS = 4


@dataclass(frozen=True)
class Settings:
    """Network architecture and training hyperparameters."""

    window_words: int = 64
    stride_words: int = 48
    embedding_size: int = 4
    hidden_size: int = 8
    min_texts: int = 3
    passes: int = 4
    steps_per_pass: int = 60
    batch_windows: int = 96
    network_rate: float = 0.02
    embedding_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class _Tokens:
    """Texts encoded as ragged `ids` into distinct `words`, lowercased with punctuation removed."""

    ids: np.ndarray
    bounds: np.ndarray
    words: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        encoded, counts = [], []
        for chunk in portions(texts):
            data, bounds = arrays.to_ragged_bytes(pc.utf8_lower(chunk))
            normalized = np.frombuffer(
                data.tobytes().translate(_PUNCTUATION_AS_SPACE), np.uint8
            )
            words = Words.of_bytes(normalized, bounds)
            encoded.append(words.strings().dictionary_encode())
            counts.append(words.counts)
        merged = pa.concat_arrays(encoded)
        bounds = arrays.lengths_to_offsets(np.concatenate(counts))
        return cls(merged.indices.to_numpy(), bounds, merged.dictionary)

    def features(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return two ragged arrays of keys by distinct word: word hashes and character n-grams.

        One n-gram ends at each byte, truncated at the start of the word.
        """
        data, bounds = arrays.to_ragged_bytes(self.words)
        word_hashes = Words(data, bounds[:-1], bounds[1:], bounds).hashes()
        offset_in_word = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
        masks = np.array(
            [256 ** (size + 1) - 1 for size in range(_GRAM_BYTES)], np.uint64
        )
        byte_windows = arrays.uint64_windows(
            np.concatenate([np.zeros(7, np.uint8), data]), ">"
        )
        ngrams = byte_windows[: len(data)] & masks.take(offset_in_word, mode="clip")
        return [(word_hashes, np.arange(len(bounds))), (ngrams, bounds)]

    def windows(self, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids with shape [step, window], and the bounds of each text's windows."""
        lengths = np.diff(self.bounds)
        max_offsets = np.maximum(lengths - settings.window_words, 0)
        counts = np.where(lengths > 0, 1 - max_offsets // -settings.stride_words, 0)
        bounds = arrays.lengths_to_offsets(counts)
        text_idx = arrays.offsets_to_row_indices(bounds)
        offsets = (np.arange(bounds[-1]) - bounds[text_idx]) * settings.stride_words
        starts = self.bounds[text_idx] + np.minimum(offsets, max_offsets[text_idx])
        steps = [
            np.where(
                step < lengths[text_idx],
                self.ids.take(starts + step, mode="clip"),
                _PADDING,
            )
            for step in range(settings.window_words)
        ]
        return np.stack(steps), bounds


@dataclass(frozen=True)
class _Bags:
    """Embedding bags: a ragged array of each distinct word's row indices in an embedding table."""

    table: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        keys: np.ndarray,
        bounds: np.ndarray,
        vocabulary: pd.Index,
        table: np.ndarray,
    ) -> "_Bags":
        rows = vocabulary.get_indexer(keys)
        return cls(
            table,
            rows[rows >= 0],
            arrays.lengths_to_offsets(arrays.row_sums(rows >= 0, bounds)),
        )

    def take(self, word_ids: np.ndarray) -> "_Bags":
        sizes = self.bounds[word_ids + 1] - self.bounds[word_ids]
        rows = self.rows[arrays.concat_ranges(self.bounds[word_ids], sizes)]
        return _Bags(self.table, rows, arrays.lengths_to_offsets(sizes))

    def vectors(self) -> np.ndarray:
        """Return the sum of each word's embeddings, with shape [feature, word]."""
        word_ids = arrays.offsets_to_row_indices(self.bounds)
        num_words = len(self.bounds) - 1
        return np.stack(
            [
                np.bincount(word_ids, column[self.rows], num_words)
                for column in self.table
            ]
        )

    def descend(self, gradients: np.ndarray, learning_rate: float) -> None:
        word_ids = arrays.offsets_to_row_indices(self.bounds)
        for column, gradient in zip(self.table, gradients, strict=True):
            np.subtract.at(
                column,
                self.rows,
                (learning_rate * gradient[word_ids]).astype(column.dtype),
            )


@dataclass(frozen=True)
class ToxicityModel:
    """Vocabularies and embedding tables for words and character n-grams, plus network weights."""

    settings: Settings
    vocabularies: list[pd.Index]
    tables: list[np.ndarray]
    weights: Weights

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, settings: Settings = Settings()
    ) -> "ToxicityModel | None":
        """Train on texts with boolean labels. Return None if a class has no text with words."""
        tokens = _Tokens.of(texts) if len(texts) else None
        if tokens is None or len(set(labels[np.diff(tokens.bounds) > 0])) < 2:
            return None
        pa.default_memory_pool().release_unused()
        rng = np.random.default_rng(settings.seed)
        embeddings = [
            _initial_embedding(*keys, tokens, labels, settings)
            for keys in tokens.features()
        ]
        weights = init_weights(2 * settings.embedding_size, settings.hidden_size, rng)
        model = cls(settings, *map(list, zip(*embeddings, strict=True)), weights)
        model._train(tokens, labels, rng)
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for texts with no words."""
        tokens = _Tokens.of(texts)
        windows, bounds = tokens.windows(self.settings)
        logits = self._logits(self._bags(tokens), windows)
        scores = np.zeros(len(texts))
        has_words = np.diff(bounds) > 0
        scores[has_words] = sigmoid(np.maximum.reduceat(logits, bounds[:-1][has_words]))
        return scores

    def _bags(self, tokens: _Tokens) -> list[_Bags]:
        inputs = zip(tokens.features(), self.vocabularies, self.tables, strict=True)
        return [
            _Bags.of(*keys, vocabulary, table) for keys, vocabulary, table in inputs
        ]

    def _logits(self, bags: list[_Bags], windows: np.ndarray) -> np.ndarray:
        vectors = _word_vectors(bags)
        logits = np.zeros(windows.shape[1])
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            inputs = vectors.take(windows[:, batch], axis=1).swapaxes(0, 1)
            logits[batch] = ForwardPass(
                self.weights, inputs, windows[:, batch] != _PADDING
            ).logits
        return logits

    def _train(
        self, tokens: _Tokens, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        settings, bags = self.settings, self._bags(tokens)
        windows, bounds = tokens.windows(settings)
        text_idx = arrays.offsets_to_row_indices(bounds)
        optimizer = Adam(settings.network_rate)
        word_scores = np.append(_word_vectors(bags).sum(0), np.float32(0))
        # All windows of a clean text are negatives. Oversample those that ever scored highest.
        negatives = np.flatnonzero(~labels[text_idx])
        hard_negatives = np.zeros(0, np.int64)
        for epoch in range(settings.passes):
            window_scores = (
                self._logits(bags, windows) if epoch else word_scores[windows].sum(0)
            )
            top_windows = np.lexsort((window_scores, text_idx))[
                bounds[1:][np.diff(bounds) > 0] - 1
            ]
            hard_negatives = np.append(
                hard_negatives, top_windows[~labels[text_idx[top_windows]]]
            )
            pools = (
                top_windows[labels[text_idx[top_windows]]],
                hard_negatives,
                negatives,
            )
            for _ in range(settings.steps_per_pass):
                batch = np.ravel(
                    [rng.choice(pool, settings.batch_windows // 3) for pool in pools]
                )
                self._step(bags, windows[:, batch], labels[text_idx[batch]], optimizer)
            optimizer.rate *= 0.6

    def _step(
        self,
        bags: list[_Bags],
        windows: np.ndarray,
        labels: np.ndarray,
        optimizer: Adam,
    ) -> None:
        codes, word_ids = pd.factorize(np.maximum(windows, 0).ravel())
        batch_bags = [bag.take(word_ids) for bag in bags]
        inputs = (
            _word_vectors(batch_bags)
            .take(codes.reshape(windows.shape), axis=1)
            .swapaxes(0, 1)
        )
        forward = ForwardPass(self.weights, inputs, windows != _PADDING, training=True)
        d_weights, d_inputs = forward.gradients(
            (sigmoid(forward.logits) - labels) / len(labels)
        )
        optimizer.step(self.weights, d_weights)
        d_vectors = np.stack(
            [
                np.bincount(codes, d_feature.ravel())
                for d_feature in d_inputs.swapaxes(0, 1)
            ]
        )
        for bag, gradients in zip(
            batch_bags, np.split(d_vectors, len(batch_bags)), strict=True
        ):
            bag.descend(gradients, self.settings.embedding_rate)


def _word_vectors(bags: list[_Bags]) -> np.ndarray:
    return np.concatenate([bag.vectors() for bag in bags], dtype=np.float32)


def _initial_embedding(
    keys: np.ndarray,
    bounds: np.ndarray,
    tokens: _Tokens,
    labels: np.ndarray,
    settings: Settings,
) -> tuple[pd.Index, np.ndarray]:
    """Return the keys found in at least `min_texts` texts and their [feature, row] embedding table.

    The first feature is initialized to a conservative log-count ratio of toxic to clean texts
    (following Wang and Manning, 2012). Without it, a small labeled set is not enough to learn which
    words of a long text to attend to.
    """
    rows, unique_keys = pd.factorize(keys)
    bags = _Bags(unique_keys, rows, bounds)
    counts = np.zeros((2, len(unique_keys)))
    for label, start, end in zip(
        labels, tokens.bounds[:-1], tokens.bounds[1:], strict=True
    ):
        counts[int(label), bags.take(tokens.ids[start:end]).rows] += 1
    is_frequent = counts.sum(0) >= settings.min_texts
    toxic_prior = counts[1].sum() / counts.sum()
    clean_counts, toxic_counts = counts[:, is_frequent] + [
        [_PRESUMED_CLEAN_TEXTS],
        [toxic_prior],
    ]
    log_ratio = np.log(toxic_counts / clean_counts * (1 - toxic_prior) / toxic_prior)
    table = np.zeros((settings.embedding_size, len(log_ratio)), np.float32)
    standard_error = 1 / np.sqrt(toxic_counts)
    table[0] = np.maximum(log_ratio - 2 * standard_error, 0) / 2
    return pd.Index(unique_keys[is_frequent]), table
