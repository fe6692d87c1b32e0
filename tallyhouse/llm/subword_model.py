"""Linear text classifier on averaged word and character n-gram embeddings (Joulin et al., 2017)."""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import lengths_to_offsets, run_start_mask
from tallyhouse.runtime.tuning import register_pickle_by_value

register_pickle_by_value(__name__)

NGRAM_LENGTHS = (3, 4, 5)

# Words never contain whitespace, so these are safe to use as sentinel tokens. Their weights in the
# mean embedding capture how short a text is and how often it repeats a word consecutively.
_END_OF_TEXT, _SAME_WORD_AGAIN = "\n", "\t"

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHARS_PER_BATCH = 1 << 18
_OUTPUT_RATE = 0.1


@dataclass
class SubwordModel:
    """A softmax classifier over the mean embedding of a text's hashed features.

    Features are words, word bigrams, and character n-grams of length three to five within each
    word, including its boundary markers. Case and punctuation are preserved.
    """

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(
        cls, hash_bits: int, dimensions: int, classes: int, seed: int
    ) -> SubwordModel:
        """Initialize a model with uniform predictions. Unseen features keep a zero embedding."""
        weights = np.random.default_rng(seed).normal(
            0, dimensions**-0.5, (dimensions, classes)
        )
        vectors = np.zeros((1 << hash_bits, dimensions), np.float32)
        return cls(vectors, weights.astype(np.float32), np.zeros(classes, np.float32))

    @classmethod
    def average(cls, models: Sequence[SubwordModel]) -> SubwordModel:
        params = zip(
            *((model.vectors, model.weights, model.biases) for model in models)
        )
        return cls(*(sum(arrays) / len(models) for arrays in params))

    @classmethod
    def from_bytes(cls, data: bytes) -> SubwordModel:
        with np.load(io.BytesIO(data)) as params:
            return cls(**params)

    def to_bytes(self) -> bytes:
        """Serialize the model in NumPy `.npz` format."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    def learn(self, text: str, label: int, rate: float) -> None:
        """Run one gradient descent step on the cross-entropy loss of a single text."""
        features, frequencies = _IndexedTexts([text], len(self.vectors)).bag()
        vectors = self.vectors.take(features, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ self.weights + self.biases)
        error[label] -= 1
        # Normalize the updates so that the mean embedding moves equally for long and short texts.
        feature_rates = frequencies * (rate / (frequencies @ frequencies))
        self.vectors[features] = vectors - np.outer(feature_rates, self.weights @ error)
        output_step = error * (rate * _OUTPUT_RATE / (1 + hidden @ hidden))
        self.weights -= np.outer(hidden, output_step)
        self.biases -= output_step

    def folded(self) -> SubwordModel:
        """Return a smaller, faster equivalent with the output weights folded into the vectors."""
        identity = np.eye(len(self.biases), dtype=np.float32)
        return replace(self, vectors=self.vectors @ self.weights, weights=identity)

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return class probabilities with shape (num_texts, num_classes)."""
        hidden = _IndexedTexts(texts, len(self.vectors)).averages(self.vectors)
        return _softmax(hidden @ self.weights + self.biases)


class _IndexedTexts:
    """A batch of texts encoded as vocabulary indices, so each distinct word is hashed once."""

    def __init__(self, texts: Sequence[str], num_buckets: int) -> None:
        stripped = pc.ascii_trim_whitespace(pa.array(texts, pa.large_string()))
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(stripped, ""), None, stripped)
        )
        text_ends = lengths_to_offsets(tokens.value_lengths().fill_null(0).to_numpy())[
            1:
        ]
        encoded = tokens.flatten().dictionary_encode()

        self._vocabulary = [
            _END_OF_TEXT,
            _SAME_WORD_AGAIN,
            *encoded.dictionary.to_pylist(),
        ]
        self._words = np.insert(encoded.indices.to_numpy() + np.int64(2), text_ends, 0)
        self._words[~run_start_mask(self._words) & (self._words > 0)] = 1
        self._starts = np.append(0, text_ends[:-1]) + np.arange(len(text_ends))
        self._hashes = np.fromiter(map(xxh64_intdigest, self._vocabulary), np.uint64)
        self._shift = 65 - num_buckets.bit_length()

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features and their relative frequencies."""
        word_ids, features = map(np.concatenate, zip(*self._word_features()))
        word_counts = np.bincount(self._words, minlength=len(self._vocabulary))
        counts = np.append(word_counts[word_ids], np.ones(len(self._words)))
        totals = np.bincount(np.append(features, self._pair_features()), counts)
        distinct_features = np.flatnonzero(totals > 0)
        return distinct_features, (totals[distinct_features] / counts.sum()).astype(
            np.float32
        )

    def averages(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean feature embedding of each text."""
        word_totals = np.zeros((1 + vectors.shape[1], len(self._vocabulary)))
        for word_ids, features in self._word_features():
            for total, weights in zip(
                word_totals, [None, *vectors.take(features, axis=0).T]
            ):
                total += np.bincount(word_ids, weights, len(total))
        bigram_totals = [1, *vectors.take(self._pair_features(), axis=0).T]
        counts, *sums = (
            np.add.reduceat(word_total[self._words] + bigram_total, self._starts)
            for word_total, bigram_total in zip(word_totals, bigram_totals)
        )
        return (np.array(sums) / counts).T

    def _pair_features(self) -> np.ndarray:
        """Return hashed word bigrams. A text's first word is paired with the end-of-text token."""
        hashes = self._hashes[self._words]
        return self._bucket(np.roll(hashes, 1) * _MULTIPLIER + hashes)

    def _word_features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word ids, features) for words and their character n-grams in bounded batches."""
        yield np.arange(len(self._vocabulary)), self._bucket(self._hashes)
        max_length = max(NGRAM_LENGTHS)
        delimited = "<" + "><".join(self._vocabulary) + ">"
        word_ends = np.cumsum(np.fromiter(map(len, self._vocabulary), np.int64) + 2)
        for start in range(0, len(delimited), _CHARS_PER_BATCH):
            positions = np.arange(start, min(start + _CHARS_PER_BATCH, len(delimited)))
            chunk = delimited[start : positions[-1] + max_length] + " " * max_length
            code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
            word_ids = np.searchsorted(word_ends, positions, side="right")
            remaining_chars = word_ends[word_ids] - positions
            hashes = np.zeros(len(positions), np.uint64)
            for length in range(1, max_length + 1):
                hashes = (
                    hashes + code_points[length - 1 :][: len(positions)]
                ) * _MULTIPLIER
                if length in NGRAM_LENGTHS:
                    valid_starts = np.flatnonzero(remaining_chars >= length)
                    yield word_ids[valid_starts], self._bucket(hashes[valid_starts])

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
