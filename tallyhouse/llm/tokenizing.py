"""Batch tokenization using a tokenizer definition from the `tokenizers` library."""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import suppress
from functools import cached_property

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.runtime.tuning import register_pickle_by_value

register_pickle_by_value(__name__)

# The regex a byte-level tokenizer uses to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r" ?\p{L}+|'(?:[sdmt]|ll|ve|re)| ?[^\s\p{L}\p{N}]+| ?\p{N}+|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The UTF-8 lead bytes of all whitespace characters.
_WHITE_SPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")


class CorpusTokenizer:
    """Produces the same ids as `tokenizers` with special tokens, truncation and padding disabled.

    Broadcast the instance so that each worker builds its lookup tables only once.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._definition = definition
        self._end_id = end_id
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, append the end id to each, and return the ids and text offsets."""
        ids, offsets = self._engine.encode(texts)
        terminated_ids = np.insert(ids.astype(self.id_type), offsets[1:], self._end_id)
        return terminated_ids, offsets + np.arange(len(offsets))

    @cached_property
    def _engine(self) -> _GenericTokenizer:
        ranks = _get_merge_ranks(json.loads(self._definition))
        return (
            _ByteLevelBpe(self._definition, ranks)
            if ranks
            else _GenericTokenizer(self._definition)
        )


class _GenericTokenizer:
    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids(text.decode()) for text in texts]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


class _ByteLevelBpe(_GenericTokenizer):
    """A fast path for byte-level BPE that produces the same ids as the generic tokenizer.

    Byte-level BPE never merges across the space before a word, so each distinct word in a batch
    is encoded only once. Merging is delegated to `tiktoken`, which is faster.
    """

    def __init__(self, definition: str, ranks: dict[bytes, int]) -> None:
        super().__init__(definition)
        self._merger = Encoding(
            "corpus",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added = [token.content for token in added_tokens.values()]
        sizes = {token_id: len(token) for token, token_id in ranks.items()}
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._sizes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )
        unsafe_lead_bytes = [
            *_WHITE_SPACE_LEAD_BYTES,
            *(token.encode()[0] for token in self._added),
        ]
        self._opens_word = ~np.isin(np.arange(256), unsafe_lead_bytes)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        if not data:
            return super().encode(texts)
        split_mask = self._word_starts(data, text_offsets)
        split_mask[text_offsets] = True
        split_points = np.flatnonzero(split_mask)
        words = _parts(np.frombuffer(data, np.uint8), split_points).dictionary_encode()
        ids, offsets = _concat_parts(
            self._encode_words(words.dictionary).take(words.indices), np.uint32
        )
        return ids, offsets[np.searchsorted(split_points, text_offsets)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated runs, splitting only where joining could change the ids."""
        byte_values, word_offsets = _concat_parts(words, np.uint8)
        data = byte_values.tobytes()
        split_points = np.union1d(
            0, word_offsets[~self._word_starts(data, word_offsets)[word_offsets]]
        )
        ids, _ = super().encode(
            [data[start:stop] for start, stop in zip(split_points, split_points[1:])]
        )
        return _parts(
            ids, np.searchsorted(lengths_to_offsets(self._sizes[ids]), word_offsets)
        )

    def _word_starts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Mark the spaces before which concatenated texts can be split without changing any id."""
        byte_values = np.frombuffer(data, np.uint8)
        start_mask = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(byte_values[:-1] == ord(" "))
        start_mask[space_indices] = self._opens_word[byte_values[space_indices + 1]]
        # A trailing space in one text does not start a word in the next.
        start_mask[offsets[1:] - 1] = False
        return start_mask

    def _ids(self, text: str) -> np.ndarray:
        if not any(token in text for token in self._added):
            # tiktoken fails on a pre-token of about a million characters; fall back in that case.
            with suppress(ValueError):
                return self._merger.encode_to_numpy(text, disallowed_special=())
        return super()._ids(text)


def _parts(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` into an Arrow binary array without copying."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _concat_parts(parts: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow binary array. Inverse of `_parts`."""
    _, byte_offsets, values = parts.buffers()
    offsets = (
        np.frombuffer(byte_offsets, np.int64, len(parts) + 1)
        // np.dtype(dtype).itemsize
    )
    return np.frombuffer(values, dtype, offsets[-1]), offsets


def _get_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Return the token-to-id map of a plain byte-level BPE with ids in merge order, else None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not any(model.get(option) for option in _MODEL_OPTIONS)
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in definition["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return None
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(code): byte for code, byte in enumerate(non_printable_bytes, 0x100)
    }
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"].get(token) for token in (*char_to_byte, *merged_tokens)]
    if None in ids or (np.diff(ids[len(char_to_byte) :]) <= 0).any():
        return None
    return {
        bytes(map(char_to_byte.get, token)): token_id
        for token, token_id in zip((*char_to_byte, *merged_tokens), ids)
    }
