"""Encode batches of texts into the same token ids that the tokenizers library produces for each full text."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from buyerlens.llm.arrays import (
    binary_array,
    strings_to_bytes,
    list_array,
    counts_to_offsets,
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SPACE = 0x20
_WORDS_PER_STRING = 256
_STRINGS_PER_CALL = 64


class Encoder:
    """Encodes texts without adding special tokens.

    A plain byte-level tokenizer always starts a new token at a space before a visible character. Texts are split at
    those boundaries and each distinct word in a batch is encoded once, which is several times faster. Other tokenizers
    fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(definition)
        self._by_word = _supports_per_word_encoding(spec)

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._opens_word = np.arange(256) > _SPACE
        self._opens_word[list(_UNICODE_SPACE_LEAD_BYTES)] = False
        for token in spec["added_tokens"]:
            content = token["content"].encode()
            self._token_bytes[token["id"]], self._opens_word[content[0]] = (
                len(content),
                False,
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._by_word:
            return self._encode_whole(texts)
        data, offsets = strings_to_bytes(texts)
        is_boundary = self._word_starts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == _SPACE)
        is_word_start[space_positions] = self._opens_word[data[space_positions + 1]]
        return is_word_start

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return a list of token ids per word. Words are concatenated to amortize the tokenizer's per-call overhead."""
        data, offsets = strings_to_bytes(words)
        # Only a text's first word can lack the leading space and visible character that make it safe to concatenate.
        is_chunk_start = ~self._word_starts(data)[offsets] | (
            np.diff(offsets, append=0) < 2
        )
        is_chunk_start[::_WORDS_PER_STRING] = True
        ids, _ = self._encode_whole(
            binary_array(data, offsets[is_chunk_start]).cast(pa.string())
        )
        return list_array(
            ids,
            np.diff(
                np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = []
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            batch = texts[start : start + _STRINGS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids_per_text += [
                np.array(encoding.ids, np.uint32) for encoding in encodings
            ]
        token_counts = np.fromiter(map(len, ids_per_text), np.int64)
        return np.concatenate(
            [np.empty(0, np.uint32), *ids_per_text]
        ), counts_to_offsets(token_counts)


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Build an encoder from the contents of a tokenizer file, cached per Python worker."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _supports_per_word_encoding(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
            for t in spec["added_tokens"]
        )
    )
