"""Dictionary-encoded tokens for a batch of texts, so that each distinct word is processed only once."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from buyerlens.llm.arrays import counts_to_offsets, ranges


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. The tokens of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def only(self, vocabulary_mask: pa.BooleanArray) -> "Words":
        """Filter each text to the words selected by ``vocabulary_mask``."""
        mask = vocabulary_mask.to_numpy(zero_copy_only=False)
        if mask.all():
            return self
        token_mask = mask[self.codes]
        codes = counts_to_offsets(mask)[self.codes[token_mask]]
        return Words(
            self.vocabulary.filter(vocabulary_mask),
            codes,
            counts_to_offsets(token_mask)[self.offsets],
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return), dropping empty tokens."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.values.dictionary_encode()
    words = Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.offsets.to_numpy().astype(np.int64),
    )
    return words.only(pc.not_equal(words.vocabulary, ""))


def split_tokens(
    texts: pa.Array,
    pattern: str,
    normalise: Callable[[pa.Array], pa.Array] = lambda words: words,
) -> Words:
    """Apply ``normalise`` to the words, then extract matches of an RE2 ``pattern``, which must not match whitespace."""
    words = split_words(texts)
    tokens = split_words(
        pc.replace_substring_regex(normalise(words.vocabulary), pattern, r" \0 ")
    )
    tokens = tokens.only(pc.match_substring_regex(tokens.vocabulary, f"^(?:{pattern})"))
    counts = tokens.counts[words.codes]
    codes = tokens.codes[ranges(tokens.offsets[words.codes], counts)]
    return Words(tokens.vocabulary, codes, counts_to_offsets(counts)[words.offsets])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
