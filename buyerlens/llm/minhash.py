"""Shingle sets, MinHash signatures (Broder, 1997) and pairwise similarity checks within a tile."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from buyerlens.llm import arrays
from buyerlens.llm.arrays import counts_to_offsets, ranges, mix64, segment_sums
from buyerlens.llm.words import hash_strings, split_words

SKETCH_SCHEMA = "n_shingles long, digest binary, signature array<int>, low_bytes binary"

# Reject a signature pair only if its match count is this many standard deviations below the mean at the threshold.
_MARGIN = 5
_SHINGLE_BATCH_SIZE = 256

# Takes the index of a query member and the indices of its candidates; returns a boolean mask of the similar candidates.
Comparison = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters, sketching and similarity checks.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. With the defaults, the false negative rate is about 6e-6 at the threshold and 5e-8 at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_size: int = 4

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent from 1 to 100")

    @property
    def size(self) -> int:
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching signature positions required for two texts to be compared."""
        jaccard = self.percent / 100
        return max(
            math.floor(
                self.size * jaccard
                - _MARGIN * math.sqrt(self.size * jaccard * (1 - jaccard))
            ),
            0,
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text.

        A text shorter than the shingle size yields a single shingle, and a blank text yields none.
        """
        words = split_words(pc.ascii_lower(texts))
        offsets = counts_to_offsets(np.maximum(words.counts, self.shingle_words))
        word_hashes = np.zeros(offsets[-1], np.uint64)
        word_hashes[ranges(offsets[:-1], words.counts)] = hash_strings(
            words.vocabulary
        )[words.codes]
        hashes = arrays.window_hashes(word_hashes, self.shingle_words)
        ends = np.where(
            words.counts > 0, offsets[1:] - self.shingle_words + 1, offsets[:-1]
        )
        sorted_shingles = (
            np.sort(hashes[start:end])
            for start, end in zip(offsets.tolist(), ends.tolist())
        )
        return [
            shingles[arrays.run_start_mask(shingles)] for shingles in sorted_shingles
        ]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, shingle set digest, signature and signature low bytes (for comparison).

        The hash functions come from the universal family ``(a * x + b) mod 2^64 div 2^32`` (Dietzfelbinger, 1996).
        """
        coefficients = mix64(mix64(np.arange(1, 2 * self.size + 1, dtype=np.uint64)))
        multipliers, increments = coefficients.reshape(2, -1)
        shingle_sets = self.shingle_sets(texts)
        min_hashes = np.full(
            (len(shingle_sets), self.size), np.iinfo(np.uint64).max, np.uint64
        )
        for text_min_hashes, shingles in zip(min_hashes, shingle_sets):
            keys = (shingles >> np.uint64(32))[:, None]
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                hashes = keys[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                hashes += increments
                np.minimum(text_min_hashes, hashes.min(axis=0), out=text_min_hashes)
        signatures = (min_hashes >> np.uint64(32)).astype(np.uint32).ravel()
        lengths = np.full(len(shingle_sets), self.size)
        return arrays.struct_array(
            n_shingles=np.fromiter(map(len, shingle_sets), np.int64),
            digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            signature=arrays.list_array(signatures.view(np.int32), lengths),
            low_bytes=arrays.binary_array(
                signatures.astype(np.uint8), counts_to_offsets(lengths)
            ),
        )

    def count_holders(self, texts: pa.Array, node_ids: pa.Array) -> pa.Table:
        """Return each ``shingle`` with its document frequency (``holders``) and one ``node`` that contains it."""
        shingle_sets = self.shingle_sets(texts)
        shingles, first_idx, counts = np.unique(
            np.concatenate(shingle_sets), return_index=True, return_counts=True
        )
        rows = arrays.owners(np.fromiter(map(len, shingle_sets), np.int64))
        return pa.table(
            {
                "shingle": shingles.view(np.int64),
                "holders": counts,
                "node": node_ids.take(rows[first_idx]),
            }
        )

    def compare_signatures(self, low_bytes: pa.Array) -> Comparison:
        signatures = arrays.strings_to_bytes(low_bytes)[0].reshape(-1, self.size)
        min_matches = self.least_agreement
        return (
            lambda query, candidates: (signatures[candidates] == signatures[query]).sum(
                axis=1
            )
            >= min_matches
        )

    def compare_texts(self, texts: pa.Array) -> Comparison:
        """Build an exact Jaccard comparison over the full shingle sets.

        Shingles unique to one text are skipped, since they cannot be part of an intersection.
        """
        shingle_sets = self.shingle_sets(texts)
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        shingle_ids, n_shared = shingle_ids[is_shared], segment_sums(
            is_shared, counts_to_offsets(sizes)
        )
        offsets = counts_to_offsets(n_shared)

        def is_similar(
            intersection: np.ndarray, query: int, candidates: np.ndarray
        ) -> np.ndarray:
            return 100 * intersection >= self.percent * (
                sizes[query] + sizes[candidates] - intersection
            )

        def compare(query: int, candidates: np.ndarray) -> np.ndarray:
            mask = is_similar(
                np.minimum(n_shared[query], n_shared[candidates]), query, candidates
            )
            eligible = candidates[mask]
            in_query = np.zeros(len(doc_freqs), bool)
            in_query[shingle_ids[offsets[query] : offsets[query + 1]]] = True
            hits = in_query[shingle_ids[ranges(offsets[eligible], n_shared[eligible])]]
            mask[mask.copy()] = is_similar(
                segment_sums(hits, counts_to_offsets(n_shared[eligible])),
                query,
                eligible,
            )
            return mask

        return compare
