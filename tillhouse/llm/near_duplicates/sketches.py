"""Shingle sets and their MinHash signatures."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from tillhouse.llm.tasks import Columns
from tillhouse.llm.words import HASH_MULTIPLIER, mix64, hash_whitespace_tokens

# A *token* packs a signature coordinate into the high bits and its MinHash value into the low VALUE_BITS bits.
VALUE_BITS = 40
SKETCH_COLUMNS = "n_shingles long, set_digest binary, tokens array<long>"


@dataclass(frozen=True)
class Similarity:
    """Settings for linking documents whose word shingles have a Jaccard similarity of at least ``min_percent``.

    The false negative probability is at most ``miss_chance`` for a pair exactly at the threshold, and much
    lower for more similar pairs. Pairs below the threshold are never linked.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the similarity is from 1 to 100 percent."
            )
        if self.min_matches < 1:
            raise ValueError(
                "There are too few coordinates for this similarity and chance of a miss."
            )

    @cached_property
    def min_matches(self) -> int:
        """The number of signature coordinates that must match before two shingle sets are compared."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            cumulative_prob <= self.miss_chance
            for cumulative_prob in accumulate(binomial_pmf)
        )

    def is_reached[T](self, overlap: T, size: T, other_size: T) -> T:
        """Check whether sets with the given sizes and overlap meet the Jaccard threshold. Accepts arrays or columns."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle produces one shingle."""
    words = hash_whitespace_tokens(texts)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], shingle_words - 1), 0)
    hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for offset in range(shingle_words):
        hashes *= HASH_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    counts = np.where(
        words.lengths > 0, (words.lengths - shingle_words + 1).clip(min=1), 0
    )
    starts = lengths_to_offsets(words.lengths + shingle_words - 1)[:-1]
    shingles = RaggedArray(
        mix64(hashes[concat_ranges(starts, counts)]).view(np.int64),
        lengths_to_offsets(counts),
    )

    for values in shingles.lists():
        values.sort()
    is_first_occurrence = np.diff(shingles.values, prepend=0) != 0
    is_first_occurrence[shingles.offsets[:-1][counts > 0]] = True
    return RaggedArray(
        shingles.values[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[shingles.offsets],
    )


def sketch(similarity: Similarity, texts: pa.Array) -> Columns:
    """Compute the ``SKETCH_COLUMNS`` for each text. An empty shingle set produces no tokens."""
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    is_nonempty = shingle_sets.lengths > 0
    shingles = shingle_sets.values.view(np.uint64)
    starts = shingle_sets.offsets[:-1][is_nonempty]
    coordinates = np.arange(similarity.coordinates)
    min_hashes = np.empty((len(starts), len(coordinates)), np.uint64)
    permuted = np.empty_like(shingles)
    for coordinate, multiplier in enumerate(mix64(coordinates + 1) | np.uint64(1)):
        min_hashes[:, coordinate] = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts
        )
    tokens = coordinates << VALUE_BITS | min_hashes.view(np.int64) & 2**VALUE_BITS - 1
    signatures = RaggedArray(
        tokens.ravel(), lengths_to_offsets(is_nonempty * len(coordinates))
    )
    return (
        shingle_sets.lengths,
        list(map(xxhash.xxh3_128_digest, shingle_sets.lists())),
        signatures.to_arrow(),
    )
