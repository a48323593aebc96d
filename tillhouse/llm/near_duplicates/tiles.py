"""Inverted-index join within a *tile*: a pair of document blocks small enough for one task.

Based on Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches" (2008).
Members are indexed by token. For each member of the first block, the short posting lists of its prefix
are merged. The long lists are skipped, and only probed for the candidates found by the merge.

Members with the same ``label`` are already connected, so they are never compared, and every new link
merges two labels. A tile therefore returns fewer links than it has members.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillhouse.llm.near_duplicates.sketches import VALUE_BITS, Similarity
from tillhouse.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from tillhouse.llm.tasks import Columns


def links_in_tile(similarity: Similarity, members: pa.RecordBatch) -> Columns:
    """Return the tile's links as two columns of node ids."""
    return list(
        np.array(list(_find_spanning_links(similarity, members)), np.int64)
        .reshape(-1, 2)
        .T
    )


def _find_spanning_links(
    similarity: Similarity, members: pa.RecordBatch
) -> Iterator[tuple[int, int]]:
    nodes, labels, blocks = (
        np.array(members[name]) for name in ("node", "label", "block")
    )
    in_first_block, in_second_block = (
        blocks == members[name].to_numpy() for name in ("first_block", "second_block")
    )
    tokens = RaggedArray.from_arrow(members["tokens"])
    postings = _Postings(similarity, tokens)
    shingle_sets = _ShingleSets(similarity, RaggedArray.from_arrow(members["shingles"]))
    for row, row_tokens in enumerate(tokens.lists()):
        if not in_first_block[row]:
            continue
        # When a block is joined with itself, compare each pair only once, from its earlier row.
        in_second_block[row] = False
        is_eligible = (
            in_second_block
            & (labels != labels[row])
            & shingle_sets.could_be_similar(row)
        )
        if is_eligible.any():
            for other_row in shingle_sets.similar(
                row, postings.matching(row_tokens, is_eligible)
            ):
                if labels[other_row] != labels[row]:
                    labels[labels == labels[other_row]] = labels[row]
                    yield nodes[row], nodes[other_row]


class _Postings:
    """Inverted index from tokens to members, with a member-by-coordinate signature matrix."""

    def __init__(self, similarity: Similarity, tokens: RaggedArray):
        sort_order = np.argsort(tokens.values)
        row_indices = tokens.owners
        self._tokens = tokens.values[sort_order]
        self._members = row_indices[sort_order]
        self._signatures = np.full((len(tokens.lengths), similarity.coordinates), -1)
        self._signatures[row_indices, tokens.values >> VALUE_BITS] = tokens.values
        self._min_matches = similarity.min_matches

    def matching(self, query_tokens: np.ndarray, is_eligible: np.ndarray) -> np.ndarray:
        """Return eligible members that share at least ``min_matches`` of ``query_tokens`` (sorted rarest first)."""
        prefix, suffix = np.split(
            query_tokens, [len(query_tokens) - self._min_matches + 1]
        )
        starts, ends = (
            np.searchsorted(self._tokens, prefix, side) for side in ("left", "right")
        )
        prefix_matches = np.bincount(
            self._members[concat_ranges(starts, ends - starts)],
            minlength=len(is_eligible),
        )
        candidates = np.flatnonzero(is_eligible & (prefix_matches > 0))
        suffix_matches = (
            self._signatures[candidates[:, None], suffix >> VALUE_BITS] == suffix
        ).sum(axis=1)
        return candidates[
            prefix_matches[candidates] + suffix_matches >= self._min_matches
        ]


class _ShingleSets:
    """The members' shingle sets, stored as their full sizes plus the shingles shared with another member."""

    def __init__(self, similarity: Similarity, shingles: RaggedArray):
        _, shingle_ids, counts = np.unique(
            shingles.values, return_inverse=True, return_counts=True
        )
        is_shared = counts[shingle_ids] > 1
        self._shared = RaggedArray(
            shingle_ids[is_shared], lengths_to_offsets(is_shared)[shingles.offsets]
        )
        self._sizes, self._shared_sizes = shingles.lengths, self._shared.lengths
        self._marked_by = np.full(len(counts), -1, np.int32)
        self._is_reached = similarity.is_reached

    def could_be_similar(self, row: int) -> np.ndarray:
        """Return a mask of the members whose maximum possible overlap with ``row`` meets the similarity threshold."""
        return self._is_reached(
            np.minimum(self._shared_sizes, self._shared_sizes[row]),
            self._sizes,
            self._sizes[row],
        )

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to ``row`` meets the threshold."""
        self._marked_by[self._shared.take(np.array([row])).values] = row
        candidate_sets = self._shared.take(candidates)
        overlap = RaggedArray(
            self._marked_by[candidate_sets.values] == row, candidate_sets.offsets
        ).sums(np.int64)
        return candidates[
            self._is_reached(overlap, self._sizes[candidates], self._sizes[row])
        ]
