"""BPE merging: merge the lowest-ranked adjacent pair, leftmost first, until no merge rule applies."""

import heapq
from collections.abc import Sequence

import numpy as np

from tillhouse.llm.ragged import RaggedArray, find, interleave, lengths_to_offsets

# Vectorized merging takes up to one pass per symbol of the longest word, so longer words use a heap.
MAX_VECTORIZED_WORD_LENGTH = 64


class Merges:
    """A tokenizer's merge rules, given as (left, right, merged) token ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._rank_of_pair = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._no_rank = len(merges)
        self._joined = np.array([merged_id for _, _, merged_id in merges], np.int32)
        pairs = sorted(self._rank_of_pair)
        self._pairs = np.array(pairs, np.int64)
        self._ranks = np.array(
            [*map(self._rank_of_pair.get, pairs), self._no_rank], np.int64
        )

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Merge each word's byte-level ids into its final token ids."""
        is_short = words.lengths <= MAX_VECTORIZED_WORD_LENGTH
        short_tokens = self._merge_in_step(words.take(np.flatnonzero(is_short)))
        long_tokens = [
            self._merge_by_heap(word.tolist())
            for word in words.take(np.flatnonzero(~is_short)).lists()
        ]
        return interleave(
            is_short, short_tokens, RaggedArray.from_lists(long_tokens, np.int32)
        )

    def _merge_in_step(self, words: RaggedArray) -> RaggedArray:
        """Merge words in vectorized passes. Each pass applies one merge per word and removes finished words."""
        symbols, word_indices = words.values, words.owners
        ranks = self._ranks_after(np.arange(len(symbols)), symbols, word_indices)
        done_symbols = [symbols[:0]]
        done_word_indices = [word_indices[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), starts
            )
            can_merge = best_pairs >> 32 < self._no_rank
            is_active = np.repeat(can_merge, np.diff(starts, append=len(symbols)))
            done_symbols.append(symbols[~is_active])
            done_word_indices.append(word_indices[~is_active])

            merge_positions = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[merge_positions] = self._joined[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            ranks[merge_positions] = ranks[merge_positions - 1] = -1
            symbols = symbols[is_active]
            word_indices = word_indices[is_active]
            ranks = ranks[is_active]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks_after(
                stale_positions, symbols, word_indices
            )
        word_indices = np.concatenate(done_word_indices)
        tokens = np.concatenate(done_symbols)[np.argsort(word_indices, kind="stable")]
        return RaggedArray(
            tokens,
            lengths_to_offsets(np.bincount(word_indices, minlength=len(words.lengths))),
        )

    def _ranks_after(
        self, positions: np.ndarray, symbols: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        next_pos = (positions + 1).clip(max=len(symbols) - 1)
        ranks = self._ranks[
            find(
                self._pairs,
                symbols[positions].astype(np.int64) << 32 | symbols[next_pos],
            )
        ]
        return np.where(
            (next_pos > positions)
            & (word_indices[next_pos] == word_indices[positions]),
            ranks,
            self._no_rank,
        )

    def _merge_by_heap(self, symbols: list[int | None]) -> list[int]:
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_rank(pos: int) -> int | None:
            is_pair = pos >= 0 and symbols[pos] is not None and next_pos[pos] < end
            return (
                self._rank_of_pair.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if is_pair
                else None
            )

        heap = sorted(
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                symbols[pos], symbols[next_pos[pos]] = int(self._joined[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (new_rank := get_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (new_rank, changed_pos))
        return [symbol for symbol in symbols if symbol is not None]
