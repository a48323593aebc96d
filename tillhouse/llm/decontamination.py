"""Detect benchmark passages in training documents, allowing for a few word substitutions.

A *spaced seed* hashes the words at a mask's 1 positions and ignores those at its 0 positions. The masks
are chosen so that any window within the substitution limit leaves at least one seed intact (Kucherov, Noé
and Roytberg, "Multiseed Lossless Filtration", 2005). Documents and benchmark items are joined on their
seeds, and each candidate match is verified against the surrounding words. Items shorter than a window use
separate masks.

A corpus produces several seeds per word, almost none of which occur in the benchmark. A size-capped Bloom
filter discards those before they become rows. The larger the benchmark, the more seeds reach the join.
"""

import operator
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.columns import with_columns_computed_once
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    select_keyed_texts,
    document_join_condition,
    sanitize_text,
    anti_join_documents,
)
from tillhouse.llm.ragged import RaggedArray
from tillhouse.llm.tasks import Columns, iter_balanced_slices, map_batches, map_column
from tillhouse.llm.words import HASH_MULTIPLIER, hash_normalized_tokens
from tillhouse.sources.scratch import materialize

# The Bloom filter is capped at 2 ** MAX_TABLE_POWER bits (32 MB).
MAX_TABLE_POWER = 28
TABLE_BITS_PER_SEED = 256
_PROBE_SHIFTS = (0, 32)
_SEEDS_PER_CHUNK = 50_000
# Minimum number of a short item's words that must remain unchanged. Fewer would match by chance.
_MIN_INTACT_WORDS = 5

# Maps each mask to the item lengths it applies to. Lengths are capped at the window size.
type _Masks = dict[str, list[int]]


def _get_set_bit_positions(mask: str) -> list[int]:
    return [position for position, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapCriteria:
    """Defines an overlap: ``window`` consecutive words that match an item with at most ``max_substitutions``."""

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")

    def __post_init__(self):
        if not 0 <= self.max_substitutions < self.window <= 31:
            raise ValueError(
                "A window has at most 31 words, and more words than substitutions."
            )
        if not all(
            0 < len(mask) <= self.window and mask[0] == mask[-1] == "1"
            for mask in self.masks
        ):
            raise ValueError("A mask starts and ends with 1 and fits into the window.")
        placements = [
            {shift + position for position in _get_set_bit_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"The masks miss a window whose words {replaced} are replaced."
                )

    @property
    def lead(self) -> int:
        """Maximum offset, in words, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def needed(self, n_words: int) -> int:
        """Return the number of words in a window that must match an item of length ``n_words``."""
        min_intact = min(
            n_words, _MIN_INTACT_WORDS, self.window - self.max_substitutions
        )
        return max(min(n_words, self.window) - self.max_substitutions, min_intact)

    def masks_for(self, n_words: int) -> tuple[str, ...]:
        """Return masks that guarantee an intact seed in any overlap with an item of length ``n_words``.

        For a short item, the masks enumerate every placement of substitutions among its leading words.
        """
        if n_words >= self.window:
            return self.masks
        n_gaps = n_words - self.needed(n_words)
        positions = range(
            min(n_words, _MIN_INTACT_WORDS + n_gaps) if n_gaps else n_words
        )
        patterns = (
            "".join("0" if pos in gaps else "1" for pos in positions)
            for gaps in combinations(positions, n_gaps)
        )
        return tuple(sorted({pattern.strip("0") for pattern in patterns if pattern}))


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: OverlapCriteria = OverlapCriteria(),
) -> DataFrame:
    """Find the document spans that overlap items in ``benchmark`` (item_id, text).

    Returns one row per document-item alignment with ``DOCUMENT_KEY``, ``item_id``, the document's zero-based
    ``start_word`` and ``end_word``, and ``item_start_word``. Matching ignores case, punctuation and Unicode
    normalization form. A passage shared by several items is compared once and reported for each item.

    Items shorter than a window are compared in full. The same substitution limit applies, provided five
    words remain intact; items of five words or fewer must match exactly. A warning reports the number of
    ``unchecked_items``. Null IDs are treated like any other ID, duplicate rows count once, and the result
    is empty if either input is empty.
    """
    items = benchmark.select("item_id", sanitize_text().alias("text"))
    masks = _get_required_masks(benchmark, criteria)
    item_seeds = materialize(
        _extract_seeds(items, criteria, masks, table=None).toDF(
            "item_id", "seed", "item_position", "item_words", "item_context"
        )
    )
    passages = materialize(
        item_seeds.groupBy("seed", "item_context").agg(
            F.min("item_words").alias("item_words")
        )
    )
    candidates = _extract_seeds(
        select_keyed_texts(documents), criteria, masks, _build_bloom_filter(passages)
    ).join(passages, "seed")
    confirmed = _with_matched_words(candidates, criteria).filter(col("matched") != 0)
    matched = col("matched")
    context_start = col("position") - criteria.lead
    return (
        confirmed.join(item_seeds, ["seed", "item_context"])
        .groupBy(
            *DOCUMENT_KEY,
            "item_id",
            (col("position") - col("item_position")).alias("shift"),
        )
        .agg(
            F.min(context_start + bit_count(matched.bitwiseXOR(matched - 1)) - 1).alias(
                "start_word"
            ),
            F.max(context_start + F.length(F.bin(matched))).alias("end_word"),
        )
        .withColumn("item_start_word", col("start_word") - col("shift"))
        .drop("shift")
    )


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: OverlapCriteria = OverlapCriteria(),
) -> DataFrame:
    """Summarize ``find_overlaps`` per input row: ``doc_id``, ``contaminated``, ``n_items`` and ``longest_overlap``.

    ``longest_overlap`` is measured in words. Null or empty text is never contaminated.
    """
    overlap_stats = materialize(
        find_overlaps(documents, benchmark, criteria)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.max(col("end_word") - col("start_word")).alias("longest_overlap"),
        )
    )
    keys = documents.select(*document_key())
    return keys.join(
        overlap_stats, document_join_condition(keys, overlap_stats), "left"
    ).select(
        keys["doc_id"],
        col("n_items").isNotNull().alias("contaminated"),
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("n_items", "longest_overlap")
        ),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: OverlapCriteria = OverlapCriteria(),
) -> DataFrame:
    """Drop the documents flagged by ``find_overlaps``, preserving all columns."""
    return anti_join_documents(documents, find_overlaps(documents, benchmark, criteria))


def unchecked_items(benchmark: DataFrame) -> DataFrame:
    """Return the ``item_id`` of each item that cannot be checked because it has no words."""
    return _count_item_words(benchmark).filter(col("n_words") == 0).select("item_id")


def _count_item_words(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select("item_id", sanitize_text().alias("text"))
    return map_column(
        items,
        "text",
        lambda texts: [hash_normalized_tokens(texts).lengths],
        "n_words long",
    )


def _get_required_masks(benchmark: DataFrame, criteria: OverlapCriteria) -> _Masks:
    """Return only the masks the benchmark needs, since each mask costs a pass over the corpus's words."""
    length_counts = dict(
        _count_item_words(benchmark)
        .groupBy(least("n_words", lit(criteria.window)))
        .count()
        .collect()
    )
    if 0 in length_counts:
        warnings.warn(
            f"{length_counts[0]} benchmark items have no words to look for; see unchecked_items.",
            stacklevel=3,
        )
    masks = {}
    for length in sorted(length_counts):
        for mask in criteria.masks_for(length):
            masks.setdefault(mask, []).append(length)
    return masks


def _extract_seeds(
    texts: DataFrame, criteria: OverlapCriteria, masks: _Masks, table: Broadcast | None
) -> DataFrame:
    """Explode texts into seeds with their positions and context words, applying the Bloom filter ``table`` if given."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in iter_balanced_slices(batches):
            words = hash_normalized_tokens(batch["text"])
            keys = batch.drop_columns("text")
            for seeds, rows, starts in _iter_seed_chunks(
                words, masks, criteria.window, table and table.value
            ):
                seed_metadata = (
                    starts - words.offsets[rows],
                    words.lengths[rows],
                    _extract_contexts(words, rows, starts, criteria),
                )
                yield [*keys.take(rows).columns, seeds, *seed_metadata]

    seed_schema = StructType.fromDDL(
        "seed long, position long, n_words long, context array<long>"
    )
    return map_batches(
        texts, process_batches, StructType([*texts.drop("text").schema, *seed_schema])
    )


def _iter_seed_chunks(
    words: RaggedArray, masks: _Masks, window: int, table: np.ndarray | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield seeds with their row indices and start offsets, in chunks of bounded size regardless of text length.

    If ``table`` is None, the texts are benchmark items, and each uses only the masks for its length.
    """
    for mask_index, (mask, item_lengths) in enumerate(masks.items()):
        mask_applies = np.isin(words.lengths.clip(max=window), item_lengths) | (
            table is not None
        )
        n_seeds = max(len(words.values) - len(mask) + 1, 0)
        hashes = np.full(n_seeds, mask_index, np.uint64)
        for position in _get_set_bit_positions(mask):
            hashes *= HASH_MULTIPLIER
            hashes += words.values[position : position + n_seeds]
        seeds = hashes.view(np.int64)
        candidate_starts = (
            np.arange(n_seeds) if table is None else _probe_bloom_filter(table, seeds)
        )
        for starts in np.array_split(
            candidate_starts, len(candidate_starts) // _SEEDS_PER_CHUNK + 1
        ):
            rows = np.searchsorted(words.offsets, starts, side="right") - 1
            is_valid = (starts + len(mask) <= words.offsets[rows + 1]) & mask_applies[
                rows
            ]
            yield seeds[starts[is_valid]], rows[is_valid], starts[is_valid]


def _extract_contexts(
    words: RaggedArray, rows: np.ndarray, starts: np.ndarray, criteria: OverlapCriteria
) -> pa.ListArray:
    """Return the words spanned by all windows containing each seed, null-padded beyond the text boundaries."""
    indices = starts[:, None] + np.arange(-criteria.lead, criteria.window)
    out_of_bounds = (indices < words.offsets[rows, None]) | (
        indices >= words.offsets[rows + 1, None]
    )
    values = pa.array(
        words.values.view(np.int64).take(indices.ravel(), mode="clip"),
        mask=out_of_bounds.ravel(),
    )
    return pa.ListArray.from_arrays(
        np.arange(len(starts) + 1, dtype=np.int32) * indices.shape[1], values
    )


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter with two bits set per seed."""
    log2_size = min(
        (TABLE_BITS_PER_SEED * (seeds.count() + 1)).bit_length(), MAX_TABLE_POWER
    )
    bit_positions = array(
        *(
            shiftright("seed", shift).bitwiseAND(2**log2_size - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    nonzero_blocks = (
        seeds.select(explode(bit_positions).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("place"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    table = np.zeros(2**log2_size // 64, "<i8")
    table[nonzero_blocks["place"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(table.view(np.uint8))


def _probe_bloom_filter(table: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that have both bits set in the Bloom filter."""
    indices = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS:
        bit_positions = (seeds >> shift) & (8 * len(table) - 1)
        hits = np.flatnonzero(
            (table[bit_positions >> 3] >> (bit_positions & 7).astype(np.uint8)) & 1
        )
        indices, seeds = indices[hits], seeds[hits]
    return indices


def _with_matched_words(candidates: DataFrame, criteria: OverlapCriteria) -> DataFrame:
    """Add ``matched``, a bitmask of the context words that match the item in any window meeting the criteria."""
    doc_context = col("context")
    item_context = col("item_context")
    match_bits = (
        shiftleft(
            coalesce(doc_context[position] == item_context[position], lit(False)).cast(
                "long"
            ),
            position,
        )
        for position in range(criteria.lead + criteria.window)
    )
    min_matches_by_length = lit(
        [criteria.needed(length) for length in range(criteria.window + 1)]
    )
    min_matches = min_matches_by_length[
        least("item_words", lit(criteria.window)).cast("int")
    ]

    def match_window(start: int) -> Column:
        window_bits = col("equal").bitwiseAND((2**criteria.window - 1) << start)
        return when(bit_count(window_bits) >= min_matches, window_bits).otherwise(0)

    matched = reduce(
        lambda left, right: left.bitwiseOR(right),
        map(match_window, range(criteria.lead + 1)),
    )
    return with_columns_computed_once(
        candidates, {"equal": reduce(operator.add, match_bits)}
    ).withColumn("matched", matched)
