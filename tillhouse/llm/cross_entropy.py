"""Score documents by the cross-entropy difference between a target model and a whole-corpus background model.

Based on Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). Both are bigram
models over a shared vocabulary, smoothed towards their unigram distributions:

    P(word | previous) = (count(previous, word) + strength * P(word)) / (count(previous) + strength)

The background model's smoothing strength is scaled by its size relative to the target, so both are
smoothed equally. Scoring is leave-one-out: a document's own bigrams are subtracted from the counts,
since each model would otherwise favour the documents it was trained on.

The vocabulary is every word that occurs at least twice in the target. Both it and the bigram counts,
which cover all documents, are tables that grow with the corpus. The most frequent words and bigrams are
broadcast and scored map-side. The rest are joined to their counts, so those joins have no hot keys.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    raise_error,
    rint,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.ragged import RaggedArray, find, lengths_to_offsets
from tillhouse.llm.tasks import LARGE_SLICE_BYTES, Columns, map_slices
from tillhouse.llm.words import hash_whitespace_tokens
from tillhouse.sources.scratch import materialize

SMOOTHING_STRENGTH = 1000.0
# Maximum number of vocabulary words to broadcast (the head). The remaining words (the tail) are joined.
MAX_HEAD_WORDS = 1_000_000
# Broadcast bigrams seen at least twice and at least once per this many bigrams. This also caps how many qualify.
PAIR_RARITY = 2_000_000

_MODELS = ("target", "background")
# IDs 0 and 1 are reserved for unknown words and the document boundary. A bigram key packs two IDs into one long.
_UNKNOWN, _EDGE, _FIRST_WORD = 0, 1, 2
_ID_BITS = 32
_ID_MASK = 2**_ID_BITS - 1
# Number of hash buckets used to assign tail word IDs in parallel.
_TAIL_GROUPS = 4096
# Losses are summed as integer multiples of this many nats, so the result is independent of summation order.
_LOSS_QUANTUM_NATS = 2.0**-20
_SLICE_BYTES = LARGE_SLICE_BYTES // 2


@dataclass(frozen=True)
class _Vocabulary:
    """A subset of the vocabulary, plus the full vocabulary's ``size`` and per-model token ``totals``.

    ``ids`` and ``uses`` (word counts, one column per model) are indexed by the unknown word, the document
    boundary, and then each of the sorted ``hashes``. In the head, a word's ID equals its index.
    """

    hashes: np.ndarray
    ids: np.ndarray
    uses: np.ndarray
    size: int
    totals: np.ndarray
    target_strength: float

    @property
    def strengths(self) -> np.ndarray:
        totals = self.totals.clip(min=1)
        return self.target_strength * totals / totals[0]

    def pseudo_counts[T: (np.ndarray, Column)](self, counts: T, model_index: int) -> T:
        """Return ``strength * P(word)`` for the given word counts in a model, using add-one smoothing."""
        return (counts + 1) * float(
            self.strengths[model_index] / (self.totals[model_index] + self.size)
        )

    def covering(self, batch: pa.RecordBatch) -> Self:
        """Return this vocabulary extended with the batch's ``tail_words``, if any."""
        if "tail_words" not in batch.schema.names:
            return self
        tail = batch["tail_words"].flatten()
        hashes, first_indices = np.unique(
            tail.field("key").to_numpy(), return_index=True
        )
        ids, *counts = (
            tail.field(name).to_numpy()[first_indices] for name in ("word", *_MODELS)
        )
        insert_at = np.searchsorted(self.hashes, hashes)
        return replace(
            self,
            hashes=np.insert(self.hashes, insert_at, hashes),
            ids=np.insert(self.ids, insert_at + _FIRST_WORD, ids),
            uses=np.insert(
                self.uses, insert_at + _FIRST_WORD, np.column_stack(counts), axis=0
            ),
        )

    def places(self, texts: pa.Array) -> RaggedArray:
        """Return the vocabulary indices of each text's words, followed by the boundary token."""
        words = hash_whitespace_tokens(texts)
        encoded = pa.array(words.values.view(np.int64)).dictionary_encode()
        positions = find(self.hashes, encoded.dictionary.to_numpy())
        indices = np.where(positions < 0, _UNKNOWN, positions + _FIRST_WORD)[
            encoded.indices.to_numpy()
        ]
        return RaggedArray(
            np.insert(indices, words.offsets[1:], _EDGE),
            lengths_to_offsets(words.lengths + 1),
        )

    def pairs(self, texts: pa.Array) -> RaggedArray:
        """Return each text's packed bigram keys, including those at the document boundaries."""
        indices = self.places(texts)
        ids = self.ids[indices.values]
        return RaggedArray(np.roll(ids, 1) << _ID_BITS | ids, indices.offsets)


def cross_entropy_difference(
    documents: DataFrame,
    is_target: Column,
    strength: float = SMOOTHING_STRENGTH,
    pair_rarity: int = PAIR_RARITY,
    head_words: int = MAX_HEAD_WORDS,
) -> DataFrame:
    """Score every document against a model of the ``is_target`` rows. Lower scores are closer to the target.

    Returns one row per input row with ``doc_id``, ``n_words``, ``target_entropy`` and ``background_entropy``
    in bits per token, and their difference as ``score``. Tokens are whitespace-delimited words with A-Z
    lowercased, plus an end-of-document token. To use an external target, union its documents into the input.
    ``pair_rarity`` and ``head_words`` control what is broadcast versus joined; they do not affect the counts.

    Null or empty text is scored on the end-of-document token alone. A null ``is_target`` is treated as false.
    If there are no target documents, the target entropy and score are null. Null IDs and duplicate rows are
    counted and scored normally, and empty input returns an empty DataFrame.
    """
    sc = documents.sparkSession.sparkContext
    is_target = coalesce(is_target, lit(False))
    texts = documents.select(
        "doc_id", is_target.alias("is_target"), sanitize_text().alias("text")
    )
    word_counts = materialize(
        _count_keys(texts, lambda batch: hash_whitespace_tokens(batch["text"]))
    )
    head, tail = _build_shared_vocabulary(texts, word_counts, strength, head_words)
    if tail is not None:
        texts = _with_tail_words(texts, word_counts, tail, head_words)
    vocabulary = sc.broadcast(head)
    pair_counts = _store_recurring_pairs(
        _count_keys(
            texts, lambda batch: vocabulary.value.covering(batch).pairs(batch["text"])
        )
    )
    is_common = col("background") * float(pair_rarity) >= float(head.totals[1])
    common_pairs = sc.broadcast(_collect_counts(pair_counts.filter(is_common)))

    loss_ddl = "n_words long, target_loss double, background_loss double, pairs array<long>, own_uses array<int>"
    schema = StructType(
        [*texts.select("doc_id", "is_target").schema, *StructType.fromDDL(loss_ddl)]
    )
    losses = map_slices(
        texts,
        partial(_losses_without_rare_pairs, vocabulary, common_pairs),
        schema,
        _SLICE_BYTES,
    )
    losses = materialize(losses.withColumn("row", monotonically_increasing_id()))
    gains = _gains_from_rare_pairs(losses, pair_counts.filter(~is_common), head, tail)

    def entropy(model: str) -> Column:
        nats = (
            col(f"{model}_loss")
            - coalesce(f"{model}_gain", lit(0)) * _LOSS_QUANTUM_NATS
        )
        return nats / math.log(2) / (col("n_words") + 1)

    target_entropy = when(lit(bool(head.uses[_EDGE, 0])), entropy("target"))
    return losses.join(gains, "row", "left").select(
        "doc_id",
        "n_words",
        target_entropy.alias("target_entropy"),
        entropy("background").alias("background_entropy"),
        (target_entropy - entropy("background")).alias("score"),
    )


def _build_shared_vocabulary(
    texts: DataFrame, word_counts: DataFrame, strength: float, head_words: int
) -> tuple[_Vocabulary, DataFrame | None]:
    """Return the head vocabulary and the tail counts with IDs in ``word``, or None if the tail is empty."""
    is_known = col("target") >= 2
    unknown_aggs = (F.sum(when(~is_known, col(model))) for model in _MODELS)
    sums = word_counts.agg(
        count_if(is_known), *map(F.sum, _MODELS), *unknown_aggs
    ).first()
    n_words, (word_totals, unknown_counts) = sums[0], np.array(
        [total or 0 for total in sums[1:]]
    ).reshape(2, -1)
    doc_counts = np.array(texts.agg(count_if("is_target"), count("*")).first())

    known_words = word_counts.filter(is_known)
    in_head = _is_head_word(known_words, head_words)
    hashes, counts = _collect_counts(known_words.filter(in_head))
    counts = np.vstack([unknown_counts, doc_counts, counts])
    head = _Vocabulary(
        hashes,
        np.arange(len(counts)),
        counts,
        n_words + _FIRST_WORD,
        word_totals + doc_counts,
        strength,
    )
    return head, (
        _assign_word_ids(known_words.filter(~in_head), len(counts))
        if len(hashes) < n_words
        else None
    )


def _is_head_word(word_counts: DataFrame, limit: int) -> Column:
    """Return a predicate matching at most ``limit`` of the most frequent words.

    The histogram is safe to collect: for n tokens it has fewer than sqrt(2n) rows.
    """
    histogram = (
        word_counts.groupBy("background")
        .count()
        .toArrow()
        .sort_by([("background", "descending")])
    )
    excluded_counts = histogram["background"].to_numpy()[
        histogram["count"].to_numpy().cumsum() > limit
    ]
    return col("background") > int(excluded_counts.max(initial=0))


def _assign_word_ids(words: DataFrame, first_id: int) -> DataFrame:
    """Add a unique ID column, ``word``. Hashes spread evenly across buckets, so the IDs have few gaps."""
    bucket = pmod("key", lit(_TAIL_GROUPS))
    rank = row_number().over(Window.partitionBy(bucket).orderBy("key")).cast("long") - 1
    word_id = first_id + rank * _TAIL_GROUPS + bucket
    overflow_error = raise_error(
        f"The vocabulary has more words than {_ID_BITS} bits can number."
    )
    return materialize(
        words.withColumn(
            "word", when(word_id <= _ID_MASK, word_id).otherwise(overflow_error)
        )
    )


def _with_tail_words(
    texts: DataFrame, word_counts: DataFrame, tail: DataFrame, head_words: int
) -> DataFrame:
    """Add ``tail_words``, the ``tail`` rows for each text's words. Texts with the same ``text_key`` share a list."""
    # The most frequent corpus words are either in the head or unknown, so exclude them from the join.
    frequent_hashes, _ = _collect_counts(
        word_counts.filter(_is_head_word(word_counts, head_words))
    )
    frequent_hashes = texts.sparkSession.sparkContext.broadcast(frequent_hashes)

    def extract_infrequent_words(batch: pa.RecordBatch) -> Columns:
        words = hash_whitespace_tokens(batch["text"])
        encoded = pa.array(words.values.view(np.int64)).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        packed_keys = np.unique(
            (words.owners << _ID_BITS | indices)[
                (find(frequent_hashes.value, hashes) < 0)[indices]
            ]
        )
        return (
            batch["text_key"].take(packed_keys >> _ID_BITS),
            hashes[packed_keys & _ID_MASK],
        )

    keyed_texts = texts.withColumn("text_key", xxhash64("doc_id", "text"))
    tail_words_by_text = (
        map_slices(
            keyed_texts.select("text_key", "text"),
            extract_infrequent_words,
            "text_key long, key long",
            _SLICE_BYTES,
        )
        .join(tail, "key")
        .groupBy("text_key")
        .agg(collect_set(struct(*tail.columns)).alias("tail_words"))
    )
    return materialize(
        keyed_texts.join(tail_words_by_text, "text_key", "left").drop("text_key")
    )


def _count_keys(
    texts: DataFrame, extract_keys: Callable[[pa.RecordBatch], RaggedArray]
) -> DataFrame:
    """Count the occurrences of each ``key`` in the target and in the background."""

    def count_slice(batch: pa.RecordBatch) -> Columns:
        keys = extract_keys(batch)
        values = keys.values.view(np.int64)
        in_target = np.repeat(
            batch["is_target"].to_numpy(zero_copy_only=False), keys.lengths
        )
        distinct_keys, counts = np.unique(values, return_counts=True)
        target_counts = np.diff(
            np.searchsorted(np.sort(values[in_target]), distinct_keys, side="right"),
            prepend=0,
        )
        return distinct_keys, target_counts, counts

    partial_counts = map_slices(
        texts, count_slice, "key long, target long, background long", _SLICE_BYTES
    )
    return partial_counts.groupBy("key").agg(
        *(F.sum(model).alias(model) for model in _MODELS)
    )


def _store_recurring_pairs(pair_counts: DataFrame) -> DataFrame:
    """Materialize the bigram counts, dropping singletons: like unseen bigrams, their leave-one-out count is 0."""
    return materialize(pair_counts.filter(col("background") > 1))


def _collect_counts(bounded_counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted keys and their counts (one column per model) to the driver."""
    table = bounded_counts.toArrow().sort_by("key")
    return table["key"].to_numpy(), np.column_stack(
        [table[model].to_numpy() for model in _MODELS]
    )


def _losses_without_rare_pairs(
    vocabulary: Broadcast, common_pairs: Broadcast, batch: pa.RecordBatch
) -> Columns:
    """Return each document's losses with rare bigrams treated as unseen, plus those bigrams and its counts of them."""
    batch_vocab, (common_keys, common_counts) = (
        vocabulary.value.covering(batch),
        common_pairs.value,
    )
    tokens = batch_vocab.places(batch["text"])
    row_indices = np.arange(len(batch) + 1)
    in_training_set = np.column_stack(
        [batch["is_target"].to_numpy(zero_copy_only=False), np.ones(len(batch), bool)]
    )

    shape = (len(batch), len(batch_vocab.ids), len(batch_vocab.ids))
    keys = np.ravel_multi_index(
        (tokens.owners, np.roll(tokens.values, 1), tokens.values), shape
    )
    keys, own_counts = np.unique(keys, return_counts=True)
    doc_indices, previous, current = np.unravel_index(keys, shape)
    pairs = batch_vocab.ids[previous] << _ID_BITS | batch_vocab.ids[current]
    counts_by_context = RaggedArray(
        own_counts, np.flatnonzero(np.diff(keys - current, prepend=-1, append=-1))
    )
    own_context_counts = np.repeat(
        counts_by_context.sums(np.int64), counts_by_context.lengths
    )
    common_indices = find(common_keys, pairs)
    is_rare = common_indices < 0

    losses = []
    for model in range(len(_MODELS)):
        in_model = in_training_set[doc_indices, model]
        numerator = batch_vocab.pseudo_counts(batch_vocab.uses[current, model], model)
        numerator[~is_rare] += (
            common_counts[common_indices[~is_rare], model]
            - (own_counts * in_model)[~is_rare]
        )
        denominator = (
            batch_vocab.uses[previous, model]
            - own_context_counts * in_model
            + batch_vocab.strengths[model]
        )
        losses.append(
            np.bincount(
                doc_indices, own_counts * np.log(denominator / numerator), len(batch)
            )
        )
    rare_offsets = np.searchsorted(doc_indices[is_rare], row_indices)
    rare_columns = (
        RaggedArray(values[is_rare], rare_offsets).to_arrow()
        for values in (pairs, own_counts.astype("i4"))
    )
    return [
        batch["doc_id"],
        batch["is_target"],
        tokens.lengths - 1,
        *losses,
        *rare_columns,
    ]


def _gains_from_rare_pairs(
    losses: DataFrame, rare_counts: DataFrame, head: _Vocabulary, tail: DataFrame | None
) -> DataFrame:
    """Compute each row's loss reduction from rare bigrams shared with other documents, in ``_LOSS_QUANTUM_NATS``."""
    head_counts = {
        f"{model}_head": head.uses[:, index] for index, model in enumerate(_MODELS)
    }
    head_df = losses.sparkSession.createDataFrame(
        pa.table({"word": head.ids, **head_counts})
    )
    last_word_id = col("key").bitwiseAND(_ID_MASK)
    vocab_parts = ["head"]
    if tail is not None:
        tail_counts = tail.select(
            "word", *(col(model).alias(f"{model}_tail") for model in _MODELS)
        )
        ends_in_tail = last_word_id >= len(head.ids)
        tail_pairs = (
            rare_counts.filter(ends_in_tail)
            .join(tail_counts, last_word_id == col("word"))
            .drop("word")
        )
        rare_counts = rare_counts.filter(~ends_in_tail).unionByName(
            tail_pairs, allowMissingColumns=True
        )
        vocab_parts.append("tail")
    own_counts = {
        "target": col("own_uses") * col("is_target").cast("int"),
        "background": col("own_uses"),
    }

    def sum_gain(model: str) -> Column:
        pseudo_count = head.pseudo_counts(
            coalesce(*(f"{model}_{part}" for part in vocab_parts)), _MODELS.index(model)
        )
        nats = col("own_uses") * log1p((col(model) - own_counts[model]) / pseudo_count)
        return F.sum(rint(nats / _LOSS_QUANTUM_NATS).cast("long")).alias(
            f"{model}_gain"
        )

    return (
        losses.select(
            "row",
            "is_target",
            inline(arrays_zip("pairs", "own_uses")).alias("key", "own_uses"),
        )
        .join(rare_counts, "key")
        .join(broadcast(head_df), last_word_id == col("word"), "left")
        .groupBy("row")
        .agg(*map(sum_gain, _MODELS))
    )
