"""Language identification model: naive Bayes over hashed byte n-grams of the letters in a text."""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit, lower, pmod, xxhash64

from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.ragged import RaggedArray
from tillhouse.llm.tasks import Columns, map_slices
from tillhouse.llm.words import pad_texts

# Language code for text that has no letters or matches none of the model's languages.
UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 2_000
MAX_LANGUAGES = 256

_NGRAM_BYTES = (2, 4)
_BUCKET_BITS = 16
# Smoothing weight: the fraction of each language's n-grams assumed to be noise, such as names and foreign words.
_NOISE = 0.02
_NON_LETTER_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte) in ascii_lowercase else 0x20
    for byte in range(256)
)
_NON_ASCII_NON_LETTER_PATTERN = r"[^\x00-\x7f\pL\pM]"


@dataclass(frozen=True)
class TextModel:
    """A fitted model with one row of n-gram log-probabilities per language. ``UNDETERMINED`` is always last."""

    languages: tuple[str, ...]
    log_chances: Broadcast

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the texts that contain letters, and a text-by-language log-likelihood matrix.

        Scores are divided by the number of overlapping n-grams per byte to avoid overcounting.
        """
        has_letters = np.zeros(len(texts), bool)
        scores = np.zeros((len(texts), len(self.languages)))
        for ngrams in _hash_ngrams(texts):
            has_letters |= ngrams.lengths > 0
            for lang_idx, log_probs in enumerate(self.log_chances.value):
                scores[:, lang_idx] += RaggedArray(
                    log_probs[ngrams.values], ngrams.offsets
                ).sums(np.float64)
        return has_letters, scores / sum(_NGRAM_BYTES)


def fit_text_model(
    labelled_df: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> TextModel:
    """Fit a model on ``labelled_df`` (text, lang), using about ``examples_per_language`` distinct texts per language.

    Texts are sampled by hash. Rows with a missing text or label are ignored. If no rows remain,
    the model has no languages and classifies every text as ``UNDETERMINED``.
    """
    labelled_df = labelled_df.select(
        lower(col("lang").cast("string")).alias("lang"), sanitize_text().alias("text")
    )
    labelled_df = labelled_df.filter(~col("lang").isin("", UNDETERMINED))
    lang_counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    languages = sorted(lang_counts)

    lang_idx = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    lang_count = get(
        lit([lang_counts[lang] for lang in languages]).cast("array<long>"),
        lang_idx.cast("int"),
    )
    sample_df = labelled_df.filter(
        pmod(xxhash64("text"), lang_count) < examples_per_language
    )
    sample_df = sample_df.select(lang_idx.alias("language"), "text").distinct()
    sparse_counts = (
        map_slices(sample_df, _count_ngrams, "cell long, uses long")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )

    counts = np.zeros((len(languages) + 1, 2**_BUCKET_BITS))
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    counts[-1] = 1
    probs = (1 - _NOISE) * counts / counts.sum(axis=1, keepdims=True).clip(
        min=1
    ) + _NOISE / 2**_BUCKET_BITS
    return TextModel(
        (*languages, UNDETERMINED),
        labelled_df.sparkSession.sparkContext.broadcast(np.log(probs)),
    )


def _count_ngrams(batch: pa.RecordBatch) -> Columns:
    row_offsets = batch["language"].to_numpy() << _BUCKET_BITS
    flat_indices = [
        np.repeat(row_offsets, ngrams.lengths) + ngrams.values
        for ngrams in _hash_ngrams(batch["text"])
    ]
    return np.unique(np.concatenate(flat_indices), return_counts=True)


def _hash_ngrams(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield the texts' hash buckets for each n-gram length, skipping n-grams with no letter in the first two bytes."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_NON_LETTER_PATTERN, " "
    )
    raw_bytes, offsets = RaggedArray.from_texts(pad_texts(normalized, " ", " " * 4))
    data = raw_bytes.tobytes().translate(_NON_LETTER_TO_SPACE)
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).copy()
    is_blank = windows & 0xFFFF == 0x2020
    windows = windows[~is_blank]
    offsets = offsets - np.searchsorted(np.flatnonzero(is_blank), offsets)
    for length in _NGRAM_BYTES:
        hashes = (windows & np.uint32(256**length - 1)) * np.uint32(0x9E3779B1)
        yield RaggedArray(
            (hashes >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp),
            offsets.clip(max=len(windows)),
        )
