"""Tokenize batches of text into 64-bit word hashes without allocating a Python object per word."""

from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_IS_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_IS_ALPHANUMERIC = bytes(
    byte >= 0x80 or chr(byte) in ascii_letters + digits for byte in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Lowercase ASCII letters, split each text on ASCII whitespace and hash the tokens."""
    return _hash_tokens(pc.ascii_lower(texts), _IS_NOT_SPACE)


def hash_normalized_tokens(texts: pa.Array) -> RaggedArray:
    """Hash the alphanumeric tokens of each text after Unicode normalization and lowercasing.

    Chinese and Japanese are written without spaces, so each Han ideograph is a separate token.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(pc.utf8_normalize(texts, "NFKD")),
        _NON_ASCII_SEPARATOR_PATTERN,
        " ",
    )
    return _hash_tokens(
        pc.replace_substring_regex(normalized, r"\p{Han}", r" \0 "), _IS_ALPHANUMERIC
    )


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and a suffix to each text."""
    return pc.binary_join_element_wise(
        pa.scalar(prefix, texts.type), pa.scalar(suffix, texts.type), texts
    )


def _hash_tokens(texts: pa.Array, is_token_byte: bytes) -> RaggedArray:
    # The padding separates adjacent texts and keeps 8-byte reads of the last token in bounds.
    data, text_offsets = RaggedArray.from_texts(pad_texts(texts, "", " " * 8))
    in_token = np.frombuffer(data.tobytes().translate(is_token_byte), bool)
    boundaries = np.flatnonzero(np.diff(in_token, prepend=False))
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)]
    ) + lengths.astype(np.uint64)
    long_tokens = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_tokens] - 1) // 8
    token_idx = np.repeat(long_tokens, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    chunks = (
        uint64_view[starts[token_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[(lengths[token_idx] - chunk_offsets).clip(max=8)]
    )
    hashes[long_tokens] += RaggedArray(
        mix64(chunks + mix64(chunk_offsets)), lengths_to_offsets(n_extra_chunks)
    ).sums(np.uint64)
    return RaggedArray(mix64(hashes), np.searchsorted(starts, text_offsets))
