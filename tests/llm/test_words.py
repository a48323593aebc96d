"""Test the ragged array helpers and token hashing used by the operators."""

import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import EDGE_CASE_TEXTS, generate_fuzz_texts
from tillhouse.llm.ragged import RaggedArray, split_balanced_chunks, interleave
from tillhouse.llm.words import hash_normalized_tokens, hash_whitespace_tokens


def test_hashes_match_if_and_only_if_tokens_match():
    texts = (
        [text or "" for text in EDGE_CASE_TEXTS]
        + generate_fuzz_texts(500, 1)
        + ["abcdefgh12345678 12345678abcdefgh a a\0"]
    )
    hashes = hash_whitespace_tokens(pa.array(["skipped", *texts])[1:])
    token_lists = [re.findall(rb"[^ \t-\r]+", text.encode().lower()) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, token_lists))
    pairs = set(
        zip(
            (token for tokens in token_lists for token in tokens),
            hashes.values.tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({token for token, _ in pairs})
        == len({token_hash for _, token_hash in pairs})
    )


def test_normalized_tokens_ignore_case_punctuation_and_unicode_form():
    first, second, other = hash_normalized_tokens(
        pa.array(["Café—“ÜBER” 12, ﬁn", "café über\xa012 fin.", "cafe über"])
    ).lists()
    assert first.tolist() == second.tolist() and len(first) == 4
    assert other[0] != first[0] and other[1] == first[1]
    assert hash_normalized_tokens(pa.array(["漢字。abc漢"])).lengths.tolist() == [4]


def test_ragged_array_sums_take_and_interleave():
    ragged = RaggedArray.from_arrow(pa.array([[9], [], [1, 2], [], [3], []])[1:])
    assert ragged.sums(np.int64).tolist() == [0, 3, 0, 3, 0]
    interleaved = interleave(
        np.array([False, True, False]),
        ragged.take(np.array([3])),
        ragged.take(np.array([1, 0])),
    )
    assert interleaved.to_arrow().to_pylist() == [[1, 2], [3], []]


@pytest.mark.parametrize(
    "sizes", [[], [0, 0], [500], [1] * 250, [3, 400, 0, 2, 99, 1, 1, 0]]
)
def test_chunks_cover_all_items_within_size_budget(sizes):
    chunks = [
        sizes[chunk_slice]
        for chunk_slice in split_balanced_chunks(np.array(sizes, np.int64), 100)
    ]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(sum(chunk[:-1]) <= 100 for chunk in chunks)
