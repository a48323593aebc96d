"""Test BPE encoding and decoding against the tokenizers library, and transducer lookups against a dict."""

import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.checking import rows_of
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    create_documents_df,
    generate_words,
)
from tillhouse.llm import bpe, queries
from tillhouse.llm.bpe.transducer import Transducer, compile_transducer
from tillhouse.llm.ragged import RaggedArray
from tillhouse.llm.tokenizer_files import tokenizer_path


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture
def compiled(tmp_path):
    def build_transducer(entries: dict[str, list[int]]) -> Transducer:
        (tmp_path / "lexicon").write_bytes(
            compile_transducer((word.encode(), ids) for word, ids in entries.items())
        )
        return Transducer(str(tmp_path / "lexicon"))

    return build_transducer


@pytest.mark.parametrize("max_words", [0, 200, 100_000])
def test_edge_cases_match_reference_tokenizer_for_any_lexicon_size(
    spark, path, library, max_words
):
    rng = random.Random(1)
    texts = (
        EDGE_CASE_TEXTS
        + generate_fuzz_texts(2000, 4)
        + ["".join(generate_words(rng, 3000)), " ".join(generate_words(rng, 30_000))]
    )
    docs_df = documents(spark, texts)
    decoded = rows_of(
        bpe.decode(
            bpe.encode(docs_df, bpe.compile_lexicon(docs_df, path, max_words)), path
        )
    )
    expected = [
        enc.ids
        for enc in library.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    assert [ids for _, ids, _ in decoded] == expected
    assert [text for _, _, text in decoded] == library.decode_batch(
        expected, skip_special_tokens=False
    )


def test_word_counts_are_exact_across_partitions(spark):
    texts = [f"everywhere  only{i}\n{'twice twice' * (i % 2)}" for i in range(16)]
    counts_df = bpe.word_counts(
        documents(spark, [*texts, None, "", "x" * 65]).repartition(16, "doc_id")
    )
    assert dict(counts_df.collect()) == Counter(
        word for text in texts for word in text.split()
    )


@pytest.mark.parametrize(
    ("max_words", "expected"), [(0, ""), (2, "a"), (3, "abc"), (9, "abcd")]
)
def test_selects_most_frequent_words_without_splitting_ties(spark, max_words, expected):
    words = bpe.frequent_words(documents(spark, ["a b c d", "a b c", "a"]), max_words)
    assert sorted(words.to_pylist()) == list(expected)


def test_readable_decoding_returns_normalised_words(spark, path):
    docs_df = create_documents_df(spark, [(None, "Zoë's  CAFÉ,\n漢字 😀")] * 2)
    decoded_df = bpe.decode(
        bpe.encode(docs_df, bpe.compile_lexicon(docs_df, path)), path, readable=True
    )
    assert (
        rows_of(decoded_df, "doc_id", "decoded")
        == [(None, "zoë 's café , 漢字 😀")] * 2
    )


def test_decode_skips_null_and_unknown_ids(spark, path):
    df = spark.sql(
        "VALUES (1, array(320, NULL, -1, 99999999999, 321), 'old'), (2, NULL, '') AS t (n, ids, decoded)"
    )
    assert rows_of(bpe.decode(df, path), "n", "decoded") == [
        (1, "a</w> b</w>"),
        (2, ""),
    ]


def test_rejects_tokenizer_without_end_of_word_suffix(spark):
    with pytest.raises(ValueError, match="marks word ends"):
        bpe.compile_lexicon(
            documents(spark, ["a"]), tokenizer_path(queries.BYTE_TOKENIZER)
        )


def test_transducer_lookup_matches_compiled_entries(compiled):
    rng = random.Random(2)
    words = sorted(
        {"".join(rng.choices("abé\0", k=rng.randrange(7))) for _ in range(2000)}
    )
    entries = {word: rng.choices([1, 2], k=rng.randrange(4)) for word in words[::2]}
    is_known, ids = compiled(entries).look_up(RaggedArray.from_texts(pa.array(words)))
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_arrow().to_pylist() == list(entries.values())


def test_transducer_shares_suffix_states(compiled):
    entries = {stem + "ing": [token_id, 9] for token_id, stem in enumerate("abcde")}
    # The start state, one state before each of i, n, g and end-of-word, and the final state.
    assert compiled(entries).states == 6


def test_corpus_digests_match_reference_tokenizer(
    spark, corpus, corpus_in_duckdb, library
):
    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            " ".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = corpus_in_duckdb.sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).fetchall()
    assert rows_of(queries.bpe_round_trip(spark, corpus)) == [
        compute_digests(*row) for row in rows
    ]
