"""Test token counts against the reference tokenizer libraries run on unsplit texts."""

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.checking import rows_of
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    create_documents_df,
)
from tillhouse.llm import queries
from tillhouse.llm.token_counts import count_tokens, split_before_spaces
from tillhouse.llm.tokenizer_files import tokenizer_path


def count_reference_tokens(name: str, texts: list[str]) -> list[int]:
    if name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts),
            )
        )
    return list(
        map(
            len,
            Tokenizer.from_file(tokenizer_path(name)).encode_batch(
                texts, add_special_tokens=False
            ),
        )
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_token_counts_match_reference_tokenizer(spark, name):
    texts = (
        EDGE_CASE_TEXTS
        + generate_fuzz_texts(3000, 2)
        + [" ".join(generate_fuzz_texts(8000, 3))]
    )
    non_null_texts = [text or "" for text in texts]
    counts = rows_of(
        count_tokens(documents(spark, texts), tokenizer_path(name), batch_bytes=500)
    )
    assert [n_tokens for _, _, n_tokens in counts] == count_reference_tokens(
        name, non_null_texts
    )
    assert [n_bytes for _, n_bytes, _ in counts] == [
        len(text.encode()) for text in non_null_texts
    ]


def test_texts_are_split_only_at_start_of_whitespace():
    pieces, offsets = split_before_spaces(
        pa.array(["a  b\nc", "", " é\xa0 d e"]), b" \n"
    )
    assert pieces.to_pylist() == ["a", "  b", "\nc", " é\xa0 d", " e"]
    assert offsets.tolist() == [0, 3, 3, 5]


def test_counts_tokens_for_duplicate_rows_and_null_ids(spark):
    docs_df = create_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "a")])
    assert rows_of(count_tokens(docs_df, tokenizer_path(queries.BYTE_TOKENIZER))) == [
        (None, 1, 1),
        (1, 3, 2),
        (1, 3, 2),
    ]


def test_corpus_token_counts_match_reference_tokenizer(spark, corpus, corpus_in_duckdb):
    texts = [
        text
        for (text,) in corpus_in_duckdb.sql(
            "SELECT text FROM documents ORDER BY doc_id"
        ).fetchall()
    ]
    expected = [
        (count, count > 1024)
        for count in count_reference_tokens(queries.BYTE_TOKENIZER, texts)
    ]
    assert [row[2:] for row in rows_of(queries.token_counts(spark, corpus))] == expected
