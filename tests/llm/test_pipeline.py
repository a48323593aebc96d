"""Test each corpus pipeline stage, and all queries on edge-case and empty corpora. All texts are synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.checking import rows_of
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_words,
    with_clashing_columns,
    write_corpus,
)
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.tokenizer_files import tokenizer_path
from tillhouse.sources.scratch import materialize

PER_DOCUMENT_QUERIES = (
    queries.document_shards,
    queries.bpe_round_trip,
    queries.near_duplicate_groups,
    queries.token_counts,
    queries.quality_verdicts,
    queries.benchmark_contamination,
    queries.cross_entropy_scores,
)
OTHER_QUERIES = (
    queries.warc_round_trip,
    queries.identified_languages,
    corpus_pipeline.run,
)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    rng = random.Random(16)
    benchmark_text, *texts = (" ".join(generate_words(rng, 120)) for _ in range(81))
    texts[40:] = [text.replace(" ", " | ") for text in texts[40:]]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (None, " ".join(generate_words(rng, 50_000))),
    ]
    rows += [
        (100, None),
        (101, ""),
        (102, "12 34 " * 30),
        (103, " ".join(texts[0].split()[:5])),
    ]
    rows += [
        (104, texts[1]),
        (105, f"{texts[2]} and more"),
        (106, f"{' '.join(generate_words(rng, 99))} {benchmark_text[:300]}"),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None if doc_id == 5 else "en", None, None)
            for doc_id, text in rows
        ],
        labels=[(doc_id, int(doc_id < 40), None) for doc_id in range(0, 80, 2)],
        benchmark=[(1, benchmark_text)],
    )
    docs_df, dropped_ids = (
        with_clashing_columns(read_table(spark, corpus_dir, "documents")),
        {},
    )
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, corpus_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids[name] = [
            doc_id for (doc_id,) in rows_of(docs_df.exceptAll(filtered_df), "doc_id")
        ]
        docs_df = filtered_df
    assert dropped_ids == {
        "language_id": [100, 101, 102],
        "quality_rules": [*range(40, 80), 103],
        "near_duplicates": [3, 104, 105],
        "decontamination": [106],
    }
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = [
        (doc_id, reference_tokenizer.encode(text).ids)
        for doc_id, text in rows_of(docs_df, "doc_id", "text")
    ]
    assert rows_of(encode(spark, docs_df, corpus_dir), "doc_id", "ids") == expected


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2], ids=["empty", "odd"])
def test_queries_return_expected_row_counts_on_edge_case_corpora(
    spark, tmp_path, texts
):
    rows = [(i % 50 or None, text) for i, text in enumerate(texts)] * 2
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (key, text, text and "en", text and text[:9], None) for key, text in rows
        ],
        labels=[(key, key and key % 2, None) for key, _ in rows],
        benchmark=rows,
        pages=[(key, text, text) for key, text in rows],
    )
    with ThreadPoolExecutor(5) as pool:
        *counts, page_count, language_count, pipeline_count = pool.map(
            lambda query: len(query(spark, corpus_dir).collect()),
            PER_DOCUMENT_QUERIES + OTHER_QUERIES,
        )
    assert counts == [len(rows)] * len(PER_DOCUMENT_QUERIES)
    assert (page_count, language_count) == (
        len(rows),
        2 * len(rows),
    ) and pipeline_count <= len(rows) // 4
