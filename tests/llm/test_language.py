"""Test language identification: held-out accuracy and the effect of each signal. All pages and hosts are synthetic."""

import pytest
from pyspark.sql.functions import xxhash64

from tests.checking import rows_of
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TABLES,
    documents,
    create_documents_df,
    with_clashing_columns,
)
from tests.made_up import create_df
from tillhouse.llm import language, queries
from tillhouse.llm.corpus import read_table

# Two symmetric toy languages with one shared word, which therefore carries no language signal.
GERMAN = "zug zwerg " * 20
FRENCH = "oui ouate " * 20
EITHER = "kink"
SIGNALS_SCHEMA = "name string, text string, declared string, host string"


@pytest.fixture(scope="module")
def toy_model(spark):
    texts = [
        (f"{GERMAN} {EITHER} " * 9, "de"),
        (f"{FRENCH} {EITHER} " * 9, "FR"),
        (None, "xx"),
        ("unlabelled", None),
    ]
    return language.fit_text_model(create_df(spark, texts, "text string, lang string"))


def test_held_out_predictions_match_labels(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    is_train = xxhash64("text") % 2 == 0
    model = language.fit_text_model(docs_df.filter(is_train), examples_per_language=40)
    predictions_df = language.identify(
        language.document_clues(docs_df.filter(~is_train)), model
    ).join(docs_df, "doc_id")
    assert (
        predictions_df.selectExpr("avg(int(kept AND language = lang))").first()[0]
        > 0.98
    )


def test_corpus_page_language_matches_url_path(spark, corpus, corpus_in_duckdb):
    expected = dict(
        corpus_in_duckdb.sql(
            "SELECT page_id, split_part(url, '/', 4) FROM pages"
        ).fetchall()
    )
    rows = queries.identified_languages(spark, corpus).collect()
    pages = [row for row in rows if row.page_id is not None]
    assert len(pages) == len(expected) and len(rows) == len(pages) + 1000
    assert sum(
        row.kept and row.language == expected[row.page_id] for row in pages
    ) >= 0.99 * len(pages)


def test_metadata_signals_decide_only_ambiguous_text(spark, toy_model):
    background_rows = [
        ("crowd", GERMAN, None, "www.laden.test"),
        ("crowd", FRENCH, None, "www.magasin.test"),
    ] * 100
    background_rows += [
        ("crowd", FRENCH, None, "fr.laden.test"),
        ("crowd", GERMAN, None, "de.magasin.test"),
    ] * 40
    cases = {
        ("no clue", EITHER, None, "new.invalid"): None,
        ("unknown declaration", EITHER, "tlh", None): None,
        ("declared", EITHER, "FR", "other.invalid"): "fr",
        ("suffix", EITHER, None, "example.fr"): "fr",
        ("host", EITHER, None, "WWW.laden.test"): "de",
        ("domain", EITHER, None, "shop.magasin.test"): "fr",
        ("host over domain", EITHER, None, "fr.laden.test"): "fr",
        ("text over all", GERMAN, "fr", "www.magasin.test"): "de",
        ("other script", "совсем другой язык " * 9, "de", "www.laden.test"): None,
        ("no letters", "12 + 3", "de", "www.laden.test"): None,
    }
    predictions = (
        language.identify(
            create_df(spark, [*background_rows, *cases], SIGNALS_SCHEMA), toy_model
        )
        .filter("name != 'crowd'")
        .collect()
    )
    assert {row.name: row.language if row.kept else None for row in predictions} == {
        c[0]: v for c, v in cases.items()
    }


def test_ignores_declared_language_shared_by_all_pages(spark, toy_model):
    rows = [("crowd", GERMAN, "de", None), ("crowd", FRENCH, "de", None)] * 300 + [
        ("doubtful", EITHER, "de", None)
    ]
    assert (
        not language.identify(create_df(spark, rows, SIGNALS_SCHEMA), toy_model)
        .filter("name = 'doubtful'")
        .first()
        .kept
    )


def test_extracts_signals_from_html_and_url(spark):
    pages = [
        (
            1,
            "HTTPS://u:p@Shop.Example.test.:80",
            "<HTML data-lang=xx Lang='de-AT'><script>a<b</script>zug&amp;<p>oui",
        ),
        (
            2,
            "//a.test?x",
            '<meta content="fr" http-equiv="Content-Language"><nav>menu</nav>oui<!-- unclosed',
        ),
        (3, "no address", None),
    ]
    signals = rows_of(
        language.page_clues(
            with_clashing_columns(create_df(spark, pages, TABLES["pages"]))
        )
    )
    assert [(text.split(), declared, host) for _, text, declared, host in signals] == [
        (["zug", "oui"], "de", "Shop.Example.test"),
        (["oui"], "fr", "a.test"),
        ([], None, None),
    ]


def test_filter_classifies_each_row_independently_on_full_text(spark, toy_model):
    rows = [
        (1, GERMAN),
        (1, GERMAN),
        (1, FRENCH),
        (None, GERMAN),
        (None, None),
        (2, ""),
        (3, FRENCH + GERMAN * 5000),
    ]
    docs_df = create_documents_df(spark, rows)
    filtered_df = language.keep_languages(docs_df, toy_model, wanted=["de"])
    assert filtered_df.columns == docs_df.columns
    assert rows_of(filtered_df, "doc_id") == [(None,), (1,), (1,), (3,)]


def test_language_is_undetermined_without_training_labels(spark):
    model = language.fit_text_model(create_df(spark, [], "text string, lang string"))
    predictions_df = language.identify(
        language.document_clues(documents(spark, EDGE_CASE_TEXTS)), model
    )
    assert rows_of(predictions_df, "language", "kept") == [
        (language.UNDETERMINED, False)
    ] * len(EDGE_CASE_TEXTS)
