"""Shared helpers for document operators: text sanitization, join keys and filtering by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.operators.balance import broadcast_if_small
from tillhouse.sources.scratch import materialize

# Join key linking operator results to documents. The hash distinguishes rows with null or duplicate IDs.
DOCUMENT_KEY = ("doc_id", "text_hash")


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Prepare text for the operators: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def document_key() -> list[Column]:
    """Return the column expressions that compute ``DOCUMENT_KEY`` for a document."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and the sanitized text of each document."""
    return documents.select(*document_key(), sanitize_text().alias("text"))


def document_join_condition(left: DataFrame, right: DataFrame) -> Column:
    """Return the condition for joining two DataFrames on ``DOCUMENT_KEY``, null-safe on ``doc_id``."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (
        left["text_hash"] == right["text_hash"]
    )


def anti_join_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``DOCUMENT_KEY`` does not appear in ``keys_df``."""
    return _filter_by_document_key(documents, keys_df, "left_anti")


def semi_join_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``DOCUMENT_KEY`` appears in ``keys_df``."""
    return _filter_by_document_key(documents, keys_df, "left_semi")


def _filter_by_document_key(
    documents: DataFrame, keys_df: DataFrame, how: str
) -> DataFrame:
    keys = broadcast_if_small(materialize(keys_df.select(*DOCUMENT_KEY).distinct()))
    condition = documents["doc_id"].eqNullSafe(keys["doc_id"]) & (
        xxhash64(documents["text"]) == keys["text_hash"]
    )
    return documents.join(keys, condition, how)
