"""Corpus-level queries, each a function of ``(spark, data_dir)``. See ``corpus`` for the input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from tillhouse.llm import bpe, decontamination, language, near_duplicates, quality, warc
from tillhouse.llm.corpus import read_table, spread
from tillhouse.llm.cross_entropy import cross_entropy_difference
from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.tokenizer_files import tokenizer_path
from tillhouse.operators.balance import broadcast_if_small
from tillhouse.sources.scratch import materialize, new_scratch_path

NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8
CONTEXT_TOKENS = 1024
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "pages"), "page_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, shuffled by text hash so identical texts are adjacent."""
    text = sanitize_text()
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    sharded_df = assign_shards(
        records,
        NUM_SHARDS,
        key=col("text_hash"),
        tiebreak=col("doc_id"),
        size=col("size"),
    )
    balance_strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    documents = _read_documents(spark, data_dir)
    path = tokenizer_path(WORD_TOKENIZER)
    decoded_df = bpe.decode(
        bpe.encode(documents, bpe.compile_lexicon(documents, path)), path
    )
    return decoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back, returning each page's payload size, digest and revisit target."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(_read_pages(spark, data_dir), archive_dir, datetime.now(UTC))
    records = materialize(warc.read_archives(spark, archive_dir).drop("payload"))
    pages = warc.resolve_revisits(records)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 80% Jaccard threshold on four-word shingles."""
    groups = near_duplicates.duplicate_groups(
        _read_documents(spark, data_dir), near_duplicates.Similarity(shingle_words=4)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics, and whether it passes the fixed and learned quality rules."""
    documents = _read_documents(spark, data_dir)
    evaluated_df = quality.evaluate_quality(
        documents, quality.learn_rules(documents, read_table(spark, data_dir, "labels"))
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select(
        "doc_id", *stat_cols, "base_failed", "kept", "learned_reason"
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page. Each row has either a ``doc_id`` or a ``page_id``.

    The text model is fitted on a sample of the labelled documents.
    """
    documents = _read_documents(spark, data_dir)
    signals = language.document_clues(documents).drop("text_hash")
    signals = signals.unionByName(
        language.page_clues(_read_pages(spark, data_dir)), allowMissingColumns=True
    )
    return language.identify(signals, language.fit_text_model(documents))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-word sequence with a benchmark item, allowing up to two substitutions."""
    return decontamination.measure_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between the documents labelled good and the whole corpus."""
    good_labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("is_good"))
    )
    good_labels = broadcast_if_small(materialize(good_labels.filter("is_good")))
    documents = (
        _read_documents(spark, data_dir)
        .select("doc_id", "text")
        .join(good_labels, "doc_id", "left")
    )
    return cross_entropy_difference(documents, col("is_good"))
