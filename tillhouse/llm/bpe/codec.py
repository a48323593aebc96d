"""Spark jobs that find a corpus's frequent words, encode documents and decode token ids.

Frequent words and their token ids are precompiled into a transducer, the *lexicon*. Each task looks up
its distinct words in the lexicon and falls back to BPE merging on a miss. Both paths produce the same ids,
so the lexicon affects only performance. Neither encoding nor decoding requires a shuffle.
"""

from dataclasses import dataclass
from functools import lru_cache
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillhouse.llm.bpe.transducer import Transducer, compile_transducer
from tillhouse.llm.bpe.vocabulary import vocabulary_of
from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.ragged import RaggedArray, interleave
from tillhouse.llm.tasks import LARGE_SLICE_BYTES, Columns, map_column, map_slices
from tillhouse.llm.tokenizer_files import TokenizerFile
from tillhouse.sources import files
from tillhouse.sources.scratch import ScratchFolder, new_scratch_path

MAX_LEXICON_WORDS = 100_000
MAX_LEXICON_WORD_BYTES = 64
# Encoding needs about 20 bytes of working memory per byte of text.
_SLICE_BYTES = LARGE_SLICE_BYTES // 2


@dataclass(frozen=True)
class Lexicon:
    """A tokenizer and the ``SparkFiles`` name that executors use to load its frequent-word transducer."""

    tokenizer: TokenizerFile
    file_name: str


def word_counts(documents: DataFrame) -> DataFrame:
    """Count the occurrences (``uses``) of each ``word`` within the lexicon's length limit. Null texts are ignored."""
    texts = documents.select(sanitize_text().alias("text"))
    partial_counts = map_slices(
        texts, _count_words, "word string, uses long", LARGE_SLICE_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def frequent_words(documents: DataFrame, max_words: int) -> pa.Array:
    """Return up to ``max_words`` top words from ``word_counts``. Tied words are all included or all excluded.

    The frequency threshold comes from a histogram, as a plain limit would send ``max_words`` rows per partition to one task.
    """
    with ScratchFolder(documents.sparkSession) as scratch:
        counts = scratch.keep(word_counts(documents))
        histogram = (
            counts.groupBy("uses")
            .count()
            .orderBy(desc("uses"))
            .limit(max_words + 1)
            .toArrow()
        )
        excluded_frequencies = histogram["uses"].to_numpy()[
            histogram["count"].to_numpy().cumsum() > max_words
        ]
        return (
            counts.filter(col("uses") > int(excluded_frequencies.max(initial=0)))
            .toArrow()["word"]
            .combine_chunks()
        )


def compile_lexicon(
    documents: DataFrame, tokenizer_path: str, max_words: int = MAX_LEXICON_WORDS
) -> Lexicon:
    """Compile the corpus's ``frequent_words`` into a lexicon file and distribute it to the executors.

    If there are no words, the lexicon is empty and encoding always falls back to BPE merging.
    """
    spark = documents.sparkSession
    tokenizer = TokenizerFile.read(spark, tokenizer_path)
    vocabulary = vocabulary_of(tokenizer)
    words = frequent_words(documents, max_words)
    token_ids = vocabulary.encode_words(words).to_arrow()

    file_name = f"lexicon-{uuid4().hex}.arrow"
    path = f"{new_scratch_path(spark, 'lexicon')}/{file_name}"
    entries = zip(
        map(str.encode, words.to_pylist()), token_ids.to_pylist(), strict=True
    )
    files.create_file_atomically(spark, path, compile_transducer(entries))
    spark.sparkContext.addFile(files.qualify_path(spark, path))
    return Lexicon(tokenizer, file_name)


def encode(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, matching the tokenizers library.

    No special tokens are added, but any that appear in the text map to their ids. Null, empty or blank text
    yields no tokens. Rows with a null ``doc_id`` and duplicate rows are encoded normally, and empty input
    returns an empty DataFrame.
    """
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    return map_column(
        texts,
        "text",
        lambda text_batch: [_encode_texts(text_batch, lexicon)],
        "ids array<int>",
        _SLICE_BYTES,
    )


def decode(df: DataFrame, tokenizer_path: str, readable: bool = False) -> DataFrame:
    """Decode the ``ids`` column into space-separated tokens, adding or replacing the ``decoded`` column.

    This matches the tokenizers library's output for a tokenizer file without a decoder. With ``readable``,
    tokens are instead joined back into normalized words. Null and unknown ids are skipped, and a null or
    empty array yields an empty string.
    """
    tokenizer = TokenizerFile.read(df.sparkSession, tokenizer_path)

    def decode_slice(token_ids: pa.ListArray) -> Columns:
        vocabulary = vocabulary_of(tokenizer)
        decoded = vocabulary.spell(token_ids)
        return token_ids, (
            list(map(vocabulary.readable, decoded.to_pylist())) if readable else decoded
        )

    df = df.drop("decoded").withColumn("ids", col("ids").try_cast("array<int>"))
    return map_column(df, "ids", decode_slice, "ids array<int>, decoded string")


def _count_words(batch: pa.RecordBatch) -> Columns:
    words, counts = pc.value_counts(
        pc.ascii_split_whitespace(batch["text"]).flatten()
    ).flatten()
    lengths = pc.binary_length(words).to_numpy()
    has_valid_length = (lengths > 0) & (lengths <= MAX_LEXICON_WORD_BYTES)
    return words.filter(has_valid_length), counts.filter(has_valid_length)


def _encode_texts(texts: pa.Array, lexicon: Lexicon) -> pa.ListArray:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    in_lexicon, lexicon_ids = _load_transducer(lexicon.file_name).look_up(
        RaggedArray.from_texts(words.dictionary)
    )
    fallback_ids = vocabulary_of(lexicon.tokenizer).encode_words(
        words.dictionary.filter(~in_lexicon)
    )
    token_ids = (
        interleave(in_lexicon, lexicon_ids, fallback_ids).to_arrow().take(words.indices)
    )
    return (
        RaggedArray.from_arrow(token_ids)
        .joined(word_lists.offsets.to_numpy())
        .to_arrow()
    )


@lru_cache(maxsize=1)
def _load_transducer(file_name: str) -> Transducer:
    return Transducer(SparkFiles.get(file_name))
