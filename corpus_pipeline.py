"""Corpus preprocessing pipeline: language and quality filtering, deduplication, decontamination and tokenization.

Each stage consumes the output of the previous stage. ``sf_dir`` is the corpus directory, as
described in ``tillhouse.llm.corpus``. Usage: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tillhouse.llm import bpe, decontamination, language, near_duplicates, quality
from tillhouse.llm.corpus import read_table, spread
from tillhouse.llm.queries import WORD_TOKENIZER
from tillhouse.llm.tokenizer_files import tokenizer_path
from tillhouse.session import build_session
from tillhouse.sources.scratch import ScratchFolder, materialize, remove_process_folders


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that can't be confidently classified as one of the labelled languages."""
    docs = spread(docs, "doc_id")
    return language.keep_languages(docs, language.fit_text_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from labelled documents."""
    docs = spread(docs, "doc_id")
    return quality.filter_by_quality(
        docs, quality.learn_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (80% Jaccard similarity on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(spread(docs, "doc_id"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        spread(docs, "doc_id"), read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return its ``doc_id``, token ``ids`` and ``n_tokens``."""
    docs = spread(docs, "doc_id")
    encoded_df = bpe.encode(
        docs, bpe.compile_lexicon(docs, tokenizer_path(WORD_TOKENIZER))
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the corpus documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with ScratchFolder(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline, write its output and clean up intermediate data."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    spark = build_session("tillhouse corpus pipeline")
    try:
        run(spark, args.corpus).write.parquet(args.output)
    finally:
        remove_process_folders(spark)


if __name__ == "__main__":
    main()
