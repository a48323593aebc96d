"""Read a corpus, which is a directory containing the following Parquet tables.

- ``documents`` (doc_id, text, lang, source, n_chars)
- ``labels`` (doc_id, quality, toxic): 0/1 labels for a subset of the documents
- ``benchmark`` (item_id, text): items that must not leak into the training data
- ``pages`` (page_id, url, html)
- ``conversations`` (conv_id, turn, role, text)
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files

# A Parquet file below this size usually has a single row group, which can't be split across tasks.
_SPLIT_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return spark.read.parquet(files.escape_glob(f"{data_dir}/{name}.parquet"))


def spread(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a table across all cores if it is stored in a few small files. Larger tables aren't shuffled."""
    spark, paths = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = 0 < 2 * len(paths) <= parallelism and all(
        files.size(spark, unquote(path)) < _SPLIT_BYTES for path in paths
    )
    return df.repartition(parallelism, id_column) if needs_repartition else df
