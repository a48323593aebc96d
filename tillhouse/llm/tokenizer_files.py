"""Broadcast tokenizer files to the executors."""

import os
from dataclasses import dataclass, field
from hashlib import sha256
from typing import Self

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.sources import files


@dataclass(frozen=True)
class TokenizerFile:
    """A broadcast tokenizer file. Compared by content digest, so workers can use it as a cache key."""

    digest: str
    is_json: bool
    content: Broadcast = field(compare=False)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read and broadcast a local file, or one on any Spark-supported filesystem if the path has a scheme."""
        content = files.read_bytes(
            spark, path if ":/" in path else f"file://{os.path.abspath(path)}"
        )
        return cls(
            sha256(content).hexdigest(),
            path.endswith(".json"),
            spark.sparkContext.broadcast(content),
        )

    def tokenizer(self) -> Tokenizer:
        """Load the tokenizer from its JSON definition, with truncation and padding disabled."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"
