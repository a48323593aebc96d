"""Count tokens per document without retaining token ids.

Each task splits its texts at boundaries that no token can span, so long texts are not tokenized in
one call. The pieces are deduplicated and encoded in batches of similar byte size, and only the
summed token counts are returned to the JVM.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.documents import sanitize_text
from tillhouse.llm.ragged import RaggedArray, split_balanced_chunks
from tillhouse.llm.tasks import LARGE_SLICE_BYTES, map_column
from tillhouse.llm.tokenizer_files import TokenizerFile
from tillhouse.llm.words import pad_texts

BATCH_BYTES = 32 << 10
# Limits for the per-worker cache of token counts for recurring pieces.
MAX_CACHED_PIECES = 400_000
MAX_CACHED_PIECE_BYTES = 48

# Non-ASCII characters that current or earlier Unicode versions classify as whitespace.
_UNICODE_SPACES = "\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
_UNICODE_SPACE_PATTERN = re.compile("|".join(_UNICODE_SPACES).encode())


def count_tokens(
    documents: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, using a tokenizers ``.json`` or SentencePiece model.

    Counts match the library's result for the full text, without special tokens. Null or empty text has
    zero bytes and tokens. Null ids and duplicate rows are counted like any other row, and empty
    input produces empty output.
    """
    file = TokenizerFile.read(documents.sparkSession, tokenizer_path)
    text = sanitize_text()
    texts_df = documents.select(
        "doc_id", octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    return map_column(
        texts_df,
        "text",
        lambda texts: [_load_counter(file).count(texts, batch_bytes)],
        "n_tokens long",
        LARGE_SLICE_BYTES,
    )


def split_before_spaces(texts: pa.Array, spaces: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each whitespace run that starts with one of ``spaces``, except at a text's last byte.

    Returns the pieces and the index of each text's first piece.
    """
    data, text_offsets = RaggedArray.from_texts(texts)
    masked = np.frombuffer(
        _UNICODE_SPACE_PATTERN.sub(lambda match: bytes(len(match[0])), data.tobytes()),
        np.uint8,
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    for space in spaces:
        is_boundary[1:-1] |= (masked[1:] == space) & (masked[:-1] > ord(" "))
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(boundaries, text_offsets)


@dataclass
class _TokenCounter:
    """A caching token counter, defined by a batch encoder, the whitespace safe to split before, and a text prefix."""

    lengths: Callable[[list[str]], list[int]]
    safe_spaces: bytes
    prefix: str = ""
    remembered: dict[str, int] = field(default_factory=dict)

    def count(self, texts: pa.Array, batch_bytes: int) -> np.ndarray:
        pieces, offsets = split_before_spaces(
            pad_texts(texts, self.prefix, ""), self.safe_spaces
        )
        pieces = pieces.dictionary_encode()
        indices = pieces.indices.to_numpy()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        sizes = pc.binary_length(pieces.dictionary).to_numpy()

        token_counts = np.fromiter(
            map(self.remembered.get, distinct_pieces, repeat(-1)),
            np.int64,
            len(distinct_pieces),
        )
        uncached = np.flatnonzero(token_counts < 0)
        for batch in split_balanced_chunks(sizes[uncached], batch_bytes):
            token_counts[uncached[batch]] = self.lengths(
                distinct_pieces[uncached[batch]].tolist()
            )

        cacheable = uncached[
            (np.bincount(indices)[uncached] > 1)
            & (sizes[uncached] <= MAX_CACHED_PIECE_BYTES)
        ]
        if len(self.remembered) > MAX_CACHED_PIECES:
            self.remembered.clear()
        self.remembered.update(
            zip(
                distinct_pieces[cacheable],
                token_counts[cacheable].tolist(),
                strict=True,
            )
        )
        return RaggedArray(token_counts[indices], offsets).sums(np.int64)


@lru_cache(maxsize=1)
def _load_counter(file: TokenizerFile) -> _TokenCounter:
    return (
        _load_tokenizers_counter(file)
        if file.is_json
        else _load_sentencepiece_counter(file)
    )


def _load_tokenizers_counter(file: TokenizerFile) -> _TokenCounter:
    """Build a counter that splits texts only for the ByteLevel regex, which starts a word at each whitespace run."""
    tokenizer = file.tokenizer()
    config = json.loads(file.content.value)
    pre_tokenizer = config["pre_tokenizer"] or {}
    can_split = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )

    def count_piece_tokens(pieces: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(pieces, add_special_tokens=False))
        )

    return _TokenCounter(count_piece_tokens, b" \n" if can_split else b"")


def _load_sentencepiece_counter(file: TokenizerFile) -> _TokenCounter:
    """Build a counter whose pieces all start with a space, stripped before encoding as SentencePiece adds its own."""
    model = SentencePieceProcessor(model_proto=file.content.value)
    has_multiword_tokens = any(
        "▁" in token.lstrip("▁") for token in model.id_to_piece(list(range(len(model))))
    )
    can_split = not has_multiword_tokens and model.encode("a", out_type=str)[
        0
    ].startswith("▁")

    def count_piece_tokens(pieces: list[str]) -> list[int]:
        return list(
            map(len, model.encode([piece[1:] for piece in pieces], num_threads=1))
        )

    return _TokenCounter(count_piece_tokens, b" " if can_split else b"", prefix=" ")
