"""Encoding and decoding documents with a byte-pair tokenizer that marks word ends."""

from tillhouse.llm.bpe.codec import (
    compile_lexicon,
    decode,
    encode,
    frequent_words,
    word_counts,
)

__all__ = ["compile_lexicon", "decode", "encode", "frequent_words", "word_counts"]
