"""Batch encoding and decoding for a BPE tokenizer with an end-of-word suffix."""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.bpe.merges import Merges
from tillhouse.llm.ragged import RaggedArray, interleave, lengths_to_offsets
from tillhouse.llm.tokenizer_files import TokenizerFile

# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_CODE_OF_BYTE = np.array(
    [
        byte if byte in _PRINTABLE else 0x100 + _UNPRINTABLE.index(byte)
        for byte in range(256)
    ]
)
_BYTE_OF_CODE = {code: byte for byte, code in enumerate(_CODE_OF_BYTE.tolist())}
# During pre-tokenization, each special token is represented by one placeholder code point, starting at this value.
_FIRST_SPECIAL_CODE = 0x200
# Lowercase Latin letters. Words made of these are unchanged by normalization and pre-tokenization, so they skip both.
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


class Vocabulary:
    """The tokens and merge rules of a tokenizer file. Words are preprocessed by its normalizer and pre-tokenizer."""

    def __init__(self, file: TokenizerFile):
        config = json.loads(file.content.value)
        tokenizer = file.tokenizer()
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._refuse_other_kinds(config)
        model = config["model"]
        vocab = model["vocab"]
        self._word_end = model["end_of_word_suffix"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = Merges(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_codes = {
            text: chr(code)
            for code, text in enumerate(special_tokens, _FIRST_SPECIAL_CODE)
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._inner_ids, self._last_ids = (
            np.array(
                [
                    *(
                        vocab.get(chr(code) + suffix, -1)
                        for code in range(_FIRST_SPECIAL_CODE)
                    ),
                    *special_tokens.values(),
                ],
                "i4",
            )
            for suffix in ("", self._word_end)
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )

    def encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode each whitespace-delimited word as token ids by applying BPE merges to its bytes."""
        is_plain = pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+$")
        plain_words = RaggedArray.from_texts(words.filter(is_plain))
        split_words = [
            self._pieces(word) for word in words.filter(pc.invert(is_plain)).to_pylist()
        ]
        pieces = [piece for word in split_words for piece in word]
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.int32)
        return interleave(
            is_plain.to_numpy(zero_copy_only=False),
            self._merge(_CODE_OF_BYTE[plain_words.values], plain_words.offsets),
            self._merge(codes, lengths_to_offsets(list(map(len, pieces)))).joined(
                lengths_to_offsets(list(map(len, split_words)))
            ),
        )

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Convert each list of ids to a string of space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), tokens.drop_null()), " "
        )

    def readable(self, token_text: str) -> str:
        """Decode a token string produced by ``spell`` into normalized text."""
        words = token_text.replace(self._word_end, "\n").replace(" ", "").split()
        return (
            " ".join(words)
            .translate(_BYTE_OF_CODE)
            .encode("latin-1", "replace")
            .decode(errors="replace")
        )

    def _merge(self, codes: np.ndarray, offsets: np.ndarray) -> RaggedArray:
        symbols = self._inner_ids[codes]
        symbols[offsets[1:] - 1] = self._last_ids[codes[offsets[1:] - 1]]
        return self._merges.apply(RaggedArray(symbols, offsets))

    def _pieces(self, word: str) -> list[str]:
        """Pre-tokenize a word into byte-level pieces, such as letters and punctuation. Merges never span pieces."""
        parts = self._special.split(word)
        return [
            piece
            for part in parts
            for piece in self._special_codes.get(part) or self._split(part)
        ]

    def _split(self, text: str) -> list[str]:
        normalized = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return [piece for piece, _ in self._splitter.pre_tokenize_str(normalized)]

    def _refuse_other_kinds(self, config: dict) -> None:
        model = config["model"]
        letters = "".join(map(chr, _CODE_OF_BYTE[list(_PLAIN_LETTERS.encode())]))
        if not (
            model.get("end_of_word_suffix")
            and not any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            and not any(
                token["normalized"] or token["single_word"]
                for token in config["added_tokens"]
            )
            and not any(
                re.search(r"\s", token["content"]) for token in config["added_tokens"]
            )
            and self._splitter is not None
            and self._split(f" {_PLAIN_LETTERS} \t\n\v\f\r{_PLAIN_LETTERS}")
            == [letters, letters]
        ):
            raise ValueError(
                "The tokenizer must be a byte-level BPE that marks word ends and drops white space."
            )


@lru_cache(maxsize=1)
def vocabulary_of(file: TokenizerFile) -> Vocabulary:
    """Return the tokenizer file's vocabulary, cached per process."""
    return Vocabulary(file)
