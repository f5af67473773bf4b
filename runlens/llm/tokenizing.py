"""Encode texts as token ids using a ``tokenizers`` file.

A byte-level BPE tokenizer never merges across word boundaries, so texts are split into words and each distinct
word is encoded once. This produces the same ids several times faster. Other tokenizers encode whole texts.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from runlens.llm.arrays import ArrayMemoizer, sizes_to_offsets, from_binary, to_binary

_ID_LIST_TYPE = pa.list_(pa.uint32())


def _byte_class(pattern: bytes) -> np.ndarray:
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


_IS_LETTER = _byte_class(rb"[A-Za-z]")
_IS_VISIBLE = _byte_class(rb"[!-~]")
# A two-byte character with one of these lead bytes is never whitespace.
_IS_VISIBLE_LEAD_BYTE = _byte_class(rb"[\xC3-\xDF]")
# An optional space followed by Latin, Greek or Cyrillic letters, which the pre-tokenizer never splits.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωА-я]+$"
# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at 256.
_NON_PRINTABLE_BYTES = np.flatnonzero(
    ~_byte_class(rb"[!-~\xA1-\xAC\xAE-\xFF]")
).tolist()
_BYTE_CHARACTERS = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]


class Encoder:
    """Encodes texts without truncation or added special tokens. ``tokenizer_json`` is a tokenizer file's content."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = (
            ArrayMemoizer() if _respects_word_boundaries(self._tokenizer) else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text. ``texts`` must not contain nulls."""
        if self._by_word is None:
            ids = self._encode_whole(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        data, text_offsets = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        is_boundary[_find_word_boundaries(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._by_word.apply(
            self._encode_words, to_binary(data, word_offsets).view(pa.string())
        )
        return (
            ids.flatten().to_numpy(),
            sizes_to_offsets(ids.value_lengths().to_numpy())[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        return pa.array(
            [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()],
            _ID_LIST_TYPE,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        tokenize = self._tokenizer.model.tokenize
        plain_words = (
            words.filter(is_plain).view(pa.binary()).to_numpy(zero_copy_only=False)
        )
        ids = (
            [
                token.id
                for token in tokenize(
                    word.decode("latin-1").translate(_BYTE_CHARACTERS)
                )
            ]
            for word in plain_words
        )
        all_ids = pa.concat_arrays(
            [self._encode_whole(words.filter(~is_plain)), pa.array(ids, _ID_LIST_TYPE)]
        )
        return all_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces or newlines after a visible character, and of periods or commas after a letter."""
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    after_visible = (
        _IS_VISIBLE[data[spaces - 1]] | _IS_VISIBLE_LEAD_BYTE[data[spaces - 2]]
    )
    return np.concatenate(
        (spaces[after_visible], punctuation[_IS_LETTER[data[punctuation - 1]]])
    )


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(tokenizer.model, models.BPE)
        and not tokenizer.model.dropout
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or re.search(r"[\s.,]", token.content)
            for token in added_tokens
        )
    )
