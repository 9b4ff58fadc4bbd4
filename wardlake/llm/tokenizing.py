"""Batch tokenization and sentence boundary detection using a `tokenizers` tokenizer."""

import re
import string
from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardlake.llm.words import WHITE_SPACE, sizes_to_offsets, split_words

SENTENCE_MARKS = ".!?"
# Maximum number of short words in the token cache (about 80 MB). Frequent words appear early, so there is no eviction.
REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 24
# ASCII and Latin-1 letters, none of which combines with an adjacent character under normalization.
PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

_SENTENCE_END = re.compile(
    f"[{SENTENCE_MARKS}](?=[{WHITE_SPACE}])|[^{WHITE_SPACE}](?=[\r\n])"
)
# Used to detect tokenizers whose word-by-word encoding differs from their full-text encoding.
_PROBE_TEXT = " ".join(
    [
        f"  It's one\ttext,\n\nin 12 Parts...{WHITE_SPACE}(end)",
        PLAIN_LETTERS,
        *(f"Été{s}" for s in string.punctuation),
    ]
)


class Tokens(NamedTuple):
    """Concatenated token ids, a per-token flag marking sentence or line ends, and the token count of each text."""

    ids: np.ndarray
    ends_sentence: np.ndarray
    counts: np.ndarray


class Encoder:
    """Batch encoder that produces the same ids as `Tokenizer.encode` without special tokens.

    Tokenizers that discard whitespace, ignore case and split letters from punctuation use a fast path: each distinct
    word is tokenized once rather than per occurrence, and words made of `PLAIN_LETTERS` go directly to the tokenizer's
    model. Other tokenizers fall back to full-text encoding. Encoders with the same tokenizer can share a `token_cache`.
    """

    def __init__(self, tokenizer: Tokenizer, token_cache: dict[bytes, bytes]):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._remembered = token_cache
        self._model_spelling = {
            ord(letter): self._as_model_input(letter) for letter in PLAIN_LETTERS
        }
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        per_word_ids, full_text_ids = (
            encode(pa.array([probe])).ids
            for encode in (self._encode_words, self._encode_texts)
        )
        self._by_word = np.array_equal(per_word_ids, full_text_ids)

    def encode(self, texts: pa.Array) -> Tokens:
        return self._encode_words(texts) if self._by_word else self._encode_texts(texts)

    def _as_model_input(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
        )

    def _learn(self, word: bytes) -> bytes:
        decoded = word.decode(errors="replace")
        if decoded.strip(PLAIN_LETTERS) or not decoded:
            ids = self._tokenizer.encode(decoded, add_special_tokens=False).ids
        else:
            ids = [
                token.id
                for token in self._model.tokenize(
                    decoded.translate(self._model_spelling)
                )
            ]
        packed = array("I", ids).tobytes()
        if (
            len(self._remembered) < REMEMBERED_WORDS
            and len(word) <= MAX_CACHED_WORD_BYTES
        ):
            self._remembered[word] = packed
        return packed

    def _packed_ids(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        dict_encoded = words.view(pa.large_binary()).dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = [
            ids or self._learn(word)
            for word, ids in zip(
                distinct_words, map(self._remembered.get, distinct_words)
            )
        ]
        return pa.array(packed, pa.large_binary()).take(dict_encoded.indices)

    def _encode_words(self, texts: pa.Array) -> Tokens:
        words = split_words(texts)
        dict_encoded = words.spellings().dictionary_encode()
        distinct_words = dict_encoded.dictionary.view(pa.large_string())
        trimmed = pc.ascii_rtrim(distinct_words, string.punctuation)
        is_plain = pc.match_substring_regex(trimmed, f"^[{PLAIN_LETTERS}]+$")
        word_ids = self._packed_ids(
            pc.if_else(is_plain, pc.ascii_lower(trimmed), distinct_words)
        )
        punctuation_ids = self._packed_ids(
            pc.if_else(is_plain, pc.ascii_ltrim(distinct_words, PLAIN_LETTERS), "")
        )
        packed = pc.binary_join_element_wise(
            word_ids, punctuation_ids, pa.scalar(b"", pa.large_binary())
        )
        _, byte_offsets, data = packed.take(dict_encoded.indices).buffers()
        offsets = np.frombuffer(byte_offsets, np.int64, len(dict_encoded) + 1) // 4

        at_sentence_end = np.isin(
            words.data[words.ends - 1], list(SENTENCE_MARKS.encode())
        )
        at_line_end = np.isin(words.data[words.ends], list(b"\r\n"))
        is_boundary = np.zeros(offsets[-1] + 1, bool)
        is_boundary[offsets[1:][at_sentence_end | at_line_end]] = True
        return Tokens(
            np.frombuffer(data, np.uint32, offsets[-1]),
            is_boundary[1:],
            np.diff(offsets[words.bounds]),
        )

    def _encode_texts(self, texts: pa.Array) -> Tokens:
        strings = texts.fill_null("").to_pylist()
        encodings = [
            self._tokenizer.encode(text, add_special_tokens=False) for text in strings
        ]
        counts = np.array([len(encoding) for encoding in encodings])
        is_boundary = np.zeros(counts.sum() + 1, bool)
        for text, encoding, token_offset in zip(
            strings, encodings, sizes_to_offsets(counts)
        ):
            sentence_ends = [match.end() for match in _SENTENCE_END.finditer(text)]
            is_boundary[
                token_offset
                + np.searchsorted(
                    [end for _, end in encoding.offsets], sentence_ends, "right"
                )
            ] = True
        ids = np.array(
            [token_id for encoding in encodings for token_id in encoding.ids], np.uint32
        )
        return Tokens(ids, is_boundary[1:], counts)
