"""Pre-tokenization: split text into the words that a tokenizer encodes independently."""

import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hailstone.llm.support.ragged import RaggedArray, lengths_to_offsets

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_UNICODE = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {code: byte for byte, code in _BYTE_TO_UNICODE.items()}

# Standard regex for end-of-word vocabularies: contractions, letters, single digits and symbols.
_CLASS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_UNKNOWN, _SPACE, _LETTER, _SIGN, _DIGIT = range(5)
_TABLE_SIZE = 0x800

# UTF-8 lead bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def bytes_to_unicode(data: bytes) -> str:
    """Convert bytes to their string representation in a byte-level vocabulary."""
    return data.decode("latin-1").translate(_BYTE_TO_UNICODE)


def unspell(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


class WordSplitter:
    """Applies a tokenizer's normalizer and pre-tokenizer to batches of text."""

    def __init__(self, config: dict):
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._rules = Tokenizer.from_str(json.dumps(config | empty_model))

        self._opens_chunk = np.arange(256) > 0x20
        self._opens_chunk[
            [*_MULTIBYTE_SPACE_LEAD_BYTES, *(t.encode()[0] for t in self._special)]
        ] = False
        self._classes = np.full(_TABLE_SIZE + 1, _UNKNOWN, np.uint8)
        self._normal = np.zeros(_TABLE_SIZE + 1, "<u2")
        if json.dumps(_CLASS_PATTERN) in json.dumps(config["pre_tokenizer"]):
            for code_point in range(_TABLE_SIZE):
                self._classes[code_point], self._normal[code_point] = self._probe(
                    chr(code_point)
                )

    def chunk_offsets(self, texts: RaggedArray) -> np.ndarray:
        """Return chunk boundaries that never split a word.

        Boundaries fall between texts and before the last space or newline preceding a word.
        """
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
        is_boundary[space_indices] = self._opens_chunk[data[space_indices + 1]]
        # Don't split at a text's final byte: the word after it belongs to the next text.
        is_boundary[texts.offsets[1:] - 1] = False
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def is_plain(self, chunks: pa.Array) -> np.ndarray:
        """Return a mask of the chunks that contain only context-independent characters."""
        code_points = RaggedArray.of_code_points(chunks)
        return (
            code_points.where(
                self._classes.take(code_points.values, mode="clip") == _UNKNOWN
            ).lengths
            == 0
        )

    def split_plain(self, chunks: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Split plain chunks into words, returning the word bytes and per-chunk word offsets."""
        code_points = RaggedArray.of_code_points(chunks)
        classes = self._classes.take(code_points.values)
        is_word_start = (np.diff(classes, prepend=np.uint8(_SPACE)) != 0) | (
            classes == _DIGIT
        )
        is_word_start[code_points.offsets[:-1]] = True
        non_space = classes != _SPACE
        normalized = self._normal.take(code_points.values[non_space])
        data = np.frombuffer(str(normalized.data, "utf-16-le").encode(), np.uint8)
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        words = RaggedArray(
            data, np.append(char_offsets[is_word_start[non_space]], len(data))
        )
        return words, np.searchsorted(
            np.flatnonzero(is_word_start & non_space), code_points.offsets
        )

    def split_any(
        self, chunks: pa.Array
    ) -> tuple[RaggedArray, np.ndarray, dict[int, int]]:
        """Split arbitrary chunks one at a time, returning words, offsets and special token ids.

        Each special token is replaced by a one-byte placeholder; its id is keyed by word index.
        """
        words, word_counts, special_ids = [], [], {}
        for chunk in chunks.to_pylist():
            chunk_start = len(words)
            for part in self._special_pattern.split(chunk):
                if part in self._special:
                    special_ids[len(words)] = self._special[part]
                    words.append(b"?")
                else:
                    words += self._words(part)
            word_counts.append(len(words) - chunk_start)
        return (
            RaggedArray.of_bytes(pa.array(words, pa.large_binary())),
            lengths_to_offsets(word_counts),
            special_ids,
        )

    def _words(self, text: str) -> list[bytes]:
        if self._rules.normalizer is not None:
            text = self._rules.normalizer.normalize_str(text)
        return [
            unspell(word)
            for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _probe(self, character: str) -> tuple[int, int]:
        """Probe the tokenizer for a character's class and normalized code point."""
        words = self._words(character)
        if not words:
            return _SPACE, 0
        normalized = b"".join(words).decode()
        starts_token = character == "'" or any(
            t.startswith(character) for t in self._special
        )
        if (
            starts_token
            or len(normalized) > 1
            or unicodedata.category(character).startswith("M")
        ):
            return _UNKNOWN, 0
        for char_class, sample_char in ((_LETTER, "a"), (_SIGN, "!")):
            if len(self._words(sample_char + character)) == 1:
                return char_class, ord(normalized)
        return _DIGIT, ord(normalized)
