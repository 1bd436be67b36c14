"""The two tokenizer types supported for alignment, with their token-to-bytes mappings."""

import json
from collections.abc import Sequence
from contextlib import suppress
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hailstone.llm.support.ragged import RaggedArray

# Regex that a byte-level tokenizer uses to split text into words before applying merges.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A byte-level vocabulary maps these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), start=0x100)
)


class Vocabulary(Protocol):
    """A tokenizer that prepends one space to every text."""

    spellings: RaggedArray
    """The bytes of each token, indexed by token id."""

    def encode(self, texts: Sequence[str]) -> RaggedArray:
        """Encode each text without truncation, treating special token strings as plain text."""


class ByteLevel:
    """A byte-level BPE tokenizer loaded from a Hugging Face ``tokenizers`` file.

    Encoding with ``tokenizers`` is the slowest step of alignment, so ``tiktoken`` is used instead
    whenever it is guaranteed to produce the same ids.
    """

    def __init__(self, definition: bytes):
        self._definition = definition
        tokenizer = Tokenizer.from_buffer(definition)
        tokens = map(
            tokenizer.id_to_token,
            range(tokenizer.get_vocab_size(with_added_tokens=False)),
        )
        self._entries = [
            token.translate(_UNICODE_TO_BYTE).encode("latin-1") for token in tokens
        ]
        added_tokens = map(
            tokenizer.id_to_token, range(len(self._entries), tokenizer.get_vocab_size())
        )
        self.spellings = RaggedArray.of_bytes(
            pa.array([*self._entries, *map(str.encode, added_tokens)])
        )
        self._by_rank = _is_rank_ordered_bpe(tokenizer)

    def encode(self, texts: Sequence[str]) -> RaggedArray:
        return RaggedArray.of_rows(
            [np.array(self._ids(f" {t}"), np.int32) for t in texts], np.int32
        )

    def _ids(self, text: str) -> list[int]:
        if self._by_rank:
            # tiktoken's regex engine fails on runs of about a million whitespace characters.
            with suppress(ValueError):
                return self._ranked.encode(text, disallowed_special=())
        return self._library.encode(text, add_special_tokens=False).ids

    @cached_property
    def _ranked(self) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in enumerate(self._entries)}
        # With no special tokens defined, ``encode`` would search for one at every character.
        placeholder = {"<|unused|>": len(self.spellings)}
        return tiktoken.Encoding(
            "a",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=placeholder,
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_rank_ordered_bpe(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer only ever merges the adjacent pair that yields the lowest id.

    This holds if it uses the standard pre-tokenizer, ids follow merge order, and every token's
    bytes encode back to that token, so that no other adjacent pair can produce it.
    """
    definition = json.loads(tokenizer.to_str())
    model = tokenizer.model
    standard_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        definition["normalizer"]
        or not standard_pre_tokenizer.items()
        <= (definition["pre_tokenizer"] or {}).items()
        or not all(token["special"] for token in definition["added_tokens"])
    ):
        return False
    merged = (model.tokenize("".join(pair)) for pair in definition["model"]["merges"])
    return all(
        [t.id for t in tokens] == [rank]
        for rank, tokens in enumerate(merged, start=0x100)
    )


class SentencePieceVocabulary:
    """A SentencePiece model. U+2581 represents a space, and ``<0xHH>`` a single byte."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        ids = range(self._processor.get_piece_size())
        self.spellings = RaggedArray.of_bytes(pa.array(list(map(self._spelling, ids))))

    def encode(self, texts: Sequence[str]) -> RaggedArray:
        return RaggedArray.of_rows(
            self._processor.encode_as_numpy(texts, num_threads=1), np.int32
        )

    def _spelling(self, piece_id: int) -> bytes:
        piece = self._processor.id_to_piece(piece_id)
        if self._processor.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()
