"""BPE encoding and decoding for a single batch of texts."""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hailstone.llm.bpe.merges import MAX_FRAGMENT_LENGTH, MergeTable
from hailstone.llm.bpe.splitting import WordSplitter, bytes_to_unicode, unspell
from hailstone.llm.support.ragged import RaggedArray, lengths_to_offsets

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_CHUNKS_PER_BATCH = 1 << 16


class Codec:
    """A byte-level BPE encoder and decoder, built from a JSON tokenizer definition."""

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        _check_supported(config)
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        alphabet = bytes_to_unicode(bytes(range(256)))

        self._splitter = WordSplitter(config)
        self._merges = MergeTable(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        )
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        self._joinable = _build_byte_pair_mask(
            [unspell((a + b).removesuffix(suffix)) for a, b in pairs]
        )

        # Without a decoder, the raw token strings are joined with spaces.
        self._separator = b"" if config["decoder"] else b" "
        to_bytes = unspell if config["decoder"] else str.encode
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._shown = pa.array(
            [
                self._separator + id_to_bytes[token_id]
                for token_id in range(len(id_to_bytes))
            ]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Duplicate chunks in the batch are encoded only once."""
        text_bytes = RaggedArray.of_bytes(texts)
        chunk_offsets = self._splitter.chunk_offsets(text_bytes)
        chunks = (
            RaggedArray(text_bytes.values, chunk_offsets)
            .to_binary()
            .dictionary_encode()
        )
        distinct_chunks = chunks.dictionary.view(pa.large_string())
        encoded = pa.concat_arrays(
            self._encode_chunks(distinct_chunks[start : start + _CHUNKS_PER_BATCH])
            for start in range(0, len(distinct_chunks) + 1, _CHUNKS_PER_BATCH)
        )
        ids = RaggedArray.of_bytes(encoded.take(chunks.indices), np.int32)
        return ids.merged(np.searchsorted(chunk_offsets, text_bytes.offsets))

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to text, replacing invalid UTF-8 with U+FFFD."""

        def decode_row(row: np.ndarray) -> str:
            valid_ids = row[(row >= 0) & (row < len(self._shown))]
            text_bytes = RaggedArray.of_bytes(self._shown.take(valid_ids)).values[
                len(self._separator) :
            ]
            return str(text_bytes.data, "utf-8", "replace")

        return pa.array(map(decode_row, ids), pa.large_string(), size=len(ids))

    def fragment_offsets(self, words: RaggedArray) -> np.ndarray:
        """Return the forced boundaries: between words, and between bytes never adjacent in a token."""
        is_boundary = np.ones(len(words.values) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(_byte_pairs(words.values))
        is_boundary[words.offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk, packed into one binary value per chunk."""
        is_plain = self._splitter.is_plain(chunks)
        words, chunk_offsets = self._splitter.split_plain(chunks.filter(is_plain))
        plain_ids = self._encode_words(words).merged(chunk_offsets)

        words, chunk_offsets, special_tokens = self._splitter.split_any(
            chunks.filter(~is_plain)
        )
        other_ids = self._encode_words(words)
        other_ids.values[other_ids.offsets[list(special_tokens)]] = list(
            special_tokens.values()
        )

        input_order = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays(
            [plain_ids.to_binary(), other_ids.merged(chunk_offsets).to_binary()]
        ).take(input_order)

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        symbols = self._inner_ids.take(words.values)
        last_indices = words.offsets[1:] - 1
        symbols[last_indices] = self._final_ids.take(words.values[last_indices])
        fragments = RaggedArray(symbols, self.fragment_offsets(words))
        word_offsets = np.searchsorted(fragments.offsets, words.offsets)
        is_long = fragments.lengths > MAX_FRAGMENT_LENGTH
        if not is_long.any():
            return self._merges.apply(fragments).merged(word_offsets)

        short_ids = self._merges.apply(fragments.where(~is_long[fragments.owners]))
        spans = zip(fragments.offsets[:-1][is_long], fragments.offsets[1:][is_long])
        long_ids = RaggedArray.of_rows(
            [self._encode_long(words, *span) for span in spans], np.int32
        )
        token_counts = short_ids.lengths
        token_counts[is_long] = long_ids.lengths
        tokens = np.insert(
            short_ids.values,
            short_ids.offsets[:-1][is_long][long_ids.owners],
            long_ids.values,
        )
        return RaggedArray(tokens, lengths_to_offsets(token_counts)).merged(
            word_offsets
        )

    def _encode_long(self, words: RaggedArray, start: int, stop: int) -> np.ndarray:
        """Encode a fragment too long to vectorize, using the priority-queue BPE in ``tokenizers``.

        The library treats its input as a complete word. A non-final fragment therefore includes one
        lookahead byte past its forced boundary, which takes the end-of-word suffix and is dropped.
        """
        lookahead = int(words.offsets[np.searchsorted(words.offsets, stop)] != stop)
        tokens = self._model.tokenize(
            bytes_to_unicode(words.values[start : stop + lookahead].tobytes())
        )
        return np.array([token.id for token in tokens[: len(tokens) - lookahead]])

    @cached_property
    def _model(self):
        return Tokenizer.from_str(self._definition).model


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer_json = json.dumps(config["pre_tokenizer"])
    decoder_type = (config["decoder"] or {}).get("type", "ByteLevel")
    if (
        model.get("type") != "BPE"
        or "ByteLevel" not in pre_tokenizer_json
        or decoder_type != "ByteLevel"
    ):
        raise ValueError("the tokenizer is not a byte-level BPE")
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
    unsupported += ["add_prefix_space"] * (
        '"add_prefix_space": true' in pre_tokenizer_json
    )
    for token in config["added_tokens"]:
        unsupported += [
            name for name in ("single_word", "lstrip", "rstrip") if token[name]
        ]
    if unsupported:
        raise ValueError(
            f"the tokenizer uses {', '.join(unsupported)}, which is not supported"
        )


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _build_byte_pair_mask(tokens: list[bytes]) -> np.ndarray:
    """Return a mask over all 65,536 byte pairs, marking those that occur within any token."""
    token_bytes = RaggedArray.of_bytes(pa.array(tokens))
    mask = np.zeros(1 << 16, bool)
    mask[_byte_pairs(token_bytes.values)[np.diff(token_bytes.owners) == 0]] = True
    return mask
