"""Tests for tokenization and sequence packing, using ``tokenizers`` as the reference."""

import os
import random
import zlib
from itertools import product

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from hailstone.llm import bpe, packing, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, random_sentence


def get_vocabulary_path(name: str = bpe.DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def noise(seed: int) -> str:
    """Generate random text mixing scripts, combining marks, whitespace and contractions."""
    fragments = [*"abtheING  \n\t'.,!09ßΣİéñ中🙂́ ​½", "'s", "'ll", "<|startoftext|>"]
    return "".join(random.Random(seed).choices(fragments, k=120))


@pytest.mark.parametrize("name", [bpe.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    texts = [*EDGE_CASE_TEXTS, *map(noise, range(300))]
    rows = bpe.round_trip(
        create_documents_df(spark, list(enumerate(texts))), get_vocabulary_path(name)
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row.ids
            == tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        )
        assert row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)


def test_packing_keeps_each_token_once_and_fills_all_but_last_sequence(spark):
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    texts = [*EDGE_CASE_TEXTS, *[random_sentence(seed % 10) for seed in range(30)]]
    packed_df = packing.pack_documents(
        create_documents_df(spark, list(enumerate(texts))), length=256
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    ids_by_doc = {doc_id: [] for doc_id in range(len(texts))}
    global_offset = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 256)
        assert (
            piece.start == len(ids_by_doc[piece.doc_id])
            and piece.offset + piece.length <= 256
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.tokens, "<u4").tolist()
        global_offset += piece.length
    for doc_id, text in enumerate(texts):
        assert ids_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
    *full_sequences, _ = (
        packing.build_sequences(packed_df, 256).orderBy("sequence_id").collect()
    )
    assert {len(row.tokens) for row in full_sequences} == {256 * packing.TOKEN_BYTES}


def test_sample_is_packed_in_hilbert_order_with_valid_checksums(spark, sample):
    docs_pdf = pd.read_parquet(f"{sample}/documents.parquet")
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    encodings = tokenizer.encode_batch(
        docs_pdf.text.fillna("").tolist(), add_special_tokens=False
    )
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(docs_pdf.doc_id, encodings)
    }
    pieces = (
        queries.packed_pieces(spark, sample).orderBy("sequence_id", "offset").collect()
    )
    assert pieces == sorted(
        pieces, key=lambda piece: (piece.curve_key, piece.doc_id, piece.start)
    )
    packed_counts = dict.fromkeys(ids_by_doc, 0)
    global_offset = 0
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 4096)
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
        global_offset += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


def test_hilbert_curve_visits_every_cell_in_unit_steps():
    cells = np.array(list(product(range(8), repeat=4)))
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
