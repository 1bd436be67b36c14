"""Test token alignment against a reference implementation that compares token byte ranges."""

import hashlib
import json
import os
import sys
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hailstone.llm import alignment, queries
from hailstone.llm.alignment.vocabularies import ByteLevel, SentencePieceVocabulary
from hailstone.llm.alignment.windows import WindowAligner
from tests.compare import collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df

TOKENIZER_EDGE_CASES = [
    "<s> </s><unk> <0x41>",
    "a  b   c\n\n d\t",
    " lead",
    "under▁score",
    "½ ﬁ 𝔘 ١٢٣ we'll",
]


def read_tokenizer_bytes(filename: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_bytes()


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_buffer(read_tokenizer_bytes(alignment.DEFAULT_A))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_proto=read_tokenizer_bytes(alignment.DEFAULT_B)
    )


@cache
def vocabularies() -> tuple[ByteLevel, SentencePieceVocabulary]:
    return ByteLevel(
        read_tokenizer_bytes(alignment.DEFAULT_A)
    ), SentencePieceVocabulary(read_tokenizer_bytes(alignment.DEFAULT_B))


@cache
def a_bytes(token: int) -> bytes:
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
    ]
    code_points = map(ord, libraries()[0].id_to_token(token))
    return bytes(
        code if code < 256 else remapped_bytes[code - 256] for code in code_points
    )


@cache
def b_bytes(token: int) -> bytes:
    piece = libraries()[1].id_to_piece(token)
    is_byte = len(piece) == 6 and piece.startswith("<0x")
    return bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()


def reference_alignment(text: str | None) -> tuple[list, list, list[tuple], list[str]]:
    """Return both tokenizers' token IDs, the linked token positions and the serialized groups."""
    a_ids = libraries()[0].encode(f" {text}", add_special_tokens=False).ids
    b_ids = libraries()[1].encode(text or "")
    a_pieces = list(map(a_bytes, a_ids))
    b_pieces = list(map(b_bytes, b_ids))
    if not text or not b"".join(a_pieces) == b"".join(b_pieces) == f" {text}".encode():
        return [], [], [], []
    a_offsets, b_offsets = (
        [0, *accumulate(map(len, pieces))] for pieces in (a_pieces, b_pieces)
    )
    links = [
        (i, j)
        for i, (start, stop) in enumerate(pairwise(a_offsets))
        for j in range(bisect_right(b_offsets, start) - 1, bisect_left(b_offsets, stop))
    ]
    groups = [
        "|".join(
            ",".join(
                map(str, ids[bisect_left(offsets, start) : bisect_left(offsets, stop)])
            )
            for ids, offsets in ((a_ids, a_offsets), (b_ids, b_offsets))
        )
        for start, stop in pairwise(sorted(set(a_offsets) & set(b_offsets)))
    ]
    return a_ids, b_ids, links, groups


def reference_summaries(rows: list[tuple]) -> Counter:
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    pair_counts = Counter(
        (a_ids[i], b_ids[j]) for _, a_ids, b_ids, links, _ in aligned for i, j in links
    )
    max_counts = defaultdict(int)
    summaries = Counter()
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, a_ids, b_ids, links, groups in aligned:
        num_best_links = sum(
            pair_counts[a_ids[i], b_ids[j]] == max_counts[b_ids[j]] for i, j in links
        )
        total_count = sum(pair_counts[a_ids[i], b_ids[j]] for i, j in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        summaries[
            doc_id,
            len(a_ids),
            len(b_ids),
            len(groups),
            len(links),
            num_best_links,
            total_count,
            digest,
        ] += 1
    return summaries


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab e'ĳ語🙂▁\n\t1.", max_size=30) | st.text(), min_size=1, max_size=5
    )
)
def test_windowed_alignment_matches_full_text_alignment(texts):
    actual = WindowAligner(*vocabularies()).align(pa.array(texts)).spelled_groups()
    assert [bytes(text).decode() for text in actual] == [
        ";".join(reference_alignment(text)[3]) for text in texts
    ]


def test_windows_are_memoized_until_cache_is_full():
    texts = pa.array(["one two one", "two one"])
    default_aligner = WindowAligner(*vocabularies())
    tiny_cache_aligner = WindowAligner(*vocabularies(), memo_bytes=1)
    for _ in range(3):
        assert (
            default_aligner.align(texts).spelled_groups()
            == tiny_cache_aligner.align(texts).spelled_groups()
        )
    assert (default_aligner.solved_windows, tiny_cache_aligner.solved_windows) == (2, 6)


def test_rank_based_bpe_matches_library_ids_for_every_character():
    chars = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    test_chars = [char for char in chars if ord(char) < 0x34000 or char.isprintable()]
    texts = ["".join(f"{char}'s " for char in test_chars[i::50]) for i in range(50)] + [
        " " * 1_100_000
    ]
    expected = libraries()[0].encode_batch_fast([f" {text}" for text in texts])
    assert [ids.tolist() for ids in vocabularies()[0].encode(texts)] == [
        e.ids for e in expected
    ]


def test_unsupported_tokenizer_pipeline_falls_back_to_library():
    config = json.loads(read_tokenizer_bytes(alignment.DEFAULT_A)) | {
        "normalizer": {"type": "Lowercase"}
    }
    (ids,) = ByteLevel(json.dumps(config).encode()).encode(["THE END"])
    assert ids.tolist() == libraries()[0].encode(" the end").ids


@pytest.mark.parametrize("broadcast_pairs", [0, 40, alignment.MAX_BROADCAST_PAIRS])
def test_edge_case_summaries_match_reference_for_any_broadcast_limit(
    spark, broadcast_pairs
):
    rows = [*EDGE_CASE_ROWS, *enumerate(TOKENIZER_EDGE_CASES, 30)]
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "'own' AS steps", "'own' AS row", "'own' AS pair"
    )
    actual = alignment.summarize_alignments(
        alignment.align_tokens(docs), broadcast_pairs
    )
    assert Counter(collect_tuples(actual)) == reference_summaries(rows)


def test_links_connect_tokens_with_overlapping_byte_ranges(spark):
    rows = list(enumerate([None, *TOKENIZER_EDGE_CASES]))
    links = alignment.explode_token_links(
        alignment.align_tokens(create_documents_df(spark, rows))
    ).collect()
    for doc_id, text in rows:
        a_ids, b_ids, expected, groups = reference_alignment(text)
        doc_links = sorted(link for link in links if link.doc_id == doc_id)
        assert [link[2:] for link in doc_links] == [
            (i, a_ids[i], j, b_ids[j]) for i, j in expected
        ]
        assert {link.group for link in doc_links} == set(range(len(groups)))


def test_empty_input_returns_no_alignments(spark):
    assert alignment.summarize_alignments(
        alignment.align_tokens(create_documents_df(spark, []))
    ).isEmpty()


def test_sample_corpus_summaries_match_reference(spark, sample):
    docs = pd.read_parquet(f"{sample}/documents.parquet")
    actual = queries.token_alignments(spark, sample)
    assert Counter(collect_tuples(actual)) == reference_summaries(
        list(zip(docs.doc_id, docs.text.fillna("")))
    )
    assert [data_type for _, data_type in actual.dtypes] == ["bigint"] * 7 + ["string"]
