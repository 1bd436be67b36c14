"""End-to-end pipeline tests on hand-built cases. The email address is synthetic."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from hailstone.llm.bpe import DEFAULT_TOKENIZER
from hailstone.llm.queries import SURROGATE_KEY_SETTING
from hailstone.session import session_settings
from tests.llm.corpus import create_documents_df, replace_words, random_sentence


def ids(text: str) -> list[int]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def get_packed_token_ids(
    spark, data_dir, texts: list[str | None], **options
) -> dict[int, list[int]]:
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    with session_settings(spark, {SURROGATE_KEY_SETTING: "made-up key"}):
        segments = corpus_pipeline.run_pipeline(
            spark, str(data_dir), **options
        ).collect()
    return {
        segment.doc_id: np.frombuffer(segment.tokens, "<u4").tolist()
        for segment in segments
    }


def test_packed_tokens_reflect_every_stage(spark, tmp_path):
    footer = "all rights reserved.\nthank you for reading."
    texts = [
        f"{random_sentence(0)}\n{footer}",
        f"{random_sentence(1)}\n{footer}",
        random_sentence(2, 200),
        replace_words(random_sentence(2, 200), 100),
        "too short",
        None,
        f"{random_sentence(3)} kim.34@mail7.example.com",
    ]
    packed = get_packed_token_ids(spark, tmp_path, texts)
    assert packed.pop(6) != ids(texts[6])
    assert packed == {0: ids(texts[0]), 1: ids(random_sentence(1)), 2: ids(texts[2])}


def test_deduplicates_one_line_footer_and_passage_before_packing(spark, tmp_path):
    # The footer is synthetic test data.
    footer = "all rights reserved."
    passage = random_sentence(10, 60)
    texts = [
        f"{random_sentence(0)}\n{passage}\n{random_sentence(1)}\n{footer}",
        f"{random_sentence(2)}\n{footer}",
        f"{random_sentence(3)}\n{passage}\n{random_sentence(4)}",
        passage,
    ]
    expected = {
        0: texts[0],
        1: random_sentence(2),
        2: f"{random_sentence(3)}\n{random_sentence(4)}",
    }
    assert get_packed_token_ids(spark, tmp_path, texts) == {
        n: ids(text) for n, text in expected.items()
    }


def test_near_dedup_first_drops_entire_multiline_near_duplicate(spark, tmp_path):
    lines = [random_sentence(seed) for seed in range(5)]
    near_duplicate = [
        *lines[:3],
        replace_words(lines[3], 40),
        replace_words(lines[4], 40),
    ]
    texts = [
        "\n".join(lines),
        "\n".join(near_duplicate),
        f"{lines[0]}\n{random_sentence(9, 20)}",
    ]
    packed = get_packed_token_ids(
        spark, tmp_path, texts, stages=corpus_pipeline.NEAR_DEDUP_FIRST_STAGES
    )
    assert packed == {0: ids(texts[0])}
