"""Tests for the toxicity and quality classifiers. The toxic and low-quality texts are synthetic."""

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hailstone.llm import queries
from hailstone.llm.quality import fit_quality
from hailstone.llm.quality.attention import GatedAttention
from hailstone.llm.quality.passages import PASSAGE_WORDS, passage_features
from hailstone.llm.support.logistic import fit_logistic, sigmoid
from hailstone.llm.support.ragged import RaggedArray, lengths_to_offsets
from hailstone.llm.toxicity import LONGEST_GRAM, SHORTEST_GRAM, fit_toxicity
from tests.compare import create_df, collect_tuples
from tests.llm.corpus import create_documents_df, random_sentence, words_of


def insulting_if(label: bool, seed: int) -> str:
    insult = ["you idiot", "what a clown"][seed % 2] if label else ""
    return f"{random_sentence(seed)} {insult} {random_sentence(seed + 1000, 20)}"


def clean_if(label: bool, seed: int) -> str:
    ending = random_sentence(seed + 1000)
    return f"{random_sentence(seed, 200)}\n{ending if label else ending.replace(' ', ' | ')}"


@pytest.mark.parametrize(
    "fit, write", [(fit_toxicity, insulting_if), (fit_quality, clean_if)]
)
def test_classifies_held_out_documents_from_signal_late_in_text(
    spark, tmp_path, fit, write
):
    true_labels = [doc_id % 3 == 0 for doc_id in range(400)]
    docs = create_documents_df(
        spark, [(n, write(label, n)) for n, label in enumerate(true_labels)]
    )
    labels = create_df(
        spark, list(enumerate(map(int, true_labels[:300]))), "doc_id long, label int"
    )
    model = fit(docs, labels)
    held_out = model.score(docs).where("doc_id >= 300").collect()
    assert (
        np.mean([(row.score >= 0.3) == true_labels[row.doc_id] for row in held_out])
        >= 0.95
    )

    model.save(spark, f"{tmp_path}/model.npz")
    loaded_model = type(model).load(spark, f"{tmp_path}/model.npz")
    assert loaded_model.score(docs).where("doc_id >= 300").collect() == held_out


def test_weakly_regularized_regression_recovers_group_positive_rates():
    rows = [np.array([0])] * 100 + [np.array([], int)] * 200
    labels = np.array([1] * 80 + [0] * 20 + [1] * 20 + [0] * 180)
    (weight,), intercept = fit_logistic(rows, labels, np.array([3.0]), penalty=1e-6)
    probabilities = sigmoid(np.array([3 * weight + intercept, intercept]))
    assert probabilities == pytest.approx([0.8, 0.1], abs=0.002)


def plain_buckets(text: str) -> set[int]:
    padded = f" {text.lower()} ".replace("\n", " ")
    buckets = set()
    for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
        for start in range(len(padded) - size + 1):
            hashed = 0
            for character in padded[start : start + size]:
                hashed = (hashed + ord(character)) * 0x9E3779B1 % 2**32
            buckets.add(hashed >> 10)
    return buckets


def test_toxicity_features_ratios_and_scores_match_reference(spark):
    texts = [f"{insulting_if(n % 3 == 0, n)}\nÉnd" for n in range(90)]
    toxic = Counter()
    clean = Counter()
    grams_by_doc = list(map(plain_buckets, texts))
    for doc_id, doc_grams in enumerate(grams_by_doc):
        (clean if doc_id % 3 else toxic).update(doc_grams)
    vocabulary = toxic.keys() | clean.keys()
    scale = (clean.total() + len(vocabulary)) / (toxic.total() + len(vocabulary))

    def compute_g_statistic(gram: int) -> float:
        observed = np.array(
            [[toxic[gram], 30 - toxic[gram]], [clean[gram], 60 - clean[gram]]]
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / 90
        return 2 * sum(
            n * math.log(n / m) for n, m in zip(observed.flat, expected.flat) if n
        )

    selected_grams = [gram for gram in vocabulary if compute_g_statistic(gram) >= 15]
    ratios = {
        gram: math.log((toxic[gram] + 1) / (clean[gram] + 1) * scale)
        for gram in selected_grams
    }
    docs = create_documents_df(spark, list(enumerate(texts)))
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS label")
    model = fit_toxicity(docs, labels)
    assert ratios and dict(zip(model.grams, model.ratios)) == pytest.approx(ratios)
    weights = dict(zip(model.grams, model.weights))
    margins = np.array(
        [
            sum(ratios[g] * weights[g] for g in doc_grams & ratios.keys())
            for doc_grams in grams_by_doc
        ]
    )
    scores = [score for _, score in sorted(collect_tuples(model.score(docs)))]
    assert scores == pytest.approx(1 / (1 + np.exp(-model.intercept - margins)))

    sampled_model = fit_toxicity(docs, labels, min_evidence=8, max_documents=40)
    full_corpus_ratios = [
        math.log((toxic[gram] + 1) / (clean[gram] + 1) * scale)
        for gram in sampled_model.grams
    ]
    assert full_corpus_ratios and sampled_model.ratios == pytest.approx(
        full_corpus_ratios
    )


def test_keeps_all_ngrams_that_meet_min_evidence(spark):
    text = random_sentence(0, 12_000)
    docs = create_documents_df(spark, [(0, ""), (1, text)])
    model = fit_toxicity(
        docs, docs.selectExpr("doc_id", "doc_id AS label"), min_evidence=1
    )
    assert len(model.grams) > 2**16 and set(model.grams) == plain_buckets(text)


def test_forward_pass_matches_per_bag_gated_attention():
    rng = np.random.default_rng(7)
    network = GatedAttention(features=4, hidden=3, gates=2)
    weights = network.weights = {
        n: rng.normal(size=w.shape) for n, w in network.weights.items()
    }
    bags = RaggedArray(rng.normal(size=(8, 4)), lengths_to_offsets([1, 3, 4]))
    for bag, score in zip(bags, network.forward(bags).scores, strict=True):
        encoded = [
            np.tanh(row @ weights["encoder"] + weights["encoder_bias"]) for row in bag
        ]
        gates = [1 / (1 + np.exp(-h @ weights["gate"])) for h in encoded]
        gated = [
            np.tanh(h @ weights["content"]) * gate for h, gate in zip(encoded, gates)
        ]
        pooled = np.average(
            encoded, axis=0, weights=np.exp(gated @ weights["attention"])
        )
        margin = pooled @ weights["output"] + weights["output_bias"][0]
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_passages_cover_text_and_features_match_reference():
    text = f"{random_sentence(0, 70)} NOW A B a b {random_sentence(0, 70)}"
    words, (empty_features, text_features) = words_of(text), passage_features(
        pa.array(["", text])
    )
    trigrams = list(zip(*[words_of(text.lower())[offset:] for offset in range(3)]))
    is_duplicate_trigram = [
        trigram in trigrams[:i] for i, trigram in enumerate(trigrams)
    ] + [False] * 2
    assert (
        len(empty_features) == 1
        and not empty_features.any()
        and len(text_features) == 3
    )
    for index, features in enumerate(text_features**2):
        span = slice(index * len(words) // 3, (index + 1) * len(words) // 3)
        passage_words, chars = words[span], "".join(words[span])
        char_freqs = [chars.count(chr(code)) / len(chars) for code in range(128)]
        duplicate_word_ratio = 1 - len({word.lower() for word in passage_words}) / len(
            passage_words
        )
        expected = [
            *char_freqs,
            duplicate_word_ratio,
            np.mean(is_duplicate_trigram[span]),
            len(passage_words) / PASSAGE_WORDS,
        ]
        assert [*features[:128], *features[-3:]] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [
        (queries.quality_scores, "quality", 0, 5),
        (queries.toxicity_scores, "toxic", 2, 4),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample, tmp_path, query, label, fold, folds
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    docs, labels = (
        pd.read_parquet(f"{sample}/{name}.parquet") for name in ("documents", "labels")
    )
    scores = query(spark, sample).orderBy("doc_id").toPandas()
    assert (
        scores.doc_id.tolist() == sorted(docs.doc_id)
        and scores.score.between(0, 1).all()
    )
    assert scores.held_out.equals(scores.doc_id.map(is_held_out))
    assert (scores.predicted == (scores.score >= 0.3)).all()
    eval_df = scores[scores.held_out].merge(labels)
    assert (eval_df.predicted == eval_df[label]).mean() >= 0.9

    labels.loc[labels.doc_id.map(is_held_out), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs.assign(lang="xx", source="elsewhere").to_parquet(
        tmp_path / "documents.parquet"
    )
    rerun_scores = query(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    assert rerun_scores.score.tolist() == pytest.approx(scores.score.tolist(), abs=1e-6)
