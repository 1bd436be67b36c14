"""Queries that run each operator with its production parameters on a folder of corpus tables."""

import os
import secrets
import warnings

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hailstone.llm import (
    bpe,
    jaccard,
    lines,
    packing,
    passages,
    privacy,
    rules,
    sharding,
)
from hailstone.llm.alignment import align_tokens, summarize_alignments
from hailstone.llm.centroids import cluster_vectors
from hailstone.llm.neighbours import nearest_neighbours
from hailstone.llm.quality import fit_quality
from hailstone.llm.support.corpus import read_table
from hailstone.llm.support.labels import is_in_fold
from hailstone.llm.toxicity import fit_toxicity

SURROGATE_KEY_SETTING = "spark.hailstone.surrogateSecret"
SURROGATE_KEY_VARIABLE = "HAILSTONE_SURROGATE_SECRET"
SCORE_THRESHOLD = 0.3


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def get_surrogate_key(spark: SparkSession) -> str:
    """Read the secret key from the Spark config or environment, or warn and generate one."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None) or os.environ.get(
        SURROGATE_KEY_VARIABLE
    )
    if not key:
        warnings.warn(
            f"set {SURROGATE_KEY_SETTING}, or every run gives other surrogates"
        )
    return key or secrets.token_hex()


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII and secrets in every document with surrogate values."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return privacy.replace_with_surrogates(docs, get_surrogate_key(spark))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return digests for comparing tokenizations."""
    encoded = bpe.round_trip(read_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and list the pieces with their checksums."""
    return build_piece_manifest(
        packing.pack_documents(read_table(spark, folder, "documents"))
    )


def build_piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's position, the CRC-32 of its tokens, and any ``extra_cols``."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        *extra_cols,
    )


def texts_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that already appear in an earlier document, and list the source documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    removed = F.col("removed")
    n_bytes = F.aggregate(
        removed, F.lit(0), lambda acc, span: acc + span["end"] - span["begin"]
    )
    methods = [
        F.when(
            F.exists(removed["methods"], lambda bits: bits.bitwiseAND(bit) > 0), name
        )
        for name, bit in passages.METHOD_BITS.items()
    ]
    return passages.remove_repeated_passages(docs).select(
        "doc_id",
        "text",
        F.size(removed).alias("passages_removed"),
        n_bytes.alias("bytes_removed"),
        F.sort_array(F.array_distinct(removed["source"])).alias("source_doc_ids"),
        F.concat_ws(",", *methods).alias("found_as"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier on 80% of the labels and score every document."""
    docs = read_table(spark, folder, "documents")
    held_out = is_in_fold(0, 5)
    model = fit_quality(docs, _load_training_labels(spark, folder, "quality", held_out))
    return _scores_to_predictions(model.score(docs), held_out)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of near-duplicates (85% Jaccard similarity, four-word shingles)."""
    return jaccard.similar_components(
        read_table(spark, folder, "documents"), words=4, percent=85
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity classifier on 75% of the labels and score every document."""
    docs = read_table(spark, folder, "documents")
    held_out = is_in_fold(2, 4)
    model = fit_toxicity(docs, _load_training_labels(spark, folder, "toxic", held_out))
    return _scores_to_predictions(model.score(docs), held_out)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the standard policy."""
    verdicts = rules.apply_policy(
        rules.rule_ledger(read_table(spark, folder, "documents"))
    )
    return verdicts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~rules.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failed_rules",
        "reasons",
        "policy",
    )


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen lines and runs of lines from every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.delete_repeated_runs(docs)


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizations of every document and measure how common its alignment links are."""
    return summarize_alignments(align_tokens(read_table(spark, folder, "documents")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to eight shards and list each one's location and its shard given nine."""
    num_shards = 8
    sharded = sharding.write_shards(read_table(spark, folder, "documents"), num_shards)
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.assign_shard(sharded, num_shards + 1).alias("grown_shard"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group the 64-dimensional embeddings into eight clusters and compute their inertia."""
    vectors = read_table(spark, folder, "embeddings")
    centroids, assignments = cluster_vectors(
        vectors, clusters=8, dimensions=64, rounds=10, seed=3
    )
    centroid_strings = F.lit(
        [",".join(map(str, point)) for point in centroids.points]
    ).cast("array<string>")
    # A null distance means overflow, so make every sum that includes it overflow as well.
    distance = F.coalesce(F.col("distance").cast("decimal(20, 0)"), F.expr("1e19BD"))
    total = F.col("total")
    cluster_stats = (
        assignments.groupBy("cluster")
        .agg(F.sum(distance).alias("total"))
        .select(
            "cluster",
            total.try_cast("long").alias("cluster_inertia"),
            F.sum(total).over(Window.partitionBy()).try_cast("long").alias("inertia"),
            F.sha2(centroid_strings[F.col("cluster")], 256).alias("centroid_sha256"),
        )
    )
    enriched = assignments.join(F.broadcast(cluster_stats), "cluster")
    return enriched.select(*assignments.columns, *cluster_stats.columns[1:])


def _load_training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, folder, "labels")
    return labels.where(~held_out).select("doc_id", F.col(label_col).alias("label"))


def _scores_to_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
