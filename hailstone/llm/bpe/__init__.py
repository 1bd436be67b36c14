"""Byte-pair encoding and decoding with forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so a word can be
split between them. The fragments are encoded independently and their ids concatenated. Short,
independent fragments allow each task to vectorize the merges across a whole batch.

The vocabulary is a byte-level BPE file in the Hugging Face ``tokenizers`` format, and results match
that library with ``add_special_tokens=False``. The file is a few megabytes and is broadcast.

Each row is encoded independently and without truncation, so null ids and duplicate rows each get
their own result. Null or empty text encodes to an empty id list, which decodes to an empty string.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.llm.bpe.codec import Codec
from hailstone.llm.support.corpus import select_texts
from hailstone.llm.support.ragged import RaggedArray
from hailstone.llm.support.tokenizer_files import read_tokenizer_file
from hailstone.llm.support.workers import map_batches, map_texts

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Words are deduplicated within a slice before encoding, so larger slices save work.
ENCODING_SLICE_BYTES = 6 << 20


def broadcast_codec(
    spark: SparkSession, tokenizer: str | None = None
) -> Broadcast[Codec]:
    """Load and broadcast a codec from a local path or URI, by default from ``$TOKENIZER_DIR``."""
    definition = read_tokenizer_file(spark, tokenizer, DEFAULT_TOKENIZER).decode()
    return spark.sparkContext.broadcast(Codec(definition))


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize each row and return its ``doc_id`` and token ``ids``."""
    codec = broadcast_codec(docs.sparkSession, tokenizer)
    return map_texts(
        select_texts(docs),
        lambda batch: [codec.value.encode(batch).to_lists()],
        "ids array<int>",
        ENCODING_SLICE_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``, skipping null and unknown ids."""
    codec = broadcast_codec(encoded_df.sparkSession, tokenizer)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield batch["doc_id"], codec.value.decode(
                RaggedArray.of_lists(batch["ids"])
            )

    ids_df = encoded_df.select("doc_id", F.array_compact("ids").alias("ids"))
    return map_batches(
        ids_df, decode_batches, ids_df.select("doc_id").schema.add("text", "string")
    )


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and ``decoded`` text, as a model would receive it."""
    codec = broadcast_codec(docs.sparkSession, tokenizer)

    def round_trip_batch(batch: pa.Array) -> Sequence:
        ids = codec.value.encode(batch)
        return ids.to_lists(), codec.value.decode(ids)

    return map_texts(
        select_texts(docs),
        round_trip_batch,
        "ids array<int>, decoded string",
        ENCODING_SLICE_BYTES,
    )
