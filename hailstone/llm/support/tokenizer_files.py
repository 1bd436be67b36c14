"""Locate and read tokenizer vocabulary files."""

import os
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from hailstone.sources.files import SharedPath


def read_tokenizer_file(
    spark: SparkSession, path: str | None, default_filename: str
) -> bytes:
    """Read a local path or URI, or ``default_filename`` in ``$TOKENIZER_DIR`` if none is given."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], default_filename)
    return (
        SharedPath(spark, path) if urlsplit(path).scheme else Path(path)
    ).read_bytes()
