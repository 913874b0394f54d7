"""Locate and read tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from kithgraph.sources import files


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to `filename` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{filename}"


def read_tokenizer_definition(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer JSON file. Executors never open it, so a path without a scheme is local to the driver."""
    return files.read_bytes(
        spark, path if ":/" in path else f"file://{Path(path).absolute()}"
    )
