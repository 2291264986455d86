"""Helpers for locating and reading tokenizer files."""

import os

from pyspark.sql import SparkSession


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return f"{directory}/{name}"


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a driver-local path or any URI that Spark supports.

    The content is broadcast, so executors need no local copy. The vocabulary bounds its size.
    """
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(path, "rb") as file:
        return file.read()
