"""Vocabulary files of public tokenizers, read once and sent to the tasks."""

from __future__ import annotations

import base64
import functools
import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: A vocabulary is broadcast, so its size is checked; known ones take 1 to 20 MB.
MAX_VOCABULARY_BYTES = 64 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_file(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary file on the driver and broadcast its bytes."""
    size = os.path.getsize(path)
    if size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} has {size} bytes; a vocabulary may have {MAX_VOCABULARY_BYTES}")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@functools.lru_cache(maxsize=2)
def byte_encoding(ranks: bytes, pattern: str):
    """The tiktoken encoding of a rank file; kept between tasks of a worker."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={}
    )
