"""Count the tokens of texts without keeping any token.

Texts go to the tokenizer in batches of about equal bytes, and only lengths come back. A
long text is first cut between a letter or digit and the space or line break after it.
Byte-level pair encoding always starts a new token there, so the parts' lengths add up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import read_table

#: Characters in a part of a long text, and in a batch that is encoded at once.
PART_CHARS = 1 << 16
BATCH_CHARS = 1 << 18
#: Texts of more tokens do not fit into a model's window.
TOKEN_LIMIT = 512
_SAFE_CUT = re.compile(r"(?<=[A-Za-z0-9])(?=[ \n])")


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a file, without truncation or padding; one thread for each task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters whose token counts add up to its own."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def token_lengths(tokenizer, texts: list[str]) -> list[int]:
    """Number of tokens of each text, encoded in batches of about equal size."""
    lengths = [0] * len(texts)
    batch: list[str] = []
    owners: list[int] = []
    size = 0

    def flush() -> None:
        for owner, encoding in zip(
            owners, tokenizer.encode_batch_fast(batch, add_special_tokens=False), strict=True
        ):
            lengths[owner] += len(encoding)

    for i, text in enumerate(texts):
        for part in safe_parts(text):
            batch.append(part)
            owners.append(i)
            size += len(part)
            if size >= BATCH_CHARS:
                flush()
                batch, owners, size = [], [], 0
    flush()
    return lengths


def count_tokens(text: F.Column, tokenizer_path: str) -> F.Column:
    """Number of tokens of ``text`` (null counts as empty) by the tokenizer in a file.

    ``tokenizer_path`` must be readable on every executor.
    """

    @F.arrow_udf("bigint")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            yield pa.array(token_lengths(tokenizer, batch.to_pylist()), pa.int64())

    return lengths(F.coalesce(text, F.lit("")))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        count_tokens(F.col("text"), path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
