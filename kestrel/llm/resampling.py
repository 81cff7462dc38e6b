"""Draw documents that resemble a target collection, by importance resampling.

Words and pairs of neighbouring words are hashed into buckets. How much more common a bucket
is in the target than in the documents is its gain, and a document's weight is the mean gain
of its features. A random number from a seeded hash is added to the weight, so that the
highest scores are a weighted draw without replacement. The lowest score drawn is found
without sorting everything: a quantile sketch gives a bracket around it, the rows outside are
counted to confirm the bracket or to widen it, and only the rows inside are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.ordering import numbered
from kestrel.llm.storage import read_table, stored

BUCKETS = 10_000
#: Documents of fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
#: A quantile from the sketch is off by at most one in this many rows.
SKETCH_ACCURACY = 10_000
#: Texts are hashed together up to this many bytes; longer ones in pieces of about this size.
PIECE_BYTES = 1 << 20
#: The bytes of longer words are hashed word by word.
LONG_WORD = 64
#: Words are runs of digits, letters in lower case and bytes outside ASCII.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)


def _crc_steps() -> np.ndarray:
    """What each byte does to a CRC-32."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_CRC_STEPS = _crc_steps()


def continued_crcs(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The CRC-32 of what ``before`` stands for followed by each run of bytes in ``codes``."""
    short = np.minimum(sizes, LONG_WORD + 1)
    order = np.argsort((LONG_WORD + 1 - short).astype(np.uint8), kind="stable")  # longest first
    at, state = starts[order], ~before[order]
    counts = np.bincount(short, minlength=LONG_WORD + 2)
    longer = len(sizes) - np.cumsum(counts)  # runs of more than so many bytes
    for step in range(LONG_WORD):
        live = longer[step]
        if not live:
            break
        now = state[:live]
        state[:live] = _CRC_STEPS[(now ^ codes[at[:live] + step]) & 255] ^ now >> np.uint32(8)
    result = np.empty_like(state)
    result[order] = ~state
    for i in np.flatnonzero(sizes > LONG_WORD):
        result[i] = zlib.crc32(codes[starts[i] : starts[i] + sizes[i]].tobytes(), int(before[i]))
    return result


def text_pieces(text: bytes) -> Iterator[tuple[bytes, bool]]:
    """``text`` in pieces cut between words, and whether a piece begins with the last word before it."""
    text = text.translate(_PLAIN)
    start, done, again = 0, 0, False
    while len(text) - done > 2 * PIECE_BYTES:
        end = text.find(b" ", done + PIECE_BYTES)
        if end < 0:
            break
        piece = text[start:end].rstrip()
        yield piece, again
        again = bool(piece)
        start = start + piece.rfind(b" ") + 1 if piece else end
        done = end
    yield text[start:], again


def feature_buckets(pieces: list[bytes], again: list[bool]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of all pieces, the piece of each, and words in each piece.

    The first word of a piece that is ``again`` there only completes a pair.
    """
    codes = np.frombuffer(b" ".join(pieces), np.uint8)
    edges = np.flatnonzero(np.diff(codes != 32, prepend=False, append=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    begins = np.cumsum([0, *(len(piece) + 1 for piece in pieces[:-1])])
    owner = np.searchsorted(begins, starts, "right") - 1
    single = continued_crcs(codes, starts, sizes, np.zeros(len(starts), np.uint32))
    new = np.ones(len(starts), bool)
    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
    new[firsts[np.array(again, bool)[owner[firsts]]]] = False
    pair = np.flatnonzero(owner[1:] == owner[:-1])
    now = ~single[pair]
    spaced = ~(_CRC_STEPS[(now ^ np.uint32(32)) & 255] ^ now >> np.uint32(8))
    double = continued_crcs(codes, starts[pair + 1], sizes[pair + 1], spaced)
    buckets = np.concatenate([single[new], double]) % np.uint32(BUCKETS)
    return buckets, np.concatenate([owner[new], owner[pair]]), np.bincount(owner[new], minlength=len(pieces))


def _hashed(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``feature_buckets`` of some pieces at a time, and the text that each piece is from."""
    pieces: list[bytes] = []
    again: list[bool] = []
    owners: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        for piece, repeated in text_pieces(text.as_buffer().to_pybytes()):
            pieces.append(piece)
            again.append(repeated)
            owners.append(i)
            size += len(piece)
            if size >= PIECE_BYTES:
                yield *feature_buckets(pieces, again), np.array(owners)
                pieces, again, owners, size = [], [], [], 0
    if pieces:
        yield *feature_buckets(pieces, again), np.array(owners)


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets, *_ in _hashed(batch.column(0)):
                counts += np.bincount(buckets, minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(found), pa.array(counts[found])], ["bucket", "features"])

    found = texts.select(F.coalesce(text, F.lit(""))).mapInArrow(count, "bucket bigint, features bigint")
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        counts[row.bucket] = row.features
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target."""
    s, t = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = (target + 1.0) * s / ((documents + 1.0) * t)
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, doc_id: str, text: str) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, total = np.zeros((3, batch.num_rows), np.int64)
            for buckets, piece, n_words, owners in _hashed(batch.column(1)):
                np.add.at(words, owners, n_words)
                features += np.bincount(owners[piece], minlength=len(features))
                # sums of whole numbers below 2^53 are exact
                total += np.bincount(owners[piece], gains[buckets], len(total)).astype(np.int64)
            weight = total // np.maximum(features, 1)
            columns = [batch.column(0), *map(pa.array, (words, features, weight))]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_features", "weight"])

    rows = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(text, F.lit("")))
    return rows.mapInArrow(score, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def random_part(doc_id: str, seed: int) -> F.Column:
    """A random number from a Gumbel distribution, in thousandths, by the hash of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(share)))


def last_drawn(scored: DataFrame, total: int, count: int, accuracy: int = SKETCH_ACCURACY) -> tuple[int, int]:
    """Score and doc_id of the row with the ``count``-th highest score of all ``total``."""
    share, margin = 1 - count / total, 2 / accuracy
    while True:
        ends = [max(share - margin, 0.0), min(share + margin, 1.0)]
        low, high = scored.agg(F.percentile_approx("score", ends, accuracy)).first()[0]
        score = F.col("score")
        above, below = scored.agg(F.count_if(score > high), F.count_if(score < low)).first()
        if above < count <= total - below:
            break
        margin *= 8
    inside = scored.where(score.between(low, high)).select("score", "doc_id")
    ranked = numbered(inside, [F.desc("score"), F.asc_nulls_last("doc_id")])
    row = ranked.where(F.col("place") == count - above - 1).first()
    return row.score, row.doc_id


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
    doc_id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
) -> DataFrame:
    """All documents with their weights and scores, and the rank of those drawn.

    Draws ``percent`` of the documents with ``least_words`` words or more, rounded down: those
    with the highest scores, ties to the smaller id. Returns doc_id, n_features, weight, score
    and rank, from 1, which is null for documents not drawn. A null or empty text has no
    features and weight 0. Rows that repeat an id are scored each, in any order among equals.
    Without target texts the weights tell how rare a document's features are.
    """
    gains = bucket_gains(bucket_counts(documents, text), bucket_counts(target, target_text))
    scored = weigh(documents, gains, doc_id, text)
    scored = stored(scored.withColumn("score", F.col("weight") + random_part("doc_id", seed)), "scores")
    long_enough = F.col("n_words") >= least_words
    total = scored.where(long_enough).count()
    count = total * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not count:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    score, last = last_drawn(scored.where(long_enough), total, count)
    before = F.lit(True) if last is None else F.coalesce(F.col("doc_id") <= last, F.lit(False))
    drawn = long_enough & ((F.col("score") > score) | (F.col("score") == score) & before)
    ranked = numbered(scored.where(drawn).select(columns), [F.desc("score"), F.asc_nulls_last("doc_id")])
    rank = F.when(F.col("place") < count, F.col("place") + 1)  # copies of the last row may exceed it
    rest = scored.where(~drawn).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    return ranked.select(*columns, rank.alias("rank")).unionByName(rest)


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, preferring those that resemble the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
