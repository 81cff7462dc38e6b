"""Fingerprints of made-up texts."""

import random

from pyspark.sql import functions as F

from kestrel.llm.fingerprints import (
    PIECE_BYTES,
    bucket_counts,
    fingerprint,
    fingerprint_text,
    likeness,
    likeness_of,
)


def words(seed, count):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(count)]


def test_likeness_falls_with_edits():
    text = words(1, 800)
    base = fingerprint_text(" ".join(text).encode())
    scores = []
    for edits in (0, 8, 100, 400):
        changed = text[edits:] + words(2, edits)
        scores.append(likeness_of([base], [fingerprint_text(" ".join(changed).encode())])[0])
    assert scores[0] == 1 and scores == sorted(scores, reverse=True) and scores[1] > 0.8
    other = fingerprint_text(bytes(random.Random(3).randbytes(4000)))
    assert likeness_of([base], [other])[0] < 0.2


def test_pieces_do_not_change_counts():
    text = random.Random(4).randbytes(PIECE_BYTES + 3000)
    middle = PIECE_BYTES // 2
    assert bucket_counts(text).sum() == 6 * len(text) - (2 + 3 + 4 + 3 + 4 + 4)
    overlap = bucket_counts(text[:middle]) + bucket_counts(text[middle:])
    assert 0 <= (bucket_counts(text) - overlap).sum() <= 20


def test_columns(spark):
    rows = spark.createDataFrame([(0, None), (1, ""), (2, "ab"), (3, "é" * 9)], "i int, text string")
    marked = rows.withColumn("mark", fingerprint(F.col("text"))).orderBy("i").collect()
    assert marked[0].mark == marked[1].mark and len({r.mark for r in marked}) == 3
    both = spark.createDataFrame([(marked[2].mark, marked[2].mark), (marked[2].mark, None)], "a string, b string")
    assert [r[0] for r in both.select(likeness(F.col("a"), F.col("b"))).collect()] == [1.0, None]
