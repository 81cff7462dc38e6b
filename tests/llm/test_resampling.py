"""Importance resampling against a plain version. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, score string, place string"


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return [*words, *(f"{a} {b}" for a, b in zip(words, words[1:], strict=False))]


def buckets(text):
    return [zlib.crc32(x.encode()) % 10000 for x in features(text)]


def expected(documents, target):
    own, wanted = (Counter(b for _, text in rows for b in buckets(text)) for rows in (documents, target))
    s, t = own.total(), wanted.total()
    result, scores = {}, []
    for doc, text in documents:
        found = buckets(text)
        gains = (
            math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((own[b] + 1) * (t + 10000)))) for b in found
        )
        weight = sum(gains) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        result[doc] = [len(found), weight, score, None]
        if len([x for x in features(text) if " " not in x]) >= 20:
            scores.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(scores)[: len(scores) * 25 // 100]):
        result[doc][3] = rank + 1
    return {(doc, *values) for doc, values in result.items()}


def texts(seed, count):
    draw = random.Random(seed)
    words = ["The", "maße", "x9", "Ünit", "long" * 40, "a-b", "\x00", "!", "slow"] + [f"w{i}" for i in range(60)]
    return [" ".join(draw.choices(words, k=draw.randrange(60))) for _ in range(count)]


@pytest.mark.parametrize("accuracy,piece", [(10000, 1 << 20), (3, 100)])
def test_matches_plain_version(spark, monkeypatch, accuracy, piece):
    monkeypatch.setattr(resampling.last_drawn, "__defaults__", (accuracy,))
    monkeypatch.setattr(resampling, "PIECE_BYTES", piece)
    documents = list(enumerate([*texts(1, 500), None, "", "word " * 5000, "ab" * 9000, *["same text " * 12] * 300]))
    target = list(enumerate([*texts(2, 20), None]))
    rows = spark.createDataFrame([(*r, "", "") for r in documents], SCHEMA)
    found = resampling.resample(rows, spark.createDataFrame(target, "item_id bigint, text string"))
    assert {tuple(r) for r in found.collect()} == expected(documents, target)


def test_small_and_repeated_tables(spark):
    target = spark.createDataFrame([], "text string")
    assert resampling.resample(spark.createDataFrame([], SCHEMA), target).collect() == []
    rows = [(1, "same text " * 12, "", "")] * 10
    found = resampling.resample(spark.createDataFrame(rows, SCHEMA), target).collect()
    assert sorted(r.rank or 0 for r in found) == [0] * 8 + [1, 2]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aZ9 -ß\n") | st.characters(exclude_categories=["Cs"])), min_size=1), st.integers(1, 9))
def test_features_of_pieces_are_those_of_texts(found, piece):
    before, resampling.PIECE_BYTES = resampling.PIECE_BYTES, piece
    try:
        cut = [(*p, i) for i, text in enumerate(found) for p in resampling.text_pieces(text.encode())]
        hashed, owner, _ = resampling.feature_buckets([p for p, _, _ in cut], [a for _, a, _ in cut])
    finally:
        resampling.PIECE_BYTES = before
    got = Counter(zip((cut[i][2] for i in owner), hashed.tolist(), strict=True))
    assert got == Counter((i, b) for i, text in enumerate(found) for b in buckets(text))
