"""Held-out accuracy on made-up texts with made-up insults."""

import random

from pyspark.sql import functions as F

from kestrel.llm.toxicity import (
    PIECE_BYTES,
    count_labelled,
    fit_on_labels,
    label_fold,
    learn,
    plain_pieces,
    sequences,
    text_evidence,
    toxicity_score,
    words,
)

SYLLABLES = ["an", "the", "ou", "re", "in", "st", "ea", "or", "ti", "ly"]


def texts(seed, count):
    """Every fifth text holds a few insults, each with an ending of its own."""
    draw = random.Random(seed)
    for i in range(count):
        words = ["".join(draw.choices(SYLLABLES, k=draw.randrange(1, 5))) for _ in range(draw.randrange(20, 200))]
        toxic = int(i % 5 == 2)
        for _ in range((1 + len(words) // 40) * toxic):
            words[draw.randrange(len(words))] = draw.choice(["grumk", "zovvle"]) + draw.choice(SYLLABLES)
        yield i * 3, " ".join(words), toxic


def test_held_out_accuracy(spark):
    rows = list(texts(11, 2000))
    documents = spark.createDataFrame([(d, t, "x") for d, t, _ in rows], "doc_id bigint, text string, toxic string")
    odd = [(3, None), (10**6, 1)]
    labels = spark.createDataFrame([(d, y) for d, _, y in rows if d != 3] + odd, "doc_id bigint, toxic int")
    model = fit_on_labels(documents, labels)
    scored = documents.where(label_fold(F.col("doc_id")) == 0).select(
        "doc_id", toxicity_score(F.col("text"), model, spark).alias("score")
    )
    truth = {d: y for d, _, y in rows}
    found = scored.collect()
    wrong = sum((r.score >= 0.5) != truth[r.doc_id] for r in found)
    assert len(found) > 300 and wrong <= 0.01 * len(found)
    blank = spark.createDataFrame([(None,), ("",), ("a",)], "text string")
    assert all(0 <= r[0] < 0.5 for r in blank.select(toxicity_score(F.col("text"), model, spark)).collect())
    # an insult counts wherever it stands in a very long text
    learned = (model, model.spelling.table())
    ordinary = " ".join(t for _, t, y in rows if not y).encode() * 3
    assert len(ordinary) > PIECE_BYTES
    for at in (0, PIECE_BYTES - 8, PIECE_BYTES, len(ordinary)):
        text = ordinary[:at] + b" grumkan zovvlere " + ordinary[at:]
        assert text_evidence(text, *learned) > model.limit > text_evidence(ordinary, *learned)


def test_without_labels_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    for labels in ([], [(1, 1)], [(1, None)]):
        model = fit_on_labels(documents, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        assert model is None
        assert documents.select(toxicity_score(F.col("text"), model, spark)).first()[0] == 0


def test_insults_spelled_like_ordinary_words(spark):
    """Made-up insults of the same syllables as all other words are known by their counts."""
    insults = ["theoustly", "reanorti", "eainlyst"]
    rows = []
    for doc_id, text, _ in texts(5, 2000):
        toxic, held = int(doc_id % 5 == 1), text.split()
        held = [w for w in held if w not in insults and not w.startswith(("grumk", "zovvle"))]
        rows.append((doc_id, " ".join(held + toxic * random.Random(doc_id).sample(insults, 2)), toxic))
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    model = fit_on_labels(documents, spark.createDataFrame([(d, y) for d, _, y in rows], "doc_id bigint, toxic int"))
    held_out = documents.where(label_fold(F.col("doc_id")) == 0)
    found = held_out.select("doc_id", toxicity_score(F.col("text"), model, spark).alias("score")).collect()
    truth = {d: y for d, _, y in rows}
    assert sum((r.score >= 0.5) != truth[r.doc_id] for r in found) <= 0.01 * len(found)


def test_only_common_words_leave_the_table(spark):
    """Made-up words: each keeps its own counts, and is known if 1 in 10,000 texts of a class hold it."""
    rows = [("alpha beta beta", 1), ("alpha", 1), ("alpha gamma", 0), ("gamma delta", 0), ("gamma", 0), ("", 0)]
    counts = count_labelled(spark.createDataFrame(rows, "text string, toxic int"), "text", "toxic")
    held = {w: int(words(w.encode())[0]) for w in ("alpha", "beta", "gamma", "delta")}
    found = {r.id: (r.toxic, r.ordinary) for r in counts.collect() if r.id >= 0}
    assert found == {held["alpha"]: (2, 1), held["beta"]: (1, 0), held["gamma"]: (0, 3), held["delta"]: (0, 1)}
    for texts, known in ((2, "alpha beta gamma delta"), (15_000, "alpha gamma"), (40_000, "")):
        model = learn(counts, spark.createDataFrame([(texts, texts)], "toxic bigint, ordinary bigint"))
        assert set(model.words) == {held[w] for w in known.split()}
        assert list(model.backoff) == [0.75 * 2 / 3, 0.75 * 3 / 5]
    assert learn(counts.withColumn("toxic", F.lit(0)), spark.createDataFrame([(1, 1)], "toxic int, ordinary int")) is None


def test_pieces_hold_all_words():
    assert len(sequences(b"")) == 0 and len(sequences(b"abc")) == 3
    assert list(plain_pieces(b"A\nb, \xc3\xa9!")) == [b"a b  \xc3\xa9 "] and list(plain_pieces(b"")) == [b""]
    long = b"word " * PIECE_BYTES + b"x" * 5 * PIECE_BYTES
    pieces = list(plain_pieces(long))
    assert b"".join(pieces) == long and max(map(len, pieces)) <= 2 * PIECE_BYTES
    assert sum(len(words(p)) for p in pieces[:3]) == sum(p.count(b"word") for p in pieces[:3])
