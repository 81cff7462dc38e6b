"""Packing of made-up documents."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kestrel.llm.packing import WordIds, best_fit, pack_documents
from kestrel.llm.token_counts import load_tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, length string, group string"


def test_every_piece_has_its_place(spark):
    draw = random.Random(10)
    texts = [" ".join(draw.choices(["alpha", "beta,", "It's", "É\n", "x"], k=draw.randrange(900))) for _ in range(200)]
    texts += [None, "", "word " * 2047, "word " * 2048, "word " * 9000, "\t\x1c\x85 ǅ.", "ΑΣ ΑΣ."]
    found = pack_documents(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)).collect()
    tokenizer = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in pieces] == [(n, 2048 * n) for n in range(-(-len(ids) // 2048))]
        for r in pieces:
            part = np.array(ids[r.start : r.start + 2048], "<u4")
            assert (r.length, r.ids_crc32) == (len(part), zlib.crc32(part.tobytes()))
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(places))])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 2048
    assert len(sequences) <= sum(r.length for r in found) / 2048 * 1.02 + 1


def test_repeated_rows_and_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    twice = pack_documents(spark.createDataFrame([(1, "a b", "", "")] * 2, SCHEMA)).collect()
    assert sorted(r.offset for r in twice) == [0, 3]


def test_every_capacity_counts():
    lengths = np.array([6, 5, 4, 3, 2, 1, 1, 1])
    for capacity in ((10, 2, 100), (10, 9, 40), (6, 9, 36)):
        placed = best_fit(lengths, capacity, (1, 1, 1))
        for sequence in set(placed.tolist()):
            inside = lengths[placed == sequence]
            used = inside.sum(), len(inside), (inside**2).sum()
            assert all(u <= c for u, c in zip(used, capacity, strict=True))


def test_documents_keep_to_every_capacity(spark):
    rows = [(i, "word " * (i % 40), "", "") for i in range(300)]
    found = pack_documents(spark.createDataFrame(rows, SCHEMA), capacity=(50, 4, 900)).collect()
    assert sum(r.length for r in found) == sum(i % 40 + 1 for i in range(300))
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append(r.length)
    used = [(sum(x), len(x), sum(n * n for n in x)) for x in sequences.values()]
    assert all(a <= 50 and b <= 4 and c <= 900 for a, b, c in used)


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr("kestrel.llm.packing.KEPT_WORDS", 6)
    tokenizer, draw = load_tokenizer(PATH), random.Random(2)
    encoder = WordIds(tokenizer)
    for _ in range(40):
        texts = [" ".join(draw.choices(["the", "Hat,", "x1", "İ.", "unbelievable", "!", "mat", "sat", "cat"], k=4)) for _ in range(2)]
        whole = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == whole
    assert len(encoder.words) <= 6 + 8


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aB1 \n\t.,'sÉΣİ\u0331=", "<|endoftext|>", "H\u0331", "word"]) | st.characters(exclude_categories=["Cs"]))
    )
)
def test_words_alone_give_the_ids_of_the_text(characters):
    texts = ["".join(each) for each in characters]
    tokenizer = load_tokenizer(PATH)
    whole = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in WordIds(tokenizer).encode(pa.array(texts, pa.string()))] == whole
