"""Pack tokenised documents into as few training sequences as possible.

Vector best-fit: each sequence has room for tokens, for documents and for attention cost
(the sum of squared piece lengths). Pieces are placed longest first, each into the open
sequence that can hold it in every respect and is left with the smallest weighted norm of
remaining room. Pieces are dealt by hash into groups that are packed side by side; a
group is large, so its few sequences that stay part-filled hardly count.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import read_table, stored
from kestrel.llm.token_counts import load_tokenizer

SEQUENCE_TOKENS = 2048
SEQUENCE_DOCUMENTS = 2048
SEQUENCE_ATTENTION = SEQUENCE_TOKENS**2
#: Any sequence that keeps to the first of these keeps to the other two.
CAPACITY = (SEQUENCE_TOKENS, SEQUENCE_DOCUMENTS, SEQUENCE_ATTENTION)
#: Weights of remaining tokens, documents and attention cost in the norm.
ROOM_WEIGHTS = (1.0, 0.001, 0.001)
#: The token after each document.
END_ID = 0
GROUP_PIECES = 16_384
#: Words whose ids a task keeps; beyond that it forgets those not used for longest.
KEPT_WORDS = 600_000
#: New words encoded as one text.
WORDS_AT_ONCE = 8192
#: Bytes of text whose words are looked up together.
BYTES_AT_ONCE = 1 << 22
#: A Latin or Cyrillic letter before ASCII punctuation other than an apostrophe. The two are never in
#: one token, except for U+0130, whose small form ends in an accent that joins the punctuation.
_LETTER_THEN_MARK = r"([A-Za-zÀ-ÖØ-öø-įı-žА-я])([!-&(-/:-@\[-`{-~])"


class WordIds:
    """Ids of texts, put together from those of their words, which are kept once encoded.

    Holds for tokenizers that drop white space and never join characters across it, nor
    those of ``_LETTER_THEN_MARK``. Texts that may hold special tokens are encoded whole.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words = pa.array([], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.sizes = np.zeros(0, np.int64)
        self.last_use = np.zeros(0, np.int64)
        self.uses = 0

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each of some distinct words is kept."""
        if len(self.words) > KEPT_WORDS:
            self._forget()
        self.uses += 1
        at = pc.index_in(words, value_set=self.words)
        known = np.array(at.is_valid())
        at = pc.fill_null(at, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        self.last_use[at[known]] = self.uses
        at[~known] = self._learn(words.filter(pa.array(~known)))
        return at

    def _forget(self) -> None:
        """Keep the half of the words that were used last."""
        keep = np.sort(np.argsort(-self.last_use, kind="stable")[: KEPT_WORDS // 2])
        kept = np.zeros(len(self.words), bool)
        kept[keep] = True
        self.ids = self.ids[np.repeat(kept, self.sizes)]
        self.words, self.sizes, self.last_use = self.words.take(pa.array(keep)), self.sizes[keep], self.last_use[keep]

    def _learn(self, new: pa.Array) -> np.ndarray:
        """Encode new words and return where they are kept: words of letters first."""
        words = new.to_pylist()
        plain = [i for i, word in enumerate(words) if word.isalpha()]
        other = [i for i, word in enumerate(words) if not word.isalpha()]
        parts = [
            self._together([words[i] for i in plain[at : at + WORDS_AT_ONCE]])
            for at in range(0, len(plain), WORDS_AT_ONCE)
        ]
        ids, sizes = zip(*parts, self._one_by_one([words[i] for i in other]), strict=True)
        order = np.array(plain + other, np.int64)
        places = np.empty(len(words), np.int64)
        places[order] = np.arange(len(self.words), len(self.words) + len(words))
        self.words = pa.concat_arrays([self.words, new.take(pa.array(order))])
        self.ids, self.sizes = np.concatenate([self.ids, *ids]), np.concatenate([self.sizes, *sizes])
        self.last_use = np.concatenate([self.last_use, np.full(len(words), self.uses)])
        return places

    def _one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has."""
        found = [each.ids for each in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As above for words of letters: encoded as one text, each ends with the token that ends a word."""
        (joined,) = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(joined.ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(words):  # some letters become several words
            return self._one_by_one(words)
        return ids, np.diff(ends, prepend=0)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text."""
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, _LETTER_THEN_MARK, r"\1 \2"))
        coded = words.flatten().dictionary_encode()
        at = self.places(coded.dictionary)[coded.indices.to_numpy()]
        starts = np.cumsum(self.sizes) - self.sizes
        sizes = self.sizes[at]
        ends = np.cumsum(np.concatenate([[0], sizes]))
        ids = self.ids[np.repeat(starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[words.offsets.to_numpy()]
        result = [ids[start:end] for start, end in zip(bounds, bounds[1:], strict=False)]
        for i in np.flatnonzero(pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)):
            (whole,) = self.tokenizer.encode_batch_fast([texts[i].as_py()], add_special_tokens=False)
            result[i] = np.array(whole.ids, np.uint32)
        return result


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(load_tokenizer(path))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of (id, text) in runs of about BYTES_AT_ONCE of text."""
    sizes = pc.binary_length(batch.column(1)).to_numpy()
    runs = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BYTES_AT_ONCE, prepend=-1))
    for start, end in zip(runs, [*runs[1:], batch.num_rows], strict=False):
        yield batch.slice(start, end - start)


def tokenised_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    doc_id: str = "doc_id",
    text: str = "text",
    longest: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Each document's ids and the end id, in pieces of at most ``longest`` tokens.

    Returns doc_id, piece, start, length and the checksum of the piece's ids. A null text
    counts as empty; every document has at least the end id.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_ids(tokenizer_path)
        end = np.array([END_ID], np.uint32)
        for batch in batches:
            rows = []
            for part in _slices(batch):
                docs, texts = part.columns
                for doc, ids in zip(docs.to_pylist(), encoder.encode(texts), strict=True):
                    ids = np.concatenate([ids, end])
                    for piece, at in enumerate(range(0, len(ids), longest)):
                        tokens = ids[at : at + longest]
                        rows.append((doc, piece, at, len(tokens), zlib.crc32(tokens.astype("<u4"))))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names
            )
        pa.default_memory_pool().release_unused()  # other stages run in the same process

    return documents.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")
    ).mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(
    lengths: np.ndarray,
    capacity: tuple[int, int, int] = CAPACITY,
    weights: tuple[float, float, float] = ROOM_WEIGHTS,
) -> np.ndarray:
    """The sequence each piece goes to. ``lengths`` descend and fit an empty sequence."""
    limits = np.array(capacity, float)
    scale = np.array(weights) / limits**2
    room = np.empty((len(lengths), 3))
    names = np.empty(len(lengths), np.int64)
    placed = np.empty(len(lengths), np.int64)
    smallest = int(lengths[-1]) if len(lengths) else 0
    opened = live = 0
    for i, length in enumerate(lengths):
        need = np.array([length, 1.0, float(length) ** 2])
        left = room[:live] - need
        norm = np.where((left >= 0).all(1), (left * left) @ scale, np.inf)
        best = int(norm.argmin()) if live else 0
        if live == 0 or norm[best] == np.inf:
            best = live
            room[best], names[best] = limits, opened
            live, opened = live + 1, opened + 1
        room[best] -= need
        placed[i] = names[best]
        if room[best, 0] < smallest or room[best, 1] < 1:  # full: the last one takes its place
            live -= 1
            room[best], names[best] = room[live], names[live]
    return placed


def _pack_group(pieces: pd.DataFrame, capacity: tuple[int, int, int]) -> pd.DataFrame:
    pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
    placed = best_fit(pieces["length"].to_numpy(), capacity)
    pieces["sequence_id"] = placed * pieces["groups"].to_numpy() + pieces["group"].to_numpy()
    sums = pieces.groupby("sequence_id")["length"].cumsum()
    pieces["offset"] = sums - pieces["length"]
    return pieces.drop(columns=["group", "groups"])


def pack_pieces(pieces: DataFrame, capacity: tuple[int, int, int] = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with the sequence each goes to and its offset there."""
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = pieces.withColumns(
        {
            "group": F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)),
            "groups": F.lit(groups).cast("bigint"),
        }
    )
    kinds = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return dealt.groupBy("group").applyInPandas(
        lambda group: _pack_group(group, capacity), f"{kinds}, sequence_id bigint, offset bigint"
    )


def pack_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, capacity: tuple[int, int, int] = CAPACITY
) -> DataFrame:
    """Pieces of all documents with their places in sequences; repeated rows are packed each.

    ``capacity`` limits a sequence's tokens, its pieces and its attention cost, the sum of
    squared piece lengths. Documents are cut into the longest pieces that keep to all three.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    longest = min(capacity[0], math.isqrt(capacity[2]))
    pieces = tokenised_pieces(documents, path, longest=longest)
    return pack_pieces(stored(pieces, "token-pieces"), capacity)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
