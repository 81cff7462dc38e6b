"""Score texts for toxicity with class-conditional Kneser-Ney models.

One model of words for toxic and one for ordinary labelled texts. A word too rare to tell
the classes apart backs off to its spelling: sequences of three bytes, which back off to
counts that both classes share. The spelling finds variants of known insults, the words
those that are spelled like any other word of their language. A text's evidence is the mean
difference of the two log-likelihoods over its two most telling words, whatever its length,
because a few words make a long text toxic. Labelled texts held back from the counts turn
the evidence into a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.hashing import word_hashes
from kestrel.llm.storage import read_table, stored

#: Bytes of a sequence; the model predicts the last from those before it.
ORDER = 3
#: There are this many sequences, 2^24.
SEQUENCES = 1 << 8 * ORDER
#: A word is rare if fewer than one in so many texts hold it, in either class; it then counts by
#: its spelling. So the model holds at most this many times the mean number of distinct words of a text.
RARE_TEXTS = 10_000
DISCOUNT = 0.75
#: Share of its spelling's evidence that a word takes over, as its bytes depend on each other.
SPELLING_SHARE = 0.25
MOST_SPELLING = 20
#: Distinct words of a text that its evidence is the mean of.
TELLING_WORDS = 2
#: Long texts are handled in pieces of about this size, cut between words.
PIECE_BYTES = 1 << 20
#: Evidence is tallied in steps of this size when the score is fitted.
STEP = 0.02
#: Letters in lower case, digits and bytes outside ASCII; all else separates words.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)


def plain_pieces(text: bytes) -> Iterator[bytes]:
    """The words of a text in lower case with single bytes between them, in pieces."""
    text, start = text.translate(_PLAIN), 0
    while len(text) - start > 2 * PIECE_BYTES:
        cut = text.find(b" ", start + PIECE_BYTES, start + 2 * PIECE_BYTES)
        end = cut if cut >= 0 else start + 2 * PIECE_BYTES
        yield text[start:end]
        start = end
    yield text[start:]


def sequences(piece: bytes) -> np.ndarray:
    """The sequence ending at each byte, as a number of so many bytes."""
    codes = np.frombuffer(piece, np.uint8).astype(np.uint32)
    codes = np.concatenate([np.full(ORDER - 1, 32, np.uint32), codes])
    size = len(codes) - ORDER + 1
    numbers = np.zeros(size, np.uint32)
    for shift in range(ORDER):
        numbers = numbers << np.uint32(8) | codes[shift : shift + size]
    return numbers


def words(piece: bytes) -> np.ndarray:
    """The words of a piece in order, as hashes of 63 bits."""
    return (word_hashes(piece) >> np.uint64(1)).astype(np.int64)


def count_labelled(labelled: DataFrame, text: str, toxic: str) -> DataFrame:
    """How often each sequence occurs in toxic and in ordinary texts, and how many hold each word.

    Ids of sequences are negative, from -1 down; those of words are their hashes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts = ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)]), ([np.zeros(0)], [np.zeros(0)])
            for value, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                held = []
                for piece in plain_pieces(value.as_buffer().to_pybytes()):
                    found, times = np.unique(sequences(piece), return_counts=True)
                    ids[label].append(-1 - found.astype(np.int64))
                    counts[label].append(times)
                    held.append(np.unique(words(piece)))
                once = np.unique(np.concatenate(held))
                ids[label].append(once)
                counts[label].append(np.ones(len(once)))
            merged, at = np.unique(np.concatenate(ids[0] + ids[1]), return_inverse=True)
            split = sum(map(len, ids[0]))
            totals = [
                np.bincount(part, np.concatenate(held), len(merged)).astype(np.int64)
                for part, held in ((at[:split], counts[0]), (at[split:], counts[1]))
            ]
            yield pa.record_batch([pa.array(merged), pa.array(totals[1]), pa.array(totals[0])], ["id", "toxic", "ordinary"])

    return (
        labelled.select(text, F.col(toxic).cast("int"))
        .mapInArrow(count, "id bigint, toxic bigint, ordinary bigint")
        .groupBy("id")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )


class Spelling:
    """Per sequence the log of how much likelier it is in toxic text."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        contexts, at = np.unique(keys >> 8, return_inverse=True)
        totals = np.stack([np.bincount(at, c, len(contexts)) for c in counts])
        kinds = np.stack([np.bincount(at, c > 0, len(contexts)) for c in counts])
        # shared lower order: in how many contexts each last byte occurs, in either class
        last = keys & 255
        shared = (np.bincount(last, minlength=256) / max(len(keys), 1))[last]
        backoff = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1.0)
        found = np.maximum(counts - DISCOUNT, 0) / np.maximum(totals[:, at], 1)
        likelihood = found + backoff[:, at] * shared
        self.keys = keys.astype(np.uint32)
        self.weights = np.log(likelihood[0] / likelihood[1]).astype(np.float32)
        self.contexts = contexts.astype(np.uint32)
        self.unseen = np.log(backoff[0] / backoff[1]).astype(np.float32)

    def table(self) -> np.ndarray:
        """Weights of all possible sequences, those never seen included."""
        table = np.zeros((SEQUENCES >> 8, 256), np.float32)
        table[self.contexts] = self.unseen[:, None]
        table.reshape(-1)[self.keys] = self.weights
        return table.reshape(-1)


class ToxicityModel:
    """Likelihoods of words in toxic and in ordinary texts, their spelling, and the score's fit."""

    def __init__(self, spelling: Spelling, words: np.ndarray, counts: np.ndarray, totals: np.ndarray, kinds: np.ndarray):
        """``words`` ascend. All else has a row for toxic and one for ordinary texts.

        ``counts`` belong to ``words``; ``totals`` and ``kinds`` are the sum and the number of
        the counts of all words, rare ones included.
        """
        self.spelling, self.words = spelling, words
        totals = np.maximum(totals, 1)
        # all likelihoods are multiples of that of a word about which nothing is known
        self.found = (np.maximum(counts - DISCOUNT, 0) / totals[:, None] * max(kinds.max(), 1)).astype(np.float32)
        self.backoff = np.maximum(DISCOUNT * kinds, DISCOUNT) / totals
        self.limit, self.spread = np.inf, 1.0

    def weigh(self, hashed: np.ndarray, lean: np.ndarray) -> np.ndarray:
        """The log of how much likelier each word is in toxic text, given what its spelling says."""
        found = np.zeros((2, len(hashed)), np.float32)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashed), len(self.words) - 1)
            found = self.found[:, at] * (self.words[at] == hashed)
        return np.log((found[0] + self.backoff[0] * lean) / (found[1] + self.backoff[1] / lean))

    def fit_score(self, evidence: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> None:
        """Put score 0.5 where the tallied texts held back are told apart with fewest errors.

        ``evidence`` ascends; ``toxic`` and ``ordinary`` tally the texts with each value.
        """
        errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate(
            [np.cumsum(ordinary[::-1])[::-1], [0]]
        )
        best = np.flatnonzero(errors == errors.min())
        edges = np.concatenate([[evidence[0] - STEP], evidence, [evidence[-1] + STEP]])
        middle = best[len(best) // 2]
        self.limit = float(edges[middle] + edges[middle + 1]) / 2
        self.spread = 0.25


def word_weights(piece: bytes, model: ToxicityModel, spelling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of a piece, and the log of how much likelier each is in toxic text."""
    visible = np.frombuffer(piece, np.uint8) != 32
    edges = np.flatnonzero(np.diff(visible, prepend=False, append=False))
    sums = np.concatenate([[0.0], np.cumsum(spelling[sequences(piece)], dtype=np.float64)])
    spelled = np.clip(sums[edges[1::2]] - sums[edges[::2]], -MOST_SPELLING, MOST_SPELLING)
    hashed = words(piece)
    return hashed, model.weigh(hashed, np.exp(SPELLING_SHARE * spelled))


def text_evidence(text: bytes, model: ToxicityModel, spelling: np.ndarray) -> float:
    """The mean weight of the most telling distinct words of ``text``; 0 without words.

    ``spelling`` is the table of the model's spelling.
    """
    telling: dict[int, float] = {}
    for piece in plain_pieces(text):
        hashed, weights = word_weights(piece, model, spelling)
        for _ in range(TELLING_WORDS):
            if not len(weights):
                break
            top = int(weights.argmax())
            word = int(hashed[top])
            telling[word] = max(float(weights[top]), telling.get(word, -np.inf))
            others = hashed != word
            hashed, weights = hashed[others], weights[others]
    return sum(sorted(telling.values())[-TELLING_WORDS:]) / TELLING_WORDS


def evidence(text: F.Column, model) -> F.Column:
    """Evidence of toxicity by a broadcast model; null counts as the empty text."""

    @F.arrow_udf("double")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        learned = model.value
        spelling = learned.spelling.table()
        for batch in batches:
            texts = (x.as_buffer().to_pybytes() for x in batch)
            yield pa.array([text_evidence(x, learned, spelling) for x in texts], pa.float64())

    return measure(F.coalesce(text, F.lit("")))


def label_fold(doc_id: F.Column) -> F.Column:
    """One of five parts of the documents; part 0 is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def learn(counts: DataFrame, texts: DataFrame) -> ToxicityModel | None:
    """A model of counted texts; None unless both classes have words. ``texts`` has one number of texts per class.

    The counts of all words stay in their table, which grows with the texts. Only words that are
    not rare come to the driver, and how many those can be does not depend on the number of texts.
    """
    both = ["toxic", "ordinary"]
    number, known = texts.first(), counts.where(F.col("id") >= 0)
    sums = known.agg(*(F.sum(c) for c in both), *(F.count_if(F.col(c) > 0) for c in both)).first()
    if not (sums[0] and sums[1]):
        return None
    common = [F.col(c) * RARE_TEXTS >= number[c] for c in both]
    common = known.where((F.col("toxic") > 0) & common[0] | (F.col("ordinary") > 0) & common[1])
    tables = []
    for part in (counts.where(F.col("id") < 0).withColumn("id", -1 - F.col("id")), common):
        ids, *columns = (c.to_numpy() for c in part.select("id", *both).toArrow().columns)
        order = np.argsort(ids)
        tables.append((ids[order], np.stack(columns)[:, order].astype(float)))
    sums = np.array(sums, float)
    return ToxicityModel(Spelling(*tables[0]), *tables[1], sums[:2], sums[2:])


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model of all labelled documents outside part 0; None unless both classes occur.

    Part 1 fits the score, parts 2 to 4 the counts. Documents without a text or a label of 0
    or 1 are left out; a text counts once for each of its labels. The driver receives counts of
    sequences and of words that are not rare and a tally of evidence, never texts. Labels grow with the
    documents, so they are never broadcast, and only what the fit needs of a document is
    shuffled to them.
    """
    fold = label_fold(F.col("doc_id"))
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    marks = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int"))
    marks = marks.hint("merge")
    learned = marks.where(fold > 1)
    number = learned.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary"))
    counts = stored(count_labelled(texts.where(fold > 1).join(learned, "doc_id"), "text", "toxic"), "toxicity_counts")
    model = learn(counts, number)
    if model is None:
        return None
    shared = documents.sparkSession.sparkContext.broadcast(model)
    step = F.round(evidence(F.col("text"), shared) / STEP).alias("step")
    tally = (
        texts.where(fold == 1)
        .select("doc_id", step)
        .join(marks, "doc_id")
        .groupBy("step")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
        .toPandas()
        .sort_values("step")
    )
    toxic = tally["toxic"].to_numpy()
    if not 0 < toxic.sum() < tally["texts"].sum():
        return None
    model.fit_score(tally["step"].to_numpy() * STEP, toxic, tally["texts"].to_numpy() - toxic)
    return model


def toxicity_score(text: F.Column, model: ToxicityModel | None, spark: SparkSession) -> F.Column:
    """Score from 0 to 1; from 0.5 on, a text is toxic. Without a model every text gets 0."""
    if model is None:
        return F.lit(0.0)
    found = evidence(text, spark.sparkContext.broadcast(model))
    return 1 / (1 + F.exp((F.lit(model.limit) - found) / model.spread))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document, and whether its label was held out."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_on_labels(documents, read_table(spark, data_dir, "labels"))
    return documents.select(
        "doc_id",
        (label_fold(F.col("doc_id")) == 0).alias("held_out"),
        toxicity_score(F.col("text"), model, spark).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
