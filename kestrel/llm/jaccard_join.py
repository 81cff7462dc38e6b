"""Find near-duplicate documents: a chosen-path similarity join on word shingles.

Documents are sets of five-word shingles; two are linked if their Jaccard similarity
reaches the threshold. Equal sets form a class that is handled once. A sketch keeps the
smallest hash in each of 64 ranges, a fixed-size sample of a set's tokens.

Each run starts from all classes and splits them recursively: a bucket goes on to the
classes that share a sampled token, and two tokens are tried in every bucket, so a similar
pair stays together somewhere with a probability that does not fall with the depth. Small
buckets are compared by brute force. A bucket that hardly shrinks holds copies of one
text; it is compared in blocks instead. Runs repeat until the target recall.

Pairs are never listed. Each pair counts in the first bucket that it shares, and a bucket
returns one row per class: its number of links, and the smallest class it hangs together with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.hashing import shingle_hashes
from kestrel.llm.storage import read_table, stored

THRESHOLD = 0.8
SHINGLE_WORDS = 5
TARGET_RECALL = 0.9999
#: Tokens in a sketch, four bytes each.
SKETCH_TOKENS = 64
#: Sampled tokens tried for each bucket.
BRANCHES = 2
#: Larger buckets are split further, down to MAX_DEPTH, then compared in blocks.
BUCKET_CLASSES = 256
MAX_DEPTH = 6
#: A pair whose sketches agree less than this is not compared exactly; sets of fewer than
#: SMALL_SET shingles always are, as their sketches say little.
LEAST_AGREEMENT = 0.5
SMALL_SET = 32
#: Distinct shingles that a comparison holds as columns of a matrix at a time.
MATRIX_COLUMNS = 8192


def runs_needed(threshold: float, target_recall: float) -> int:
    """Runs after which a pair at the threshold has met with at least the target probability.

    Of a bucket's ``BRANCHES`` tokens a pair shares each with the threshold's probability, so
    it survives any depth with the fixed point p of p = 1 - (1 - threshold * p) ** BRANCHES.
    """
    p = 1.0
    for _ in range(200):
        p = 1 - (1 - threshold * p) ** BRANCHES
    if p < 1e-3:
        raise ValueError(f"two tokens a bucket cannot find pairs of similarity {threshold}")
    return math.ceil(math.log(1 - target_recall) / math.log(1 - p))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each range of the hash space; an empty range takes the next one's."""
    if not len(shingles):
        return np.zeros(SKETCH_TOKENS, np.uint32)
    starts = np.arange(SKETCH_TOKENS, dtype=np.uint64) << np.uint64(58)
    first = np.searchsorted(shingles, starts) % len(shingles)
    return (shingles[first] >> np.uint64(20)).astype(np.uint32)


def shingle_classes(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id, key of the document's shingle set, the set's size and its sketch."""
    names = ["doc_id", "key", "size", "sketch"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                shingles = shingle_hashes(value.as_buffer().to_pybytes(), SHINGLE_WORDS)
                key = xxhash.xxh3_128_digest(shingles.tobytes())
                rows.append((key, len(shingles), sketch(shingles).tobytes()))
            columns = zip(*rows, strict=True) if rows else [()] * 3
            kinds = [pa.binary(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.record_batch([batch.column(0), *arrays], names)

    return documents.select(
        F.col(doc_id).cast("bigint").alias("doc_id"),
        F.lower(F.coalesce(text, F.lit(""))).alias("text"),
    ).mapInArrow(measure, "doc_id bigint, key binary, size bigint, sketch binary")


def _token(place: F.Column) -> F.Column:
    return F.substring("sketch", (place * 4 + 1).cast("int"), F.lit(4))


def chosen_paths(classes: DataFrame, runs: int) -> DataFrame:
    """The buckets to compare: (rep, path, blocks); a bucket of several blocks is a large one."""
    tokens = classes.select("rep", "sketch").where("size > 0")
    step = SKETCH_TOKENS // (runs * BRANCHES)
    roots = [
        F.xxhash64(F.lit(i), _token(F.lit(i * max(step, 1) % SKETCH_TOKENS)))
        for i in range(runs * BRANCHES)
    ]
    level = tokens.select("rep", F.explode(F.array(*roots)).alias("path"))
    sizes = stored(level.groupBy("path").count().where("count > 1"), "bucket-sizes")
    leaves = level.join(sizes.where(F.col("count") <= BUCKET_CLASSES), "path")
    large = stored(level.join(sizes.where(F.col("count") > BUCKET_CLASSES), "path"), "large-buckets")
    found = [leaves]
    for depth in range(MAX_DEPTH):
        if large.isEmpty():
            break
        place = F.pmod(F.xxhash64("path", "branch"), F.lit(SKETCH_TOKENS))
        split = (
            large.withColumn("branch", F.explode(F.array(*map(F.lit, range(BRANCHES)))))
            .join(tokens, "rep")
            .select(
                "rep",
                F.col("path").alias("parent"),
                F.col("count").alias("parent_count"),
                F.xxhash64("path", "branch", _token(place)).alias("path"),
            )
        )
        split = stored(split, "split-buckets")
        sizes = split.groupBy("parent", "parent_count", "path").count().where("count > 1")
        sizes = stored(sizes, "bucket-sizes")
        # a bucket that keeps half of its classes together is compared as it is
        whole = sizes.where(F.col("count") * 2 > F.col("parent_count"))
        whole = whole.select(F.col("parent").alias("path")).distinct()
        found.append(large.join(whole, "path", "left_semi"))
        sizes = sizes.join(whole.withColumnRenamed("path", "parent"), "parent", "left_anti")
        level = split.select("rep", "path").join(sizes.select("path", "count"), "path")
        found.append(level.where(F.col("count") <= BUCKET_CLASSES))
        large = stored(level.where(F.col("count") > BUCKET_CLASSES), "large-buckets")
    found.append(large)
    leaves = found[0]
    for more in found[1:]:
        leaves = leaves.unionByName(more)
    return leaves.select("rep", "path", F.ceil(F.col("count") / BUCKET_CLASSES).alias("blocks"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of equal ``path``, ``low`` and ``high``, which come in a row, as one table each."""
    open_rows: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(n).to_numpy() for n in ("path", "low", "high")], 1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            key = tuple(keys[start].tolist())
            if key != last and open_rows:
                yield pa.Table.from_batches(open_rows).combine_chunks()
                open_rows = []
            open_rows.append(batch.slice(start, end - start))
            last = key
    if open_rows:
        yield pa.Table.from_batches(open_rows).combine_chunks()


def _own_pairs(group: pa.Table) -> np.ndarray:
    """Which pairs count here: first shared bucket, and in blocks, one row of either block."""
    path = group["path"][0].as_py()
    lists = group["paths"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    rows = np.repeat(np.arange(group.num_rows), np.diff(lists.offsets.to_numpy()))
    paths = lists.flatten().to_numpy()
    earlier = paths < path
    own = np.triu(np.ones((group.num_rows,) * 2, bool), 1)
    if earlier.any():
        names, at = np.unique(paths[earlier], return_inverse=True)
        member = np.zeros((group.num_rows, len(names)), np.float32)
        member[rows[earlier], at] = 1
        own &= member @ member.T == 0
    low, high = group["low"][0].as_py(), group["high"][0].as_py()
    if low != high:
        block = group["block"].to_numpy()
        own &= block[:, None] != block
    return own


def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of buckets that have a pair of similar sketches to compare exactly."""
    for group in _groups(batches):
        if group.num_rows < 2:
            continue
        own = _own_pairs(group)
        if not own.any():
            continue
        tokens = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint32)
        tokens = tokens.reshape(group.num_rows, -1)
        size = group["size"].to_numpy()
        agree = np.zeros(own.shape, np.uint8)
        for column in tokens.T:
            agree += column[:, None] == column
        near = agree >= LEAST_AGREEMENT * SKETCH_TOKENS
        small = size < SMALL_SET
        near |= small[:, None] & small
        near &= own & (np.minimum.outer(size, size) >= THRESHOLD * np.maximum.outer(size, size))
        rows = np.flatnonzero(near.any(0) | near.any(1))
        if len(rows):
            names = ["path", "low", "high", "block", "rep", "copies", "paths"]
            yield from group.take(pa.array(rows)).select(names).combine_chunks().to_batches()


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = counts[at] > 1
    column = (np.cumsum(counts > 1) - 1)[at[several]]
    owner = owner[several]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(sets),) * 2, np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, columns, MATRIX_COLUMNS):
        first, end = np.searchsorted(column, (start, start + MATRIX_COLUMNS))
        part = np.zeros((len(sets), min(MATRIX_COLUMNS, columns - start)), np.float32)
        part[owner[first:end], column[first:end] - start] = 1
        total += part @ part.T
    return total


def _hang_together(linked: np.ndarray, reps: np.ndarray) -> np.ndarray:
    """The smallest class that each class is connected to within the group."""
    label = reps.copy()
    left, right = np.nonzero(linked)
    while True:
        old = label.copy()
        np.minimum.at(label, left, old[right])
        np.minimum.at(label, right, old[left])
        if (label == old).all():
            return label


def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the shingle sets of each bucket exactly: links and smallest connected class."""
    for group in _groups(batches):
        _, first = np.unique(group["rep"].to_numpy(), return_index=True)  # ids may repeat
        group = group.take(pa.array(np.sort(first))).combine_chunks()
        if group.num_rows < 2:
            continue
        texts = group["text"]
        sets = [shingle_hashes(t.as_buffer().to_pybytes(), SHINGLE_WORDS) for t in texts]
        size = np.array([len(s) for s in sets], np.float64)
        shared = shared_shingles(sets)
        union = size[:, None] + size - shared
        linked = _own_pairs(group) & (shared >= THRESHOLD * union - 1e-9)
        if not linked.any():
            continue
        copies, reps = group["copies"].to_numpy(), group["rep"].to_numpy()
        links = linked @ copies + copies @ linked
        rows = np.flatnonzero(links)
        labels = _hang_together(linked, reps)
        yield pa.record_batch(
            [pa.array(reps[rows]), pa.array(links[rows]), pa.array(labels[rows])],
            ["rep", "links", "low_rep"],
        )


def similar_classes(classes: DataFrame, texts: DataFrame, runs: int) -> DataFrame:
    """(rep, links, low_rep) for each bucket in which a class has similar ones."""
    paths = stored(chosen_paths(classes, runs), "chosen-paths").distinct()
    lists = paths.groupBy("rep").agg(
        F.sort_array(F.collect_set("path")).alias("paths"),
        F.collect_set(F.struct("path", "blocks")).alias("places"),
    )
    members = classes.select("rep", "copies", "size", "sketch").join(lists, "rep")
    placed = members.select("*", F.inline("places")).drop("places")
    # every two blocks of a large bucket meet in a group of their own
    block = F.pmod(F.xxhash64("rep"), "blocks").alias("block")
    meets = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
        lambda other: F.struct(
            F.least("block", other).alias("low"), F.greatest("block", other).alias("high")
        ),
    )
    dealt = placed.withColumn("block", block).select("*", F.inline(meets)).drop("blocks")
    key = ["path", "low", "high"]
    schema = "path bigint, low bigint, high bigint, block bigint, rep bigint, copies bigint, paths array<bigint>"
    near = stored(
        dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(find_candidates, schema),
        "near-classes",
    )
    return (
        near.join(texts, "rep")
        .repartition(*key)
        .sortWithinPartitions(*key)
        .mapInArrow(count_links, "rep bigint, links bigint, low_rep bigint")
    )


def join_documents(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest doc_id of its group) and n_links.

    A group holds all documents connected by links. ``n_links`` counts the other documents
    with a similarity of THRESHOLD or more, copies included. Words compare in lower case.
    A text of fewer than five words is one shingle; texts without words (null ones too) are
    copies of each other. Rows that repeat an id give one row; if their texts differ, links of
    some of them may be missing, so every text needs an id of its own.
    """
    keyed = stored(shingle_classes(documents, doc_id, text), "shingle-classes")
    classes = stored(
        keyed.groupBy("key").agg(
            F.min("doc_id").alias("rep"),
            F.count_distinct("doc_id").alias("copies"),
            F.first("size").alias("size"),
            F.first("sketch").alias("sketch"),
        ),
        "classes",
    )
    texts = documents.select(
        F.col(doc_id).cast("bigint").alias("rep"),
        F.lower(F.coalesce(text, F.lit(""))).alias("text"),
    )
    runs = runs_needed(THRESHOLD, target_recall)
    found = stored(similar_classes(classes, texts, runs), "similar-classes")
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("low_rep").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    result = (
        classes.select("key", "rep", "copies")
        .join(links, "rep", "left")
        .join(groups.select(F.col("a").alias("rep"), F.col("b").alias("group")), "rep", "left")
        .select(
            "key",
            F.coalesce("group", "rep").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    members = keyed.select("doc_id", "key").join(result, "key")
    return members.groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents: each one's class and number of similar documents."""
    return join_documents(read_table(spark, data_dir, "documents"))
