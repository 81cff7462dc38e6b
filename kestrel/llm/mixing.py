"""Mix sources to target weights by choosing whole documents that add up to each budget.

A source's documents are tallied by exact length. Its budget first takes the same share
of every length; a bounded knapsack over what is left of the tally fills the rest to the
word if any choice can. Seeded hashes then pick that many documents of each length, so
every run gives the same mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import read_table, stored

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix, as a share of all words.
TOTAL_SHARE = 1.5
#: A source, and a document, is repeated at most this often.
MAX_REPEATS = 2
#: Documents are repeated early if the mix would otherwise miss this share of a source's target.
MISSED_SHARE = 0.01
#: Documents of one source and length are ranked within this many hashed parts.
RANK_PARTS = 1024
#: The knapsack works on at most this many words; larger rests are cut down greedily first.
KNAPSACK_WORDS = 1 << 16


def count_words(text: F.Column) -> F.Column:
    """Number of runs of characters other than space, tab and line or page breaks."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Size and target of each source: shares by weight, each at most ``max_repeats`` its size.

    What a capped source cannot take is shared among the others by weight. With sources
    ordered by cap per unit of weight, the capped ones come first, so running sums give the
    common share per weight at once. There is one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    capped = sources.withColumn("weight", weight.cast("double")).withColumn(
        "cap", F.col("source_size") * float(max_repeats)
    )
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * total_share
    rest = budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(
        F.sum("weight").over(before), F.lit(0.0)
    )
    level = capped.withColumn("level", rest / open_weight)
    is_open = F.col("level") * F.col("weight") < F.col("cap")
    share = F.min(F.when(is_open, F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    return level.withColumn("share", share["level"]).select(
        "source",
        "source_size",
        F.coalesce(F.least("cap", F.col("share") * F.col("weight")), F.col("cap")).alias("target"),
    )


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest to ``budget``.

    Never takes more than ``budget`` words. ``lengths`` are distinct and positive.
    """
    total = int((lengths * counts).sum())
    if total <= budget:
        return counts.copy()
    taken = (counts * (budget / total)).astype(np.int64)
    rest = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths):
        if rest <= KNAPSACK_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (rest - KNAPSACK_WORDS) // int(lengths[i]) + 1)
        more = min(more, rest // int(lengths[i]))
        taken[i] += more
        rest -= more * int(lengths[i])
    # reachable[n] has bit w set if the first n batches of documents can make w words
    window = (1 << (rest + 1)) - 1
    reachable, batches = [1], []
    for i in np.argsort(-lengths):
        left, batch = min(int(counts[i] - taken[i]), rest // int(lengths[i])), 1
        while left > 0 and not reachable[-1] >> rest & 1:
            batch = min(batch, left)
            reachable.append((reachable[-1] | reachable[-1] << batch * int(lengths[i])) & window)
            batches.append((i, batch))
            left, batch = left - batch, batch * 2
    words = reachable[-1].bit_length() - 1
    for before, (i, batch) in zip(reachable[-2::-1], batches[::-1], strict=True):
        if not before >> words & 1:
            taken[i] += batch
            words -= batch * int(lengths[i])
    return taken


def _quotas(tally: pd.DataFrame, max_repeats: int) -> pd.DataFrame:
    """For each length of one source: full copies of all documents, and how many get one more.

    All documents are taken equally often, give or take one, unless that leaves the target
    clearly unmet, as when one long document holds most of the source.
    """
    tally = tally.sort_values("size")
    size, target = int(tally["source_size"].iloc[0]), float(tally["target"].iloc[0])
    rounds = int(target // size) if size else 0
    lengths, counts = tally["size"].to_numpy(np.int64), tally["count"].to_numpy(np.int64)
    budget = round(target - rounds * size)
    extra = fill_budget(lengths, counts, budget)
    if budget - int((lengths * extra).sum()) > MISSED_SHARE * target and max_repeats - rounds > 1:
        repeated = fill_budget(lengths, counts * int(max_repeats - rounds), budget)
        if (lengths * repeated).sum() > (lengths * extra).sum():
            extra = repeated
    return tally[["source", "size"]].assign(rounds=rounds + extra // counts, extra=extra % counts)


def mix_documents(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 1,
    weights: tuple[int, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, and words ``taken``.

    Null sources form one source, the last; a null text has size 0, and documents of size 0
    are never taken. Rows that repeat an id count as documents of their own.
    """
    sizes = stored(
        documents.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).cast("string").alias("source"),
            count_words(F.col(text)).alias("size"),
        ),
        "document-sizes",
    )
    targets = stored(
        source_targets(sizes, weights, total_share, max_repeats), "source-targets"
    )
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    tally = sizes.where("size > 0").groupBy("source", "size").count()
    quotas = stored(
        tally.alias("s")
        .join(targets.alias("t"), same_source)
        .select("s.*", "source_size", "target")
        .groupBy("source")
        .applyInPandas(lambda part: _quotas(part, max_repeats), "source string, size bigint, rounds int, extra bigint"),
        "length-quotas",
    )
    # a part takes what the parts before it leave of its length's quota, so no length,
    # however common, is ranked in one task
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(RANK_PARTS)).alias("part")
    parted = sizes.where("size > 0").select("*", part)
    before = Window.partitionBy("source", "size").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = parted.groupBy("source", "size", "part").count()
    parts = parts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    keys = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("source", "size")]
    part_quotas = (
        parts.alias("a")
        .join(quotas.alias("b"), keys)
        .select("a.source", "a.size", "part", "rounds", (F.col("extra") - F.col("before")).alias("quota"))
    )
    rank = F.row_number().over(
        Window.partitionBy("a.source", "a.size", "a.part").orderBy(
            F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id"
        )
    )
    keys.append(F.col("a.part") == F.col("b.part"))
    taken = (
        parted.alias("a")
        .join(part_quotas.alias("b"), keys)
        .select(
            "doc_id",
            "a.source",
            "a.size",
            ((F.col("rounds") + (rank <= F.col("quota")).cast("int")) * F.col("a.size")).alias("taken"),
        )
        .unionByName(sizes.where("size = 0").withColumn("taken", F.lit(0).cast("bigint")))
    )
    return taken.alias("s").join(targets.alias("t"), same_source).select(
        "doc_id", "s.source", "size", "source_size", "target", "taken"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to the target weights: each one's size, budget and words taken."""
    documents = read_table(spark, data_dir, "documents")
    return mix_documents(documents).drop("source")
