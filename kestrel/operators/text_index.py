"""A stored word index of texts, and ranked search in it.

The index is one table with a row for each word of each text, sorted by word, so that a word's
rows lie together in a few Parquet row groups. A search reads only the row groups whose range
of words holds one of its own; a word that most texts have is spread over several files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.relational import top_k_per_group
from kestrel.session import default_parallelism

_POSTINGS = "word string, id string, times bigint, length bigint"
_TOTALS = "texts bigint, words bigint"
#: How fast repeats of a word stop adding to a score, and how much long texts are held back.
REPEATS = 1.2
LENGTH_SHARE = 0.75


def words_of(text: Column) -> Column:
    """The words of a text in order: longest runs of letters and digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def write_text_index(texts: DataFrame, path: str, text_id: str = "id", text: str = "text") -> None:
    """Index ``texts`` under ``path``. Ids are distinct and not null; a null text has no words."""
    words = texts.select(F.col(text_id).alias("id"), F.coalesce(words_of(F.col(text)), F.array()).alias("words"))
    words.agg(F.count("*").alias("texts"), F.coalesce(F.sum(F.size("words")), F.lit(0)).alias("words")).write.parquet(
        f"{path}/totals"
    )
    rows = words.select("id", F.size("words").cast("bigint").alias("length"), F.explode("words").alias("word"))
    postings = rows.groupBy("word", "id").agg(F.count("*").alias("times"), F.first("length").alias("length"))
    width = default_parallelism(texts.sparkSession)
    ranges = postings.repartitionByRange(width, "word", "id").sortWithinPartitions("word", "id")
    ranges.select("word", "id", "times", "length").write.parquet(f"{path}/postings")


def search_text_index(spark: SparkSession, path: str, queries: Sequence[str], k: int = 10) -> DataFrame:
    """(query, rank, id, score): the k texts that match each query best, from a stored index.

    A text's score adds up over the query's distinct words: rare words count more, repeats in
    the text ever less, and long texts need more of them (Okapi BM25). Scores are rounded to six
    decimals; ties go to the smaller id. Texts without any of the words are no result.
    """
    asked = spark.createDataFrame([(query,) for query in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(words_of(F.col("query")))).alias("word"))
    wanted = sorted({row.word for row in asked.collect()})
    postings = spark.read.schema(_POSTINGS).parquet(f"{path}/postings").where(F.col("word").isin(wanted))
    totals = spark.read.schema(_TOTALS).parquet(f"{path}/totals").first()
    known = postings.groupBy("word").agg(F.count("*").alias("texts"))
    rarity = F.log(1 + (totals.texts - F.col("texts") + 0.5) / (F.col("texts") + 0.5))
    weights = asked.join(known, "word").select("query", "word", rarity.alias("rarity"))
    relative = F.col("length") / (totals.words / max(totals.texts, 1) or 1.0)
    held_back = REPEATS * (1 - LENGTH_SHARE + LENGTH_SHARE * relative)
    part = F.col("rarity") * (REPEATS + 1) * F.col("times") / (F.col("times") + held_back)
    scores = (
        postings.join(F.broadcast(weights), "word")  # as many rows as the queries have words
        .groupBy("query", "id")
        .agg(F.round(F.sum(part), 6).alias("score"))
    )
    top = top_k_per_group(scores, ["query"], [F.desc("score"), F.asc("id")], k, rank="rank")
    return top.select("query", F.col("rank").cast("int").alias("rank"), "id", "score")
