"""Turn raw documents into training sequences, one stored stage after the other.

Toxic documents go, boilerplate lines are cut, one document of each near-duplicate group
stays, sources are mixed to their target weights, and the result is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import jaccard_join, line_dedup, mixing, packing, toxicity
from kestrel.llm.storage import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, does not reject."""
    model = toxicity.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model, spark) < 0.5)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sources share; ``n_chars`` follows the text."""
    cleaned = line_dedup.remove_boilerplate(docs)
    if "n_chars" in docs.columns:
        size = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows that repeat an id are one document, which stays or goes as a whole.
    """
    groups = jaccard_join.join_documents(docs)
    kept = groups.where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, each row as often as it is taken."""
    taken = mixing.mix_documents(docs).where("taken > 0").groupBy("doc_id")
    times = taken.agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("__times"))
    joined = docs.join(times.withColumnRenamed("doc_id", "__doc"), F.col("doc_id") == F.col("__doc"))
    again = F.explode(F.sequence(F.lit(1), F.col("__times")))
    return joined.withColumn("__time", again).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_boilerplate),
    ("n-gram jaccard join", keep_one_of_each),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is stored and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
