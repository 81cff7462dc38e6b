"""Remove boilerplate lines: lines that many different sites carry.

A line's spread is the number of distinct sites it occurs on. One fixed-size HyperLogLog
sketch per line hash, merged by aggregation, estimates it; only lines whose estimate lies
near the limit are counted exactly. A long line is a passage: nobody writes it twice, so two
sites are enough, unless the documents are copies of each other as a whole. A line of a few
words is written again by chance, on every site if there is enough text, so it must also be
far more common than its words explain. Everything runs on Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import read_table, stored

#: A line on this many sites or more is boilerplate.
MIN_SITES = 10
#: A line of more words is a passage, which two sites make boilerplate.
PASSAGE_WORDS = 50
#: A word has at most this many bytes, so that scripts without spaces have words too.
WORD_BYTES = 9
#: A line of fewer words may be there by chance.
CHANCE_WORDS = 5
#: Such a line is boilerplate if this share of the documents holds it,
COMMON_SHARE = 0.002
#: and this many times as many as would if words followed each other at random.
ABOVE_CHANCE = 10
#: Documents are copies if this share of their distinct five-word shingles is common to both.
COPY_SHARE = 0.8
#: Hashed shingles of a document that are compared to find copies.
SKETCH_SHINGLES = 512
#: Sketches have 2^SKETCH_BITS registers; their standard error is 1.04 / sqrt of that.
SKETCH_BITS = 8


#: What lies between words.
NO_WORD = r"[^\p{L}\p{M}\p{N}]+"


def plain_words(text: F.Column) -> F.Column:
    """The words of a text in lower case, without punctuation."""
    return F.filter(F.split(F.lower(text), NO_WORD), lambda word: word != "")


def document_lines(documents: DataFrame, doc_id: str, text: str, site: str) -> DataFrame:
    """One row per line with visible text: document, position from 1, hashes of line and site, words."""
    pieces = documents.select(
        F.col(doc_id).alias("doc"),
        F.when(F.col(site).isNotNull(), F.xxhash64(site)).alias("site"),
        F.posexplode(F.split(F.col(text), "\n", -1)).alias("at", "line"),
    ).withColumn("line", F.trim("line"))
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    return pieces.where(F.col("line") != "").select(
        "doc",
        "site",
        (F.col("at") + 1).alias("at"),
        F.xxhash64("line").alias("line"),
        F.greatest(spaces + 1, F.ceil(F.octet_length("line") / WORD_BYTES)).cast("int").alias("words"),
    )


def boilerplate_lines(
    lines: DataFrame, min_sites: int | None = None, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Hashes of widespread lines, first place, words, and whether only ``passage`` brings them in.

    These are the lines on ``min_sites`` distinct sites or more. Without a given limit it is
    MIN_SITES, and passages on two sites or more are added.
    """
    passage = F.lit(False)
    if min_sites is None:
        min_sites, passage = MIN_SITES, (F.col("words") > PASSAGE_WORDS) & F.col("shared")
    margin = max(1, round(3 * 1.04 / 2 ** (sketch_bits / 2) * min_sites))
    spread = stored(
        lines.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites"),
            F.min(F.struct("doc", "at")).alias("first"),
            F.max("words").alias("words"),
            (F.min("site") != F.max("site")).alias("shared"),
        )
        .withColumn("passage", F.coalesce(passage, F.lit(False)))
        .where((F.col("sites") >= min_sites - margin) | F.col("passage")),
        "line-spread",
    )
    near = spread.where(F.col("sites").between(min_sites - margin, min_sites + margin))
    exact = (
        lines.join(near.select("line"), "line", "left_semi")
        .where(F.col("site").isNotNull())
        .select("line", "site")
        .distinct()
        .groupBy("line")
        .count()
        .where(F.col("count") >= min_sites)
        .select("line", F.lit(True).alias("counted"))
    )
    widespread = (F.col("sites") > min_sites + margin) | F.col("counted").isNotNull()
    return (
        spread.join(exact, "line", "left")
        .where(widespread | F.col("passage"))
        .select("line", "first", "words", (~widespread).alias("passage"))
    )


def chance_lines(
    lines: DataFrame, found: DataFrame, documents: DataFrame, doc_id: str, text: str
) -> DataFrame:
    """Hashes of the lines of a few words in ``found`` that are no more common than chance explains.

    Chance makes a line as often as there are lines of its length, times the shares that its
    words have in all text. All limits are shares, so they hold for any amount of text.
    """
    few = found.where(F.col("words") < CHANCE_WORDS).select("line", "words")
    held = (
        lines.join(few.select("line"), "line", "left_semi")
        .select("line", "doc")
        .distinct()
        .groupBy("line")
        .agg(F.count("*").alias("docs"))
    )
    size = documents.agg((F.count("*") * COMMON_SHARE).alias("least"))
    common = held.crossJoin(F.broadcast(size)).where("docs >= least").select("line", "docs")
    # so few lines are that common that they and their words fit everywhere
    places = found.join(common, "line").select("line", "docs", "words", "first.*")
    texts = documents.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    written = F.trim(F.get(F.split("text", "\n", -1), F.col("at") - 1))
    common = stored(
        texts.join(F.broadcast(places), "doc")
        .where(F.xxhash64(written) == F.col("line"))
        .groupBy("line", "docs", "words")
        .agg(F.first(written).alias("written")),
        "common-short-lines",
    )
    spelled = common.select("line", F.explode(plain_words(F.col("written"))).alias("word"))
    known = spelled.select("word").distinct().withColumnRenamed("word", "known")
    used = (
        documents.select(F.explode(F.split(F.lower(text), NO_WORD)).alias("word"))
        .where(F.col("word") != "")
        .join(F.broadcast(known), F.col("word") == F.col("known"), "left")
        .groupBy("known")
        .count()
    )
    shares = used.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))
    alike = lines.where(F.col("words") < CHANCE_WORDS).groupBy("words").agg(F.count("*").alias("alike"))
    expected = spelled.join(shares, F.col("word") == F.col("known")).groupBy("line").agg(
        F.exp(F.sum(F.log("share"))).alias("chance")
    )
    explained = F.col("docs") < ABOVE_CHANCE * F.col("alike") * F.col("chance")
    above = common.join(expected, "line").join(alike, "words").where(~explained)
    return few.join(above, "line", "left_anti").select("line")


def copied_documents(pairs: DataFrame, documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Those ``pairs`` (doc, other) of documents whose texts are copies of each other.

    Compares the smallest hashes of their shingles, a sample that is drawn alike from both.
    """
    wanted = stored(pairs.select("doc").union(pairs.select("other")).distinct(), "compared-documents")
    shingles = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 4, F.lit(1))),
        lambda word, at: F.xxhash64(word, *(F.get("words", at + i) for i in range(1, 5))),
    )
    smallest = F.slice(F.sort_array(F.array_distinct(shingles)), 1, SKETCH_SHINGLES)
    sketches = stored(
        documents.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
        .join(wanted, "doc", "left_semi")
        .select("doc", F.split("text", r"\s+").alias("words"))
        .select("doc", smallest.alias("sketch")),
        "shingle-sketches",
    )
    both = pairs.join(sketches.withColumnRenamed("sketch", "one"), "doc").join(
        sketches.select(F.col("doc").alias("other"), F.col("sketch").alias("two")), "other"
    )
    union = F.slice(F.sort_array(F.array_union("one", "two")), 1, SKETCH_SHINGLES)
    return (
        both.withColumn("union", union)
        .withColumn("common", F.array_intersect(F.array_intersect("union", "one"), "two"))
        .where(F.size("common") >= COPY_SHARE * F.size("union"))
        .select("doc", "other")
    )


def without_lines(text: F.Column, removed: F.Column) -> F.Column:
    """``text`` without the lines at the ascending positions ``removed``, in linear time."""
    lines = F.split(text, "\n", -1)
    bounds = F.concat(F.array(F.lit(0)), removed, F.array(F.size(lines) + 1))
    kept = F.transform(
        F.sequence(F.lit(1), F.size(removed) + 1),
        lambda i: F.slice(
            lines,
            F.element_at(bounds, i) + 1,
            F.element_at(bounds, i + 1) - F.element_at(bounds, i) - 1,
        ),
    )
    return F.array_join(F.flatten(kept), "\n")


def remove_boilerplate(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    min_sites: int | None = None,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """``documents`` with boilerplate lines cut from the text, and ``removed_lines``.

    A given ``min_sites`` holds for lines of any length; by default passages need
    two sites, and lines of a few words must be more common than chance explains.
    Each boilerplate line stays at its first place (smallest document id, then position),
    so no passage disappears from the collection. A copy of the document where a passage
    stands first keeps it too, so that it can still be told as a copy. Lines compare without outer spaces;
    blank lines always stay. A null text stays null; rows without a site lose boilerplate
    but do not add to its spread; rows that repeat an id are treated alike. All columns of
    the input are kept; one named ``removed_lines`` is replaced.
    """
    lines = stored(document_lines(documents, doc_id, text, site), "document-lines")
    found = stored(boilerplate_lines(lines, min_sites, sketch_bits), "boilerplate-lines")
    if min_sites is None:
        chance = stored(chance_lines(lines, found, documents, doc_id, text), "chance-lines")
        found = found.join(chance, "line", "left_anti")
    repeats = (
        lines.join(found, "line")
        .where(F.struct("doc", "at") != F.col("first"))
        .select("doc", "at", "passage", F.col("first.doc").alias("other"))
    )
    if min_sites is None:
        repeats = stored(repeats, "repeated-lines")
        passages = repeats.where("passage")
        pairs = passages.where("doc != other").select("doc", "other").distinct()
        copies = copied_documents(pairs, documents, doc_id, text)
        repeats = repeats.where("not passage").unionByName(
            passages.join(copies, ["doc", "other"], "left_anti")
        )
    removed = (
        repeats.groupBy(F.col("doc").alias("__doc"))
        .agg(F.sort_array(F.collect_set("at")).alias("__removed"))
    )
    joined = documents.drop("removed_lines").join(
        removed, F.col(doc_id) == F.col("__doc"), "left"
    )
    cut = F.when(
        F.col("__removed").isNotNull(), without_lines(F.col(text), F.col("__removed"))
    ).otherwise(F.col(text))
    count = F.when(F.col("__removed").isNotNull(), F.size("__removed")).otherwise(0)
    return (
        joined.withColumns({text: cut, "removed_lines": count})
        .drop("__doc", "__removed")
    )


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with cross-site boilerplate removed: id, text, number of lines cut."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return remove_boilerplate(documents).select("doc_id", "text", "removed_lines")
