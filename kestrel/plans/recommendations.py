"""What users might like: movies rated alike by the same users, and unseen movies per user."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.hashing import seeded_hash
from kestrel.functions.text import lenient_int, numeric_double
from kestrel.operators.relational import top_k_per_group
from kestrel.plans.movies import CLEAN_MOVIES_SQL, TYPED_RATINGS_SQL, clean_movies, read_ratings_csv
from kestrel.session import run_folder, stored

log = logging.getLogger(__name__)

#: Scores that pull a user's or a movie's mean towards that of all, so few ratings say little.
DAMPING = 5.0
#: Movies whose appeal is equal to this many digits are ties.
APPEAL_DIGITS = 3
#: Ties are numbered in this many parts.
TIE_PARTS = 16


def user_scores(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(userid, movieid, score): each user's mean numeric rating of each catalogue movie."""
    typed = ratings.select(
        F.col("userId").alias("userid"), lenient_int("movieId").alias("_id"), numeric_double("rating").alias("score")
    ).withColumnRenamed("_id", "movieid")
    usable = typed.where(F.col("userid").isNotNull() & F.col("score").isNotNull())
    scores = usable.groupBy("userid", "movieid").agg(F.avg("score").alias("score"))
    return scores.join(catalogue.select("movieid").distinct(), "movieid", "left_semi")


def alike_movies(scores: DataFrame, k: int = 10) -> DataFrame:
    """(movieid, rank, similar_movieid, similarity): the k movies with the most similar scores.

    Similarity is the cosine of two movies' scores over all users. Each pair of movies that a
    user scored is counted once and mirrored after the aggregation.
    """
    scores = stored(scores, "scores")
    norms = scores.groupBy("movieid").agg(F.sum(F.col("score") * F.col("score")).alias("norm"))
    left = scores.select("userid", F.col("movieid").alias("a"), F.col("score").alias("score_a"))
    right = scores.select("userid", F.col("movieid").alias("b"), F.col("score").alias("score_b"))
    products = (
        left.join(right, "userid")
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.sum(F.col("score_a") * F.col("score_b")).alias("product"))
    )
    norms = norms.where(F.col("norm") > 0)
    pairs = products.join(norms.select(F.col("movieid").alias("a"), F.col("norm").alias("norm_a")), "a").join(
        norms.select(F.col("movieid").alias("b"), F.col("norm").alias("norm_b")), "b"
    )
    similarity = F.round(F.col("product") / F.sqrt(F.col("norm_a") * F.col("norm_b")), 6)
    ways = [F.struct(F.col(x).alias("movieid"), F.col(y).alias("similar_movieid")) for x, y in ("ab", "ba")]
    mirrored = pairs.select(similarity.alias("similarity"), F.inline(F.array(*ways)))
    top = top_k_per_group(mirrored, ["movieid"], [F.desc("similarity"), F.asc("similar_movieid")], k, rank="rank")
    return top.select("movieid", F.col("rank").cast("int").alias("rank"), "similar_movieid", "similarity")


# ---------------------------------------------------------------- predicted scores


def learn_tastes(scores: DataFrame) -> tuple[float, DataFrame, DataFrame]:
    """The mean of all scores, each movie's appeal above it and each user's kindness above that.

    A user's predicted score of a movie is the sum of the three.
    """
    mean = scores.agg(F.avg("score")).first()[0] or 0.0

    def damped(above: Column) -> Column:
        return F.sum(above) / (F.count("*") + DAMPING)

    movies = scores.groupBy("movieid").agg(F.round(damped(F.col("score") - mean), APPEAL_DIGITS).alias("appeal"))
    movies = stored(movies, "movie-appeal")
    users = scores.join(movies, "movieid").groupBy("userid")
    return mean, movies, users.agg(damped(F.col("score") - mean - F.col("appeal")).alias("kindness"))


def prediction_errors(scores: DataFrame, path: str, seed: int = 1) -> tuple[float, float] | None:
    """Root mean square errors, of predictions and of the plain mean, on a hidden tenth of the scores.

    The model is learned from the rest. The hidden scores whose user and movie have others are
    written to ``path`` with their predictions. None if there are no such scores.
    """
    hidden = F.pmod(seeded_hash(seed, "userid", "movieid"), F.lit(10)) == 0
    mean, movies, users = learn_tastes(scores.where(~hidden))
    tested = scores.where(hidden).join(movies, "movieid").join(users, "userid")
    predicted = F.lit(mean) + F.col("appeal") + F.col("kindness")
    tested.select("userid", "movieid", "score", predicted.alias("predicted")).write.parquet(path)

    def error(guess: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("score") - guess, 2)))

    errors = scores.sparkSession.read.parquet(path).agg(error(F.col("predicted")), error(F.lit(mean))).first()
    return None if errors[0] is None else (errors[0], errors[1])


def order_by_appeal(movies: DataFrame) -> DataFrame:
    """Adds ``place``, from 1 for the most appealing movie on, without sorting all in one task.

    Only the numbers of movies per rounded appeal, which are few, are summed up in one place.
    """
    parts = movies.withColumn("part", F.pmod(F.hash("movieid"), F.lit(TIE_PARTS)))
    group = ["appeal", "part"]
    sizes = parts.groupBy(*group).agg(F.count("*").alias("size"))
    before = Window.orderBy(F.desc("appeal"), "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(*group).orderBy("movieid"))
    return parts.withColumn("within", within).join(starts, group).select(
        "movieid", "appeal", (F.col("start") + F.col("within")).alias("place")
    )


def unseen_movies(scores: DataFrame, k: int = 10) -> DataFrame:
    """(userid, rank, movieid, predicted): each user's k best predicted movies without a score.

    A user's kindness moves all predictions alike, so movies keep one order for everybody, and
    a user's unseen movies are the gaps between the places of the scored ones. A gap after c
    scored movies is read up to place k + c, so each user looks up k places and no more.
    """
    mean, movies, users = learn_tastes(scores)
    movies = stored(order_by_appeal(movies), "movie-places")
    seen = scores.join(movies, "movieid").select("userid", "place")
    in_order = Window.partitionBy("userid").orderBy("place")
    between = seen.select(
        "userid",
        (F.lag("place", 1, 0).over(in_order) + 1).alias("low"),
        (F.col("place") - 1).alias("high"),
        (F.row_number().over(in_order) - 1).cast("long").alias("scored"),
    )
    after = seen.groupBy("userid").agg(
        (F.max("place") + 1).alias("low"), F.lit(movies.count()).alias("high"), F.count("*").alias("scored")
    )
    gaps = between.unionByName(after).withColumn("high", F.least("high", F.col("scored") + k))
    places = gaps.where(F.col("low") <= F.col("high")).select(
        "userid", "scored", F.explode(F.sequence("low", "high")).alias("place")
    )
    return places.join(movies, "place").join(users, "userid").select(
        "userid",
        (F.col("place") - F.col("scored")).cast("int").alias("rank"),
        "movieid",
        (F.lit(mean) + F.col("appeal") + F.col("kindness")).alias("predicted"),
    )


# ---------------------------------------------------------------- entry points


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_scores(read_ratings_csv(spark, data_dir), clean_movies(spark, data_dir))


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every rated catalogue movie, the k movies that the same users rate most alike."""
    return alike_movies(_scores(spark, data_dir), k)


def recommend_movies(spark: SparkSession, data_dir: str, k: int = 10, target: str | None = None) -> DataFrame:
    """The k unseen catalogue movies with the highest predicted score for every user.

    Predictions for a hidden tenth of the scores are written to ``target``; both errors are logged.
    """
    scores = stored(_scores(spark, data_dir), "scores")
    errors = prediction_errors(scores, target or run_folder(spark, "hidden-scores"))
    if errors:
        log.info("error on hidden scores: %.4f, of the plain mean: %.4f", *errors)
    return unseen_movies(scores, k)


# ---------------------------------------------------------------- reference SQL

SIMILAR_MOVIES_SQL = f"""
WITH typed AS ({TYPED_RATINGS_SQL}),
s AS (
  SELECT userid, movieid, avg(r) AS score FROM typed
  WHERE userid IS NOT NULL AND r IS NOT NULL AND movieid IN (SELECT movieid FROM ({CLEAN_MOVIES_SQL})) GROUP BY 1, 2
), n AS (SELECT movieid, sum(score * score) AS norm FROM s GROUP BY movieid),
p AS (
  SELECT a.movieid, b.movieid AS similar_movieid, sum(a.score * b.score) AS product
  FROM s a JOIN s b ON a.userid = b.userid AND a.movieid <> b.movieid GROUP BY 1, 2
), c AS (
  SELECT p.movieid, similar_movieid, round(product / sqrt(x.norm * y.norm), 6) AS similarity
  FROM p JOIN n x ON x.movieid = p.movieid JOIN n y ON y.movieid = similar_movieid WHERE x.norm > 0 AND y.norm > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY movieid ORDER BY similarity DESC, similar_movieid)::INTEGER AS rank FROM c
)
SELECT movieid, rank, similar_movieid, similarity FROM r WHERE rank <= 10
"""
