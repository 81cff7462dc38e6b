"""Movie ratings beside what was known when they were given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import lenient_int, numeric_double
from kestrel.operators.history import totals_before
from kestrel.plans.movies import TYPED_RATINGS_SQL, read_ratings_csv
from kestrel.session import stored


def ratings_with_past(ratings: DataFrame) -> DataFrame:
    """(userid, movieid, timestamp, rating, earlier_ratings, earlier_mean) of every usable rating.

    A rating is usable if its movie, value and time are numbers. Ratings of the same second do
    not count for each other, so nothing in a row looks ahead.
    """
    typed = ratings.select(
        F.col("userId").alias("userid"),
        lenient_int("movieId").alias("movieid"),
        lenient_int("timestamp", "bigint").alias("timestamp"),
        numeric_double("rating").alias("rating"),
    ).dropna(subset=["movieid", "timestamp", "rating"])
    past = totals_before(stored(typed, "typed_ratings"), "movieid", "timestamp", "rating")
    mean = F.col("earlier_total") / F.nullif("earlier", F.lit(0))
    return past.select(
        "userid", "movieid", "timestamp", "rating", F.col("earlier").alias("earlier_ratings"), mean.alias("earlier_mean")
    )


def rating_at_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating beside the movie's mean rating just before it."""
    return ratings_with_past(read_ratings_csv(spark, data_dir))


# DuckDB statement over the raw ``rating_lines`` view.
RATING_AT_THE_TIME_SQL = f"""
WITH t AS (SELECT * FROM ({TYPED_RATINGS_SQL}) WHERE movieid IS NOT NULL AND r IS NOT NULL AND rated_at IS NOT NULL)
SELECT userid, movieid, rated_at AS timestamp, r AS rating, count(*) OVER before AS earlier_ratings, avg(r) OVER before AS earlier_mean
FROM t WINDOW before AS (PARTITION BY movieid ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
