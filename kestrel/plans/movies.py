"""Movie catalogue: cleaning, keyed tables for lookups, rating summaries.

The catalogue (``movie_lines``) and the ratings (``rating_lines``) are CSV
files read line by line. Cleaning is written once and shared by every table.
Each keyed table is one row per primary key (an upsert of the cleaned rows)
and is stored laid out for the lookups it serves: the by-genre tables are
partitioned by genre (equality filters prune folders) and sorted by year, so
year ranges reach the Parquet scan as pushed filters. Ratings are averaged per
movie before any join, and genres are exploded only after it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import lenient_int, numeric_double, title_year
from kestrel.operators.keyed import upsert_by_key
from kestrel.operators.relational import count_rows, ranked_top_k, top_k_per_group
from kestrel.session import run_folder, stored
from kestrel.sinks.files import write_side_output
from kestrel.sinks.keyed import KeyedLayout, current_version, read_keyed, write_keyed
from kestrel.sources.csv_records import parse_csv_records
from kestrel.sources.lines import read_lines, table_path

log = logging.getLogger(__name__)

MOVIE_HEADER = ("movieId", "title", "genres")
RATING_HEADER = ("userId", "movieId", "rating", "timestamp")
NO_GENRES = "(no genres listed)"
#: Start of 2015 (UTC) in epoch seconds.
NEW_RATINGS_SINCE = 1420070400

MOVIES_SCHEMA = "title string, year int, movieid int, genres array<string>"
BY_GENRE_SCHEMA = "year int, movieid int, title string, genre string"
BY_GENRE_RATING_SCHEMA = "year int, rating float, movieid int, title string, genre string"

MOVIES_LAYOUT = KeyedLayout(
    key=("title", "year", "movieid"), order=(("title", True), ("year", True), ("movieid", True))
)
GENRE_INDEX_LAYOUT = KeyedLayout(
    key=("title", "year", "movieid"), order=(("title", True), ("year", False), ("movieid", True))
)
BY_GENRE_LAYOUT = KeyedLayout(
    key=("genre", "year", "movieid"), order=(("year", False), ("movieid", True)), partition_by="genre"
)
BY_GENRE_RATING_LAYOUT = KeyedLayout(
    key=("genre", "year", "movieid"),
    order=(("year", False), ("rating", False), ("movieid", True)),
    partition_by="genre",
)


# ---------------------------------------------------------------- cleaning


def _with_clean_fields(raw: DataFrame) -> DataFrame:
    title = F.btrim(F.col("title"), F.lit(" "))
    cleaned = raw.select(
        F.col("movieId").alias("_raw_id"),
        F.col("title").alias("_raw_title"),
        "genres",
        lenient_int("movieId").alias("movieid"),
        title.alias("_title"),
        title_year(title).alias("year"),
        F.split(F.col("genres"), r"\|").alias("_genre_list"),
    )
    keep = (
        F.col("genres").isNotNull()
        & (F.col("genres") != NO_GENRES)
        & F.col("movieid").isNotNull()
        & F.col("_title").isNotNull()
        & F.col("year").isNotNull()
    )
    return cleaned.withColumn("_keep", F.coalesce(keep, F.lit(False)))


def clean_movie_rows(raw: DataFrame) -> DataFrame:
    """(movieid, title, year, genres) for catalogue rows with usable genres, id, title and year."""
    rows = _with_clean_fields(raw).where("_keep")
    return rows.select(
        "movieid", F.col("_title").alias("title"), "year", F.col("_genre_list").alias("genres")
    )


def rejected_movie_rows(raw: DataFrame) -> DataFrame:
    """The catalogue rows cleaning drops, fields unchanged."""
    rows = _with_clean_fields(raw).where(~F.col("_keep"))
    return rows.select(F.col("_raw_id").alias("movieId"), F.col("_raw_title").alias("title"), "genres")


def mean_ratings(ratings: DataFrame) -> DataFrame:
    """(movieid, rating, ratings): mean and number of numeric ratings per integer movie id."""
    typed = ratings.select(lenient_int("movieId").alias("_id"), numeric_double("rating").alias("r"))
    typed = typed.withColumnRenamed("_id", "movieid")
    return (
        typed.where(F.col("movieid").isNotNull())
        .groupBy("movieid")
        .agg(F.avg("r").alias("rating"), F.count("r").alias("ratings"))
    )


def means_before_and_now(ratings: DataFrame, since: int) -> DataFrame:
    """(movieid, before, now, rated_again): mean rating by rows older than ``since``, and by all rows.

    A row is older unless its timestamp is a whole number of at least ``since``.
    """
    typed = ratings.select(
        lenient_int("movieId").alias("_id"),
        numeric_double("rating").alias("r"),
        F.coalesce(lenient_int("timestamp", "bigint") >= since, F.lit(False)).alias("new"),
    ).withColumnRenamed("_id", "movieid")
    return (
        typed.where(F.col("movieid").isNotNull())
        .groupBy("movieid")
        .agg(
            F.avg(F.when(~F.col("new"), F.col("r"))).alias("before"),
            F.avg("r").alias("now"),
            F.max("new").alias("rated_again"),
        )
    )


# ---------------------------------------------------------------- keyed tables


def movies_table_rows(clean: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One row per (title, year, movieid) with the genres as a sorted set."""
    rows = clean.select("title", "year", "movieid", F.array_sort(F.array_distinct("genres")).alias("genres"))
    return upsert_by_key(current, rows, ["title", "year", "movieid"])


def by_genre_rows(clean: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One row per (genre, year, movieid) with a title."""
    rows = clean.select("year", "movieid", "title", F.explode(F.array_distinct("genres")).alias("genre"))
    return upsert_by_key(current, rows, ["genre", "year", "movieid"])


def by_genre_rating_rows(clean: DataFrame, means: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One row per (genre, year, movieid) of rated movies, with the mean as a 32-bit float.

    The means are one row per movie, so the join cannot fan out; the upsert on
    (genre, year, movieid) replaces a movie's old rating instead of adding a row.
    """
    rated = means.where(F.col("rating").isNotNull()).select("movieid", F.col("rating").cast("float").alias("rating"))
    joined = clean.join(rated, "movieid", "inner")
    rows = joined.select(
        "year", "rating", "movieid", "title", F.explode(F.array_distinct("genres")).alias("genre")
    )
    return upsert_by_key(current, rows, ["genre", "year", "movieid"])


def store_keyed(df: DataFrame, path: str, layout: KeyedLayout, schema: str) -> DataFrame:
    """Writes one version of a keyed table and returns it read back with its schema."""
    write_keyed(df, path, layout)
    return read_keyed(df.sparkSession, path, schema, layout.partition_by)


def load_keyed(
    spark: SparkSession, table: str, rows: Callable[[DataFrame | None], DataFrame], layout: KeyedLayout, schema: str
) -> DataFrame:
    """Merges rows into a keyed table and returns its new version.

    ``rows`` gets the current version, or None if the table is new, and returns the merged rows.
    """
    version = current_version(spark, table)
    now = read_keyed(spark, f"{table}/version={version}", schema, layout.partition_by) if version else None
    return store_keyed(rows(now), f"{table}/version={version + 1}", layout, schema)


# ---------------------------------------------------------------- queries on stored tables


def count_genre_years(by_genre: DataFrame, genre: str, lo: int, hi: int | None) -> DataFrame:
    """Rows of one genre with lo <= year (<= hi); filters reach the scan."""
    cond = (F.col("genre") == genre) & (F.col("year") >= lo)
    if hi is not None:
        cond = cond & (F.col("year") <= hi)
    return by_genre.where(cond)


def rating_stats(rows: DataFrame, keys=()) -> DataFrame:
    """min, mean (in double, each row once) and max of the stored float ratings."""
    aggs = [
        F.min("rating").alias("min_rating"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.max("rating").alias("max_rating"),
    ]
    if keys:
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("movies"), *aggs)
    return rows.agg(*aggs)


# ---------------------------------------------------------------- entry points


def _raw_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_csv_records(read_lines(spark, table_path(data_dir, "movie_lines")), MOVIE_HEADER)


def _raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_csv_records(read_lines(spark, table_path(data_dir, "rating_lines")), RATING_HEADER)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_movie_rows(_raw_movies(spark, data_dir))


def read_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as text columns (movieId, title, genres)."""
    return _raw_movies(spark, data_dir)


def read_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings as text columns (userId, movieId, rating, timestamp)."""
    return _raw_ratings(spark, data_dir)


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalogue rows."""
    return _clean(spark, data_dir)


def quarantine_bad_movie_rows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Writes the rows cleaning drops to their own folder and returns them."""
    path = target or run_folder(spark, "bad_movie_rows")
    rejected = write_side_output(rejected_movie_rows(_raw_movies(spark, data_dir)), path)
    log.info("quarantined %d catalogue rows into %s", rejected, path)
    return spark.read.parquet(path)


def movie_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and number of numeric ratings per movie id."""
    return mean_ratings(_raw_ratings(spark, data_dir))


def build_movies_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stores the movies table keyed by (title, year, movieid), laid out by title."""
    path = target or run_folder(spark, "movies")
    clean = _clean(spark, data_dir)
    stored = load_keyed(spark, path, lambda now: movies_table_rows(clean, now), MOVIES_LAYOUT, MOVIES_SCHEMA)
    return stored.select("title", "year", "movieid", "genres")


def build_movies_with_genre_index(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stores the movies table clustered by title, year descending, movieid, for genre-set lookups."""
    path = target or run_folder(spark, "movies_with_genre_index")
    clean = _clean(spark, data_dir)
    stored = load_keyed(spark, path, lambda now: movies_table_rows(clean, now), GENRE_INDEX_LAYOUT, MOVIES_SCHEMA)
    return stored.select("title", "year", "movieid", "genres")


def build_movies_by_genre(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stores one row per genre and movie, partitioned by genre, sorted by year descending."""
    path = target or run_folder(spark, "movies_by_genre")
    clean = _clean(spark, data_dir)
    stored = load_keyed(spark, path, lambda now: by_genre_rows(clean, now), BY_GENRE_LAYOUT, BY_GENRE_SCHEMA)
    return stored.select("genre", "year", "movieid", "title")


def build_movies_by_genre_rating(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stores one row per genre and rated movie with its mean rating."""
    path = target or run_folder(spark, "movies_by_genre_rating")
    clean, means = _clean(spark, data_dir), mean_ratings(_raw_ratings(spark, data_dir))
    stored = load_keyed(
        spark,
        path,
        lambda now: by_genre_rating_rows(clean, means, now),
        BY_GENRE_RATING_LAYOUT,
        BY_GENRE_RATING_SCHEMA,
    )
    return stored.select("genre", "year", "movieid", "rating", "title")


def refresh_movies_by_genre_rating(
    spark: SparkSession, data_dir: str, since: int = NEW_RATINGS_SINCE, target: str | None = None
) -> DataFrame:
    """Loads the means of the older ratings, then the new means of the movies rated since.

    Returns the table after the second load, with each row's rating after the first one, or
    NULL if the first one did not store it.
    """
    path = target or run_folder(spark, "refreshed_movies_by_genre_rating")
    clean = _clean(spark, data_dir)
    means = stored(means_before_and_now(_raw_ratings(spark, data_dir), since), "refreshed_means")
    loads = [
        means.select("movieid", F.col("before").alias("rating")),
        means.where("rated_again").select("movieid", F.col("now").alias("rating")),
    ]
    first, second = (
        load_keyed(
            spark,
            path,
            lambda now, load=load: by_genre_rating_rows(clean, load, now),
            BY_GENRE_RATING_LAYOUT,
            BY_GENRE_RATING_SCHEMA,
        )
        for load in loads
    )
    key = list(BY_GENRE_RATING_LAYOUT.key)
    old = first.select(*key, F.col("rating").alias("old_rating"))
    return second.join(old, key, "left").select(*key, "old_rating", "rating")


def movie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the movies table, then counts its rows."""
    return count_rows(build_movies_table(spark, data_dir))


def genre_year_count(
    spark: SparkSession, data_dir: str, genre: str = "Horror", lo: int = 1980, hi: int = 1990
) -> DataFrame:
    """Stored by-genre rows of one genre with a year in [lo, hi]."""
    return count_rows(count_genre_years(build_movies_by_genre(spark, data_dir), genre, lo, hi))


def genre_year_movies(
    spark: SparkSession, data_dir: str, genre: str = "Horror", lo: int = 1980, hi: int = 1990
) -> DataFrame:
    """The movies of one genre in [lo, hi], newest first."""
    rows = count_genre_years(build_movies_by_genre(spark, data_dir), genre, lo, hi)
    return rows.select("year", "movieid", "title").orderBy(F.desc("year"), F.asc("movieid"))


def genre_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored by-genre rows per genre and year."""
    stored = build_movies_by_genre(spark, data_dir)
    return stored.groupBy("genre", "year").agg(F.count(F.lit(1)).alias("movies"))


def genre_member_count(
    spark: SparkSession, data_dir: str, genre: str = "Horror", lo: int = 1980, hi: int = 1990
) -> DataFrame:
    """Movies whose genre set holds ``genre`` with a year in [lo, hi]."""
    stored = build_movies_with_genre_index(spark, data_dir)
    hits = stored.where(F.array_contains("genres", genre) & F.col("year").between(lo, hi))
    return count_rows(hits)


def genre_rating_stats(spark: SparkSession, data_dir: str, genre: str = "Sci-Fi", lo: int = 2000) -> DataFrame:
    """Least, mean and greatest movie mean rating of one genre from year ``lo`` on."""
    stored = build_movies_by_genre_rating(spark, data_dir)
    return rating_stats(count_genre_years(stored, genre, lo, None))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: rated movies and their least, mean and greatest mean rating."""
    stats = rating_stats(build_movies_by_genre_rating(spark, data_dir), keys=["genre"])
    return stats.select("genre", "movies", "min_rating", "avg_rating", "max_rating")


def genre_decade_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and decade of release: rated movies and the plain mean of their mean ratings."""
    stored = build_movies_by_genre_rating(spark, data_dir)
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return stored.groupBy("genre", decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("movies"), F.avg(F.col("rating").cast("double")).alias("avg_rating")
    )


def top_rated_movies_per_genre(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best-rated movies of each genre."""
    stored = build_movies_by_genre_rating(spark, data_dir)
    order = [F.desc("rating"), F.asc("movieid"), F.desc("year")]
    top = top_k_per_group(stored, ["genre"], order, k, rank="rank")
    return top.select("genre", F.col("rank").cast("int").alias("rank"), "movieid", "year", "rating", "title")


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k stored movies with the most numeric ratings (ties by movieid)."""
    ids = build_movies_table(spark, data_dir).select("movieid").distinct()
    means = mean_ratings(_raw_ratings(spark, data_dir))
    counted = ids.join(means, "movieid", "left").select(
        "movieid", F.coalesce("ratings", F.lit(0)).alias("ratings"), "rating"
    )
    top = ranked_top_k(counted, [F.desc("ratings"), F.asc("movieid")], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "movieid", "ratings", "rating")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw ``movie_lines`` and ``rating_lines`` views.
# CSV fields are taken with a pattern: a quoted field runs to its closing
# quote (doubled quotes inside), an unquoted one to the next comma.

_FIELD = r'("(?:[^"]|"")*"|[^,]*)'
_UNQUOTE = (
    "CASE WHEN {f} IS NULL OR {f} = '' THEN NULL "
    "WHEN starts_with({f}, '\"') THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END"
)


def _csv_fields_sql(table: str, names) -> str:
    pattern = "^" + _FIELD + "".join(f"(?:,{_FIELD})?" for _ in names[1:])
    raw = ", ".join(f"regexp_extract(line, '{pattern}', {i + 1}) AS f{i}" for i in range(len(names)))
    header = ",".join(names)
    fields = ", ".join(f"{_UNQUOTE.format(f=f'f{i}')} AS \"{name}\"" for i, name in enumerate(names))
    return f"SELECT {fields} FROM (SELECT {raw} FROM {table} WHERE line <> '{header}')"


MOVIES_CSV_SQL = _csv_fields_sql("movie_lines", MOVIE_HEADER)
RATINGS_CSV_SQL = _csv_fields_sql("rating_lines", RATING_HEADER)

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

CLEAN_MOVIES_SQL = f"""
WITH raw AS ({MOVIES_CSV_SQL}),
typed AS (
  SELECT
    CASE WHEN regexp_full_match(trim("movieId", {_WS}), '[+-]?[0-9]+')
         THEN TRY_CAST(trim("movieId", {_WS}) AS INTEGER) END AS movieid,
    trim(title, ' ') AS title,
    TRY_CAST(NULLIF(regexp_extract(trim(title, ' '), '(?s).*\\(([0-9]+)\\)', 1), '') AS INTEGER) AS year,
    string_split(genres, '|') AS genres
  FROM raw WHERE genres IS NOT NULL AND genres <> '(no genres listed)'
)
SELECT movieid, title, year, genres FROM typed
WHERE movieid IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL AND genres IS NOT NULL
"""

TYPED_RATINGS_SQL = f"""
SELECT "userId" AS userid,
  CASE WHEN regexp_full_match(trim("movieId", {_WS}), '[+-]?[0-9]+')
       THEN TRY_CAST(trim("movieId", {_WS}) AS INTEGER) END AS movieid,
  CASE WHEN regexp_full_match(trim(rating, {_WS}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(rating, {_WS}) AS DOUBLE) END AS r,
  CASE WHEN regexp_full_match(trim(timestamp, {_WS}), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(timestamp, {_WS}) AS BIGINT) END AS rated_at
FROM ({RATINGS_CSV_SQL})
"""

MOVIE_MEAN_RATINGS_SQL = f"""
WITH typed AS ({TYPED_RATINGS_SQL})
SELECT movieid, avg(r) AS rating, count(r)::BIGINT AS ratings FROM typed WHERE movieid IS NOT NULL GROUP BY movieid
"""

MOVIE_COUNT_SQL = f"""
WITH c AS ({CLEAN_MOVIES_SQL})
SELECT count(*)::BIGINT AS count FROM (SELECT DISTINCT title, year, movieid FROM c)
"""

_BY_GENRE_SQL = f"""
WITH c AS ({CLEAN_MOVIES_SQL}),
g AS (SELECT DISTINCT unnest(list_distinct(genres)) AS genre, year, movieid FROM c)
"""

GENRE_YEAR_COUNT_SQL = _BY_GENRE_SQL + """
SELECT count(*)::BIGINT AS count FROM g WHERE genre = 'Horror' AND year BETWEEN 1980 AND 1990
"""

GENRE_MEMBER_COUNT_SQL = f"""
WITH c AS ({CLEAN_MOVIES_SQL}),
m AS (SELECT DISTINCT title, year, movieid FROM c WHERE list_contains(genres, 'Horror'))
SELECT count(*)::BIGINT AS count FROM m WHERE year BETWEEN 1980 AND 1990
"""

GENRE_YEAR_COUNTS_SQL = _BY_GENRE_SQL + """
SELECT genre, year, count(*)::BIGINT AS movies FROM g GROUP BY genre, year
"""

_BY_GENRE_RATING_SQL = f"""
WITH c AS ({CLEAN_MOVIES_SQL}),
m AS ({MOVIE_MEAN_RATINGS_SQL}),
g AS (
  SELECT DISTINCT unnest(list_distinct(c.genres)) AS genre, c.year, c.movieid, CAST(m.rating AS FLOAT) AS rating
  FROM c JOIN m ON c.movieid = m.movieid WHERE m.rating IS NOT NULL
)
"""

GENRE_RATING_STATS_SQL = _BY_GENRE_RATING_SQL + """
SELECT min(rating) AS min_rating, avg(CAST(rating AS DOUBLE)) AS avg_rating, max(rating) AS max_rating
FROM g WHERE genre = 'Sci-Fi' AND year >= 2000
"""

GENRE_RATING_SUMMARY_SQL = _BY_GENRE_RATING_SQL + """
SELECT genre, count(*)::BIGINT AS movies, min(rating) AS min_rating, avg(CAST(rating AS DOUBLE)) AS avg_rating,
       max(rating) AS max_rating
FROM g GROUP BY genre
"""

GENRE_DECADE_RATINGS_SQL = _BY_GENRE_RATING_SQL + """
SELECT genre, (floor(year / 10) * 10)::INTEGER AS decade, count(*)::BIGINT AS movies,
       avg(CAST(rating AS DOUBLE)) AS avg_rating
FROM g GROUP BY 1, 2
"""

MOST_RATED_MOVIES_SQL = f"""
WITH c AS ({CLEAN_MOVIES_SQL}),
m AS ({MOVIE_MEAN_RATINGS_SQL}),
ids AS (SELECT DISTINCT movieid FROM c),
j AS (SELECT ids.movieid, coalesce(m.ratings, 0)::BIGINT AS ratings, m.rating FROM ids LEFT JOIN m ON ids.movieid = m.movieid)
SELECT row_number() OVER (ORDER BY ratings DESC, movieid ASC)::INTEGER AS rank, movieid, ratings, rating
FROM j ORDER BY ratings DESC, movieid ASC LIMIT 10
"""

# Keyed tables keep, for rows sharing a key, the least remaining value.
MOVIES_TABLE_SQL = f"""
WITH c AS ({CLEAN_MOVIES_SQL})
SELECT title, year, movieid, min(list_sort(list_distinct(genres))) AS genres FROM c GROUP BY title, year, movieid
"""

MOVIES_BY_GENRE_SQL = f"""
WITH c AS ({CLEAN_MOVIES_SQL}),
g AS (SELECT unnest(list_distinct(genres)) AS genre, year, movieid, title FROM c)
SELECT genre, year, movieid, min(title) AS title FROM g GROUP BY genre, year, movieid
"""

MOVIES_BY_GENRE_RATING_SQL = f"""
WITH c AS ({CLEAN_MOVIES_SQL}),
m AS ({MOVIE_MEAN_RATINGS_SQL}),
g AS (
  SELECT unnest(list_distinct(c.genres)) AS genre, c.year, c.movieid, CAST(m.rating AS FLOAT) AS rating, c.title
  FROM c JOIN m ON c.movieid = m.movieid WHERE m.rating IS NOT NULL
)
SELECT genre, year, movieid, min(rating) AS rating, min(title) AS title FROM g GROUP BY genre, year, movieid
"""

TOP_RATED_MOVIES_PER_GENRE_SQL = f"""
WITH t AS ({MOVIES_BY_GENRE_RATING_SQL}),
r AS (SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY rating DESC, movieid ASC, year DESC)::INTEGER AS rank,
             movieid, year, rating, title FROM t)
SELECT genre, rank, movieid, year, rating, title FROM r WHERE rank <= 10
"""

GENRE_YEAR_MOVIES_SQL = f"""
WITH t AS ({MOVIES_BY_GENRE_SQL})
SELECT year, movieid, title FROM t WHERE genre = 'Horror' AND year BETWEEN 1980 AND 1990
ORDER BY year DESC, movieid ASC
"""

BAD_MOVIE_ROWS_SQL = f"""
WITH raw AS ({MOVIES_CSV_SQL})
SELECT "movieId", title, genres FROM raw
WHERE NOT coalesce(
  genres IS NOT NULL AND genres <> '(no genres listed)'
  AND regexp_full_match(trim("movieId", {_WS}), '[+-]?[0-9]+')
  AND TRY_CAST(trim("movieId", {_WS}) AS INTEGER) IS NOT NULL
  AND title IS NOT NULL
  AND TRY_CAST(NULLIF(regexp_extract(trim(title, ' '), '(?s).*\\(([0-9]+)\\)', 1), '') AS INTEGER) IS NOT NULL,
  false)
"""

REFRESHED_RATINGS_SQL = f"""
WITH t AS ({MOVIES_BY_GENRE_RATING_SQL}),
old AS (
  SELECT movieid, CAST(avg(r) AS FLOAT) AS rating FROM ({TYPED_RATINGS_SQL})
  WHERE NOT coalesce(rated_at >= 1420070400, false) GROUP BY movieid
)
SELECT t.genre, t.year, t.movieid, old.rating AS old_rating, t.rating FROM t LEFT JOIN old ON old.movieid = t.movieid
"""
