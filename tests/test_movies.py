"""Catalogue cleaning, keyed tables and rating summaries on a hand-written catalogue."""

import pytest
from pyspark.sql import functions as F

from kestrel.plans import movies as m
from kestrel.sources.csv_records import parse_csv_records
from kestrel.sinks.keyed import read_keyed

# Catalogue and rating lines made up for the test, with deliberately bad rows.
CATALOGUE = [
    "movieId,title,genres",
    "1, Night Shed (1980) ,Horror",
    '2,"Fog, ""The, Last"" (1990)",Horror|Sci-Fi|Horror',
    "3,Orbit (1984) (2001),Sci-Fi",
    "4,(2005),Sci-Fi",
    "5,Unrated (2010),Sci-Fi",
    "6,No Year,Horror",
    "7,Blank (1985),(no genres listed)",
    "x,Bad Id (1985),Horror",
    "9,Late Shed (1991),Horror",
    "9,Late Shed (1991),Horror",
    "movieId,title,genres",
]
RATINGS = [
    "userId,movieId,rating,timestamp",
    "1,3,4.0,1",
    "2,3,5.0,1",
    "3,3,3,1",
    "1,4,1.0,1",
    "1,4,NA,1",
    "1,4, ,1",
    "1,1x,5.0,1",
    "1,99,2.5,1",
]


@pytest.fixture()
def raw(spark):
    lines = spark.createDataFrame([(r,) for r in CATALOGUE], "line string")
    return parse_csv_records(lines, m.MOVIE_HEADER)


@pytest.fixture()
def ratings(spark):
    lines = spark.createDataFrame([(r,) for r in RATINGS], "line string")
    return parse_csv_records(lines, m.RATING_HEADER)


def test_cleaning_and_quarantine_partition_the_rows(raw):
    clean = m.clean_movie_rows(raw).collect()
    bad = m.rejected_movie_rows(raw).collect()
    assert len(clean) + len(bad) == raw.count()
    by_id = {r.movieid: r for r in clean}
    assert by_id[1].title == "Night Shed (1980)" and by_id[1].year == 1980
    assert by_id[2].title == 'Fog, "The, Last" (1990)' and by_id[2].genres == ["Horror", "Sci-Fi", "Horror"]
    assert by_id[3].year == 2001
    assert by_id[4].year == 2005
    assert {r.movieId for r in bad} == {"6", "7", "x"}


def test_mean_ratings(ratings):
    means = {r.movieid: (r.rating, r.ratings) for r in m.mean_ratings(ratings).collect()}
    assert means == {3: (4.0, 3), 4: (1.0, 1), 99: (2.5, 1)}


def test_keyed_tables_and_queries(spark, raw, ratings, tmp_path):
    clean = m.clean_movie_rows(raw)
    movies = m.store_keyed(m.movies_table_rows(clean), str(tmp_path / "movies"), m.MOVIES_LAYOUT, m.MOVIES_SCHEMA)
    assert movies.count() == 6
    by_genre = m.store_keyed(m.by_genre_rows(clean), str(tmp_path / "g"), m.BY_GENRE_LAYOUT, m.BY_GENRE_SCHEMA)
    assert m.count_genre_years(by_genre, "Horror", 1980, 1990).count() == 2
    members = movies.where(F.array_contains("genres", "Horror") & F.col("year").between(1980, 1990))
    assert members.count() == 2
    rows = m.by_genre_rating_rows(clean, m.mean_ratings(ratings))
    rated = m.store_keyed(rows, str(tmp_path / "gr"), m.BY_GENRE_RATING_LAYOUT, m.BY_GENRE_RATING_SCHEMA)
    stats = m.rating_stats(m.count_genre_years(rated, "Sci-Fi", 2000, None)).first()
    assert (stats.min_rating, stats.avg_rating, stats.max_rating) == (1.0, 2.5, 4.0)
    empty = m.rating_stats(m.count_genre_years(rated, "Western", 2000, None)).first()
    assert tuple(empty) == (None, None, None)


def test_upserts_are_idempotent_and_replace(spark, raw, ratings, tmp_path):
    clean = m.clean_movie_rows(raw)
    first = m.store_keyed(m.movies_table_rows(clean), str(tmp_path / "v1"), m.MOVIES_LAYOUT, m.MOVIES_SCHEMA)
    again = m.store_keyed(
        m.movies_table_rows(clean, current=first), str(tmp_path / "v2"), m.MOVIES_LAYOUT, m.MOVIES_SCHEMA
    )
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))

    rated = m.store_keyed(
        m.by_genre_rating_rows(clean, m.mean_ratings(ratings)),
        str(tmp_path / "r1"),
        m.BY_GENRE_RATING_LAYOUT,
        m.BY_GENRE_RATING_SCHEMA,
    )
    changed = spark.createDataFrame([(3, 2.0, 1)], "movieid int, rating double, ratings bigint")
    reloaded = m.by_genre_rating_rows(clean, changed, current=rated)
    orbit = reloaded.where("movieid = 3").collect()
    assert [(r.genre, r.rating) for r in orbit] == [("Sci-Fi", 2.0)]
    assert reloaded.count() == rated.count()


def test_by_genre_table_is_partitioned_and_pruned(spark, raw, tmp_path):
    path = str(tmp_path / "g")
    stored = m.store_keyed(m.by_genre_rows(m.clean_movie_rows(raw)), path, m.BY_GENRE_LAYOUT, m.BY_GENRE_SCHEMA)
    plan = m.count_genre_years(stored, "Horror", 1980, 1990)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(coalesce(genre" in plan
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,1980), LessThanOrEqual(year,1990)]" in plan
    assert read_keyed(spark, path, m.BY_GENRE_SCHEMA).count() == stored.count()
