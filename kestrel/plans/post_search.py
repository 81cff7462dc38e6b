"""Word search over the questions and answers of an XML dump."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.keyed import one_row_per_key
from kestrel.operators.text_index import search_text_index, write_text_index
from kestrel.session import run_folder
from kestrel.sources.lines import read_lines, table_path
from kestrel.sources.posts import parse_post_rows

TEXT_ATTRIBUTES = {"Id": "id", "Title": "title", "Body": "body"}
QUERIES = ("fine panel", "Ошибка данные", "naïve sol")
#: Markup in a body: from '<' before a letter or '/' to the next '>'.
_TAG = r"<[\p{L}/][^>]*>"


def post_texts(posts: DataFrame) -> DataFrame:
    """(id, text) of every post: its title, then its body without markup."""
    once = one_row_per_key(posts.where(F.col("id").isNotNull()), ["id"])
    body = F.regexp_replace(F.coalesce("body", F.lit("")), _TAG, " ")
    return once.select("id", F.concat(F.coalesce("title", F.lit("")), F.lit(" "), body).alias("text"))


def index_posts(spark: SparkSession, data_dir: str, path: str) -> None:
    """Store a word index of all posts under ``path``."""
    posts = parse_post_rows(read_lines(spark, table_path(data_dir, "post_lines")), TEXT_ATTRIBUTES)
    write_text_index(post_texts(posts), path)


def search_posts(
    spark: SparkSession, data_dir: str, queries: Sequence[str] = QUERIES, k: int = 10, index: str | None = None
) -> DataFrame:
    """The k posts that match each query best. A stored ``index`` saves reading the posts."""
    if index is None:
        index = run_folder(spark, "post_index")
        index_posts(spark, data_dir, index)
    return search_text_index(spark, index, queries, k)


# DuckDB statement over the raw ``post_lines`` view.
SEARCH_POSTS_SQL = r"""
WITH rec AS (
  SELECT line FROM post_lines
  WHERE regexp_matches(line, '^\s*<row[\s/>]') AND regexp_matches(line, '(/>|</row>)\s*$')
), raw AS (
  SELECT regexp_extract(line, '\sId="([^"]*)"', 1) AS id, regexp_matches(line, '\sId="') AS has_id,
         unnest([regexp_extract(line, '\sTitle="([^"]*)"', 1), regexp_extract(line, '\sBody="([^"]*)"', 1)]) AS part,
         unnest([false, true]) AS body
  FROM rec
), plain AS (
  SELECT id, body, replace(replace(replace(replace(replace(replace(part,
         '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&amp;', '&') AS part
  FROM raw WHERE has_id
), text AS (
  SELECT id, any_value(part) FILTER (WHERE NOT body) || ' ' ||
         any_value(regexp_replace(part, '<[\p{L}/][^>]*>', ' ', 'g')) FILTER (WHERE body) AS text
  FROM plain GROUP BY id
), words AS (
  SELECT id, list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS words FROM text
), total AS (SELECT count(*) AS texts, avg(len(words)) AS usual FROM words),
posting AS (
  SELECT id, word, count(*) AS times, any_value(length) AS length
  FROM (SELECT id, len(words) AS length, unnest(words) AS word FROM words) GROUP BY id, word
), query AS (
  SELECT DISTINCT query, unnest(string_split(lower(query), ' ')) AS word
  FROM (VALUES ('fine panel'), ('Ошибка данные'), ('naïve sol')) q(query)
), known AS (SELECT word, count(*) AS n FROM posting GROUP BY word),
score AS (
  SELECT query, id, round(sum(ln(1 + (texts - n + 0.5) / (n + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * length / usual)), 6) AS score
  FROM posting JOIN query USING (word) JOIN known USING (word), total GROUP BY query, id
), ranked AS (
  SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, id)::INTEGER AS rank, id, score FROM score
)
SELECT query, rank, id, score FROM ranked WHERE rank <= 10
"""
