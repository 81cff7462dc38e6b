"""Predicted scores: held-out error, and the best unseen movies against a plain search."""

import random

from kestrel.plans.recommendations import learn_tastes, prediction_errors, recommend_movies, unseen_movies, user_scores


def made_up_scores(seed, users=60, movies=40):
    draw = random.Random(seed)
    appeal = [draw.uniform(-1.5, 1.5) for _ in range(movies)]
    for u in range(users):
        # the last user scored everything, the one before all but three movies
        share = {users - 1: movies, users - 2: movies - 3}.get(u, draw.randrange(1, 20))
        for m in draw.sample(range(movies), share):
            yield f"u{u}", m, 3 + appeal[m] + draw.uniform(-0.5, 0.5)


def test_unseen_movies_are_the_best_predicted(spark):
    rows = list(made_up_scores(3))
    scores = spark.createDataFrame(rows, "userid string, movieid int, score double")
    mean, movies, users = learn_tastes(scores)
    appeal = {r.movieid: r.appeal for r in movies.collect()}
    kindness = {r.userid: r.kindness for r in users.collect()}
    seen = {(u, m) for u, m, _ in rows}
    got = {}
    for r in unseen_movies(scores, 10).collect():
        assert (r.userid, r.movieid) not in seen
        assert abs(r.predicted - (mean + appeal[r.movieid] + kindness[r.userid])) < 1e-9
        got.setdefault(r.userid, {})[r["rank"]] = (r.movieid, r.predicted)
    for user in kindness:
        best = sorted((mean + appeal[m] + kindness[user] for m in appeal if (user, m) not in seen), reverse=True)[:10]
        ranked = got.get(user, {})
        assert sorted(ranked) == list(range(1, len(best) + 1))
        assert len({m for m, _ in ranked.values()}) == len(best)
        assert all(abs(ranked[i + 1][1] - p) < 1e-9 for i, p in enumerate(best))


def test_error_on_hidden_scores(spark, tmp_path, sf001):
    scores = spark.createDataFrame(list(made_up_scores(4)), "userid string, movieid int, score double")
    error, plain = prediction_errors(scores, str(tmp_path / "hidden"))
    assert error < 0.7 * plain
    recommend_movies(spark, sf001, target=str(tmp_path / "stored"))
    stored = spark.read.parquet(str(tmp_path / "stored"))
    assert stored.count() > 100
    rows = stored.collect()
    mean = sum(r.score for r in rows) / len(rows)
    squares = [sum((r.score - guess(r)) ** 2 for r in rows) for guess in (lambda r: r.predicted, lambda r: mean)]
    assert squares[0] <= 1.05**2 * squares[1]


def test_without_scores(spark, tmp_path):
    ratings = spark.createDataFrame([("u", "1", "x"), (None, "1", "3"), ("u", "2", "3")], "userId string, movieId string, rating string")
    scores = user_scores(ratings, spark.createDataFrame([(1,)], "movieid int"))
    assert scores.collect() == [] and unseen_movies(scores).collect() == []
    assert prediction_errors(scores, str(tmp_path / "hidden")) is None
