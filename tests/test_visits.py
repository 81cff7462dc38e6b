"""Visits and moves against a plain walk over each visitor's views. All views are made up."""

import datetime as dt
import random
from collections import Counter

from kestrel.plans.visits import funnel, sessions, transitions

START = dt.datetime(2024, 3, 1, 23, 0)
SCHEMA = "uid string, event_time timestamp, timestamp timestamp, partition int, offset bigint, domain string"


def views(seed):
    draw = random.Random(seed)
    for i in range(1500):
        # pauses near half an hour, and one visitor with most views
        second = draw.choice([0, 1799, 1800, 1801, 3600]) * draw.randrange(8) + draw.choice([0, 0, 1, 59, 60])
        uid = draw.choice(["busy"] * 6 + ["a", "b", "c", "", None])
        time = None if draw.random() < 0.02 else START + dt.timedelta(seconds=second)
        yield uid, time, START + dt.timedelta(seconds=draw.randrange(3)), i % 3, i, draw.choice(["x.ru", "X.ru", "y.com", None])


def test_visits_and_moves(spark):
    rows = list(views(9))
    visits, moves = [], Counter()
    for uid in ("busy", "a", "b", "c"):
        visit = None
        for _, time, sent, part, offset, domain in sorted((r for r in rows if r[0] == uid and r[1]), key=lambda r: r[1:5]):
            if visit is None or (time - visit["end"]).total_seconds() >= 1800:
                visit = {"uid": uid, "start": time, "views": 0, "domains": set(), "at": None}
                visits.append(visit)
            visit["end"] = time
            visit["views"] += 1
            if domain:
                visit["domains"].add(domain)
                if visit["at"] not in (None, domain):
                    moves[visit["at"], domain, uid] += 1
                visit["at"] = domain
    df = spark.createDataFrame(rows, SCHEMA)
    want = sorted((v["uid"], v["start"], v["end"], v["views"], len(v["domains"])) for v in visits)
    assert sorted(tuple(r) for r in sessions(df).collect()) == want
    got = {(r.from_domain, r.to_domain): (r.moves, r.visitors) for r in transitions(df).collect()}
    pairs = {key[:2] for key in moves}
    assert got == {
        p: (sum(n for key, n in moves.items() if key[:2] == p), sum(key[:2] == p for key in moves)) for p in pairs
    }


def test_funnel_follows_the_order_of_views(spark):
    rows, steps = list(views(12)), (".ru", "x.ru", ".com")
    reached = []
    for uid in ("busy", "a", "b", "c"):
        end, step = None, 0
        for _, time, _, _, _, domain in sorted((r for r in rows if r[0] == uid and r[1]), key=lambda r: r[1:5]):
            if end is None or (time - end).total_seconds() >= 1800:
                step = 0
            end = time
            if step < len(steps) and domain and domain.endswith(steps[step]):
                step += 1
                reached.append((step, uid))
    found = funnel(spark.createDataFrame(rows, SCHEMA), steps).collect()
    assert [tuple(r) for r in sorted(found)] == [
        (n, host, sum(s == n for s, _ in reached), len({u for s, u in reached if s == n})) for n, host in enumerate(steps, 1)
    ]
    nowhere = funnel(spark.createDataFrame([], SCHEMA), steps).collect()
    assert [(r.step, r.sessions, r.visitors) for r in sorted(nowhere)] == [(1, 0, 0), (2, 0, 0), (3, 0, 0)]
