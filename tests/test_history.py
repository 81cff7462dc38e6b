"""Running totals and percentiles against plain loops. All rows are made up."""

import random
from collections import defaultdict

import pytest

from kestrel.operators.history import totals_before
from kestrel.operators.percentiles import exact_percentiles


def test_totals_leave_out_the_present(spark):
    draw = random.Random(2)
    times = [-(2**63), -86401, -1, 0, 1, 86399, 86400, 2**63 - 1, *range(500, 520)]
    rows = [(draw.choice("aaab"), draw.choice(times), float(draw.randrange(10))) for _ in range(800)] + [("c", 5, 1.0)]
    events = spark.createDataFrame(rows, "key string, time bigint, value double")
    want = []
    for key, time, value in rows:
        earlier = [v for k, t, v in rows if k == key and t < time]
        want.append((key, time, value, len(earlier), sum(earlier) if earlier else None))
    found = totals_before(events, "key", "time", "value").select("key", "time", "value", "earlier", "earlier_total")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


@pytest.mark.parametrize("accuracy", [10_000, 50])
def test_percentiles_of_small_and_large_groups(spark, accuracy):
    draw = random.Random(6)
    rows = [("hot", int(draw.lognormvariate(3, 2))) for _ in range(9000)]
    rows += [("ties", draw.choice([1, 1, 7])) for _ in range(500)]
    rows += [("two", 1), ("two", 4), ("one", 3), ("none", None)] + [("gaps", None), ("gaps", 9), ("gaps", 2), ("gaps", 4)]
    values = defaultdict(list)
    for key, value in rows:
        if value is not None:
            values[key].append(value)
    shares = [0.0, 0.5, 0.9, 0.99, 1.0]
    found = exact_percentiles(spark.createDataFrame(rows, "key string, size int"), ["key"], "size", shares, accuracy)
    got = {r["key"]: (r["rows"], r["percentiles"]) for r in found.collect()}
    assert set(got) == set(values)
    for key, group in values.items():
        group.sort()
        want = []
        for share in shares:
            place = share * (len(group) - 1)
            low, high = group[int(place)], group[min(int(place) + 1, len(group) - 1)]
            want.append(low + (high - low) * (place - int(place)))
        assert got[key] == (len(group), pytest.approx(want))
