"""Seeded permutations and random packing: multiset kept, sizes bounded, partitioning irrelevant."""

from collections import Counter

from pyspark.sql import functions as F

from kestrel.operators.sampling import expand_copies, pack_random_groups, packed_lines, shuffle_rows


def ids_df(spark, ids, partitions):
    return spark.createDataFrame([(i,) for i in ids], "id string").repartition(partitions)


IDS = [f"id{i:04d}" for i in range(700)] + ["hot"] * 300 + ["b", "b"]


def test_shuffle_is_a_seeded_permutation(spark):
    a = {(r.pos, r.id) for r in shuffle_rows(ids_df(spark, IDS, 3), seed=5, rows_per_bucket=97).collect()}
    b = {(r.pos, r.id) for r in shuffle_rows(ids_df(spark, IDS, 7), seed=5, rows_per_bucket=97).collect()}
    c = {(r.pos, r.id) for r in shuffle_rows(ids_df(spark, IDS, 3), seed=6, rows_per_bucket=97).collect()}
    assert a == b
    assert a != c
    assert sorted(p for p, _ in a) == list(range(1, len(IDS) + 1))
    assert Counter(i for _, i in a) == Counter(IDS)
    hot = sorted(p for p, i in a if i == "hot")
    assert hot[-1] - hot[0] > 500


def test_packing_keeps_every_id_once(spark):
    for max_size in (1, 3, 5):
        groups = pack_random_groups(ids_df(spark, IDS, 4), seed=9, max_size=max_size, rows_per_bucket=150)
        lines = [r.line for r in packed_lines(groups).collect()]
        sizes = [len(line.split(",")) for line in lines]
        assert all(1 <= s <= max_size for s in sizes)
        assert Counter(x for line in lines for x in line.split(",")) == Counter(IDS)
        assert all(not line.endswith(",") and "\t" not in line for line in lines)
        if max_size == 5:
            assert set(sizes) == {1, 2, 3, 4, 5}


def test_packing_ignores_partitioning(spark):
    def lines(parts):
        groups = pack_random_groups(ids_df(spark, IDS, parts), seed=3, rows_per_bucket=200)
        return sorted(r.line for r in packed_lines(groups).collect())

    assert lines(2) == lines(9)


def test_expand_copies_in_chunks(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 7), ("c", 25)], "id string, n bigint")
    rows = expand_copies(counts, "id", "n", chunk=4).collect()
    got = Counter(r.id for r in rows)
    assert got == {"a": 1, "b": 7, "c": 25}
    occ = sorted(r.occ for r in rows if r.id == "c")
    assert occ == list(range(1, 26))


def test_blank_and_spaced_lines(spark):
    from kestrel.sources.ids import parse_ids

    lines = spark.createDataFrame([("a",), ("b",), ("b",), ("  c ",), ("",), ("d",), ("e",), ("f",)], "line string")
    groups = pack_random_groups(parse_ids(lines), seed=1)
    members = [x for r in packed_lines(groups).collect() for x in r.line.split(",")]
    assert sorted(members) == ["a", "b", "b", "c", "d", "e", "f"]
    assert groups.select(F.max(F.size("ids"))).first()[0] <= 5
