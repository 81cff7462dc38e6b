"""Links and groups against all pairs by brute force. All texts are made up."""

import random

from kestrel.llm.components import connected_components
from kestrel.llm.jaccard_join import join_documents, runs_needed

SCHEMA = "doc_id bigint, text string, size string, path string, copies string"


def shingles(text):
    words = (text or "").lower().split()
    width = min(5, len(words)) or 1
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def expected(rows):
    sets = {row[0]: shingles(row[1]) for row in rows}
    links, group = dict.fromkeys(sets, 0), {d: d for d in sets}
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if either == 0 or both >= 0.8 * either:
                links[a] += 1
                links[b] += 1
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {(d, group[d], links[d]) for d in ids}


def joined(spark, rows):
    return {tuple(r) for r in join_documents(spark.createDataFrame(rows, SCHEMA)).collect()}


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def test_matches_all_pairs(spark):
    draw = random.Random(5)
    texts = []
    for _ in range(40):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.randrange(1, 300))]
        texts += [edited(draw, words, draw.randrange(5)) for _ in range(draw.randrange(1, 6))]
    texts += [texts[0]] * 3 + [None, "", " \n", "One two", "one  TWO", "one two three"]
    rows = [(i, text, "a", "b", "c") for i, text in enumerate(texts)]
    assert joined(spark, rows) == expected(rows)


def test_large_groups_are_compared_in_blocks(spark):
    """More near copies than a bucket holds, beside texts that share only a passage."""
    draw = random.Random(6)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, edited(draw, base, 1), "", "", "") for i in range(600)]
    passage = " ".join(f"p{i}" for i in range(60))
    for i in range(600, 900):
        rest = " ".join(f"r{draw.randrange(10**6)}" for _ in range(60))
        rows.append((i, f"{passage} {rest}", "", "", ""))
    assert joined(spark, rows) == expected(rows)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text, "", "", "")] * 2 + [(2, text + " more", "", "", "")]
    assert joined(spark, rows) == {(1, 1, 1), (2, 1, 1)}
    assert joined(spark, []) == set()


def test_long_chains_form_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a bigint, b bigint")
    found = {tuple(r) for r in connected_components(edges).collect()}
    assert found == {(i, 0) for i in range(1, 201)} | {(501, 500)}


def test_runs_for_recall():
    assert runs_needed(0.8, 0.9) == 1 and runs_needed(0.8, 0.9999) == 4
