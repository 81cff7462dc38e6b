"""Ranked search against a plain count of words. All texts are made up."""

import math
import random
import re
from collections import Counter

from kestrel.operators.text_index import search_text_index, write_text_index
from kestrel.plans.post_search import post_texts
from kestrel.session import run_folder


def expected(texts, queries, k):
    words = {i: [w.lower() for w in re.findall(r"[^\W_]+", text or "")] for i, text in texts}
    usual = sum(map(len, words.values())) / len(words)
    holding = Counter(w for found in words.values() for w in set(found))
    result = set()
    for query in queries:
        scores = []
        for i, found in words.items():
            shared = {w.lower() for w in re.findall(r"[^\W_]+", query)} & set(found)
            score = sum(
                math.log(1 + (len(words) - holding[w] + 0.5) / (holding[w] + 0.5))
                * 2.2 * found.count(w) / (found.count(w) + 0.3 + 0.9 * len(found) / usual)
                for w in shared
            )
            if shared:
                scores.append((-round(score, 6), i))
        result |= {(query, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])}
    return result


def test_best_texts_of_each_query(spark):
    draw = random.Random(5)
    words = ["the"] * 40 + ["Ünit", "x1", "Дом", "naïve", "don't", "a_b", "<b>"] + [f"w{i}" for i in range(50)]
    texts = [(f"t{i}", " ".join(draw.choices(words, k=draw.randrange(80)))) for i in range(400)]
    texts += [("same1", "twin x1"), ("same2", "twin x1"), ("empty", ""), ("none", None)]
    path = run_folder(spark, "test-index")
    write_text_index(spark.createDataFrame(texts, "id string, text string"), path)
    queries = ["the", "X1 x1 дом", "w3 W7 unknown", "twin", "nothing known", "", "a b"]
    found = search_text_index(spark, path, queries, 7)
    assert {tuple(r) for r in found.collect()} == expected(texts, queries, 7)


def test_search_reads_only_its_words(spark):
    path = run_folder(spark, "test-index")
    write_text_index(spark.createDataFrame([("1", "one two")], "id string, text string"), path)
    plan = search_text_index(spark, path, ["two"])._jdf.queryExecution().toString()
    assert "PushedFilters: [In(word, [two])" in plan or "EqualTo(word,two)" in plan


def test_empty_index(spark):
    path = run_folder(spark, "test-index")
    write_text_index(spark.createDataFrame([], "id string, text string"), path)
    assert search_text_index(spark, path, ["a"]).collect() == []


def test_markup_is_no_text(spark):
    rows = [("1", "a < b", "<p>one</p>x<Ж y>2 < 3 <b"), ("2", None, None), (None, "x", "y")]
    texts = post_texts(spark.createDataFrame(rows, "id string, title string, body string")).collect()
    assert {r.id: r.text for r in texts} == {"1": "a < b  one x 2 < 3 <b", "2": " "}
