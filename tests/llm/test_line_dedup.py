"""Boilerplate lines against a plain count of distinct sites. All texts are made up."""

import random
from collections import defaultdict

from kestrel.llm.line_dedup import remove_boilerplate

SCHEMA = "doc_id bigint, text string, source string, removed_lines string, line string"


def expected(rows, min_sites):
    sites, first = defaultdict(set), {}
    for doc, text, site, *_ in sorted(rows, key=lambda r: r[0]):
        for at, line in enumerate((text or "").split("\n")):
            if line.strip(" "):
                sites[line.strip(" ")].update([site] if site is not None else [])
                first.setdefault(line.strip(" "), (doc, at))
    result = {}
    for doc, text, *_ in rows:
        if text is None:
            result[doc] = None
            continue
        lines = text.split("\n")
        result[doc] = "\n".join(
            line
            for at, line in enumerate(lines)
            if len(sites[line.strip(" ")]) < min_sites or first[line.strip(" ")] == (doc, at)
        )
    return result


def clean(spark, rows, **options):
    return {r.doc_id: r for r in remove_boilerplate(spark.createDataFrame(rows, SCHEMA), **options).collect()}


def test_matches_exact_counts_around_the_limit(spark):
    draw = random.Random(3)
    rows = []
    for doc in range(300):
        lines = [f"line {draw.randrange(60)}" for _ in range(draw.randrange(6))]
        lines += ["", f" on {draw.choice([9, 10, 11])} sites "] + [f"own {doc}"] * draw.randrange(2)
        site = None if doc % 29 == 0 else f"s{draw.randrange(14)}"
        rows.append((doc, "\n".join(lines), site, "x", "y"))
    for min_sites in (3, 10, 13):
        got = clean(spark, rows, min_sites=min_sites)
        assert {d: r.text for d, r in got.items()} == expected(rows, min_sites)


def test_nulls_long_texts_and_other_columns(spark):
    rows = [(i, "shared\n" + "own %d\n" % i * 20_000, f"s{i}", "old", "kept") for i in range(4)]
    rows += [(10, None, "s9", None, None), (11, "", "s9", None, None), (12, "shared", None, "", "")]
    got = clean(spark, rows, min_sites=4)
    assert got[0].text == rows[0][1] and got[0].removed_lines == 19_999 * 0
    assert got[1].text == "own 1\n" * 20_000 and got[1].removed_lines == 1 and got[1].line == "kept"
    assert got[10].text is None and got[11].text == "" and got[12].text == ""


def prose(draw, count):
    return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(count))


def test_two_sites_make_a_long_line_boilerplate(spark):
    draw = random.Random(8)
    passage, middling = prose(draw, 60), prose(draw, 30)
    own = [prose(draw, 200) for _ in range(4)]
    rows = [(i, f"{own[i]}\n{passage}\n{middling}", f"s{i % 2}", "", "") for i in range(3)]
    article = [prose(draw, 70) for _ in range(5)]
    rows += [(i, "\n".join(article), f"s{i}", "", "") for i in (10, 11)]
    rows += [(12, "\n".join([*article[:4], article[4][:-1]]), "s3", "", "")]
    rows += [(i, f"{own[3]}{i}\n" + prose(draw, 60), "s4", "", "") for i in (20, 21)]
    got = clean(spark, rows)
    assert got[0].text == rows[0][1]
    assert all(got[i].text == f"{own[i]}\n{middling}" for i in (1, 2))
    # copies of a whole document stay whole
    assert all(got[doc].text == text for doc, text, *_ in rows[3:])


def test_short_sentences_stay_unless_chance_cannot_explain_them(spark):
    draw = random.Random(4)
    common = ["and", "to", "the", "of", "with"]
    rows = []
    for doc in range(1200):
        lines = [" ".join(draw.choices(common, k=12)) + f" w{doc} {n}" for n in range(4)]
        lines += [draw.choice(common).title() + "."] * (doc % 4 == 0)
        lines += ["All rights reserved."] * (doc % 20 == 0) + ["Thank you."] * (doc in range(0, 1200, 1000))
        rows.append((doc, "\n".join(lines), f"s{draw.randrange(20)}", "", ""))
    got = clean(spark, rows)
    for doc, text, *_ in rows:
        assert got[doc].text == (text.replace("\nAll rights reserved.", "") if doc else text)


def test_scripts_without_spaces(spark):
    draw = random.Random(9)
    shared = "本网站的所有内容均受版权保护，未经许可不得转载或使用。"
    own = ["".join(chr(draw.randrange(0x4E00, 0x9FA0)) for _ in range(40)) for _ in range(15)]
    got = clean(spark, [(i, f"{own[i]}\n{shared}", f"s{i}", "", "") for i in range(15)])
    assert [got[i].text for i in range(15)] == [f"{own[0]}\n{shared}", *own[1:]]


def test_usual_limits_match_exact_counts(spark):
    draw = random.Random(11)
    middling, passages = ([prose(draw, n) for _ in range(12)] for n in (8, 60))
    rows = []
    for doc in range(260):
        lines = [prose(draw, 30)] + draw.sample(middling, 2) + draw.sample(passages, 1) * (doc % 5 == 0)
        rows.append((doc, "\n".join(lines), f"s{draw.randrange(9) if lines[1] in middling[:6] else draw.randrange(14)}", "", ""))
    spread = expected(rows, 10), expected(rows, 2)
    got = clean(spark, rows)
    for doc, text, *_ in rows:
        kept = [line for line in text.split("\n") if line in spread[line in passages][doc].split("\n")]
        assert got[doc].text.split("\n") == kept


def test_empty_table(spark):
    assert clean(spark, []) == {}
