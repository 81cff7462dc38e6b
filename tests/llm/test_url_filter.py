"""Url verdicts against a plain loop over all rules. All urls are made up."""

import random
import re

from kestrel.llm.url_filter import SITE_RULES, DigestArray, judge_urls

SCHEMA = "page_id bigint, url string, host string, rule string"


def expected(url, rules):
    match = re.search(r"://(?s:(.*))", url or "")
    rest = match[1] if match else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    best = None
    for verdict, rule in rules:
        name, _, start = rule.partition("/")
        fits = host == name or host.endswith("." + name)
        if fits and path.startswith("/" + start) and (best is None or len(rule) > len(best[1])):
            best = verdict, rule
    return host, path, best[1] if best else None, best[0] if best else "allow"


def judged(spark, urls, rules):
    rows = [(i, url, "old", "old") for i, url in enumerate(urls)]
    found = judge_urls(spark.createDataFrame(rows, SCHEMA), rules).collect()
    return [tuple(r[c] for c in ("host", "path", "rule", "verdict")) for r in sorted(found)]


def test_matches_a_loop_over_all_rules(spark):
    draw = random.Random(7)
    hosts = ["com", "example.com", "www.example.com", "EXAMPLE.com", "badexample.com", "a.net",
             "net", "x.example.com:80", "user@example.com", "", ".com", "com.", "ü.com", "Ü.COM"]
    paths = ["", "/", "/en", "/en/", "/en/5?q=/es/", "/es/#x", "?/en/", "#", "/fr/a://b", "/EN/\n"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "no scheme.com/en/", "://com/", "a\nb://com/x", "http:///en/", "x" * 10**5]
    many = [(draw.choice(["allow", "block"]), f"{h}{p}") for h in ("com", "a.net", "ü.com")
            for p in ("/", "/e", "/en/", "/en/5")]
    for rules in (SITE_RULES, many, [("block", "/en/")]):
        assert judged(spark, urls, rules) == [expected(u, rules) for u in urls]


def test_no_rules_and_no_urls(spark):
    assert judged(spark, ["http://a.com/"], []) == [("a.com", "/", None, "allow")]
    assert judged(spark, [], SITE_RULES) == []


def test_collisions_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr("xxhash.xxh64_intdigest", lambda text: len(text))
    path = tmp_path / "rules"
    path.write_bytes(DigestArray.encode([("block", "a.com/"), ("allow", "b.com/")]))
    assert DigestArray(str(path)).find([b"a.com/", b"b.com/", b"c.com/", b"x/"]) == [True, False, None, None]
