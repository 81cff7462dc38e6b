"""Judge urls by rules on hosts and paths, held in a sorted array of digests.

A rule is a host followed by a path, such as ``example.com/en/``. It fits its host and
all subdomains when the url's path starts with the rule's path; the longest fitting rule
decides. The rules are hashed to 64-bit keys in one sorted file that every executor
memory-maps. A url's possible rules are probed by binary search, a batch at a time, and
each hit is confirmed against the stored rule text, so a hash collision changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import file_system, read_table
from kestrel.session import run_folder

#: (verdict, rule)
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: The verdict on urls that no rule fits.
NO_RULE = "allow"


class DigestArray:
    """A memory-mapped rule file: keys, text offsets, blocked flags, path lengths, texts."""

    def __init__(self, path: str):
        size, paths = (int(n) for n in np.memmap(path, np.uint64, "r", shape=2))
        at = 16
        self.keys = np.memmap(path, np.uint64, "r", at, size) if size else np.zeros(0, np.uint64)
        at += 8 * size
        self.ends = np.memmap(path, np.uint64, "r", at, size + 1)
        at += 8 * (size + 1)
        self.path_lengths = [int(n) for n in np.memmap(path, np.uint64, "r", at, paths + 1)[1:]]
        at += 8 * (paths + 1)
        self.data = np.memmap(path, np.uint8, "r", at)

    @staticmethod
    def encode(rules: Iterable[tuple[str, str]]) -> bytes:
        """The file's content; of rules given twice the last one counts."""
        entries = sorted(
            (xxhash.xxh64_intdigest(rule.encode()), rule.encode(), verdict == "block")
            for rule, verdict in {rule: verdict for verdict, rule in rules}.items()
        )
        texts = [bytes([blocked]) + rule for _, rule, blocked in entries]
        lengths = {len(rule.decode()) - rule.decode().index("/") for _, rule, _ in entries}
        return b"".join(
            [
                np.array([len(entries), len(lengths)], np.uint64).tobytes(),
                np.array([key for key, _, _ in entries], np.uint64).tobytes(),
                np.cumsum([0, *map(len, texts)], dtype=np.uint64).tobytes(),
                np.array([0, *sorted(lengths)], np.uint64).tobytes(),
                *texts,
                b"\0",
            ]
        )

    def find(self, candidates: list[bytes]) -> list[bool | None]:
        """Per candidate: True if a rule blocks it, False if one allows it, None if none is it."""
        found: list[bool | None] = [None] * len(candidates)
        if not len(self.keys) or not candidates:
            return found
        probes = np.array([xxhash.xxh64_intdigest(text) for text in candidates], np.uint64)
        first = np.searchsorted(self.keys, probes)
        hits = np.flatnonzero(self.keys[np.minimum(first, len(self.keys) - 1)] == probes)
        for i in hits:
            at = int(first[i])
            while at < len(self.keys) and self.keys[at] == probes[i]:
                text = self.data[int(self.ends[at]) : int(self.ends[at + 1])].tobytes()
                if text[1:] == candidates[i]:
                    found[i] = bool(text[0])
                at += 1
        return found


def candidate_rules(host: str, path: str, path_lengths: list[int]) -> list[str]:
    """Every rule text that could fit the url, longest first; equal lengths: longer host first."""
    hosts, at = [host], host.find(".")
    while at >= 0:
        hosts.append(host[at + 1 :])
        at = host.find(".", at + 1)
    starts = [path[:n] for n in path_lengths if n <= len(path)]
    options = [(name, start) for name in hosts for start in starts]
    return [n + s for n, s in sorted(options, key=lambda x: (-len(x[0]) - len(x[1]), -len(x[0])))]


def split_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a url without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(
        F.regexp_extract(rest, r"^[^/?#]*", 0),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(
    urls: DataFrame, rules: Iterable[tuple[str, str]] = SITE_RULES, url: str = "url"
) -> DataFrame:
    """``urls`` with host, path, the longest fitting rule (or null) and the verdict.

    The rule list is a parameter held in memory; its file is copied to each executor.
    Columns of the input named host, path, rule or verdict are replaced.
    """
    spark = urls.sparkSession
    folder = run_folder(spark, "url-rules")
    name = f"rules-{uuid.uuid4().hex}.bin"
    files, path = file_system(folder)
    files.create_dir(path, recursive=True)
    with files.open_output_stream(f"{path}/{name}") as out:
        out.write(DigestArray.encode(rules))
    spark.sparkContext.addFile(f"{folder}/{name}")

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        array = DigestArray(SparkFiles.get(name))
        for hosts, paths in batches:
            options = [
                candidate_rules(h, p, array.path_lengths)
                for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
            ]
            flat = array.find([text.encode() for each in options for text in each])
            rows, at = [], 0
            for each in options:
                hits = zip(each, flat[at : at + len(each)], strict=True)
                rule, blocked = next((x for x in hits if x[1] is not None), (None, None))
                verdict = NO_RULE if rule is None else "block" if blocked else "allow"
                rows.append({"rule": rule, "verdict": verdict})
                at += len(each)
            yield pa.array(rows, pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    host, path_of = split_url(F.col(url))
    judged = urls.withColumns({"host": host, "path": path_of})
    judged = judged.withColumn("verdict", judge("host", "path"))
    return judged.withColumns({"rule": F.col("verdict.rule"), "verdict": F.col("verdict.verdict")})


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled page's host and path, the rule that decides on it, and the verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
