"""Web archives: round trips of made-up pages."""

import base64
import gzip
import hashlib
import io

import pytest

from kestrel.llm import warc
from kestrel.llm.storage import file_system
from kestrel.session import run_folder

SCHEMA = "page_id bigint, url string, html string, page string"


def archived(spark, tmp_path, rows):
    rows = [(*row, "x") for row in rows]
    folder = tmp_path / "pages.parquet"
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder))
    return {r.page_id: r for r in warc.archive_pages(spark, str(tmp_path)).collect()}


def test_every_page_comes_back(spark, tmp_path):
    texts = ["<p>é</p>", None, "", "<p>é</p>", "WARC/1.1\r\n\r\n", "x" * 3_000_000, "\r\n", "a\0b"]
    rows = [(50 - i, [None, "http://a/ü b\r\nc: d", ""][i % 3], t) for i, t in enumerate(texts)]
    found = archived(spark, tmp_path, rows)
    first = {}
    for page_id, _, text in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", page_id)
    assert len(found) == len(rows)
    for page_id, _, text in rows:
        payload, row = (text or "").encode(), found[page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original = first[text or ""]
        assert row.refers_to == (None if original == page_id else original)
        assert row.record_type == ("response" if original == page_id else "revisit")


def test_repeated_ids_keep_their_payloads(spark, tmp_path):
    rows = [(1, "", "a"), (2, "", "a"), (2, "", "own"), (3, "", "own"), (3, "", "own"), (4, "", "a")]
    folder = tmp_path / "pages.parquet"
    spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).write.parquet(str(folder))
    found = warc.archive_pages(spark, str(tmp_path)).collect()
    own = base64.b32encode(hashlib.sha1(b"own").digest()).decode()
    assert sorted((r.page_id, r.payload_digest == own, r.refers_to or 0) for r in found) == [
        (1, False, 0), (2, False, 1), (2, True, 0), (3, True, 2), (3, True, 2), (4, False, 1),
    ]


def test_empty_table(spark, tmp_path):
    assert archived(spark, tmp_path, []) == {}


def test_members_can_be_read_alone(spark):
    """One gzip stream in, one gzip member a record out, with the same bytes in the same order."""
    records = [warc.encode_record(i, f"http://a/{i}", b"page %d" % i * i, None) for i in range(20)]
    folder = run_folder(spark, "test-archive")
    files, root = file_system(folder)
    files.create_dir(root)
    with files.open_output_stream(f"{root}/one.warc.gz", compression=None) as out:
        out.write(gzip.compress(b"".join(records)))
    paths = spark.createDataFrame([(f"{folder}/one.warc.gz",)], "archive string")
    index = warc.normalise_archives(paths, f"{folder}/new").orderBy("offset").collect()
    files, path = file_system(index[0].archive)
    with files.open_input_file(path) as source:
        assert [gzip.decompress(source.read_at(r.length, r.offset)) for r in index] == records
    with files.open_input_stream(f"{path}.index.jsonl") as source:
        assert source.read().count(b"\n") == len(records)


def test_cut_off_archive_is_an_error():
    record = warc.encode_record(1, None, b"page", None)
    with pytest.raises(ValueError, match="ends within"):
        list(warc._members(io.BytesIO(record[:-6]), io.BytesIO()))
