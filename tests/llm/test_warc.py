"""Pages written to web archives and read back."""

from __future__ import annotations

import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from shelfwise.llm.warc import _unzip, assemble_captures, parse_records, read_records, write_archives
from tests.llm.texts import ODD_TEXTS, prose

SCHEMA = "page_id long, url string, html string, note string"


def round_trip(spark, rows: list[tuple], scratch: str) -> list:
    pages = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA).repartition(3)
    write_archives(pages, f"{scratch}/archives", captures_per_file=20)
    return assemble_captures(read_records(spark, f"{scratch}/archives")).collect()


def test_pages_come_back_whole(spark, scratch):
    rng = random.Random(11)
    same, tied = prose(rng, 400), "x" * 1_000
    htmls = [*ODD_TEXTS, same, same, same, tied, tied, "x" * 999, "x" * 999, "a\r\n\r\nWARC/1.1\r\n\r\n" * 3, "\n" * 5, "<p>\r\n\r\n"]
    htmls += [prose(rng, 100) for _ in range(60)]
    rows = [(i * 3, f"https://site.example/{i}?q=é", html) for i, html in enumerate(htmls)]
    found = round_trip(spark, rows, scratch)
    largest = {html: page for page, _, html in rows}
    assert len(found) == len(rows)
    records = {r.page_id: r.response.record_id for r in found}
    for r in found:
        assert r.response.refers_to_record == (None if r.refers_to is None else records[r.refers_to])
        html = htmls[r.page_id // 3]
        raw = (html or "").encode()
        refers = largest[html] if len(raw) >= 1_000 and largest[html] != r.page_id else None
        assert (r.response.payload_bytes, r.response.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (r.refers_to, r.response.record_type) == (refers, "revisit" if refers else "response")
        assert r.response.payload == (None if refers else raw)
        assert r.target_uri == f"https://site.example/{r.page_id // 3}?q=é"
        assert r.request.record_id


def test_files_are_archives_with_three_records_for_each_page(spark, scratch):
    round_trip(spark, [(i, "https://site.example/", f"page {i}") for i in range(50)], scratch)
    kinds = []
    for file in Path(f"{scratch}/archives").glob("part-*"):
        data = gzip.decompress(file.read_bytes())
        assert data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
        kinds += [headers["warc-type"] for headers, _ in parse_records([data])]
    assert sorted(kinds) == ["metadata"] * 50 + ["request"] * 50 + ["response"] * 50


def test_records_are_read_in_pieces():
    # Two made-up records, one of them with a block like the end of a header.
    blocks = [b"a\r\n\r\nb", b"", b"x" * 50]
    data = b"".join(b"WARC/1.1\r\nWARC-Type: t\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in blocks)
    for size in (1, 7, 1_000):
        pieces = [data[i : i + size] for i in range(0, len(data), size)]
        assert [block for _, block in parse_records(pieces)] == blocks
        packed = gzip.compress(data[:40]) + gzip.compress(data[40:])
        assert [block for _, block in parse_records(_unzip(packed))] == blocks


def test_large_pages_come_back(spark, scratch):
    htmls = [str(i) * (5 << 20) for i in range(4)]
    found = round_trip(spark, [(i, "https://site.example/", html) for i, html in enumerate(htmls)], scratch)
    assert sorted((r.page_id, len(r.response.payload)) for r in found) == [(i, 5 << 20) for i in range(4)]


def test_a_damaged_payload_is_an_error(spark, scratch):
    round_trip(spark, [(1, "https://site.example/", "a page")], scratch)
    data = b"".join(gzip.decompress(f.read_bytes()) for f in Path(f"{scratch}/archives").glob("part-*"))
    # Damaged on purpose, without a change of length.
    Path(f"{scratch}/damaged").mkdir()
    Path(f"{scratch}/damaged/part-0").write_bytes(data.replace(b"a page", b"a pagf"))
    with pytest.raises(PythonException, match="is damaged"):
        read_records(spark, f"{scratch}/damaged").collect()


def test_missing_values_and_no_rows(spark, scratch):
    found = round_trip(spark, [(None, None, None), (None, "a\r\nb", "z" * 2_000), (4, None, "z" * 2_000)], scratch)
    assert sorted((str(r.page_id), str(r.target_uri), r.response.payload_bytes) for r in found) == [
        ("4", "None", 2_000), ("None", "None", 0), ("None", "a%0D%0Ab", 2_000),
    ]
    assert round_trip(spark, [], f"{scratch}/none") == []
