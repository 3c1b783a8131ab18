import base64
import hashlib
import re
import uuid

from keyward.llm import warc
from keyward.session import fresh_dir


def test_archives_give_back_every_page(spark):
    pages = [(n, f"http://example.com/{n} x", html) for n, html in enumerate(
        ["<p>é</p>", "", None, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "<p>é</p>", "line\n" * 5000, "", "end\r\n"])]
    pages += [(-3, None, "<p>é</p>"), (20, "u", "row"), (20, "u", "row"), (20, "u", "other"), (None, "a", "x"), (None, "b", "y")]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, digest string")
    path = fresh_dir(spark, f"test-{uuid.uuid4().hex}")
    warc.write_archives(frame.repartition(3), path)
    rows = warc.transactions(warc.read_archives(spark, path)).collect()
    responses = {r.record_id: bytes(r.response.payload) for r in rows if r.response.kind == "response"}
    payloads = [(html or "").encode() for _, _, html in pages]
    assert sorted(responses.values()) == sorted(set(payloads))
    found = []
    for row in rows:
        page_id = re.fullmatch(r"page-id: (-?\d*)\r\n", bytes(row.metadata.payload).decode())[1]
        own = responses[row.response.refers_to if row.response.kind == "revisit" else row.record_id]
        assert row.response.digest == base64.b32encode(hashlib.sha1(own).digest()).decode()
        assert row.response.payload_bytes == len(own) and row.request.http.startswith("GET ")
        if row.response.kind == "response":
            same = [n for (n, _, _), payload in zip(pages, payloads) if payload == own]
            assert page_id == ("" if None in same else str(min(same))) and row.response.refers_to is None
        found.append((page_id, own))
    assert sorted(found) == sorted(("" if n is None else str(n), payload) for (n, _, _), payload in zip(pages, payloads))


def test_orphans_and_empty_tables(spark):
    lone = [("m", "metadata", "gone", None)]
    row = warc.transactions(spark.createDataFrame(lone, "record_id string, kind string, concurrent_to string, uri string")).first()
    assert row.record_id == "gone" and row.response is None and row.metadata.kind == "metadata"
    path = fresh_dir(spark, f"test-{uuid.uuid4().hex}")
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
