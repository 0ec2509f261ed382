import base64
import hashlib

from mercato.llm import warc

SHAPE = "page_id long, url string, html string, digest string"


def test_round_trip(spark, tmp_path):
    html = {1: "<p>one</p>", 2: None, 3: "", 4: "<p>one</p>", 5: "WARC/1.1\r\n\r\ninside \n\n\r\n é", 6: "x" * 100_000, 7: "<p>one</p>", -3: "\r"}
    pages = spark.createDataFrame([(i, "http://a/\n b" if i % 2 else None, h, "own") for i, h in html.items()] + [(None, "u", "h", "own")], SHAPE)
    warc.write_archives(pages, f"{tmp_path}/archive")
    found = {r.record_id: r for r in warc.captures(warc.read_records(spark, f"{tmp_path}/archive")).collect()}
    assert set(found) == {f"urn:capture:{i}" for i in html}
    refers = {4: 1, 7: 1, 3: 2}
    for i, text in html.items():
        capture, payload = found[f"urn:capture:{i}"], (text or "").encode()
        assert capture.response.digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert capture.response.type == ("revisit" if i in refers else "response")
        assert capture.response.refers_to == (f"urn:capture:{refers[i]}" if i in refers else None)
        head, body = bytes(capture.response.content).split(b"\r\n\r\n", 1)
        assert f"Content-Length: {len(payload)}".encode() in head
        assert body == (b"" if i in refers else payload)
        assert bytes(capture.metadata.content) == f"page-id: {i}\r\n".encode() and capture.request.content.startswith(b"GET ")


def test_sizes_and_digests_in_place_of_payloads(spark, tmp_path):
    html = {1: "é\r\n\r\nb", 2: "", 3: "é\r\n\r\nb", 4: None, 5: "y" * 70_000}
    write = spark.createDataFrame([(i, "http://a/", h, "own") for i, h in html.items()], SHAPE)
    warc.write_archives(write, f"{tmp_path}/archive")
    for capture in warc.captures(warc.without_payloads(warc.read_records(spark, f"{tmp_path}/archive"))).collect():
        payload = (html[int(capture.record_id.rsplit(":", 1)[1])] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (capture.response.payload_bytes, capture.response.payload_digest, capture.response.content) == (len(payload), digest, None)
        assert capture.metadata.content and capture.request.content


def test_small_payloads_are_not_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "abcdef", ""), (4, "u", "abcdef", "")], SHAPE)
    warc.write_archives(pages, f"{tmp_path}/archive", min_revisit_bytes=3)
    found = warc.captures(warc.read_records(spark, f"{tmp_path}/archive")).collect()
    assert sorted(r.response.type for r in found) == ["response"] * 3 + ["revisit"]


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], SHAPE), f"{tmp_path}/archive")
    assert warc.captures(warc.read_records(spark, f"{tmp_path}/archive")).count() == 0
