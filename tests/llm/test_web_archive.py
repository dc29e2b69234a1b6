"""Derived web-archive records, from responses made up for these tests."""

import base64
import hashlib
import json

from reviewflow.llm.web_archive import derivatives, plain_text, warc_records

SCHEMA = "record_id string, target_uri string, date string, block binary, type string"
PAGE = "<html><head><title>A &amp; B</title><script>var x='<p>no</p>'</script></head><body><!-- no --><p>Café <b>one</b><br>two &lt; 3</p><a href='/x?a=1&amp;b=2'>link</a></body>"


def test_records_link_back_to_their_response(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=iso-8859-1\r\nX-A: b: c\r\n\r\n" + PAGE.encode("iso-8859-1")
    rows = [("<urn:1>", "http://a", "2024-01-01T00:00:00Z", bytearray(block), "x")]
    records = {r.type: r for r in warc_records(derivatives(spark.createDataFrame(rows, SCHEMA))).collect()}
    text, about = records["conversion"], records["metadata"]
    assert bytes(text.content).decode() == "A & B\nCafé one\ntwo < 3\nlink"
    assert json.loads(about.content) == {"title": "A & B", "links": ["/x?a=1&b=2"], "content_length": len(PAGE)}
    for r in records.values():
        assert (r.refers_to, r.target_uri, r.http_status, dict(r.http_headers)["x-a"]) == ("<urn:1>", "http://a", 200, "b: c")
        assert r.source_digest == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        assert f"Content-Length: {len(r.content)}".encode() in head and rest == bytes(r.content) + b"\r\n\r\n"
    assert text.record_id != about.record_id


def test_odd_responses(spark):
    rows = [(None, None, None, None, None), ("<2>", "u", "d", bytearray(b""), ""), ("<3>", "u", "d", bytearray(b"HTTP/1.1 x\r\n\r\n\xff\xfe<p"), ""), ("<3>", "u", "d", bytearray(b"HTTP/1.1 x\r\n\r\n\xff\xfe<p"), "")]
    got = derivatives(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 8
    assert derivatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert plain_text("<p>open <script>never closed") == "open"


def test_text_after_custom_and_self_closed_elements_stays(spark):
    tags = ["<svg-icon></svg-icon>", "<svg/>", "<SVG class='a > b' />", "<template-card>in</template-card>", "<script-note>in</script-note>"]
    for tag in tags:
        assert plain_text(f"<p>one</p>{tag}<p>two</p><svg><text>no</text></svg>three").replace("in\n", "") == "one\ntwo\nthree", tag
    assert plain_text("one<svg\nwidth='1/'><path d='M0'/>no</svg><script>no</script ><style/>no</style>two") == "one two"
    page = "".join(f"{tag}<a href='/{k}'>x</a>" for k, tag in enumerate(tags))
    about = derivatives(spark.createDataFrame([("<1>", "u", "d", bytearray(page.encode()), "")], SCHEMA)).filter("type = 'metadata'").first()
    assert json.loads(about.content)["links"] == [f"/{k}" for k in range(len(tags))]


def test_headers_and_digest_of_the_source_are_kept(spark):
    lines = ["HTTP/1.1 200 OK", "Set-Cookie: a=1", "Set-Cookie: b=2", "Link: </x>;", "  rel=next", "Content-Type: text/html"]
    headers = [("set-cookie", "a=1"), ("set-cookie", "b=2"), ("link", "</x>; rel=next"), ("content-type", "text/html")]
    for end in ("\r\n", "\n"):
        block = (end.join(lines) + 2 * end + "<p>one</p>\r\n\r\n<p>two</p>").encode()
        records = warc_records(derivatives(spark.createDataFrame([("<1>", "u", "d", bytearray(block), "")], SCHEMA))).collect()
        assert {r.type: bytes(r.content).decode() for r in records}["conversion"] == "one\ntwo"
        for r in records:
            assert [tuple(h) for h in r.http_headers] == headers
            fields = dict(f.split(": ", 1) for f in bytes(r.record).partition(b"\r\n\r\n")[0].decode().split("\r\n")[1:])
            assert fields["Source-Digest"] == r.source_digest == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
            assert [(h["name"], h["value"]) for h in json.loads(fields["Source-HTTP-Headers"])] == headers
