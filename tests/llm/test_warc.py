import base64
import hashlib
import time

import pytest

from venuespread.llm.warc import derivatives, described, plain_text

PAGE = """<!DOCTYPE html><html lang="en"><head><title>A &amp; B</title><style>p{}</style><script>var t="</p><b>";</script></head>
<body><!-- <p>hidden</p> --><h1>Head</h1><p>One <b>b</b>old &lt;tag&gt;<br>two<p>1 < 2 é<a href="/x?a=1&amp;b=2">link</a><a href='http://[bad'>no</a></body>"""  # an invented page


def test_plain_text():
    assert plain_text(PAGE) == "Head\nOne bold <tag>\ntwo\n1 < 2 élinkno"
    assert plain_text("a<script>never closed <p>x") == "a"
    assert plain_text("") == plain_text("<!-- open") == ""
    assert plain_text("<p>x</p>" * 50000).count("\n") == 49999


def test_records_are_linked(spark):
    rows = [(1, "http://h/p/", PAGE, "<urn:uuid:7>", "HTTP/1.1 200 OK\r\nServer: s\r\n", "2026-01-01T00:00:00Z", "x"), (2, None, None, None, None, None, "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, id string, http string, at string, block string")
    out = {(r.page_id, r.record_type): r for r in derivatives(df, response="id", headers="http", date="at").collect()}
    assert len(out) == 4
    text, meta = out[1, "conversion"], out[1, "metadata"]
    assert text.refers_to == meta.refers_to == "<urn:uuid:7>" and text.record_id != meta.record_id
    assert "outlink: http://h/x?a=1&b=2\r\n" in meta.block and "title: A & B\r\n" in meta.block
    head = dict(line.split(": ", 1) for line in text.headers.split("\r\n")[1:-1])
    sha = lambda s: "sha1:" + base64.b32encode(hashlib.sha1(s.encode()).digest()).decode()
    assert head["WARC-Source-Payload-Digest"] == sha(PAGE) and head["WARC-Block-Digest"] == sha(text.block)
    assert int(head["Content-Length"]) == len(text.block.encode()) and "WARC-Source-Header: Server: s" in text.headers
    assert out[2, "conversion"].block == out[2, "metadata"].block == "" and out[2, "metadata"].refers_to.startswith("<urn:uuid:")


def test_repeated_and_no_rows(spark):
    df = spark.createDataFrame([(1, "u", "<p>a"), (1, "u", "<p>a"), (None, "u", "<p>b")], "page_id long, url string, html string")
    rows = derivatives(df).collect()
    assert len(rows) == 6 and len(set(rows)) == 4
    assert derivatives(df.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<a", "<a href=", "<title>", "<html ", "<p", '<a href="', "</title "])
def test_broken_markup_takes_linear_time(piece):
    page, began = piece * (1_000_000 // len(piece)), time.process_time()  # a deliberately broken page of a megabyte
    described(page, "http://h/")
    plain_text(page)
    assert time.process_time() - began < 5


def test_links_of_broken_tags():
    fields = described("<title>never closed <a href=x <a href='y>z'>1</a> <a name=b>2</a> <a href=last", "http://h/").splitlines()
    assert fields == ["outlink: http://h/x", "outlink: http://h/y>z", "outlink: http://h/last"]
