import gzip

import pytest
from pyspark.sql import functions as F

from segmart.llm.derivatives import build_derivatives, digest, read_page, to_members, warc_record

PAGE = """<!DOCTYPE html><html lang="en"><head><meta name="description" content="A &amp; B"><title>The  title</title>
<style>p{}</style></head><body><script>var t="</p><b>no</b>";</script><!-- <p>no</p> --><h1>One &lt; two</h1>
<p title="a > b">First <b>bold</b>
line<br>second<p>1 < 2 <a href='/next'>more</a><noscript>hidden</noscript></body></html>"""


def test_page_gives_text_and_properties():
    text, meta = read_page(PAGE)
    assert text == "One < two\nFirst bold line\nsecond\n1 < 2 more"
    assert meta == {"title": ["The title"], "lang": ["en"], "outlink": ["/next"], "description": ["A & B"]}
    for odd in ("", "<", "<p", "a<!-- open", "<script>never closed", "<a href='x", "<" * 50000, "<a '" * 20000, "<!--" * 50000):
        read_page(odd)


def test_records_link_back_to_their_response(spark):
    rows = [(1, "http://a.example/x", PAGE, "200", "k"), (1, "http://a.example/x", PAGE, "200", "k"), (2, None, None, None, None),
            (None, "http://[bad", "<a href='//[x'>t</a>", "404", ""), (3, "u", "", None, "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, status string, content string")
    records = build_derivatives(pages, "page_id", "url", "html", ("status",))
    got = [r.asDict() for r in records.collect()]
    assert len(got) == 10 and len({r["record_id"] for r in got}) == 8
    for r in got:
        assert r["block_digest"] == digest(r["content"])
    by = {(r["page_id"], r["record_type"]): r for r in got}
    text, meta = by[1, "conversion"], by[1, "metadata"]
    assert text["refers_to"] == meta["refers_to"] and text["payload_digest"] == digest(PAGE) and text["headers"] == {"status": "200"}
    assert "outlink: http://a.example/next\r\n" in meta["content"] and by[2, "conversion"]["content"] == ""
    # An archive member read back gives its headers and content.
    members = {r.record_id: bytes(r.member) for r in to_members(records, "2024-01-01T00:00:00Z").collect()}
    head, body = gzip.decompress(members[text["record_id"]]).decode().split("\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
    assert fields["WARC-Refers-To"] == text["refers_to"] and fields["WARC-Source-status"] == "200"
    assert body == text["content"] + "\r\n\r\n" and int(fields["Content-Length"]) == len(text["content"].encode())
    assert warc_record(text, "2024-01-01T00:00:00Z") == members[text["record_id"]]
    assert build_derivatives(pages.where(F.lit(False)), "page_id", "url", "html").count() == 0


@pytest.mark.parametrize("page", ["<head><title>t</title><p>Hello world", "<html><head><title>t</title>Hello world</html>",
                                  "<title>t</title><meta name=a content=b><div>Hello world", "<head><noscript><link href=x></noscript><body>Hello world",
                                  "<head><script>x</script></head>Hello <b>world</b>"])
def test_pages_may_leave_out_tags(page):
    assert read_page(page)[0] == "Hello world"
