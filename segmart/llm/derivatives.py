"""Derive metadata and plain-text records from archived web responses.

Every response becomes a ``metadata`` record with its links and page
properties and a ``conversion`` record with its readable text, in the form of
the WARC 1.1 format.  Both refer to the response record by its identifier and
carry over its headers and digests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmart.sources.tables import read_table

RECORD = ("record_type string, record_id string, refers_to string, target_uri string, content_type string, "
          "headers map<string,string>, block_digest string, payload_digest string, content string")

# Elements whose content is not text of the page. Text in a head belongs to the body: it ends the head, also where no tag does.
HIDDEN = ("script", "style", "template", "noscript", "iframe", "svg")
# Elements that begin and end a line of text.
BLOCKS = ("address article aside blockquote br caption dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
          "header hr li main nav ol option p pre section table td th tr ul").split()
# Tags and comments; a "<" that begins neither is text. Quoted attribute values may hold ">".
TAG = re.compile(r"""<(?:!--|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|[!?][^>]*>)""")
ATTRIBUTE = re.compile(r"""([a-zA-Z][\w:-]*)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")


def digest(content: str | bytes) -> str:
    """Labelled SHA-1 digest as the archive format writes it."""
    content = content.encode("utf-8", "surrogatepass") if isinstance(content, str) else content
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(*parts: str) -> str:
    """Identifier that follows from the parts, so that a repeated run gives the same records."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"


def read_page(page: str) -> tuple[str, dict[str, list[str]]]:
    """Readable text of an HTML page, one line per block, and its title, language, links and descriptions."""
    text, meta, at = [], {"title": [], "lang": [], "outlink": [], "description": []}, 0
    lower = page.lower() if len(page.lower()) == len(page) else page
    hidden = ""
    while found := TAG.search(page, at):
        if not hidden:
            text.append(page[at:found.start()].replace("\n", " "))
        at, name = found.end(), (found[2] or "").lower()
        if found[0] == "<!--":
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else len(page)
            continue
        values = {k.lower(): html.unescape(a or b or c) for k, a, b, c in ATTRIBUTE.findall(found[3])} if found[3] else {}
        if found[1]:
            hidden = "" if name == hidden else hidden
        elif name in ("script", "style", "title"):  # no tags inside: goes on to its end tag
            end = lower.find(f"</{name}", at)
            end = end if end >= 0 else len(page)
            if name == "title":
                meta["title"].append(" ".join(html.unescape(page[at:end]).split()))
            at = end
        elif name in HIDDEN and not hidden:
            hidden = name
        elif name == "body":
            hidden = ""
        if name == "html" and values.get("lang"):
            meta["lang"].append(values["lang"])
        elif name == "a" and values.get("href"):
            meta["outlink"].append(values["href"])
        elif name == "meta" and values.get("name", "").lower() == "description":
            meta["description"].append(values.get("content", ""))
        if name in BLOCKS:
            text.append("\n")
    if not hidden:
        text.append(page[at:].replace("\n", " "))
    lines = (" ".join(line.split()) for line in html.unescape("".join(text)).split("\n"))
    return "\n".join(line for line in lines if line), meta


def link_to(base: str, link: str) -> str:
    try:
        return urljoin(base, link)
    except ValueError:  # not an address
        return link


def derive(source: str, uri: str, page: str) -> list[dict]:
    """The metadata and the conversion record of one response; ``source`` is the response's identifier."""
    text, meta = read_page(page)
    meta["outlink"] = [link_to(uri, link) for link in meta["outlink"]]
    fields = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, values in meta.items() for value in values if value)
    made, payload = [], digest(page)
    for kind, mime, content in (("metadata", "application/warc-fields", fields), ("conversion", "text/plain", text)):
        made.append({"record_type": kind, "record_id": record_id(kind, source), "refers_to": source, "target_uri": uri,
                     "content_type": mime, "block_digest": digest(content), "payload_digest": payload, "content": content})
    return made


def build_derivatives(responses: DataFrame, id_col: str, uri_col: str, html_col: str,
                      header_cols: tuple[str, ...] = ()) -> DataFrame:
    """Two records for every response: ``id_col``, then the columns of ``RECORD``.

    A response is known by its id, address and content, so repeated rows give
    equal records.  ``payload_digest`` is that of the response's content, and
    ``headers`` keeps the columns named in ``header_cols`` as text, without NULL
    values.  A NULL address or page counts as empty; its records are empty too.
    """
    def convert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [{"_id": row.id, "headers": row.headers, **record} for row in frame.itertuples()
                    for record in derive(record_id("response", str(row.key), row.uri, digest(row.html)), row.uri, row.html)]
            yield pd.DataFrame(rows, columns=["_id", *[c.split()[0] for c in RECORD.split(", ")]])

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    given = F.map_filter(F.create_map(*[x for name in header_cols for x in (F.lit(name), F.col(name).cast("string"))])
                         if header_cols else F.create_map().cast("map<string,string>"), lambda _, value: value.isNotNull())
    kind = responses.schema[id_col].dataType.simpleString()
    return (responses.select(F.col(id_col).alias("id"), text(id_col).alias("key"), text(uri_col).alias("uri"),
                             text(html_col).alias("html"), given.alias("headers"))
            .mapInPandas(convert, f"_id {kind}, {RECORD}").withColumnRenamed("_id", id_col))


def warc_record(row: dict, date: str) -> bytes:
    """One record as a gzip member; members may be joined to an archive file."""
    body = row["content"].encode("utf-8", "surrogatepass")
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: {row['record_id']}", f"WARC-Date: {date}",
             f"WARC-Refers-To: {row['refers_to']}", f"WARC-Target-URI: {''.join(row['target_uri'].split())}",
             f"WARC-Block-Digest: {row['block_digest']}", f"WARC-Refers-To-Payload-Digest: {row['payload_digest']}",
             *[f"WARC-Source-{name}: {' '.join(value.split())}" for name, value in sorted(dict(row["headers"] or {}).items())],
             f"Content-Type: {row['content_type']}", f"Content-Length: {len(body)}"]
    return gzip.compress("\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def to_members(records: DataFrame, date: str) -> DataFrame:
    """``(target_uri, record_id, member)``: every record as it stands in an archive file, dated ``date``."""
    @F.pandas_udf("binary")
    def pack(rows: pd.DataFrame) -> pd.Series:
        return pd.Series([warc_record(row, date) for row in rows.to_dict("records")], dtype=object)

    return records.select("target_uri", "record_id", pack(F.struct(*[c.split()[0] for c in RECORD.split(", ")])).alias("member"))


def page_derivatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata and plain-text records of all stored web pages."""
    return build_derivatives(read_table(spark, base_dir, "pages"), "page_id", "url", "html")
