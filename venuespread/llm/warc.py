"""WARC derivatives: a metadata record and a plain-text conversion record for each archived response.

Both name the response they come from (``WARC-Refers-To``) and carry on its
address, date, HTTP headers and payload digest, so that a text can be traced to
the capture it was made of, and the capture can be checked.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespread.llm.batches import add_columns, table

UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAK = re.compile(r"</?(?:p|div|br|hr|li|[uod]l|d[td]|h[1-6]|t[rdh]|table|article|section|nav|aside|header|footer|main|blockquote|pre|form|option)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
TITLE, TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title\s*>", re.I)
LINK, HREF = re.compile(r"<a\b", re.I), re.compile(r"\bhref\s*=\s*", re.I)
VALUE = re.compile(r"\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)")
HTML, LANGUAGE = re.compile(r"<html\b", re.I), re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)


def attributes(page: str, tag: re.Pattern, name: re.Pattern) -> Iterator[re.Match]:
    """Where ``name`` matches inside tags that begin with ``tag``; no part of the page is read twice, however broken it is."""
    at, end = 0, -1
    while start := tag.search(page, at):
        if start.end() > end:  # a tag goes on to the next bracket
            end = page.find(">", start.end())
            end = len(page) if end < 0 else end
        found = name.search(page, start.end(), end)
        if found:
            yield found
        at = found.end() if found else end


def digest(data: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data.encode("utf-8", "replace")).digest()).decode()


def record_id(*parts: object) -> str:
    """The same identifier for the same parts, whichever task writes it."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(0).join(map(str, parts)))}>"


def plain_text(page: str) -> str:
    """The visible text of a page, one line for each block; broken markup ends where its tag ends."""
    page = UNSEEN.sub(" ", page)
    closed = page.rfind(">") + 1  # behind it no tag ends
    text = html.unescape(TAG.sub("", BREAK.sub("\n", page[:closed])) + page[closed:])
    return "\n".join(line for raw in text.splitlines() if (line := " ".join(raw.split())))


def described(page: str, uri: str) -> str:
    """Title, stated language and links of a page, as ``application/warc-fields``."""
    title = TITLE.search(page, 0, page.rfind(">") + 1)
    title_end = title and TITLE_END.search(page, title.end())
    fields = [("title", html.unescape(page[title.end() : title_end.start()]))] if title_end else []
    fields += [("language", m[1]) for m in [next(attributes(page, HTML, LANGUAGE), None)] if m]
    for href in attributes(page, LINK, HREF):
        if not (m := VALUE.match(page, href.end())):
            continue
        link = html.unescape(m[1] or m[2] or m[3] or "")
        try:
            fields.append(("outlink", urljoin(uri, link)))
        except ValueError:  # no valid address: kept as it stands
            fields.append(("outlink", link))
    return "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields)


def derivatives(
    df: DataFrame, key: str = "page_id", uri: str = "url", payload: str = "html", response: str | None = None, headers: str | None = None, date: str | None = None
) -> DataFrame:
    """Two records for each response: ``metadata`` and ``conversion``.

    ``response``, ``headers`` and ``date`` name columns with the response's record
    id, HTTP header text and ISO date.  Without an id, one is derived from key,
    address and payload, so that repeated captures of a page differ and repeated
    rows agree.  Returns ``key``, ``record_type``, ``record_id``, ``refers_to``,
    ``headers`` (the record's WARC header) and ``block``.  Null payloads are empty
    ones, and null addresses and dates leave their header lines out.
    """
    given = [F.col(c).cast("string") if c else F.lit(None).cast("string") for c in (response, headers, date, uri, payload)]
    rows = df.select(F.col(key), F.col(key).cast("string").alias("k_"), *[c.alias(f"c{i}_") for i, c in enumerate(given)])

    def make():
        def record(kind, content_type, source, source_headers, when, address, source_digest, block):
            own = record_id(source, kind)
            lines = [
                ("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", source), ("WARC-Target-URI", address), ("WARC-Date", when),
                ("WARC-Source-Payload-Digest", source_digest), ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type),
                ("Content-Length", len(block.encode("utf-8", "replace"))),
            ]
            lines += [("WARC-Source-Header", line.strip()) for line in (source_headers or "").splitlines() if line.strip()]
            head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines if value is not None)
            return {"record_type": kind, "record_id": own, "refers_to": source, "headers": head, "block": block}

        def work(keys, ids, source_headers, dates, uris, pages):
            out = []
            for k, source, head, when, address, page in zip(keys, ids, source_headers, dates, uris, pages, strict=True):
                page = page or ""
                payload_digest = digest(page)
                source = source or record_id(k, address, payload_digest)
                about = source, head, when, address, payload_digest
                out.append([
                    record("metadata", "application/warc-fields", *about, described(page, address or "")),
                    record("conversion", "text/plain", *about, plain_text(page)),
                ])
            return [out]

        return work

    kind = "records_ array<struct<record_type: string, record_id: string, refers_to: string, headers: string, block: string>>"
    return add_columns(rows, make, ["k_", *[f"c{i}_" for i in range(5)]], kind, [key]).select(key, F.inline("records_"))


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and plain text of all archived pages."""
    return derivatives(table(spark, folder, "pages"))
