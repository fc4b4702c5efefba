"""Metadata and plain-text records derived from archived web responses.

Every response record gives two linked WARC/1.1 records: a ``metadata`` record
with the source's HTTP status, headers and links, and a ``conversion`` record
with the page's plain text. Both name the response they refer to and carry its
payload digest, so a derivative can be traced and checked without the archive.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.common import text_batches

#: Elements whose text no reader sees.
HIDDEN = {"head", "script", "style", "noscript", "template"}
#: Elements that can stand in a head; any other one, or text, starts the body.
IN_HEAD = {"html", "head", "title", "base", "basefont", "bgsound", "link", "meta", "noframes", *HIDDEN}
#: Elements that end a line of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "br", "div", "dd", "dl", "dt", "footer", "form", "h1", "h2", "h3", "h4",
    "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table", "td", "th", "tr", "ul",
}

DERIVED = (
    "record_id string, record_type string, refers_to string, target_uri string, date string, "
    "payload_digest string, source_digest string, content_type string, content binary, record binary"
)


def digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(*names: str) -> str:
    """A record identifier that is the same whenever it is derived from the same names."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(names))}>"


#: What a page holds besides text: comments, code, declarations and tags. An
#: unclosed one reaches to the page's end, so every character is read once.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?:script|style)\b[^>]*>.*?(?:</(?:script|style)\b[^>]*>|\Z)
    | <[!?][^>]*(?:>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)
      (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
TARGET = re.compile(r"""(?:^|[\s"'/])href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def read_page(page: str) -> tuple[str, list[str]]:
    """A page's plain text, one line per block with single blanks, and its links in order."""
    parts: list[str] = []
    links: list[str] = []
    hidden: list[str] = []
    at = 0
    for found in MARKUP.finditer(page):
        if hidden == ["head"] and page[at : found.start()].strip():
            hidden.clear()
        if not hidden and found.start() > at:
            parts.append(page[at : found.start()])
        at = found.end()
        end, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if hidden == ["head"] and not end:
            if tag == "title":
                hidden.append(tag)
            elif tag not in IN_HEAD:
                hidden.clear()
        if tag in BLOCKS:
            parts.append("\n")
        elif end:
            if tag in hidden:
                del hidden[hidden.index(tag) :]
        elif tag in HIDDEN:
            if tag != "head" or not hidden:
                hidden.append(tag)
        elif tag == "body":
            hidden.clear()
        elif tag == "a" and (target := TARGET.search(attributes)):
            links.append(html.unescape(target[1] or target[2] or target[3] or ""))
    if not hidden or hidden == ["head"]:
        parts.append(page[at:])
    # line ends of the source count like those of blocks; character references are read last
    lines = (" ".join(html.unescape(line).split()) for line in "".join(parts).split("\n"))
    return "\n".join(line for line in lines if line), [link for link in links if link]


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, header fields in order, and payload of an HTTP response."""
    end = re.search(rb"\r?\n\r?\n", block)  # some servers end lines with LF alone
    head, payload = (block[: end.start()], block[end.end() :]) if end else (block, b"")
    status, *fields = re.split("\r?\n", head.decode("latin-1"))
    named = (f.partition(":") for f in fields if ":" in f)
    return status, [(k.strip(), v.strip()) for k, _, v in named], payload


def unchunk(body: bytes) -> bytes:
    """The payload of a chunked body; archives also keep bodies whose chunks were joined already."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n").match(body, at):
        n = int(size[1], 16)
        parts.append(body[size.end() : size.end() + n])
        at = size.end() + n
        if not n or at >= len(body):
            return b"".join(parts)
        at += 2 if body.startswith(b"\r\n", at) else 1 if body.startswith(b"\n", at) else 0
    return b"".join(parts) if parts and at >= len(body) else body


def _inflate(data: bytes) -> bytes:
    """Gzip members or a deflate stream as far as they go; other data comes back as it is."""
    for window in (47, -15) if data[:2] != b"\x1f\x8b" else (47,):
        parts, left = [], data
        while left:
            stream = zlib.decompressobj(window)
            try:
                # in pieces, so that what comes before damage is kept
                for at in range(0, len(left), 4096):
                    parts.append(stream.decompress(left[at : at + 4096]))
                    if stream.eof:
                        left = stream.unused_data + left[at + 4096 :]
                        break
                else:
                    left = b""
            except zlib.error:
                break
        if any(parts):
            return b"".join(parts)
    return data


def _decompress(data: bytes, codec: str) -> bytes:
    parts = []
    try:
        with pa.CompressedInputStream(pa.BufferReader(data), codec) as stream:
            while part := stream.read(4096):
                parts.append(part)
    except OSError:
        pass
    return b"".join(parts) or data


def _codings(fields: list[tuple[str, str]], header: str) -> list[str]:
    """The codings that a header names, last applied first."""
    named = [c.strip().lower() for k, v in fields if k.lower() == header for c in v.split(",")]
    return named[::-1]


def undo(body: bytes, codings: list[str]) -> bytes:
    """``body`` without the codings it was sent in; one that archives undid already changes nothing."""
    for coding in codings:
        if coding == "chunked":
            body = unchunk(body)
        elif coding in ("gzip", "x-gzip", "deflate"):
            body = _inflate(body)
        elif coding in ("br", "zstd"):
            body = _decompress(body, {"br": "brotli"}.get(coding, coding))
    return body


#: The character set that a page names itself, and how much of the page may come before it.
NAMED_CHARSET = re.compile(rb"""<meta\b[^>]*?\bcharset\s*=\s*["']?\s*([\w.:-]+)""", re.IGNORECASE)
CHARSET_WITHIN = 1024
#: Marks at the start of a text that settle its character set.
BYTE_ORDER_MARKS = {b"\xef\xbb\xbf": "utf-8-sig", b"\xff\xfe": "utf-16", b"\xfe\xff": "utf-16"}


def decode_page(page: bytes, fields: list[tuple[str, str]]) -> str:
    """A page's text by its byte-order mark, its headers or its own meta element; else, or if that is no charset, UTF-8."""
    names = [name for mark, name in BYTE_ORDER_MARKS.items() if page.startswith(mark)]
    for name, value in fields:
        if name.lower() == "content-type" and "charset=" in value.lower():
            names.append(value.lower().split("charset=")[1].split(";")[0].strip(" \"'"))
    names += [found.decode() for found in NAMED_CHARSET.findall(page[:CHARSET_WITHIN])]
    for name in names:
        try:
            return page.decode(name, "replace")
        except (LookupError, ValueError):  # unknown, no charset of texts, or one that cannot replace
            continue
    return page.decode("utf-8", "replace")


def write_record(headers: dict[str, str | None], content: bytes) -> bytes:
    """A whole WARC/1.1 record; headers without a value are left out."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(content)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def derive(source: str, uri: str | None, date: str | None, source_digest: str | None, block: bytes) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    status, fields, payload = split_response(block)
    payload = undo(payload, _codings(fields, "transfer-encoding"))
    own = source_digest or digest(payload)
    page = undo(payload, _codings(fields, "content-encoding"))
    text, links = read_page(decode_page(page, fields))
    conversion_id, metadata_id = record_id(source, "conversion"), record_id(source, "metadata")
    described = [("http-status", status), *((f"http-header-{k.lower()}", v) for k, v in fields)]
    described += [("outlink", link) for link in links] + [("conversion", conversion_id)]
    metadata = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in described).encode()
    out = []
    for kind, name, content_type, content in (
        ("metadata", metadata_id, "application/warc-fields", metadata),
        ("conversion", conversion_id, "text/plain; charset=UTF-8", text.encode("utf-8", "replace")),
    ):
        headers = {
            "WARC-Type": kind, "WARC-Record-ID": name, "WARC-Refers-To": source, "WARC-Target-URI": uri, "WARC-Date": date,
            "WARC-Source-Payload-Digest": own, "WARC-Block-Digest": digest(content), "Content-Type": content_type,
        }
        out.append((name, kind, source, uri, date, digest(content), own, content_type, content, write_record(headers, content)))
    return out


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each row of ``responses``.

    Columns read: record_id, target_uri, date, payload_digest and block (the HTTP
    response with its headers). A missing digest is computed; a null block counts
    as an empty one; a row without a record_id is left out, as nothing could refer
    to it. Repeated rows give repeated records.
    """

    names = [column.split()[0] for column in DERIVED.split(", ")]
    schema = pa.schema([(n, pa.binary() if n in ("content", "record") else pa.string()) for n in names])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, blocks in text_batches(batches, "block"):
            sources = zip(*(batch.column(k).to_pylist() for k in ("record_id", "target_uri", "date", "payload_digest")))
            rows = [row for source, block in zip(sources, blocks) for row in derive(*source, block)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    wanted = responses.select("record_id", "target_uri", "date", "payload_digest", "block").where("record_id is not null")
    return wanted.mapInArrow(run, DERIVED)
