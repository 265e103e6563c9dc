"""WARC derivatives: metadata and plain-text conversion records from responses.

Each response record yields two records that refer to it: a ``metadata``
record with fields about the page, and a ``conversion`` record with its plain
text.  Both keep the response's identifier, target URI, date, HTTP headers as
sent and the digest of its body as sent, so every derived text can be traced to
the bytes it came from; the metadata record's content repeats the headers and
the digest, so that they reach files too.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.batches import text_pieces

# One attribute.  A quote that is never closed, like a tag, reaches to the end of the page.
ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>"'][^\s>]*+)?)?"""
# A comment, a declaration, or a tag with its slash, name and attributes.
MARKUP = re.compile(rf"(?s)<(?:!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{ATTRIBUTE})*+)(?:>|\Z))")
NAME_AND_VALUE = re.compile(r"""(?s)(.[^=\s]*)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(.*)))?""")
# Elements whose content is no visible text, up to their end tag.
HIDDEN = {name: re.compile(rf"(?i)</{name}(?=[\s/>])") for name in ("script", "style", "noscript", "template", "title")}
# Elements that start a new line of text.
BLOCK = set("address article aside blockquote br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
            "header hr li main nav ol p pre section table td th tr ul".split())
CHARSET = re.compile(r"(?i)charset\s*=\s*[\"']?([\w.:-]+)")
SPACES = re.compile(r"\s+")
CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
# Bytes that compressed data has and text lacks.
CONTROL = re.compile(rb"[\x00-\x08\x0E-\x1A\x1C-\x1F]")
SCHEMA = ("response_id string, record_type string, record_id string, refers_to string, target_uri string, "
          "warc_date string, content_type string, content_length long, block_digest string, "
          "source_payload_digest string, source_headers array<struct<name:string,value:string>>, content string")


def digest(data: bytes) -> str:
    """A digest as WARC headers write it: the SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers as sent (names, order and repeats kept) and body of an HTTP message."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("latin-1")).split("\r\n")
    fields = (line.partition(":") for line in lines)
    return status, [(name.strip(), value.strip()) for name, colon, value in fields if colon], body


def header(headers: list[tuple[str, str]], name: str) -> str:
    """The value of a header in any case, repeats joined; empty without one."""
    return ", ".join(value for key, value in headers if key.lower() == name).lower()


def join_chunks(body: bytes) -> bytes:
    """The body without the sizes between its chunks; as it is when it has none."""
    parts, size = [], CHUNK_SIZE.match(body)
    if not size:
        return body
    while size and (length := int(size[1], 16)):
        parts.append(body[size.end():size.end() + length])
        size = CHUNK_SIZE.match(body, size.end() + length)
    return b"".join(parts)


def inflate(body: bytes, window_bits: int, piece: int = 1 << 16) -> bytes | None:
    """What can be read of a compressed body, damaged ends left out; None when it isn't one."""
    rest, parts = memoryview(body), []
    while rest:
        stream = zlib.decompressobj(window_bits)
        while rest and not stream.eof:
            try:
                parts.append(stream.decompress(rest[:piece]))
            except zlib.error:
                return b"".join(parts) if any(parts) else None
            rest = rest[min(piece, len(rest)) - len(stream.unused_data):]
    return b"".join(parts)


def plain_body(body: bytes, headers: list[tuple[str, str]]) -> bytes:
    """The body with its chunks joined and its compression undone.

    Archives often hold bodies that were decoded already, under their first
    headers; these stay as they are.  A compression other than gzip and
    deflate can't be undone and leaves an empty body.
    """
    codings = f"{header(headers, 'content-encoding')},{header(headers, 'transfer-encoding')}".split(",")
    for coding in map(str.strip, reversed(codings)):
        if coding == "chunked":
            body = join_chunks(body)
        elif coding in ("gzip", "x-gzip", "deflate"):
            found = inflate(body, 47)  # 47 accepts the heads of both formats, -15 a stream without one
            if found is None and coding == "deflate" and CONTROL.search(body):
                found = inflate(body, -15)
            body = body if found is None else found
        elif coding not in ("", "identity") and CONTROL.search(body):
            return b""
    return body


def decode_body(body: bytes, headers: list[tuple[str, str]]) -> str:
    """The body as text, in the charset its header or first kilobyte names, else UTF-8."""
    body = plain_body(body, headers)
    named = CHARSET.search(header(headers, "content-type")) or CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", errors="replace")
    except (LookupError, UnicodeError):  # no charset for text
        return body.decode("utf-8", errors="replace")


def attribute(attributes: str, name: str) -> str:
    """The value of a tag's first attribute of that name; empty without one."""
    for found in re.finditer(ATTRIBUTE, attributes):
        key, *values = NAME_AND_VALUE.fullmatch(found[0]).groups(default="")
        if key.lower() == name:
            return html.unescape("".join(values)).strip()
    return ""


def read_page(page: str) -> tuple[str, list[tuple[str, str]]]:
    """Visible text, one line per block element, and the page's title, language and links.

    The page is read once from start to end, whatever is left unclosed in it.
    """
    text, fields, at, in_pre = [], [], 0, False
    while at < len(page):
        tag = MARKUP.search(page, at)
        words = html.unescape(page[at:tag.start() if tag else len(page)])
        text.append(words if in_pre else SPACES.sub(" ", words))
        if not tag:
            break
        at, closes, name = tag.end(), tag[1], (tag[2] or "").lower()
        if name in BLOCK:
            text.append("\n")
            in_pre = not closes if name == "pre" else in_pre
        elif name in HIDDEN and not closes:
            end = HIDDEN[name].search(page, at)
            hidden, at = page[at:end.start() if end else len(page)], end.start() if end else len(page)
            if name == "title":
                fields.append(("title", SPACES.sub(" ", html.unescape(hidden)).strip()))
        elif name == "a" and not closes:
            fields.append(("outlink", attribute(tag[3], "href")))
        elif name == "html" and not closes:
            fields.append(("language", attribute(tag[3], "lang")))
    lines = (re.sub(r"[^\S\n]+", " ", line).strip() for line in "".join(text).split("\n"))
    return "\n".join(filter(None, lines)), list(dict.fromkeys(fields))


def derive(response_id: str | None, uri: str | None, date: str | None, block: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one response."""
    status, headers, body = split_response(block or b"")
    text, found = read_page(decode_body(body, headers))
    source = {"response_id": response_id, "refers_to": response_id, "target_uri": uri, "warc_date": date,
              "source_payload_digest": digest(body),
              "source_headers": [{"name": name, "value": value} for name, value in headers]}
    fields = [("http-status", status), ("source-payload-digest", source["source_payload_digest"]),
              *(("source-header", f"{name}: {value}") for name, value in headers), *found]
    about = "".join(f"{name}: {SPACES.sub(' ', value)}\r\n" for name, value in fields if value)
    records = []
    for kind, content_type, content in (("metadata", "application/warc-fields", about),
                                        ("conversion", "text/plain; charset=utf-8", text)):
        data = content.encode("utf-8", errors="replace")
        named = uuid.uuid5(uuid.NAMESPACE_URL, f"{response_id} {uri} {date} {source['source_payload_digest']} {kind}")
        records.append({"record_type": kind, "record_id": f"<urn:uuid:{named}>", "content_type": content_type,
                        "content_length": len(data), "block_digest": digest(data), "content": data.decode(), **source})
    return records


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two records per response record, linked to it by ``refers_to``.

    ``responses`` has record_id, target_uri, warc_date (strings) and block
    (binary: the HTTP message); other columns are ignored.  A null block gives
    an empty body.  A block without an HTTP head is all body.  Null ids and
    URIs stay null, and repeated responses give repeated records with equal
    ids.  An empty table gives an empty result.
    """
    columns = [n.split()[0] for n in SCHEMA.split(", ")]
    kinds = {"content_length": pa.int64(), "source_headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, blocks in text_pieces(batches, "block"):
            meta = rows.select(["record_id", "target_uri", "warc_date"]).to_pylist()
            made = [record for row, block in zip(meta, blocks, strict=True) for record in derive(*row.values(), block)]
            yield pa.record_batch([pa.array([r[c] for r in made], kinds.get(c, pa.string())) for c in columns],
                                  names=columns)

    return (responses.select(*(F.col(c).cast("string") for c in ("record_id", "target_uri", "warc_date")), "block")
            .mapInArrow(run, SCHEMA))


def warc_record(record: dict) -> bytes:
    """One derived record in the WARC 1.1 file format."""
    headers = [("WARC-Type", record["record_type"]), ("WARC-Record-ID", record["record_id"]),
               ("WARC-Refers-To", record["refers_to"]), ("WARC-Target-URI", record["target_uri"]),
               ("WARC-Date", record["warc_date"]), ("WARC-Block-Digest", record["block_digest"]),
               ("Content-Type", record["content_type"]), ("Content-Length", record["content_length"])]
    head = "".join(f"{name}: {value}\r\n" for name, value in headers if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + record["content"].encode() + b"\r\n\r\n"
