"""Metadata and plain-text records from the responses of a web archive.

Each HTTP response gives two WARC records that refer to it: ``metadata``, with all
headers of the response and its record, and ``conversion``, with the text of the page.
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

#: Elements whose content is no text of the page, and those that begin a line.
HIDDEN = frozenset("script style template noscript".split())
BLOCKS = frozenset(
    "address article aside blockquote br dd div dl dt footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td th title tr ul".split()
)
#: Bytes of a body that are unpacked at most; records made of a longer one say that they are cut.
LARGEST_BODY = 64 << 20

_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_TAG_STEP = re.compile(r">|=\s*([\"'])")
_TITLE, _TITLE_END = re.compile(r"<title\b", re.I), re.compile(r"</title\b", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def _tag_end(page: str, at: int) -> int:
    """Where the tag that is open at ``at`` ends; the end of the page if it never does.  A quoted value may hold any sign."""
    if page.startswith(">", at):  # most tags have no attributes
        return at + 1
    while step := _TAG_STEP.search(page, at):
        if not step[1]:
            return step.end()
        at = page.find(step[1], step.end()) + 1
        if not at:
            break
    return len(page)


def visible(page: str) -> Iterator[str]:
    """The parts of a page outside tags, comments and hidden elements, with a line feed for each block.

    One pass from start to end: what is never closed, as in a page that was cut off, hides the rest.
    """
    at = 0
    while (tag := page.find("<", at)) >= 0:
        yield page[at:tag]
        name = _NAME.match(page, tag)
        if page.startswith("<!--", tag):
            at = page.find("-->", tag + 4) + 3
            if at < 3:
                return
            yield " "
        elif name:
            at, kind = _tag_end(page, name.end()), name[1].lower()
            if kind in BLOCKS:
                yield "\n"
            elif kind in HIDDEN and page[tag + 1] != "/":
                close = re.compile(f"</{kind}\\b", re.I).search(page, at)
                if not close:
                    return
                at = _tag_end(page, close.end())
                yield " "
        elif page[tag + 1 : tag + 2] in ("!", "?"):
            at = page.find(">", tag) + 1 or len(page)
        else:
            yield "<"
            at = tag + 1
    yield page[at:]


def plain_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block."""
    lines = (" ".join(line.split()) for line in html.unescape("".join(visible(page))).split("\n"))
    return "\n".join(line for line in lines if line)


def title_of(page: str) -> str:
    """The text of a page's first title element, or nothing."""
    begin = _TITLE.search(page)
    at = _tag_end(page, begin.end()) if begin else len(page)
    end = _TITLE_END.search(page, at)
    return " ".join(html.unescape(page[at : end.start()]).split()) if end else ""


def digest(block: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def read_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order, and body of an HTTP response; without a blank line there is no body."""
    head, _, body = block.partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split("\r\n")
    return lines[0], [(n.strip(), v.strip()) for n, _, v in (line.partition(":") for line in lines[1:] if line)], body


def join_chunks(body: bytes) -> bytes:
    """What a body in chunks carries, as far as it goes; a body that is not in chunks stays as it is."""
    parts, at = [], 0
    while at < len(body):
        size = _CHUNK.match(body, at)
        if not size:
            return body
        at = size.end() + int(size[1], 16)
        if at == size.end():
            break
        parts.append(body[size.end() : at])
        if not b"\r\n".startswith(body[at : at + 2]):
            return body
        at += 2
    return b"".join(parts)


def _inflate(body: bytes, bits: int) -> Iterator[bytes]:
    stream = zlib.decompressobj(bits)
    for at in range(0, len(body), 4096):
        rest = body[at : at + 4096]
        while rest:
            yield stream.decompress(rest)
            rest = stream.unused_data
            if stream.eof:
                stream = zlib.decompressobj(bits)


def _unpack(body: bytes, codec: str) -> Iterator[bytes]:
    stream = pa.CompressedInputStream(pa.BufferReader(body), codec)
    while part := stream.read(1 << 16):
        yield part


#: Ways to undo each coding, tried in order; "deflate" is sent with and without a zlib header.
_CODINGS = {
    "chunked": [lambda body: iter([join_chunks(body)])],
    "gzip": [lambda body: _inflate(body, 31)],
    "deflate": [lambda body: _inflate(body, 15), lambda body: _inflate(body, -15)],
    "br": [lambda body: _unpack(body, "brotli")],
    "zstd": [lambda body: _unpack(body, "zstd")],
}


def decoded(body: bytes, codings: str, largest: int = LARGEST_BODY) -> bytes:
    """A body with its codings undone, the last one first, up to ``largest`` bytes or slightly more.

    Damaged bodies give what can be read.  Many archives store bodies decoded under their
    old headers, so one that is not in the named coding stays as it is.
    """
    for coding in reversed(codings.lower().split(",")):
        for undo in _CODINGS.get(coding.strip().removeprefix("x-"), []) if body else []:
            parts, whole, size = [], True, 0
            try:
                for part in undo(body):
                    parts.append(part)
                    size += len(part)
                    if size > largest:
                        break
            except (zlib.error, OSError):
                whole = False
            if whole or any(parts):
                body = b"".join(parts)
                break
    return body


def derive(headers: dict[str, str], block: bytes, largest: int = LARGEST_BODY) -> list[tuple[str, dict[str, str], str]]:
    """``(type, headers, text)`` of the two records that a response gives.

    Of a body that is longer than ``largest`` bytes when unpacked, the text is that of the
    first bytes, and both records have the header ``WARC-Truncated: length``.
    """
    status, fields, body = read_response(block)
    kind = next((v for n, v in fields if n.lower() == "content-type"), "")
    codings = lambda name: ",".join(v for n, v in fields if n.lower() == name)
    payload = decoded(body, codings("transfer-encoding"), max(largest, len(body)))
    body = decoded(payload, codings("content-encoding"), largest)
    cut, body = len(body) > largest, body[:largest]
    named = _CHARSET.search(kind) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        page = body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:  # a character set that nobody knows
        page = body.decode("utf-8", "replace")
    is_page = "html" in kind.lower() or not kind
    source = headers.get("WARC-Record-ID", "")
    own = [*((f"warc-header-{n.lower()}", v) for n, v in headers.items()), ("http-status", status), *((f"http-header-{n.lower()}", v) for n, v in fields), ("title", title_of(page) if is_page else "")]
    own.append(("source-payload-digest", headers.get("WARC-Payload-Digest") or digest(payload)))
    text = plain_text(page) if is_page else page if kind.lower().startswith("text/") else ""
    records = []
    for name, content, mime in (("metadata", "".join(f"{n}: {v}\r\n" for n, v in own), "application/warc-fields"), ("conversion", text, "text/plain")):
        raw = content.encode("utf-8", "replace")
        made = {
            "WARC-Type": name,
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {name}')}>",  # the same if a task runs again
            "WARC-Refers-To": source,
            "Content-Type": mime,
            "Content-Length": str(len(raw)),
            "WARC-Block-Digest": digest(raw),
        }
        made |= {n: headers[n] for n in ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID", "WARC-Truncated") if headers.get(n)}
        made |= {"WARC-Truncated": "length"} if cut else {}
        records.append((name, made, content))
    return records


def derive_records(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``warc_type, headers, content`` of the records derived from ``headers, block``, behind the columns ``keep``.

    ``headers`` maps the WARC headers of a record and ``block`` is its content.  Records
    of other types than ``response`` give nothing; a response with an empty or NULL block
    gives records with empty content fields.
    """
    keep = keep or []
    source = responses.where(F.lower(F.col("headers")["WARC-Type"]) == "response").select(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keep)], "headers", "block")
    kinds = ", ".join(f"k{i} {responses.schema[k].dataType.simpleString()}" for i, k in enumerate(keep))

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, made = [], []
                for i, (headers, block) in enumerate(zip(part.column("headers").to_pylist(), part.column("block").to_pylist())):
                    records = derive({k: v for k, v in headers if v is not None}, block or b"")
                    rows += [i] * len(records)
                    made += records
                kept = part.select([f"k{i}" for i in range(len(keep))]).take(pa.array(rows, pa.int64()))
                types, headers, contents = zip(*made)
                arrays = [pa.array(types), pa.array([list(h.items()) for h in headers], pa.map_(pa.string(), pa.string())), pa.array(contents)]
                yield pa.RecordBatch.from_arrays([*kept.columns, *arrays], names=[*kept.schema.names, "warc_type", "headers", "content"])

    derived = source.mapInArrow(run, ", ".join(filter(None, [kinds, "warc_type string, headers map<string,string>, content string"])))
    return derived.withColumnsRenamed({f"k{i}": k for i, k in enumerate(keep)})
