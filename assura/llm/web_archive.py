"""Derive metadata and plain-text conversion records from archived web responses (WARC 1.1).

Both derived records name the response they come from in ``WARC-Refers-To``
and keep its target, date and digest; the metadata record also keeps its HTTP
status and headers.  Record ids follow from the response's id, so a repeated
run writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = re.compile(r"""(?isx)
    <!--.*?(?:-->|$)
    # The tags of a head may be left out: it ends with </head> or before the first thing that only a body can hold.
    | <head\b[^<>]*> (?>
        \s+
        | <!-- (?: -?> | .*?--> | .*?(?=</head\s*>|<body\b) )
        | <(?:script|style|noscript|template|title)\b[^>]*/>
        | <(script|style)\b (?: .*?</\1\s*> | .*?(?=</head\s*>|<body\b) )
        | <(noscript|template|title)\b .*? (?: </\2\s*> | (?=</head\s*>|<body\b) | $ )
        | <(?:meta|link|base|basefont|bgsound)\b[^>]*>
        | </(?!(?:head|body|html|br)\b)[a-z][^>]*>
      )*+ (?:</head\s*>)?
    | <(script|style|noscript|template)\b.*?(?:</\3\s*>|$)""")
BREAK = re.compile(r"(?i)</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|tr|table|section|article|header|footer|nav|main|aside|blockquote|pre|form|h[1-6])\b[^>]*>")
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
CHARSET = re.compile(r"(?i)charset=[\"']?([\w.-]+)")
DERIVED = ("array<struct<record_type:string,record_id:string,refers_to:string,target_uri:string,date:string,source_digest:string,"
           "block_digest:string,content_type:string,content:string,record:binary>>")
FIELDS = [p.split(":")[0] for p in DERIVED[13:-2].split(",")]


def header_fields(block: str) -> dict[str, str]:
    """Header lines by lower-case name; a repeated name keeps all its values, joined by commas."""
    found: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in re.sub(r"\r?\n[ \t]+", " ", block).splitlines()):
        if colon:
            key = name.strip().lower()
            found[key] = f"{found[key]}, {value.strip()}" if key in found else value.strip()
    return found


def split_head(data: bytes) -> tuple[str, bytes]:
    """The lines up to the first empty one, and the bytes behind it."""
    end = re.search(rb"\r?\n\r?\n", data)
    return (data[:end.start()].decode("utf-8", "replace"), data[end.end():]) if end else (data.decode("utf-8", "replace"), b"")


def block_digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while size := re.match(rb"\s*([0-9a-fA-F]+)[^\n]*\n", body[at:at + 100]):
        n = int(size[1], 16)
        at += size.end()
        parts.append(body[at:at + n])
        at += n
        if not n:
            break
    return b"".join(parts)


def without_tags(text: str) -> str:
    """Text between tags, with line breaks for those that start a block."""
    # Behind the last > no tag can end; searching there would take quadratic time on a page that was cut off.
    end = text.rfind(">") + 1
    return TAG.sub("", BREAK.sub("\n", text[:end])) + text[end:]


def page_text(body: bytes, http: dict[str, str]) -> str:
    """Visible text of a response body, one line per block of the page; empty if it is not text."""
    kind = http.get("content-type", "text/html").lower()
    if not re.match(r"text/|application/(xhtml|xml)", kind):
        return ""
    if "chunked" in http.get("transfer-encoding", "").lower():
        body = unchunked(body)
    if http.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        try:
            body = zlib.decompressobj(47).decompress(body)
        except zlib.error:
            return ""
    charset = CHARSET.search(kind)
    try:
        text = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = body.decode("utf-8", "replace")
    if "html" in kind or "xml" in kind:
        text = html.unescape(without_tags(HIDDEN.sub(" ", text)))
    return "\n".join(line for line in (" ".join(line.split()) for line in text.splitlines()) if line)


def derived_record(kind: str, content_type: str, content: str, source: dict[str, str], digest: str) -> dict:
    """One record as its fields and as serialized bytes."""
    block = content.encode()
    origin = source["warc-record-id"]
    record = {"record_type": kind, "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {origin}')}>", "refers_to": origin,
              "target_uri": source.get("warc-target-uri"), "date": source.get("warc-date"), "source_digest": digest,
              "block_digest": block_digest(block), "content_type": content_type, "content": content}
    lines = {"WARC-Type": kind, "WARC-Record-ID": record["record_id"], "WARC-Refers-To": origin, "WARC-Target-URI": record["target_uri"],
             "WARC-Date": record["date"], "WARC-Block-Digest": record["block_digest"], "Content-Type": content_type, "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items() if value is not None)
    record["record"] = f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"
    return record


def derive(response: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one serialized response record; none for anything else."""
    head, rest = split_head(response or b"")
    source = header_fields(head)
    if not head.startswith("WARC/") or source.get("warc-type") != "response" or "warc-record-id" not in source:
        return []
    length = source.get("content-length", "")
    block = rest[:int(length)] if length.isdigit() else rest
    status, body = split_head(block)
    http = header_fields(status)
    digest = source.get("warc-payload-digest") or source.get("warc-block-digest") or block_digest(block)
    fields = {"status": status.split("\n", 1)[0].strip(), "source-digest": digest, **{f"http-{name}": value for name, value in http.items()}}
    return [derived_record("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields.items()), source, digest),
            derived_record("conversion", "text/plain; charset=utf-8", page_text(body, http), source, digest)]


def derive_records(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """Two derived records for each WARC response record in the binary column ``record_col``.

    Columns: record_type, record_id, refers_to, target_uri, date,
    source_digest (the response's payload digest, else its block's),
    block_digest, content_type, content and record (the serialized record).
    Nulls, other record types and records without an id give none; a page
    without text gives an empty conversion; repeated responses give repeated
    records.
    """
    found = F.arrow_udf(lambda records: pa.array([derive(r.as_py()) for r in records], pa.list_(pa.struct(
        [(name, pa.binary() if name == "record" else pa.string()) for name in FIELDS]))), DERIVED)
    return responses.select(F.explode(found(F.col(record_col))).alias("r")).select("r.*")
