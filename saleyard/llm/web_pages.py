"""Extract the text, title and links from a captured HTTP response."""

import codecs
import html
import re
import zlib
from contextlib import suppress

from pyspark.sql import Column

from saleyard.llm.texts import map_text_batches

MAX_INFLATED_BYTES = 2**27

_PAGE_SCHEMA = """
    status int, http_headers array<struct<name string, value string>>, head_bytes int,
    title string, text string, links array<string>, problem string
"""

# Inline elements; any other tag produces a line break.
_INLINE_TAGS = (
    "a|abbr|b|bdi|cite|code|em|font|i|kbd|mark|q|s|small|span|strong|sub|sup|time|u|wbr"
)

# Every pattern accepts end of input as a terminator, so malformed markup is parsed in linear time.
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"?+|=\s*+'[^']*+'?+|=)*+>?"""
_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_TITLE = re.compile(rf"<title\b{_REST_OF_TAG}([^<]*)", re.I)
_ANCHOR = re.compile(rf"<a\s{_REST_OF_TAG}", re.I)
_HREF = re.compile(r"""\shref\s*=\s*("[^"]*|'[^']*|[^\s>]+)""", re.I)
_INLINE = re.compile(rf"</?(?:{_INLINE_TAGS})(?![\w-]){_REST_OF_TAG}", re.I)
_TAG = re.compile(rf"<[/!?]?[A-Za-z]{_REST_OF_TAG}")
_STATUS = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK = re.compile(rb"\s*+([0-9A-Fa-f]++)[^\n]*+\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
# References far outside the Unicode range; Python rejects integers with thousands of digits.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,}+;?")

# Browsers decode these charsets as their Windows supersets, and pages rely on that.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "gb2312": "gbk",
}


def parse_response(block: Column) -> Column:
    """Parse an HTTP response into a struct column.

    Its fields are ``status``, ``http_headers``, ``head_bytes``, ``title``, ``text``, ``links`` and
    ``problem``, which gives the reason when ``text`` is null. Chunked, gzip and deflate bodies are
    decoded. The charset comes from the header or the page, and defaults to UTF-8.
    """
    return map_text_batches(
        block, lambda blocks: zip(*map(_parse_http_block, blocks)), _PAGE_SCHEMA
    )


def _parse_http_block(block: bytes) -> tuple:
    status = _STATUS.match(block)
    if not status:
        return None, [], 0, None, None, [], "not_http"
    separator = _BLANK_LINE.search(block)
    lines = re.split(r"\r?\n(?![ \t])", block[: separator.start()].decode("latin-1"))[
        1:
    ]
    headers = [
        (n.strip(), v.strip()) for n, _, v in (line.partition(":") for line in lines)
    ]
    header_map = {name.lower(): value.lower() for name, value in headers}
    return (
        int(status[1]),
        headers,
        separator.end(),
        *_parse_body(block[separator.end() :], header_map),
    )


def _parse_body(body: bytes, headers: dict[str, str]) -> tuple:
    content_type = headers.get("content-type", "text/html")
    if not content_type.startswith(("text/html", "application/xhtml", "text/plain")):
        return None, None, [], "not_text"
    if "chunked" in headers.get("transfer-encoding", ""):
        body = _decode_chunked(body)
    if headers.get("content-encoding", "identity") not in ("", "identity"):
        # Many servers send "deflate" without the zlib header. A valid header is a multiple of 31.
        has_zlib_header = (
            prefix := int.from_bytes(body[:2])
        ) & 0x8F00 == 0x0800 and prefix % 31 == 0
        is_raw_deflate = (
            headers["content-encoding"] == "deflate" and not has_zlib_header
        )
        decompressor = zlib.decompressobj(
            -zlib.MAX_WBITS if is_raw_deflate else zlib.MAX_WBITS | 32
        )
        try:
            body = decompressor.decompress(body, MAX_INFLATED_BYTES)
        except zlib.error:
            return None, None, [], "bad_encoding"
        if decompressor.unconsumed_tail:
            return None, None, [], "inflates_too_far"
    page = _decode(body, content_type)
    return (
        (None, page, [], None)
        if content_type.startswith("text/plain")
        else (*_parse_html(page), None)
    )


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (size_line := _CHUNK.match(body, offset)) and (size := int(size_line[1], 16)):
        offset = min(size_line.end() + size, len(body))
        chunks.append(body[size_line.end() : offset])
    # Some crawlers store the dechunked body but keep the Transfer-Encoding header.
    return b"".join(chunks) if chunks or size_line else body


def _decode(body: bytes, content_type: str) -> str:
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    if charset_match and not body.startswith(codecs.BOM_UTF8):
        with suppress(LookupError, ValueError):
            charset = codecs.lookup(charset_match[1]).name
            page = body.decode(_CHARSET_SUPERSETS.get(charset, charset), "replace")
            return page.encode(errors="replace").decode()
    return body.decode("utf-8-sig", "replace")


def _parse_html(page: str) -> tuple[str | None, str, list[str]]:
    page = " ".join(_HIDDEN.sub("", page).split())
    title = _TITLE.search(page)
    href_matches = filter(None, map(_HREF.search, _ANCHOR.findall(page)))
    links = [_unescape(href[1].lstrip("\"'")).strip() for href in href_matches]
    lines = _unescape(_TAG.sub("\n", _INLINE.sub("", page))).split("\n")
    text = "\n".join(filter(None, map(str.strip, lines)))
    return title and _unescape(title[1]).strip(), text, links


def _unescape(text: str) -> str:
    return html.unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
