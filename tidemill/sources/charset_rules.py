"""Charset detection and decoding for a single response. Runs on executors."""

import codecs
import re
from collections.abc import Iterator

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16le",
    codecs.BOM_UTF16_BE: "utf-16be",
}
_CHARSET = re.compile(
    r"""(?<![\w-])charset\s*=\s*["']?\s*([\w.:+-]+)""", re.ASCII | re.IGNORECASE
)
_META_TAG = re.compile(
    rb"<!--.*?(?:-->|\Z)|(<meta[\s/][^>]*+)", re.DOTALL | re.IGNORECASE
)


def decode(content: bytes, content_type: str | None, is_html: bool) -> tuple:
    """Decode `content` and return (text, charset, charset source, error message or None)."""
    errors = []
    for charset, source, body in _iter_declared_charsets(
        content, content_type, is_html
    ):
        try:
            text, is_lossless = _decode_as(body, charset)
        except (LookupError, ValueError):
            errors.append(f"unknown charset {charset}")
            continue
        if not is_lossless:
            errors.append(f"bytes that are not {charset}")
        return text, charset, source, "; ".join(errors) or None


def _iter_declared_charsets(
    content: bytes, content_type: str | None, is_html: bool
) -> Iterator[tuple]:
    """Yield (charset, source, bytes to decode) candidates in order of precedence."""
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if content.startswith(bom):
            yield charset, "bom", content[len(bom) :]
    if match := _CHARSET.search(content_type or ""):
        yield match[1].lower(), "header", content
    for tag in _META_TAG.finditer(content if is_html else b""):
        if match := _CHARSET.search((tag[1] or b"").decode("latin-1")):
            yield match[1].lower(), "meta", content
            break
    yield "utf-8", "default", content


def _decode_as(body: bytes, charset: str) -> tuple[bytes, bool]:
    """Return `body` transcoded to UTF-8 and whether it decoded without replacing characters."""
    try:
        return body.decode(charset).encode(), True
    except UnicodeError:
        return body.decode(charset, "replace").encode(errors="replace"), False
