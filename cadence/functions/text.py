"""Byte payload to text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_UTF8_NAMES = {"utf-8", "utf8"}
# Charsets Spark's decode() accepts besides UTF-8.
_DECODABLE = {"us-ascii", "iso-8859-1", "utf-16be", "utf-16le", "utf-16", "utf-32"}


def decode_payload(payload: Column, charset: str = "UTF-8") -> Column:
    """Decode bytes to text.

    For UTF-8 every maximal invalid byte sequence becomes one U+FFFD and a leading
    byte-order mark stays as U+FEFF; a null payload stays null.
    """
    name = charset.lower()
    if name in _UTF8_NAMES:
        return F.make_valid_utf8(payload.cast("string"))
    if name in _DECODABLE:
        return F.decode(payload, charset)
    raise ValueError(f"unsupported charset {charset!r}")


# The last code point of charsets that do not cover all of Unicode.
_LAST_CHARACTER = {"us-ascii": "7F", "iso-8859-1": "FF"}
# Charsets whose line feed is one byte of its own, as line-based text files need.
LINE_CHARSETS = {*_UTF8_NAMES, *_LAST_CHARACTER}


def encode_text(text: Column, charset: str = "UTF-8") -> Column:
    """Encode text to bytes; each character that the charset lacks becomes one question mark."""
    name = charset.lower()
    if name in _UTF8_NAMES:
        return F.encode(text, "UTF-8")
    if name not in _DECODABLE:
        raise ValueError(f"unsupported charset {charset!r}")
    if name in _LAST_CHARACTER:
        text = F.regexp_replace(text, rf"[^\x00-\x{_LAST_CHARACTER[name]}]", "?")
    return F.encode(text, charset)
