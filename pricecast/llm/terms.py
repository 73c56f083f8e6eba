"""Plain terms of a text: runs of digits, lower-cased letters and non-ASCII characters."""

from __future__ import annotations

#: UTF-8 bytes to term bytes: A-Z become a-z; a-z, 0-9 and all non-ASCII bytes stay; the rest parts terms.
_TERM_BYTES = bytes(
    b if chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b >= 0x80 else b + 32 if 65 <= b <= 90 else 32
    for b in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """The terms of a text as UTF-8 bytes, in order; a null text has none."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split() if text else []
