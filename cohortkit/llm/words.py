"""Words as runs of ASCII letters and digits and of all non-ASCII characters."""

from __future__ import annotations

import re

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_BLANKED = bytes(b if b in _WORD_BYTES else 32 for b in range(256))
# The same words in a text whose A-Z are not lower-cased yet.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 with A-Z lower-cased; none for a null."""
    return (text or "").encode().lower().translate(_BLANKED).split()
