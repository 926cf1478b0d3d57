"""Words of a text, compared without case and punctuation."""

from __future__ import annotations

# ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any other non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(_WORD_BYTES).split()
