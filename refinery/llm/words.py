"""Words of a text without regard to the case of ASCII letters."""

from __future__ import annotations

#: For each UTF-8 byte: digits, letters in lower case and all beyond ASCII stay, anything else separates words.
_OF_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, in order; NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_OF_WORDS).split()
