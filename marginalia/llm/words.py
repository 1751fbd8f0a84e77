"""Words of a text, for matching: ASCII letters in lower case, cut at every other ASCII character but digits."""

from __future__ import annotations

#: Maps each byte of UTF-8 text: A-Z to a-z, digits, letters and non-ASCII to themselves, the rest to a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8 bytes; none for a null."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split() if text else []
