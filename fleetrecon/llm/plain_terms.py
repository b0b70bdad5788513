"""Texts as plain terms: runs of digits, ASCII letters and everything outside ASCII, A-Z lower-cased."""

from __future__ import annotations

import numpy as np

_SPACE = 32
#: Byte by byte: A-Z become a-z, and ASCII other than letters and digits becomes a space.
PLAIN = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else _SPACE for b in range(256))


def spaced_terms(text: str | None) -> bytes:
    """The terms of a text, each with one space before it, and a last space; null counts as empty.

    A term can so be looked up with a space on either side, and the number of
    terms is the number of spaces less one.
    """
    plain = np.frombuffer(b" " + (text or "").encode("utf-8", "surrogatepass").translate(PLAIN) + b" ", np.uint8)
    keep = plain != _SPACE
    keep[1:] |= keep[:-1].copy()
    keep[0] = True
    return plain[keep].tobytes()
