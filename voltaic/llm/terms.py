"""Terms of a text: runs of letters, or of letters and digits, with only A-Z lower-cased."""

from __future__ import annotations

from collections.abc import Callable


def term_splitter(digits: bool) -> Callable[[bytes | None], list[bytes]]:
    """A function from UTF-8 text to its terms.

    All characters beyond ASCII count as letters.  Their bytes are never those of an ASCII character, so a text can be
    cut byte by byte.
    """
    def kept(c: int) -> int:
        if 0x41 <= c <= 0x5A:
            return c + 0x20
        return c if c >= 0x80 or 0x61 <= c <= 0x7A or digits and 0x30 <= c <= 0x39 else 0x20

    table = bytes(map(kept, range(256)))
    return lambda text: (text or b"").translate(table).split()
