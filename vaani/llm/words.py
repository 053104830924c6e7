"""Words as comparisons between texts see them."""

from __future__ import annotations

# ASCII letters (lower-cased) and digits make words, as does everything beyond ASCII; the rest separates.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
             for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()
